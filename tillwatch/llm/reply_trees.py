"""Select the best root-to-leaf paths of reply trees using pointer-jumping self-joins.

A tree of depth d takes about log2(d) iterations. Each iteration has one narrow row per message that hasn't reached
its root yet, so a few very deep threads add no cost for the other trees. Message text is joined only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import bigint_literal, alias_columns
from tillwatch.llm.corpus import materialize
from tillwatch.operators.skew import SkewedKeys, balanced_join, null_safe_join

PATH_COLUMNS = ["tree_id", "branch", "leaf_id", "path_score"]

_MESSAGE_KEYS = ["tree_id", "message_id"]
# For rank limits up to this threshold, Spark applies a per-group top-k in each task before the window shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (`conv_id`, `turn`, `role`, `text`) to trees where each row replies to the previous.

    All rows are kept, including duplicates. Rows are ordered by turn (nulls last), then by role and text (nulls
    treated as empty). Rows with a null `conv_id` form one conversation.
    """
    filled_df = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    messages = filled_df.select(
        *alias_columns(tree_id=F.col("conv_id"), message_id=position), "role", "text"
    )
    return messages.withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top `max_branches` root-to-leaf paths, or on all paths if None.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by their mean
    score, then by length, longest first, then by leaf id. The result has `tree_id`, `branch` (1 is best),
    `leaf_id`, `path_score`, `turn` (zero-based), `role` and `text`.

    A message whose parent is null or missing is a root. A null or NaN score counts as 0, and a null `tree_id` is
    treated as a regular key. Rows that share an id are deduplicated by highest score, role and text. Messages with
    a null id, and those whose ancestors form a cycle instead of reaching a root, are excluded.
    """
    return select_partitioned_paths(messages, max_branches).drop("piece")


def select_partitioned_paths(
    messages: DataFrame, max_branches: int | None
) -> DataFrame:
    """Return `select_best_paths` partitioned by `tree_id` and `piece`. Grouping by `piece` and path needs no shuffle."""
    score = F.nanvl(
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")
    best_version = F.max(F.struct(score, "role", "text", "parent_id")).alias("version")
    deduplicated_df = (
        messages.filter(F.isnotnull("message_id"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(best_version)
    )
    deduplicated_df = materialize(deduplicated_df.select(*_MESSAGE_KEYS, "version.*"))
    jump_tables, root_paths = _build_jump_tables(deduplicated_df)

    parents = deduplicated_df.select(
        "tree_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = null_safe_join(root_paths, parents, _MESSAGE_KEYS, "left_anti")
    leaves = leaves.withColumns(
        {"leaf_id": F.col("message_id"), "path_score": F.col("total") / F.col("length")}
    )

    path_nodes = _rank_leaves(leaves, max_branches).select(
        *PATH_COLUMNS, "message_id", (F.col("length") - 1).alias("turn")
    )
    for jump_table in reversed(jump_tables):
        path_nodes = _add_ancestors(path_nodes, jump_table).select(path_nodes.columns)
    return _join_texts(
        materialize(path_nodes),
        deduplicated_df.select(*_MESSAGE_KEYS, F.struct("role", "text").alias("said")),
    )


def _build_jump_tables(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the binary-lifting jump tables, and the `length` and `total` score of each message's path to its root.

    Table k holds the messages deeper than 2 ** k, each with its ancestor at that distance in `above`.
    """
    at_root = F.isnull("above")
    level_df = messages.select(
        *_MESSAGE_KEYS,
        *alias_columns(
            above=F.col("parent_id"), length=bigint_literal(1), total=F.col("score")
        ),
    )
    jump_tables = []
    root_paths = level_df.filter(at_root)
    targets = level_df
    prev_pending_count = None
    # If no message reaches its root in an iteration, all remaining messages lead into cycles.
    while (pending_count := level_df.filter(~at_root).count()) not in (
        0,
        prev_pending_count,
    ):
        jump_tables.append(level_df.filter(~at_root))
        next_jump = F.struct("above", "length", "total").alias("onward")
        ancestors = targets.select(
            "tree_id", F.col("message_id").alias("above"), next_jump
        )
        joined_df = materialize(
            balanced_join(jump_tables[-1], ancestors, ["tree_id", "above"], "left")
        )
        sums = {
            name: F.col(name) + F.zeroifnull(f"onward.{name}")
            for name in ("length", "total")
        }
        level_df = joined_df.select(
            *_MESSAGE_KEYS, "onward.above", *alias_columns(**sums)
        )
        # A doubled jump lands on a target of this iteration, so no other resolved message is needed again.
        reached_df = joined_df.filter(F.isnotnull("onward")).select(
            "tree_id", F.col("above").alias("message_id"), "onward.*"
        )
        targets = level_df.unionByName(reached_df.filter(at_root).distinct())
        root_paths = root_paths.unionByName(level_df.filter(at_root))
        prev_pending_count = pending_count
    return jump_tables, root_paths


def _rank_leaves(leaves: DataFrame, max_branches: int | None) -> DataFrame:
    """Rank each tree's leaves as `branch`, using range partitions when `max_branches` is large or None."""
    sort_order = [F.desc("path_score"), F.desc("length"), "leaf_id"]
    if max_branches is not None and max_branches <= int(
        leaves.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)
    ):
        ranked_df = leaves.withColumn(
            "branch",
            F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_order)),
        )
    else:
        slice_keys = ["tree_id", "slice"]
        partitioned_df = materialize(
            leaves.repartitionByRange("tree_id", *sort_order).withColumn(
                "slice", F.spark_partition_id()
            )
        )
        rank_offset = F.sum("count").over(
            Window.partitionBy("tree_id").orderBy("slice")
        ) - F.col("count")
        offsets = (
            partitioned_df.groupBy(*slice_keys)
            .count()
            .select(*slice_keys, rank_offset.alias("origin"))
        )
        local_rank = F.row_number().over(
            Window.partitionBy(*slice_keys).orderBy(*sort_order)
        )
        ranked_df = null_safe_join(partitioned_df, offsets, slice_keys).withColumn(
            "branch", (F.col("origin") + local_rank).cast("int")
        )
    return (
        ranked_df
        if max_branches is None
        else ranked_df.filter(F.col("branch") <= max_branches)
    )


def _add_ancestors(path_nodes: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Return the known path nodes plus each node's ancestor from the jump table."""
    joined_df = null_safe_join(path_nodes, jump_table, _MESSAGE_KEYS, "left")
    ancestor = F.struct(
        *alias_columns(message_id=F.col("above"), turn=F.col("turn") - F.col("length"))
    )
    exploded_df = joined_df.withColumn(
        "member", F.explode(F.array(F.struct("message_id", "turn"), ancestor))
    )
    return (
        exploded_df.drop("message_id", "turn")
        .select("*", "member.*")
        .filter("turn >= 0")
    )


def _join_texts(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each path node's text in the same shuffle that partitions the rows by tree.

    A tree too large for one task is joined on the message key instead, and each of its paths gets its own `piece`.
    """
    paths = path_nodes.withColumn("piece", F.lit(0))
    if skewed_keys := SkewedKeys.find(
        path_nodes.select("tree_id").union(texts.select("tree_id")), ["tree_id"]
    ):
        (paths, skewed_nodes), (texts, skewed_texts) = skewed_keys.split(
            paths
        ), skewed_keys.split(texts)
        joined_df = balanced_join(skewed_nodes, skewed_texts, _MESSAGE_KEYS).withColumn(
            "piece", F.col("branch")
        )
        paths = paths.unionByName(joined_df, allowMissingColumns=True)
    combined_df = paths.unionByName(
        texts.withColumn("piece", F.lit(0)), allowMissingColumns=True
    )
    content = F.first("said", ignorenulls=True).over(
        Window.partitionBy("piece", *_MESSAGE_KEYS)
    )
    filled_df = combined_df.repartition("tree_id", "piece").withColumn("said", content)
    return filled_df.filter(F.isnotnull("branch")).select(
        *PATH_COLUMNS, "turn", "said.*", "piece"
    )
