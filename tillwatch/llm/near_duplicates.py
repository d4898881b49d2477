"""Group near-duplicate documents with an LSH forest (Bawa, Condie and Ganesan, 2005).

Identical shingle sets are first deduplicated into one node. Each tree then sorts the nodes by MinHash signature,
and nodes with the same signature prefix share a region (an LSH bucket). Candidate pairs are generated in three
rounds. Each round skips pairs that are already connected and verifies the rest against the full shingle sets:

1. Pair each node with the best-connected node in its regions, which links a cluster with one pair per duplicate.
2. Pair neighbors in each tree's sort order by longest common prefix, going deep enough to isolate a small leaf.
3. Run an exact search over the nodes of regions that exceed the leaf size and still span multiple components.

Two similar nodes that share any region therefore always end up in the same group, without an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns, filter_without_pushdown
from tillwatch.llm.corpus import map_texts, materialize, select_texts
from tillwatch.llm.kernels.minhash import BRANCH_DEPTH, LSHForest
from tillwatch.operators.graph import connected_components
from tillwatch.operators.skew import LookupTable, balanced_join

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, region array<long>, branch array<int>"
)
# Regions are salted into window partitions of about this many nodes. The exact search covers cross-partition pairs.
_SORTED_NODES = 1_000


def group_near_duplicates(
    documents: DataFrame, threshold_pct: int = 75, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `threshold_pct` percent.

    Texts are split on ASCII whitespace, with A-Z lowercased. The result contains `n_shingles`, `component_id` (the
    smallest ID in the connected component) and `kept`, which is true for the document with that ID.

    A text shorter than the shingle size counts as one shingle. A text that is null or has no words has no shingles
    and is never matched. Rows with a null ID are also never matched, and are kept with a null component. Duplicate
    rows get identical results, and an ID shared by different texts can merge their groups.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must lie above 0 and at most at 100")
    texts = select_texts(documents)
    signatures = materialize(map_texts(texts, forest.labels, _SIGNATURE_SCHEMA))
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    node_aggs = alias_columns(
        node=F.min("doc_id"),
        size=F.min("n_shingles"),
        region=F.first("region"),
        branch=F.first("branch"),
    )
    nodes = materialize(
        signatures.filter(is_matchable).groupBy("digest").agg(*node_aggs)
    )

    components = _find_components(nodes, texts, threshold_pct, forest)
    min_node_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    node_components = nodes.join(
        balanced_join(components, min_node_ids, ["component"]), "node", "left"
    )
    digest_components = node_components.select(
        "digest", F.coalesce("smallest", "node").alias("component_id")
    )

    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    singletons = doc_digests.filter(~is_matchable).withColumn(
        "component_id", F.col("doc_id")
    )
    grouped = balanced_join(
        doc_digests.filter(is_matchable), digest_components, ["digest"]
    ).unionByName(singletons)
    return grouped.drop("digest").withColumn(
        "kept", F.equal_null("doc_id", "component_id")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, threshold_pct: int, forest: LSHForest
) -> DataFrame:
    """Return (`node`, `component`) for every node with at least one edge."""
    memberships = nodes.select(
        "node", "size", F.inline(F.arrays_zip("region", "branch"))
    )
    region_sizes = (
        memberships.groupBy("region")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    memberships = materialize(balanced_join(memberships, region_sizes, ["region"]))
    candidate_ids = LookupTable(
        memberships.select(F.col("node").alias("doc_id")).distinct(), ["doc_id"]
    )
    candidate_texts = candidate_ids.join(
        texts.filter(F.isnotnull("doc_id")), "left_semi"
    )
    shingle_sets = materialize(
        map_texts(
            candidate_texts.distinct(),
            forest.shingle_sets,
            "node long, shingles array<long>",
        )
    )

    def update_components(
        candidates: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        edges = _verify_candidates(materialize(candidates), shingle_sets, threshold_pct)
        edges = materialize(edges if previous is None else edges.union(previous))
        return materialize(connected_components(edges, edges.count()))

    def join_components(assignments: DataFrame) -> DataFrame:
        return memberships.join(assignments, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    components = update_components(_hub_pairs(memberships, threshold_pct))
    components = update_components(
        _leaf_pairs(join_components(components), threshold_pct, forest.leaf_size),
        components,
    )
    oversized = materialize(
        join_components(components).filter(F.col("members") > forest.leaf_size)
    )
    return (
        components
        if oversized.isEmpty()
        else update_components(
            _remaining_pairs(oversized, shingle_sets, threshold_pct), components
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    return 100 * overlap.cast("long") >= threshold_pct * (
        size.cast("long") + other_size - overlap
    )


def _passes_size_filter(other_size: Column, threshold_pct: int) -> Column:
    return _meets_jaccard_threshold(
        F.least("size", other_size), F.col("size"), other_size, threshold_pct
    )


def _distinct_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return df.select(
        *alias_columns(left=F.least(col_a, col_b), right=F.greatest(col_a, col_b))
    ).distinct()


def _hub_pairs(memberships: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each node with its most frequent hub. A region's hub is its node with the most neighbors in all trees."""
    with_degree = memberships.withColumn(
        "neighbours", F.sum("members").over(Window.partitionBy("node"))
    )
    hubs = with_degree.groupBy("region").agg(
        F.max(F.struct("neighbours", "node", "size")).alias("hub")
    )
    pairs = balanced_join(memberships, hubs, ["region"])
    pairs = pairs.filter(
        (F.col("node") != F.col("hub.node"))
        & _passes_size_filter(F.col("hub.size"), threshold_pct)
    )
    return (
        pairs.repartition("node")
        .groupBy("node")
        .agg(F.mode("hub.node", True))
        .toDF("left", "right")
    )


def _leaf_pairs(
    memberships: DataFrame, threshold_pct: int, leaf_size: int
) -> DataFrame:
    """Pair unconnected nodes in the same leaf, the shortest signature prefix shared by at most `leaf_size` nodes."""
    salt = F.pmod(
        F.xxhash64("node", "region"), F.ceil(F.col("members") / _SORTED_NODES)
    )
    window = Window.partitionBy("region", "piece").orderBy("branch", "node")

    def common_prefix_length(other_branch: Column) -> Column:
        diff_bits = F.col("branch").bitwiseXOR(other_branch)
        return sum(
            (F.shiftrightunsigned(diff_bits, 8 * level) == 0).cast("int")
            for level in range(BRANCH_DEPTH)
        )

    # A prefix is too common to be a leaf if it spans leaf_size + 1 consecutive nodes.
    span_depth = common_prefix_length(F.lag("branch", leaf_size).over(window))
    max_span_depth = F.max("spanned").over(window.rowsBetween(0, leaf_size))
    leaf_depth = F.least(F.zeroifnull(max_span_depth + 1), F.lit(BRANCH_DEPTH))
    preceding = F.collect_list(F.struct("node", "size", "branch", "component")).over(
        window.rowsBetween(-leaf_size, -1)
    )
    salted = memberships.withColumn("piece", salt).withColumn("spanned", span_depth)
    pairs = salted.withColumns({"depth": leaf_depth, "earlier": preceding}).withColumn(
        "other", F.explode("earlier")
    )
    same_leaf = common_prefix_length(F.col("other.branch")) >= F.col("depth")
    pairs = pairs.filter(
        same_leaf & _passes_size_filter(F.col("other.size"), threshold_pct)
    ).filter("component <> other.component")
    return _distinct_pairs(pairs, "node", "other.node")


def _remaining_pairs(
    oversized: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return all unconnected candidate pairs among the nodes of regions that span multiple components.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): with shingles sorted by ascending frequency,
    the overlap of two sets is bounded by the shorter suffix starting at their first common shingle. This prunes
    pairs that only share boilerplate.
    """
    split_regions = (
        oversized.groupBy("region")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        balanced_join(oversized, split_regions, ["region"], "left_semi")
        .select("node", "size", "component")
        .distinct()
    )
    node_shingles = (
        materialize(shingle_sets.join(unresolved_nodes, "node"))
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shared_shingles = balanced_join(
        node_shingles,
        node_shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    prefix_shingles = shared_shingles.withColumn("rest", suffix_length).drop("count")
    prefix_shingles = materialize(
        prefix_shingles.filter(100 * F.col("rest") >= threshold_pct * F.col("size"))
    )

    # Every cross-component pair has at least one node outside the shingle's most frequent component.
    component_counts = prefix_shingles.groupBy("shingle", "component").count()
    top_components = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("leader")
    )
    probe_rows = balanced_join(prefix_shingles, top_components, ["shingle"]).filter(
        "component <> leader"
    )
    probe_rows = probe_rows.select(
        "shingle", F.struct("node", "size", "component", "rest").alias("other")
    )
    can_match = _meets_jaccard_threshold(
        F.least("rest", "other.rest"), F.col("size"), F.col("other.size"), threshold_pct
    )
    pairs = balanced_join(prefix_shingles, materialize(probe_rows), ["shingle"])
    return _distinct_pairs(
        pairs.filter((F.col("component") != F.col("other.component")) & can_match),
        "node",
        "other.node",
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    pairs = candidates
    for side in ("left", "right"):
        pairs = balanced_join(
            pairs, shingle_sets.toDF(side, f"{side}_set"), [side], source=candidates
        )
    overlap = F.size(F.array_intersect("left_set", "right_set"))
    pair_sizes = pairs.select(
        "left",
        "right",
        *alias_columns(
            overlap=overlap, one=F.size("left_set"), other=F.size("right_set")
        ),
    )
    return filter_without_pushdown(
        pair_sizes,
        _meets_jaccard_threshold(
            *map(F.col, ("overlap", "one", "other")), threshold_pct
        ),
    ).select("left", "right")
