"""Connected components and shortest-path distances among members that share links.

The input is a bipartite edge list of (`member`, `link`) pairs. A link's members are never joined
pairwise, so a link with a million members needs only a million rows.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillwatch.functions.columns import bigint_literal, alias_columns
from tillwatch.kernels.graphs import label_edges, search_from_frontier
from tillwatch.operators.scan import scan_groups
from tillwatch.operators.skew import SkewedKeys, LookupTable, get_rows_per_task
from tillwatch.schemas import WHOLE
from tillwatch.sources.folders import stage

# BFS levels to expand in a large component before first checking whether the rest splits into smaller components.
_INITIAL_LEVELS = 4


class SharedLinks:
    """Deduplicated memberships of links that have at least two members."""

    def __init__(self, memberships_df: DataFrame):
        """Stage the shared memberships. The input is read twice and may contain duplicates, but not nulls."""
        bounds_df = memberships_df.groupBy("link").agg(
            *alias_columns(_hub=F.min("member"), _last=F.max("member"))
        )
        hub_lookup = LookupTable(
            bounds_df.filter(F.col("_hub") != F.col("_last")).drop("_last"),
            ["link"],
            memberships_df.count(),
        )
        self._rows = stage(hub_lookup.join(memberships_df, "inner").distinct())
        self.total_rows = self._rows.count()

    @cached_property
    def with_components(self) -> DataFrame:
        """The memberships with `component`, the representative member of each connected component."""
        edges_df = self._rows.select(
            *alias_columns(left=F.col("member"), right=F.col("_hub"))
        )
        labels_df = connected_components(edges_df, self.total_rows).withColumnRenamed(
            "node", "member"
        )
        return stage(
            LookupTable(labels_df, ["member"], self.total_rows).join(
                self._rows.drop("_hub")
            )
        )

    def nearest_sources(self, sources_df: DataFrame) -> DataFrame:
        """Return each reachable member's nearest `source` and its distance in `hops`.

        Source members must be distinct. Ties resolve to the smallest `source`.
        """
        frontier_df = stage(
            sources_df.select(
                "member", *alias_columns(hops=bigint_literal(0), source=F.col("member"))
            )
        )
        return reduce(
            DataFrame.unionByName,
            self._search(frontier_df, _INITIAL_LEVELS),
            frontier_df,
        )

    def _search(self, frontier_df: DataFrame, max_levels: int) -> list[DataFrame]:
        """Find the members beyond a BFS frontier whose members are all at the same distance.

        Components that fit in one task are searched locally in a single pass, regardless of depth.
        Larger ones are expanded with joins until the unvisited graph splits into small components.
        """
        seeded_df = LookupTable(frontier_df, ["member"], frontier_df.count()).join(
            self.with_components
        )
        skewed_components = SkewedKeys.find(self.with_components, ["component"])
        if skewed_components is None:
            return [_run_local_bfs(seeded_df)]
        small_df, large_df = skewed_components.split(seeded_df)
        large_df = stage(large_df)
        *visited_levels, frontier_df = _advance(large_df, max_levels)
        results = [_run_local_bfs(small_df), *visited_levels[1:], frontier_df]
        if frontier_df.isEmpty():
            return results
        visited_lookup = LookupTable(
            reduce(DataFrame.unionByName, visited_levels).select("member"), ["member"]
        )
        remaining_graph = SharedLinks(
            visited_lookup.join(large_df.select("member", "link"), "left_anti")
        )
        return results + remaining_graph._search(frontier_df, 2 * max_levels)


def connected_components(
    edges_df: DataFrame, total_edges: int, depth: int = 0
) -> DataFrame:
    """Return (`node`, `component`) for every `left` and `right` endpoint, using randomized contraction.

    Each node merges into the lowest-hash node among itself and its neighbours. This removes at least a
    quarter of the nodes for any graph topology (Łącki, Mirrokni and Włodarczyk, 2018), and
    repeats until the remaining graph fits in one task.
    """
    endpoints = ("left", "right")
    node = F.explode(F.array(*endpoints)).alias("node")
    if total_edges <= get_rows_per_task(edges_df.sparkSession):
        output_fields = [StructField("component", edges_df.schema["left"].dataType)]
        return (
            scan_groups(
                edges_df.coalesce(1),
                [],
                endpoints,
                endpoints,
                label_edges,
                output_fields,
            )
            .select(node, "component")
            .distinct()
        )

    candidate = F.least(
        *(
            F.struct(
                *alias_columns(
                    rank=F.xxhash64(endpoint, F.lit(depth)), node=F.col(endpoint)
                )
            )
            for endpoint in endpoints
        )
    )
    candidates_df = edges_df.select(node, candidate.alias("offer"))
    merge_lookup = LookupTable(
        candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("merged")),
        ["node"],
    )

    contracted_df = edges_df
    for endpoint in endpoints:
        joined_df = merge_lookup.join(
            contracted_df.withColumnRenamed(endpoint, "node"),
            source=edges_df.withColumnRenamed(endpoint, "node"),
        )
        contracted_df = joined_df.drop("node").withColumnRenamed("merged", endpoint)
    remaining_df = contracted_df.filter("left <> right").select(
        *alias_columns(left=F.least(*endpoints), right=F.greatest(*endpoints))
    )
    remaining_df = stage(remaining_df.distinct())

    labels_df = connected_components(remaining_df, remaining_df.count(), depth + 1)
    component_lookup = LookupTable(
        labels_df.withColumnRenamed("node", "merged"), ["merged"]
    )
    return component_lookup.join(merge_lookup.table).select(
        "node", F.coalesce("component", "merged").alias("component")
    )


def _run_local_bfs(seeded_df: DataFrame) -> DataFrame:
    """Run breadth-first search within each small component, starting from members with non-null `hops`."""
    output_fields = [
        StructField("found_hops", WHOLE),
        StructField("found_source", seeded_df.schema["member"].dataType),
    ]
    input_columns = ["member", "link", "hops", "source"]
    searched_df = scan_groups(
        seeded_df.repartition("component"),
        ["component"],
        [],
        input_columns,
        search_from_frontier,
        output_fields,
    )
    reached_df = searched_df.filter(F.isnull("hops") & F.isnotnull("found_hops"))
    return reached_df.select(
        "member", *alias_columns(hops=F.col("found_hops"), source=F.col("found_source"))
    ).distinct()


def _advance(seeded_df: DataFrame, max_levels: int) -> list[DataFrame]:
    """Run join-based breadth-first search and return each level, starting with members with non-null `hops`."""
    memberships_df = seeded_df.select("member", "link")
    skewed_keys = {
        key: SkewedKeys.find(memberships_df, [key]) for key in memberships_df.columns
    }

    def propagate_sources(
        reached_df: DataFrame, join_key: str, target_key: str
    ) -> DataFrame:
        joined_df = (
            skewed_keys[join_key].salted_join(memberships_df, reached_df, "inner")
            if skewed_keys[join_key]
            else memberships_df.join(reached_df, join_key)
        )
        return joined_df.groupBy(target_key, "hops").agg(
            F.min("source").alias("source")
        )

    levels = [
        stage(
            seeded_df.filter(F.isnotnull("hops"))
            .select("member", "hops", "source")
            .distinct()
        )
    ]
    for _ in range(max_levels):
        neighbours_df = propagate_sources(
            propagate_sources(levels[-1], "member", "link"), "link", "member"
        )
        # An already visited neighbour can only be in one of the last two levels.
        unvisited_df = neighbours_df.join(
            reduce(DataFrame.unionByName, levels[-2:]), "member", "left_anti"
        )
        levels.append(stage(unvisited_df.withColumn("hops", F.col("hops") + 1)))
        if levels[-1].isEmpty():
            break
    return levels
