"""Exact top-n search over a sparse matrix product that avoids the join explosion caused by hot keys.

Nearest-neighbour search and Slope One recommendation have the same structure: a query and a target have one *link* per
shared element, each link contributes some terms, and the score is a function of the summed terms. The plain join plan
joins on the element and aggregates by pair. It shuffles every link and is quadratic in the degree of a *hub* (a hot
key, such as a film that most users rated). For all but small inputs, the following plan is used instead:

1. Queries are partitioned into groups with a bounded number of links. Each group receives the targets of its non-hub
   elements as packed arrays, aggregates its links in one task, and returns only the top matches. If the score is a
   mean, it only aggregates the links of targets that can still beat a query's n-th best match.
2. Hubs are never used as join keys. The values of a query or target at the hubs form its *pattern*. Patterns are
   included in the packed arrays, so a pair that shares a non-hub element still gets its full score.
3. The score of a pair that shares only hubs depends only on its two patterns, so all queries with the same pattern
   share one *shortlist* of targets. Every other target ranks below the last shortlist entry, so a query is resolved if
   its n-th match is no worse than that entry. Where patterns share several hubs, shortlists are built by branch and
   bound over a tree of target patterns (``operators.tree_search``), so a query is only compared with nearby clusters.
   If the patterns do not cluster, nothing can be pruned and all pairs are scored in tiles of bounded size.
4. The rare queries that remain unresolved, or have too many links for one task, fall back to the plain join plan.

The result is identical to that of the plain join plan, regardless of which elements are treated as hubs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.hub_patterns import Patterns
from kinrank.functions.link_sums import (
    UNRESOLVED_MARKER,
    Group,
    Scorer,
    hub_column_name,
)
from kinrank.functions.link_thresholds import iter_candidate_links
from kinrank.operators.communities import assign_groups
from kinrank.operators.joins import (
    lookup_join,
    lookup_packed,
    prefilter_by_broadcast,
    many_to_many_join,
)
from kinrank.operators.overlap import ID_PAIR, limit_duplicate_sets
from kinrank.operators.ranking import first_n, top_n
from kinrank.operators.tree_search import find_top_targets
from kinrank.session import run_in_parallel, materialise

LINKS_PER_GROUP = 5_000_000
MAX_LINKS_PER_QUERY = 2_000_000
MAX_TASKS_PER_CORE = 64

# Multiplier on the links per group when all targets fit in one task, so that targets are replicated to fewer groups.
GROUP_MERGE_FACTOR = 4

# Approximate number of query and target rows that one task packs into arrays.
PACKED_ROWS_PER_TASK = 1_000_000

# A hub must have more links than fit in one group, and more than this many links per input row.
HUB_LINKS_PER_ROW = 4

# A hub must also exceed this fraction of all links. This caps the number of hubs, as each one widens the arrays.
HUB_SHARE = 1 / 256

# Maximum number of patterns in a leaf cluster, which is scored exhaustively.
PATTERNS_PER_LEAF = 1024

# Shortlist length as a multiple of the requested number of matches.
SHORTLIST_FACTOR = 16


def best_matches(
    queries: DataFrame,
    targets: DataFrame,
    scorer: Scorer,
    n: int,
    skip_self: bool = False,
) -> DataFrame:
    """Return each query's top ``n`` targets as ``(id, other_id, n_common, <summed terms>, score, rnk)``.

    ``queries`` must be unique on ``(id, element)`` and ``targets`` on ``(other_id, element)``. Their remaining
    columns, at least one each, are the scorer's inputs and must be numeric and non-null.
    Scores are compared at nine decimal places, and ties are broken by the lower id.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    queries, targets = _cast_values_to_double(queries), _cast_values_to_double(
        prefilter_by_broadcast(targets, queries, ["element"])
    )
    load = _measure_join_load(queries, targets)
    if len(load.hubs) > 1:
        # Many duplicates of a target turn all its elements into hubs, but only those with the lowest ids can match.
        targets = limit_duplicate_sets(targets, n + 1, "other_id")
        load = _measure_join_load(queries, targets)
    return _Search(
        scorer, _value_columns(queries), _value_columns(targets), n, skip_self, load
    ).run(queries, targets)


def find_hubs(queries: DataFrame, targets: DataFrame) -> list[Any]:
    """Return the elements that are too skewed to use as join keys. There are at most ``1 / HUB_SHARE``."""
    return _measure_join_load(queries, targets).hubs


class _JoinLoad(NamedTuple):
    hubs: list[Any]
    ordinary_links: float
    asks_at_hubs: float
    query_rows: float
    target_rows: float


def _count_element_degrees(queries: DataFrame, targets: DataFrame) -> DataFrame:
    combined = queries.select("element", F.lit(1.0).alias("asks")).union(
        targets.select("element", F.lit(0.0))
    )
    return combined.groupBy("element").agg(
        F.sum("asks").alias("asks"), F.sum(1 - F.col("asks")).alias("offers")
    )


def _measure_join_load(
    queries: DataFrame, targets: DataFrame, with_hubs: bool = True
) -> _JoinLoad:
    element_stats = _count_element_degrees(queries, targets).withColumn(
        "links", F.col("asks") * F.col("offers")
    )
    totals = element_stats.agg(
        *[
            F.nvl(F.sum(name), F.lit(0.0)).alias(name)
            for name in ("asks", "offers", "links")
        ]
    )
    top_elements = element_stats.orderBy(F.desc("links"), "element").limit(
        int(1 / HUB_SHARE) if with_hubs else 0
    )
    stats_by_element = {
        row.element: row
        for row in top_elements.unionByName(totals, allowMissingColumns=True).collect()
    }

    total = stats_by_element.pop(None)
    hub_threshold = max(
        LINKS_PER_GROUP,
        HUB_LINKS_PER_ROW * (total.asks + total.offers),
        HUB_SHARE * total.links,
    )
    hubs = [row for row in stats_by_element.values() if row.links > hub_threshold]
    non_hub_links = total.links - sum(hub.links for hub in hubs)
    hub_query_rows = sum(hub.asks for hub in hubs)
    return _JoinLoad(
        [hub.element for hub in hubs],
        non_hub_links,
        hub_query_rows,
        total.asks,
        total.offers,
    )


class _Search(NamedTuple):
    scorer: Scorer
    query_values: list[str]
    target_values: list[str]
    n: int
    skip_self: bool
    load: _JoinLoad

    @property
    def hubs(self) -> list[Any]:
        return self.load.hubs

    @property
    def depth(self) -> int:
        return self.n * SHORTLIST_FACTOR

    @property
    def at_hub(self) -> Column:
        return F.col("element").isin(self.hubs)

    def run(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Choose a plan based on the join load and run the search."""
        load = self.load
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        if not self.hubs and load.ordinary_links <= 2 * LINKS_PER_GROUP:
            return self.by_join(queries, targets)

        # The target row count bounds both the links per query and the target rows sent to any group.
        has_few_targets = load.target_rows <= MAX_LINKS_PER_QUERY
        links = load.ordinary_links / (GROUP_MERGE_FACTOR if has_few_targets else 1)
        total_cost = load.query_rows + links + load.asks_at_hubs * self.depth
        n_groups = n_cores * math.ceil(total_cost / LINKS_PER_GROUP / n_cores)
        if has_few_targets:
            grouped_queries = queries.withColumn("group", _hashed(n_groups, "id"))
            packable_targets = targets
            oversized_queries = queries.limit(0)
        else:
            grouped_queries, packable_targets, oversized_queries = self.cluster(
                queries, targets, total_cost / n_groups
            )

        matches = materialise(
            self.in_groups(
                grouped_queries,
                packable_targets,
                tasks=min(n_groups, n_cores * MAX_TASKS_PER_CORE),
            )
        )
        fallback_ids = oversized_queries.select("id").union(
            matches.filter(F.col("rnk") == UNRESOLVED_MARKER).select("id")
        )
        if fallback_ids.isEmpty():
            return matches
        fallback_queries = materialise(
            lookup_join(queries, fallback_ids, ["id"], "left_semi")
        )
        return matches.filter(F.col("rnk") != UNRESOLVED_MARKER).unionByName(
            self.by_join(fallback_queries, targets)
        )

    def by_join(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Run the plain join plan: join on the element, aggregate by pair and keep each query's top ``n``."""
        links = many_to_many_join(queries, targets, ["element"], grouped_by=["id"])
        if self.skip_self:
            links = links.filter(F.col("id") != F.col("other_id"))
        aggregates = self.scorer.aggregates(
            **{name: F.col(name) for name in self.query_values + self.target_values}
        )
        pair_totals = links.groupBy(*ID_PAIR).agg(
            *[total.alias(name) for name, total in aggregates.items()]
        )
        scored_pairs = pair_totals.withColumn(
            "score", self.scorer.column({name: F.col(name) for name in aggregates})
        )
        return top_n(
            scored_pairs.filter(F.isnotnull("score")), self.n, ["id"], ties="other_id"
        )

    def cluster(
        self, queries: DataFrame, targets: DataFrame, capacity: float
    ) -> list[DataFrame]:
        """Return the queries that fit in a task with their ``group``, the packable targets, and the oversized queries.

        Queries in the same community share most of their elements. Co-locating them means that an element's targets
        are replicated to a few groups instead of once per query.
        """
        non_hub_counts = _count_element_degrees(queries, targets).filter(~self.at_hub)
        degrees = materialise(
            non_hub_counts.select("element", "asks", F.col("offers").alias("links"))
        )
        query_degrees = lookup_join(
            queries.select("id", "element"), degrees, ["element"]
        )
        links = F.nvl(F.sum("links"), F.lit(0))
        query_cost = F.when(
            links <= MAX_LINKS_PER_QUERY,
            F.count("*") + links + F.count_if(self.at_hub) * self.depth,
        )
        groups = assign_groups(query_degrees, F.col("asks"), query_cost, capacity)
        grouped_queries, oversized_elements = run_in_parallel(
            queries.sparkSession,
            lambda: materialise(
                lookup_join(
                    queries, groups.filter(F.isnotnull("group")), ["id"], "inner"
                )
            ),
            lambda: materialise(
                degrees.filter(F.col("links") > MAX_LINKS_PER_QUERY).select("element")
            ),
        )
        packable_targets = lookup_join(
            targets, oversized_elements, ["element"], "left_anti"
        )
        return [
            _merge_groups(grouped_queries, degrees),
            packable_targets,
            groups.filter(F.isnull("group")),
        ]

    def in_groups(
        self, queries: DataFrame, targets: DataFrame, tasks: int
    ) -> DataFrame:
        """Return the matches of the grouped queries, with a marker row for each unresolved query."""
        if has_suggestions := self.scorer.suggestion is not None:
            queries = queries.withColumn("lead", F.expr(self.scorer.suggestion[0]))
        if self.hubs:
            bundles = self._bundles_with_patterns(queries, targets)
        else:
            bundles = self._bundles(queries, targets)

        group_args = (
            self.scorer,
            self.query_values,
            self.target_values,
            len(self.hubs),
            self.skip_self,
        )
        n = self.n

        def search_group(rows: pa.Table) -> pa.Table:
            group = Group(rows, *group_args)
            return group.matches(
                (
                    iter_candidate_links(group, n)
                    if has_suggestions
                    else map(group.links, group.slices())
                ),
                n,
            )

        terms = self.scorer.terms(
            **dict.fromkeys(self.query_values + self.target_values, 0.0)
        )
        id_fields = [
            f"id {dict(queries.dtypes)['id']}",
            f"other_id {dict(targets.dtypes)['other_id']}",
        ]
        schema = ", ".join(
            [
                *id_fields,
                "n_common bigint",
                *[f"{name} double" for name in terms],
                "score double, rnk int",
            ]
        )
        return (
            bundles.repartitionById(tasks, "group")
            .groupBy("group")
            .applyInArrow(search_group, schema)
        )

    def _bundles(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Return one row per group and element, with the packed queries and targets that contain the element."""
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(
            (self.load.query_rows + self.load.target_rows)
            / PACKED_ROWS_PER_TASK
            / n_cores
        )
        packed_queries = materialise(
            _pack_by_key(
                queries.repartition(n_tasks, "group"), ["group", "element"], "asks"
            )
        )
        return lookup_packed(
            packed_queries, targets, ["element"], self._pack_offers, n_tasks
        ).drop("element")

    def _pack_offers(self, targets: DataFrame, key: list[str]) -> DataFrame:
        """Pack targets by key. ``reach`` is a derived column that compresses poorly, so add it after the shuffle."""
        if self.scorer.suggestion:
            targets = targets.withColumn("reach", F.expr(self.scorer.suggestion[1]))
        return _pack_by_key(targets, key, "offers")

    def _bundles_with_patterns(
        self, queries: DataFrame, targets: DataFrame
    ) -> DataFrame:
        query_patterns, target_patterns = run_in_parallel(
            queries.sparkSession,
            lambda: self._patterns(queries, ["id", "group"], self.query_values),
            lambda: self._patterns(targets, ["other_id"], self.target_values),
        )
        non_hub_queries = lookup_join(
            queries.filter(~self.at_hub), query_patterns.drop("group"), ["id"]
        )
        non_hub_bundles = self._bundles(
            non_hub_queries,
            lookup_join(targets.filter(~self.at_hub), target_patterns, ["other_id"]),
        )
        if len(self.hubs) < self.scorer.min_common:
            return non_hub_bundles

        # Treat each pattern as a synthetic element whose links have null values and so do not affect the sums.
        pattern_columns = query_patterns.drop("id", "group").columns
        pattern_queries = _with_null_columns(
            query_patterns.withColumn("element", F.struct(*pattern_columns)),
            self.query_values,
        )
        if self.scorer.suggestion:
            pattern_queries = pattern_queries.withColumn("lead", F.lit(0.0))
        packed_queries = _pack_by_key(pattern_queries, ["group", "element"], "asks")
        shortlist_bundles = lookup_join(
            packed_queries,
            self._shortlists(query_patterns, pattern_columns, target_patterns),
            ["element"],
            "inner",
        ).drop("element")
        return non_hub_bundles.unionByName(shortlist_bundles, allowMissingColumns=True)

    def _patterns(
        self, rows: DataFrame, owner: list[str], values: list[str]
    ) -> DataFrame:
        """Pivot the hub rows into one row per owner, with a column for each hub and value."""
        pivot_columns = [
            F.max(F.when(F.col("element") == hub, F.col(name))).alias(
                hub_column_name(name, position)
            )
            for position, hub in enumerate(self.hubs)
            for name in values
        ]
        return materialise(rows.filter(self.at_hub).groupBy(*owner).agg(*pivot_columns))

    def _shortlists(
        self,
        query_patterns: DataFrame,
        pattern_columns: list[str],
        target_patterns: DataFrame,
    ) -> DataFrame:
        """Return each query pattern's top targets, scored on hubs only, plus the cutoff entry if the list is full.

        This repeats the search over the hubs, using one query per query pattern and the lowest ids per target pattern.
        """
        representatives = query_patterns.groupBy(*pattern_columns).agg(
            F.min("id").alias("id")
        )
        candidates = first_n(
            target_patterns,
            self.depth,
            target_patterns.drop("other_id").columns,
            ["other_id"],
        )
        cutoff = F.when(F.col("rnk") == self.depth, F.struct("score", "other_id"))
        reach_columns = (
            [F.col("score").alias("reach")] if self.scorer.suggestion else []
        )
        top_targets = materialise(
            self._best_at_hubs(representatives, candidates).select(
                *ID_PAIR, *reach_columns, cutoff.alias("cut")
            )
        )

        entries = _with_null_columns(
            lookup_join(top_targets, target_patterns, ["other_id"]), self.target_values
        )
        pattern_elements = representatives.select(
            "id", F.struct(*pattern_columns).alias("element")
        )
        return (
            _pack_by_key(entries, ["id"], "offers", keep="cut")
            .join(pattern_elements, "id")
            .drop("id")
        )

    def _best_at_hubs(
        self, representatives: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Rank targets on hubs only. With several hubs, score each target pattern's lowest id and reuse that score."""
        if len(self.hubs) == 1:
            return self._rank_patterns(representatives, candidates.drop("rnk"))
        pattern_window = Window.partitionBy(*candidates.drop("other_id", "rnk").columns)
        candidates = materialise(
            candidates.withColumn("leader", F.min("other_id").over(pattern_window))
        )
        pattern_matches = self._rank_patterns(
            representatives, candidates.filter("rnk = 1").drop("rnk", "leader")
        )
        pattern_matches = materialise(
            pattern_matches.select("id", "other_id", "score", "rnk").toDF(
                "id", "leader", "score", "place"
            )
        )
        target_matches = many_to_many_join(
            pattern_matches,
            candidates.select("leader", "other_id", "rnk"),
            ["leader"],
            grouped_by=["id"],
        )
        return top_n(
            target_matches.filter(f"place + rnk - 1 <= {self.depth}"),
            self.depth,
            ["id"],
            ties="other_id",
        )

    def _rank_patterns(
        self, representatives: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Rank patterns by aggregating links, or by tree search if there are more links than pattern pairs."""
        queries = self._unpivot(representatives, "id", self.query_values)
        targets = self._unpivot(candidates, "other_id", self.target_values)
        load = _measure_join_load(queries, targets, with_hubs=False)
        if (
            len(self.hubs) > 1
            and representatives.count() * candidates.count() < load.ordinary_links
        ):
            search_space = Patterns(
                self.scorer,
                self.query_values,
                self.target_values,
                len(self.hubs),
                PATTERNS_PER_LEAF,
            )
            query_vectors = representatives.select(
                "id", self._as_vector(self.query_values)
            )
            target_vectors = candidates.select(
                "other_id", self._as_vector(self.target_values)
            )
            return find_top_targets(
                query_vectors, target_vectors, search_space, self.depth
            )
        return self._replace(n=self.depth, skip_self=False, load=load).run(
            queries, targets
        )

    def _as_vector(self, values: list[str]) -> Column:
        return F.array(
            *[
                hub_column_name(name, hub)
                for name in values
                for hub in range(len(self.hubs))
            ]
        ).alias("vector")

    def _unpivot(self, patterns: DataFrame, owner: str, values: list[str]) -> DataFrame:
        """Unpivot patterns into one row per owner and non-null hub, with the hub's position as ``element``."""
        hub_structs = [
            F.struct(
                F.lit(hub).alias("element"),
                *[F.col(hub_column_name(name, hub)).alias(name) for name in values],
            )
            for hub in range(len(self.hubs))
        ]
        return patterns.select(owner, F.inline(F.array(*hub_structs))).dropna(
            subset=values
        )


def _merge_groups(grouped_queries: DataFrame, degrees: DataFrame) -> DataFrame:
    """Merge each run of ``GROUP_MERGE_FACTOR`` consecutive groups if their combined targets fit in one task."""
    queries_with_run = grouped_queries.withColumn(
        "run", F.expr(f"int(group div {GROUP_MERGE_FACTOR})")
    )
    run_elements = lookup_join(
        materialise(queries_with_run.select("run", "element").distinct()),
        degrees,
        ["element"],
        "inner",
    )
    runs = materialise(
        run_elements.groupBy("run").agg(
            (F.sum("links") <= MAX_LINKS_PER_QUERY).alias("fits")
        )
    )
    return (
        lookup_join(queries_with_run, runs, ["run"])
        .withColumn("group", F.expr("if(fits, run, -1 - group)"))
        .drop("run", "fits")
    )


def _pack_by_key(
    rows: DataFrame, key: list[str], output_column: str, keep: str | None = None
) -> DataFrame:
    """Collect each key's rows into one struct of parallel arrays, sorted by descending ``reach`` if present.

    ``keep`` names a column that is set on at most one row per key and is retained as a scalar.
    """
    fields = sorted(
        set(rows.columns) - {*key, keep}, key=lambda name: (name != "reach", name)
    )
    entries = F.collect_list(F.struct(*fields))
    entries = F.sort_array(entries, asc=False) if "reach" in fields else entries
    scalar_aggregates = [F.max(keep).alias(keep)] if keep else []
    packed = rows.groupBy(*key).agg(entries.alias(output_column), *scalar_aggregates)
    return packed.withColumn(
        output_column,
        F.struct(*[F.col(output_column)[field].alias(field) for field in fields]),
    )


def _hashed(n_buckets: int | Column, *columns: str | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def _value_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name not in (*ID_PAIR, "element")]


def _cast_values_to_double(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.col(name).cast("double") for name in _value_columns(rows)}
    )


def _with_null_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    return rows.withColumns(dict.fromkeys(names, F.lit(None).cast("double")))
