"""Exact top-n search for scores that compare the *order* of shared elements, such as rank correlation.

These scores are not sums over links, so ``matching`` cannot compute them. They need at least two shared elements, which
lets the join skip one hot key. Multiple *hubs* (hot keys, such as films that most users rated) are handled as follows:

1. Pairs are joined on non-hub elements only, and their hubs are looked up afterwards.
2. A pair that shares only hubs is scored by the order in which each set ranks them, its *pattern*. Scores are computed
   once per pair of patterns, and all queries with the same pattern share one ranking of the targets.
3. A query excludes the targets it was paired with in step 1, so it reads only that many extra entries of the ranking.

Two hubs give 2 patterns and six give 1,950, regardless of the number of users. With about a dozen hubs or more, nearly
every pattern is unique and scoring becomes quadratic in the number of users.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.numeric import round_for_ranking
from kinrank.operators.joins import lookup_join, many_to_many_join
from kinrank.operators.matching import find_hubs
from kinrank.operators.ordering import with_running_totals
from kinrank.operators.overlap import ID_PAIR, with_other_prefix, limit_duplicate_sets
from kinrank.operators.ranking import get_latest_records, top_n
from kinrank.session import materialise

# Aggregates one row per shared element of each pair into ``(id, other_id, n_common, score)``.
PairScorer = Callable[[DataFrame], DataFrame]


def top_matches_by_rank(
    queries: DataFrame, targets: DataFrame, scorer: PairScorer, n: int
) -> DataFrame:
    """Return each query's top ``n`` targets, excluding itself, as ``(id, other_id, n_common, score, rnk)``.

    Both tables have the columns ``(id, element, value)``. Elements are ordered by ``value``, then ``element``. Scores
    are compared at nine decimal places, ties are broken by the lower id, and pairs with a null score are dropped.
    """
    targets = limit_duplicate_sets(targets, n + 1)
    hubs = find_hubs(queries, targets)
    if len(hubs) > 1:
        is_hub = F.col("element").isin(hubs)
        joined_pairs = materialise(
            scorer(
                _find_shared_elements(
                    queries.filter(~is_hub), queries.filter(is_hub), targets
                )
            )
        )
        scored_pairs = joined_pairs.unionByName(
            _score_hub_only_targets(
                queries.filter(is_hub),
                targets.filter(is_hub),
                joined_pairs.select(*ID_PAIR),
                scorer,
                n,
            )
        )
    else:
        queries_with_counts = lookup_join(
            queries, targets.groupBy("element").count(), ["element"], "inner"
        )
        most_popular = materialise(
            get_latest_records(queries_with_counts, ["id"], ["count", "element"]).drop(
                "count"
            )
        )
        scored_pairs = scorer(
            _find_shared_elements(
                queries.join(most_popular, ["id", "element"], "left_anti"),
                most_popular,
                targets,
            )
        )
    return top_n(scored_pairs.filter(F.isnotnull("score")), n, ["id"], ties="other_id")


def _find_shared_elements(
    join_rows: DataFrame, lookup_rows: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return all shared elements of the pairs found by joining ``join_rows``, looking up ``lookup_rows`` afterwards."""
    prefixed_targets = with_other_prefix(targets, "element")
    links = materialise(
        many_to_many_join(join_rows, prefixed_targets, ["element"], ["id"]).filter(
            F.col("id") != F.col("other_id")
        )
    )
    probes = lookup_join(
        links.select(*ID_PAIR).distinct(), lookup_rows, ["id"], "inner"
    )
    return links.unionByName(
        lookup_join(probes, prefixed_targets, ["other_id", "element"], "inner")
    )


def _score_hub_only_targets(
    queries: DataFrame,
    targets: DataFrame,
    joined_pairs: DataFrame,
    scorer: PairScorer,
    n: int,
) -> DataFrame:
    """Score the hub rows and return at least each query's top ``n`` targets that are not in ``joined_pairs``."""
    (query_patterns, query_pattern_sets), (target_patterns, target_pattern_sets) = (
        _patterns(queries),
        _patterns(targets),
    )
    query_patterns = query_patterns.join(
        joined_pairs.groupBy("id").count(), "id", "left"
    )
    # Read one extra entry to allow for a self-match.
    query_patterns = materialise(
        query_patterns.select(
            "id", "pattern", (F.nvl("count", F.lit(0)) + n + 1).alias("depth")
        )
    )

    scores = scorer(
        many_to_many_join(
            query_pattern_sets,
            with_other_prefix(target_pattern_sets, "element"),
            ["element"],
            ["id"],
        )
    ).filter(F.isnotnull("score"))
    scores = materialise(
        scores.withColumnsRenamed({"id": "pattern", "other_id": "other_pattern"})
    )
    rankings = _rank_targets_per_pattern(
        scores,
        query_patterns.groupBy("pattern").agg(F.max("depth").alias("depth")),
        with_other_prefix(target_patterns),
    )

    rank_positions = query_patterns.selectExpr(
        "id", "pattern", "explode(sequence(0, depth - 1)) as place"
    )
    matches = lookup_join(
        rank_positions, rankings, ["pattern", "place"], "inner"
    ).filter(F.col("id") != F.col("other_id"))
    return matches.join(joined_pairs, ID_PAIR, "left_anti").select(
        *ID_PAIR, "n_common", "score"
    )


def _patterns(hub_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, pattern)`` for sets with multiple hubs, and a set table of the patterns keyed by lowest id."""
    hub_order = F.sort_array(F.collect_list(F.struct("value", "element")))[
        "element"
    ].alias("order")
    hub_orders = materialise(
        hub_rows.groupBy("id").agg(hub_order).filter(F.size("order") > 1)
    )
    distinct_patterns = hub_orders.groupBy("order").agg(F.min("id").alias("pattern"))
    pattern_sets = distinct_patterns.select(
        F.col("pattern").alias("id"), F.posexplode("order").alias("value", "element")
    )
    return lookup_join(hub_orders, distinct_patterns, ["order"], "inner").select(
        "id", "pattern"
    ), materialise(pattern_sets)


def _rank_targets_per_pattern(
    scores: DataFrame, depths: DataFrame, target_patterns: DataFrame
) -> DataFrame:
    """Return at least the top ``depth`` targets per query pattern, with their zero-based rank in ``place``."""
    target_patterns = materialise(
        with_running_totals(
            target_patterns, ["other_id"], {"seat": F.lit(1)}, by=["other_pattern"]
        )
    )
    pattern_sizes = target_patterns.groupBy("other_pattern").agg(
        F.count("*").alias("size")
    )
    sized_scores = lookup_join(
        lookup_join(scores, depths, ["pattern"]),
        pattern_sizes,
        ["other_pattern"],
        keys_as_in=scores,
    )

    score_desc = round_for_ranking(F.col("score")).desc()
    score_window = Window.partitionBy("pattern").orderBy(score_desc)
    n_better = F.sum("size").over(score_window) - F.sum("size").over(
        score_window.rangeBetween(0, 0)
    )
    top_patterns = sized_scores.withColumn(
        "n_seats", F.least("size", F.col("depth") - n_better)
    ).filter("n_seats > 0")
    target_positions = materialise(top_patterns).selectExpr(
        *scores.columns, "explode(sequence(0, n_seats - 1)) as seat"
    )

    entries = lookup_join(
        target_positions, target_patterns, ["other_pattern", "seat"], "inner"
    ).drop("other_pattern", "seat")
    return materialise(
        with_running_totals(
            entries, [score_desc, "other_id"], {"place": F.lit(1)}, by=["pattern"]
        )
    )
