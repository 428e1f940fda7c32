"""User-user similarity measures over co-rated items (Herlocker et al., 1999).

=========  =========================================================================================================
euclidean  ``1 / (1 + root mean squared rating difference)``
pearson    Correlation centred on the co-rated items; undefined if either user's ratings of them are constant
spearman   Rank correlation over the co-rated items, ties broken by item id; undefined for fewer than two items
tanimoto   Intersection over union of the rated item sets; rating values are ignored
=========  =========================================================================================================

Users with no co-rated items have no similarity. Undefined values are null, never NaN.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.hub_patterns import (
    euclidean_bound,
    pearson_bound,
    tanimoto_bound,
)
from kinrank.functions.link_sums import Numbers, Scorer, safe_divide
from kinrank.functions.numeric import clamp
from kinrank.operators.joins import lookup_join
from kinrank.operators.matching import best_matches
from kinrank.operators.overlap import (
    ID_PAIR,
    with_other_prefix,
    to_memberships,
    set_sizes,
    shared_elements_for_pairs,
    all_shared_elements,
    with_set_sizes,
)
from kinrank.operators.rank_matching import top_matches_by_rank
from kinrank.session import materialise

# A variance below this fraction of the sum of squares, per summed term, is floating-point error on constant ratings.
ROUNDING_TOLERANCE = 1e-15


def _difference_terms(value: Numbers, other_value: Numbers) -> dict[str, Numbers]:
    difference = value - other_value
    return {"squares": difference * difference}


def _euclidean(n_common: Numbers, squares: Numbers) -> tuple[Numbers, Numbers]:
    return 1 / (1 + (squares / n_common) ** 0.5), n_common > 0


def _spearman(n_common: Numbers, squares: Numbers) -> tuple[Numbers, Numbers]:
    return (
        1 - safe_divide(6 * squares, n_common * (n_common * n_common - 1)),
        n_common > 1,
    )


def _moment_terms(value: Numbers, other_value: Numbers) -> dict[str, Numbers]:
    x, y = value, other_value
    return {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}


def _pearson(
    n_common: Numbers, x: Numbers, y: Numbers, xx: Numbers, yy: Numbers, xy: Numbers
) -> tuple[Numbers, Numbers]:
    n = n_common
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    tolerance = n * n * ROUNDING_TOLERANCE
    return safe_divide(n * xy - x * y, (scaled_var_x * scaled_var_y) ** 0.5), (
        scaled_var_x > tolerance * xx
    ) & (scaled_var_y > tolerance * yy)


def _size_terms(value: Numbers, other_value: Numbers) -> dict[str, Numbers]:
    return {"sizes": value + other_value}


def _tanimoto(n_common: Numbers, sizes: Numbers) -> tuple[Numbers, Numbers]:
    """Compute the Tanimoto score. Each shared element adds both set sizes, so their sum is ``sizes / n_common``."""
    return n_common / (sizes / n_common - n_common), n_common > 0


EUCLIDEAN = Scorer(_difference_terms, _euclidean, bound=euclidean_bound)
PEARSON = Scorer(_moment_terms, _pearson, min_common=2, bound=pearson_bound)
SPEARMAN = Scorer(_difference_terms, _spearman, min_common=2)
TANIMOTO = Scorer(_size_terms, _tanimoto, bound=tanimoto_bound)


def with_size_as_value(sets: DataFrame) -> DataFrame:
    """Add each set's size as the ``value`` column, as required by the Tanimoto scorer."""
    return materialise(lookup_join(sets, set_sizes(sets).toDF("id", "value"), ["id"]))


def _raw_rating_values(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "item_id", F.col("rating").cast("double")).toDF(
        "id", "element", "value"
    )


def _min_shifted_rating_values(ratings: DataFrame) -> DataFrame:
    """Subtract each user's minimum rating. Correlation is shift-invariant, and the sums of squares gain precision."""
    raw_values = _raw_rating_values(ratings)
    joined = lookup_join(
        raw_values, raw_values.groupBy("id").agg(F.min("value").alias("lowest")), ["id"]
    )
    return materialise(
        joined.select(
            "id", "element", (F.col("value") - F.col("lowest")).alias("value")
        )
    )


def _profile_size_values(ratings: DataFrame) -> DataFrame:
    return with_size_as_value(to_memberships(ratings))


class Measure(NamedTuple):
    """A similarity measure: its input values, its scorer, and whether it can be negative or is rank-based."""

    values: Callable[[DataFrame], DataFrame]
    scorer: Scorer
    signed: bool = False
    ranked: bool = False


MEASURES = {
    "euclidean": Measure(_raw_rating_values, EUCLIDEAN),
    "pearson": Measure(_min_shifted_rating_values, PEARSON, signed=True),
    "spearman": Measure(_raw_rating_values, SPEARMAN, signed=True, ranked=True),
    "tanimoto": Measure(_profile_size_values, TANIMOTO),
}


def resolve_measure(name: str | Measure) -> Measure:
    """Look up a similarity measure by name. A ``Measure`` instance is returned unchanged."""
    if isinstance(name, Measure):
        return name
    if name not in MEASURES:
        raise ValueError(f"unknown similarity {name!r}; choose from {sorted(MEASURES)}")
    return MEASURES[name]


def user_similarities(ratings: DataFrame, measure: str | Measure) -> DataFrame:
    """Return ``(user_id, other_id, n_common, sim)`` for all pairs with a co-rated item and ``user_id < other_id``.

    The output size is quadratic in the number of users per item. With very popular items, use ``nearest_users``.
    """
    resolved = resolve_measure(measure)
    return _score_shared_elements(
        all_shared_elements(resolved.values(ratings)), resolved
    ).toDF("user_id", "other_id", "n_common", "sim")


def nearest_users(
    ratings: DataFrame,
    measure: str | Measure = "euclidean",
    n: int = 10,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return each user's exact ``n`` nearest neighbours as ``(user_id, rnk, other_id, sim, n_common)``.

    Negative similarities are included and undefined ones are excluded. If ``profiles`` is given, neighbours are found
    for those profiles instead of for every user in ``ratings``.
    """
    resolved = resolve_measure(measure)
    corpus = resolved.values(ratings)
    queries = corpus if profiles is None else resolved.values(profiles)
    if resolved.ranked:
        matches = top_matches_by_rank(
            queries, corpus, lambda shared: _score_shared_elements(shared, resolved), n
        )
    else:
        matches = best_matches(
            queries,
            with_other_prefix(corpus, "element"),
            resolved.scorer,
            n,
            skip_self=True,
        )
    sim = _clamp_similarity(F.col("score")).alias("sim")
    return matches.select(
        F.col("id").alias("user_id"), "rnk", "other_id", sim, "n_common"
    )


def compare_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``n_common`` and all four similarities for each distinct ``(user_id, other_id)`` in ``pairs``."""
    values = _raw_rating_values(ratings)
    pairs_with_sizes = with_set_sizes(pairs.withColumnRenamed("user_id", "id"), values)
    is_self_pair = F.col("id") == F.col("other_id")
    similarities = _compare_distinct_users(
        pairs_with_sizes.filter(~is_self_pair), values
    ).unionByName(_compare_self_pairs(values))
    result = (
        pairs_with_sizes.select(*ID_PAIR)
        .join(similarities, ID_PAIR, "left")
        .fillna(0, "n_common")
    )
    return result.withColumnRenamed("id", "user_id")


def _compare_distinct_users(
    pairs_with_sizes: DataFrame, values: DataFrame
) -> DataFrame:
    pair_window = Window.partitionBy(*ID_PAIR)
    offsets = {
        f"{name}_offset": F.col(name) - F.min(name).over(pair_window)
        for name in ("value", "other_value")
    }
    shared = _with_ranks(
        shared_elements_for_pairs(pairs_with_sizes, values)
    ).withColumns(offsets)
    return shared.groupBy(*ID_PAIR).agg(
        F.count("*").alias("n_common"),
        _aggregate_score(EUCLIDEAN, "value").alias("euclidean"),
        _aggregate_score(PEARSON, "value_offset").alias("pearson"),
        _aggregate_score(SPEARMAN, "value_rank").alias("spearman"),
        _aggregate_score(TANIMOTO, "size").alias("tanimoto"),
    )


def _compare_self_pairs(values: DataFrame) -> DataFrame:
    """Return each user's self-similarity. It is 1 wherever defined, so even a very large profile needs no ranking."""
    return values.groupBy("id", F.col("id").alias("other_id")).agg(
        F.count("*").alias("n_common"),
        F.lit(1.0).alias("euclidean"),
        F.when(F.min("value") < F.max("value"), 1.0).alias("pearson"),
        F.when(F.count("*") > 1, 1.0).alias("spearman"),
        F.lit(1.0).alias("tanimoto"),
    )


def _with_ranks(shared: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(*ID_PAIR)
    ranks = {
        name: F.row_number().over(pair_window.orderBy(name, "element"))
        for name in ("value", "other_value")
    }
    return shared.withColumns(
        {f"{name}_rank": rank.cast("double") for name, rank in ranks.items()}
    )


def _score_shared_elements(shared: DataFrame, measure: Measure) -> DataFrame:
    df, value_col = (
        (_with_ranks(shared), "value_rank") if measure.ranked else (shared, "value")
    )
    score = _aggregate_score(measure.scorer, value_col)
    return df.groupBy(*ID_PAIR).agg(
        F.count("*").alias("n_common"), score.alias("score")
    )


def _aggregate_score(scorer: Scorer, value_col: str) -> Column:
    sums = scorer.aggregates(
        value=F.col(value_col), other_value=F.col(f"other_{value_col}")
    )
    return _clamp_similarity(scorer.column(sums))


def _clamp_similarity(sim: Column) -> Column:
    """Clamp to [-1, 1], since floating-point error can push a perfect correlation slightly out of range."""
    return clamp(sim, -1.0, 1.0)
