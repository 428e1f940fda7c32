"""Offline evaluation and hyperparameter sweeps for recommenders on a table of preferences."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.functions.numeric import is_finite
from kinrank.operators import als, grid, slope_one, splits, user_cf
from kinrank.operators.evaluation import (
    error_summary,
    hold_out_relevant_items,
    retrieval_metrics_per_user,
    retrieval_summary,
)
from kinrank.operators.joins import lookup_join
from kinrank.operators.lsh import BandingConfig
from kinrank.operators.ranking import top_n
from kinrank.operators.ratings import USER_ITEM_KEY, current_preferences
from kinrank.operators.splits import Split
from kinrank.session import run_in_parallel, materialise, temporary_scratch

RETRIEVAL_METRICS = ["precision", "recall", "ndcg"]
RETRIEVAL_COLUMNS = ["n_users", "n_reached", *RETRIEVAL_METRICS]
ERROR_COLUMNS = ["n_test", "n_scored", "rmse"]

# Limit concurrency because the driver holds the query plans and broadcasts of every running variant.
CONCURRENT_VARIANTS = 2

# Maps training ratings to ``(user_id, other_id, sim)``, for all pairs or at least each user's most similar ones.
Similarity = Callable[[DataFrame], DataFrame]

# Maps all users' ratings, the profiles to serve and a list length to recommendations ``(user_id, rnk, item_id)``.
Recommender = Callable[[DataFrame, DataFrame, int], DataFrame]


def evaluate_similarity(
    preferences: DataFrame,
    similarity_fn: Similarity,
    n_neighbours: int = 10,
    train_share: float = 0.7,
) -> DataFrame:
    """Compute the hold-out RMSE of user-based CF with a custom similarity. A null ``sim`` is treated as undefined."""
    train, test = _holdout_split(preferences, train_share)
    valid_pairs = similarity_fn(train).filter(
        is_finite(F.col("sim")) & (F.col("user_id") != F.col("other_id"))
    )
    neighbours = materialise(
        top_n(valid_pairs, n_neighbours, score="sim", ties="other_id")
    )
    return _evaluate_rating_error(user_cf.from_neighbours(neighbours, train), test)


def evaluate_recommender(
    preferences: DataFrame, recommend: Recommender, at: int = 5
) -> DataFrame:
    """Compute retrieval metrics for any recommender, holding out relevant items for one user at a time.

    All users are evaluated in one call, so the ratings passed to ``recommend`` include the held-out items. To avoid
    leakage, it must use only the other users' ratings for each profile.
    """
    ratings = materialise(current_preferences(preferences))
    visible, relevant = hold_out_relevant_items(ratings, at)
    return retrieval_summary(
        retrieval_metrics_per_user(recommend(ratings, visible, at), relevant), ratings
    ).drop("n_reached")


def user_cf_rmse(
    preferences: DataFrame,
    measure: str = "euclidean",
    n_neighbours: int = 10,
    train_share: float = 0.7,
    user_share: float = 1.0,
) -> DataFrame:
    """Compute the RMSE of user-based CF on a deterministic hold-out split."""
    train, test = _holdout_split(preferences, train_share, user_share)
    return _evaluate_rating_error(user_cf.fit(train, measure, n_neighbours), test)


def sweep_neighbours_rmse(
    preferences: DataFrame,
    measure: str = "euclidean",
    sizes: Sequence[int] = range(1, 10),
    train_share: float = 0.7,
) -> DataFrame:
    """Compute the hold-out RMSE for each neighbourhood size, reusing one split and one neighbour search."""
    train, test = _holdout_split(preferences, train_share)
    scored = user_cf.fit(train, measure, max(sizes)).for_sizes(sizes).estimate(test)
    errors = error_summary(scored, by=["n_neighbours"]).select(
        "n_neighbours", *ERROR_COLUMNS
    )
    return grid.complete(errors, n_neighbours=sizes)


def user_cf_leak_check(
    preferences: DataFrame,
    measure: str = "euclidean",
    n_neighbours: int = 10,
    train_share: float = 0.7,
) -> DataFrame:
    """Measure how much the hold-out error is underestimated when test ratings leak into the user similarities."""
    train, test = _holdout_split(preferences, train_share)
    train_and_test = train.union(
        lookup_join(test, train.select("user_id").distinct(), ["user_id"], "left_semi")
    )

    def compute_errors(similarity_ratings: DataFrame) -> DataFrame:
        model = user_cf.fit(
            train, measure, n_neighbours, similarity_from=similarity_ratings
        )
        return error_summary(model.estimate(test)).select(*ERROR_COLUMNS)

    variants = {
        "train": partial(compute_errors, train),
        "all": partial(compute_errors, train_and_test),
    }
    return _run_variants(preferences, "similarity_on", variants)


def user_cf_retrieval(
    preferences: DataFrame,
    measure: str = "euclidean",
    n_neighbours: int = 10,
    at: int = 5,
    leak: bool = False,
) -> DataFrame:
    """Compute retrieval metrics for user-based CF, holding out relevant items for one user at a time.

    With ``leak``, similarities are computed on full profiles, including the held-out items.
    """

    def recommend(ratings: DataFrame, visible: DataFrame, n: int) -> DataFrame:
        similarity_ratings = ratings if leak else None
        return user_cf.fit(
            ratings,
            measure,
            n_neighbours,
            profiles=visible,
            similarity_from=similarity_ratings,
        ).recommend(n)

    return evaluate_recommender(preferences, recommend, at)


def sweep_neighbours_retrieval(
    preferences: DataFrame,
    measure: str = "euclidean",
    sizes: Sequence[int] = range(1, 10),
    at: int = 5,
    boolean: bool = False,
) -> DataFrame:
    """Compute precision, recall and nDCG for each neighbourhood size, reusing one neighbour search.

    With ``boolean``, all ratings are set to 1, so each user's lowest item ids are held out as the relevant items.
    """
    current = current_preferences(preferences)
    ratings = materialise(
        current.withColumn("rating", F.lit(1.0)) if boolean else current
    )
    visible, relevant = hold_out_relevant_items(ratings, at)
    model = user_cf.fit(ratings, measure, max(sizes), profiles=visible).for_sizes(sizes)
    recommendations = model.recommend_boolean(at) if boolean else model.recommend(at)
    user_metrics = retrieval_metrics_per_user(
        recommendations,
        grid.for_each(relevant, n_neighbours=sizes),
        by=["n_neighbours"],
    )
    summary = retrieval_summary(user_metrics, ratings, by=["n_neighbours"])
    return grid.complete(
        summary.select("n_neighbours", *RETRIEVAL_COLUMNS), n_neighbours=sizes
    )


def slope_one_retrieval(preferences: DataFrame, at: int = 5) -> DataFrame:
    """Compute each user's retrieval metrics on their held-out items, for Slope One fitted on all other users."""
    ratings = materialise(current_preferences(preferences))
    model, (visible, relevant) = run_in_parallel(
        ratings.sparkSession,
        lambda: slope_one.fit(ratings),
        lambda: hold_out_relevant_items(ratings, at),
    )
    return retrieval_metrics_per_user(
        slope_one.recommend_with_holdout(model, visible, relevant, at), relevant
    )


def compare_recommenders_rmse(
    preferences: DataFrame, train_share: float = 0.7
) -> DataFrame:
    """Compare Slope One, user-based CF and ALS by RMSE and coverage on the same hold-out split."""
    train, test = _holdout_split(preferences, train_share)
    scorers = {
        "slope_one": lambda: slope_one.predict(slope_one.fit(train), train, test).drop(
            "support"
        ),
        "user_cf": lambda: user_cf.fit(train).estimate(test),
        "als": lambda: als.fit(train).predict(test),
    }
    errors = error_summary(
        _run_variants(preferences, "recommender", scorers), by=["recommender"]
    )
    aggregates = [F.nvl(F.max("n_test"), F.lit(0)).alias("n_test")]
    for name in scorers:
        matches_name = F.col("recommender") == name
        aggregates.append(
            F.nvl(F.max(F.when(matches_name, F.col("n_scored"))), F.lit(0)).alias(
                f"{name}_scored"
            )
        )
        aggregates.append(
            F.max(F.when(matches_name, F.col("rmse"))).alias(f"{name}_rmse")
        )
    return errors.agg(*aggregates)


def compare_recommenders_retrieval(preferences: DataFrame, at: int = 5) -> DataFrame:
    """Compare all five recommenders by precision, recall and nDCG on the same held-out items.

    A factor model cannot be refitted per user, so all relevant items are held out at once and every recommender is
    trained on the same remaining ratings. This is a harder task than holding them out for one user at a time.
    """
    ratings = materialise(current_preferences(preferences))
    visible, relevant = hold_out_relevant_items(ratings, at)
    train = materialise(ratings.join(relevant, USER_ITEM_KEY, "left_anti"))
    trainer = als.Trainer(train)

    def recommend_with_als(settings: als.AlsSettings) -> DataFrame:
        return trainer.fit(settings).recommend(at, exclude=visible, users=visible)

    recommenders = {
        "als_implicit": partial(recommend_with_als, als.IMPLICIT),
        "als": partial(recommend_with_als, als.EXPLICIT),
        "slope_one": lambda: slope_one.recommend(slope_one.fit(train), visible, at),
        "user_cf": lambda: user_cf.fit(train, profiles=visible).recommend(at),
        "boolean_cf": lambda: user_cf.fit(
            train, "tanimoto", profiles=visible
        ).recommend_boolean(at),
    }
    return _compare_recommendations(ratings, relevant, "recommender", recommenders)


def lsh_retrieval_loss(
    preferences: DataFrame,
    banding: BandingConfig = BandingConfig(),
    n_neighbours: int = 10,
    at: int = 5,
) -> DataFrame:
    """Measure the drop in retrieval metrics when boolean user-based CF uses LSH instead of exact neighbour search.

    Both rows use the same held-out items. Each ``_loss`` column is the exact-search metric minus the row's metric.
    """
    ratings = materialise(current_preferences(preferences))
    visible, relevant = hold_out_relevant_items(ratings, at)
    searches = {
        "exact": lambda: user_cf.fit(
            ratings, "tanimoto", n_neighbours, visible
        ).recommend_boolean(at),
        "lsh": lambda: user_cf.fit_lsh(
            ratings, banding, n_neighbours, visible
        ).recommend_boolean(at),
    }
    summary = materialise(
        _compare_recommendations(ratings, relevant, "search", searches)
    )
    exact = summary.filter(F.col("search") == "exact")
    losses = {
        f"{name}_loss": exact.select(name).scalar() - F.col(name)
        for name in RETRIEVAL_METRICS
    }
    return summary.withColumns(losses)


def _holdout_split(
    preferences: DataFrame, train_share: float, user_share: float = 1.0
) -> Split:
    return splits.materialise_split(
        splits.random_holdout(current_preferences(preferences), train_share, user_share)
    )


def _evaluate_rating_error(model: user_cf.NeighbourModel, test: DataFrame) -> DataFrame:
    n_train = model.ratings.agg(F.count("*")).scalar().alias("n_train")
    return error_summary(model.estimate(test)).select(n_train, *ERROR_COLUMNS)


def _run_variants(
    source: DataFrame, label_col: str, variants: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Materialise each variant, release its intermediate data, and union the results labelled by variant name."""

    def materialise_variant(variant: Callable[[], DataFrame]) -> DataFrame:
        with temporary_scratch(source.sparkSession) as materialise_outside:
            return materialise_outside(variant())

    tasks = [partial(materialise_variant, variant) for variant in variants.values()]
    results = run_in_parallel(source.sparkSession, *tasks, workers=CONCURRENT_VARIANTS)
    labelled = [
        result.select(F.lit(name).alias(label_col), "*")
        for name, result in zip(variants, results)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _compare_recommendations(
    ratings: DataFrame,
    relevant: DataFrame,
    label_col: str,
    variants: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    variant_grid = {label_col: list(variants)}
    user_metrics = retrieval_metrics_per_user(
        _run_variants(ratings, label_col, variants),
        grid.for_each(relevant, **variant_grid),
        by=[label_col],
    )
    return grid.complete(
        retrieval_summary(user_metrics, ratings, by=[label_col]).select(
            label_col, *RETRIEVAL_COLUMNS
        ),
        **variant_grid,
    )
