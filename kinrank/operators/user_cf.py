"""User-based collaborative filtering (Resnick et al., 1994): score items from a user's nearest neighbours' ratings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.numeric import clamp
from kinrank.operators import lsh
from kinrank.operators.joins import fits_broadcast, lookup_join, many_to_many_join
from kinrank.operators.overlap import to_memberships
from kinrank.operators.ranking import top_n
from kinrank.operators.ratings import USER_ITEM_KEY, score_distinct_pairs
from kinrank.operators.similarity import Measure, resolve_measure, nearest_users
from kinrank.session import materialise

# The weighted mean of a single rating equals that rating regardless of similarity, so an estimate needs at least two.
MIN_VOTES = 2

# Positive and negative similarities can cancel out; the estimate is null if the absolute total weight is below this.
MIN_TOTAL_WEIGHT = 1e-8

# Approximate maximum number of neighbours whose ratings are aggregated in one task.
NEIGHBOURS_PER_TASK = 32_768


@dataclass(frozen=True)
class NeighbourModel:
    """A user-based model: the neighbour table, the neighbours' ratings and the profiles of the users being served.

    ``rating_range`` is set if similarities can be negative, as a weighted mean can then fall outside that range.
    """

    neighbours: DataFrame
    ratings: DataFrame
    profiles: DataFrame
    rating_range: tuple[float, float] | None = None
    sizes: tuple[int, ...] = ()

    def for_sizes(self, sizes: Sequence[int]) -> NeighbourModel:
        """Return a model that scores several smaller neighbourhood sizes in one pass, keyed by ``n_neighbours``."""
        return replace(self, sizes=tuple(sizes))

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add ``score`` to distinct user-item rows: the neighbours' weighted mean rating, or null."""
        pair_neighbours = lookup_join(pairs, self._neighbours(), ["user_id"], "inner")
        neighbour_ratings = lookup_join(
            pair_neighbours,
            self._votes(F.col("rating")),
            ["other_id", "item_id"],
            "inner",
        )
        all_pairs = self._per_size(
            neighbour_ratings.unionByName(pairs, allowMissingColumns=True)
        )
        return all_pairs.groupBy(*self._variant, *pairs.columns).agg(
            self._weighted_mean(F.col("vote")).alias("score")
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``score`` and its ``basis``: the user's ``known`` rating, the ``neighbours``' estimate, or ``none``."""
        known_ratings = self.profiles.select(
            *USER_ITEM_KEY, F.col("rating").cast("double").alias("own_rating")
        )
        scored = score_distinct_pairs(
            requests,
            lambda pairs: self.estimate(pairs).join(
                known_ratings, USER_ITEM_KEY, "left"
            ),
        )
        basis = (
            F.when(F.isnotnull("own_rating"), "known")
            .when(F.isnotnull("score"), "neighbours")
            .otherwise("none")
        )
        return scored.withColumns(
            {"score": F.coalesce("own_rating", "score"), "basis": basis}
        ).drop("own_rating")

    def recommend(self, n: int) -> DataFrame:
        """Return each user's top ``n`` unrated items by estimate, as ``(user_id, rnk, item_id, score, n_raters)``."""
        return self._best_unrated(n, F.col("rating"), self._weighted_mean, "n_raters")

    def recommend_boolean(self, n: int) -> DataFrame:
        """Return each user's top ``n`` unrated items, ignoring rating values.

        The score is the summed similarity of the ``n_holders`` neighbours who have the item.
        """
        return self._best_unrated(
            n, F.lit(1.0), lambda rating: F.sum(F.col("sim") * rating), "n_holders"
        )

    @property
    def _variant(self) -> list[str]:
        return ["n_neighbours"] if self.sizes else []

    def _neighbours(self) -> DataFrame:
        return self.neighbours.select(
            "user_id", F.col("rnk").alias("closeness"), "other_id", "sim"
        )

    def _votes(self, rating: Column) -> DataFrame:
        return self.ratings.select(
            F.col("user_id").alias("other_id"), "item_id", rating.alias("vote")
        )

    def _per_size(self, neighbour_ratings: DataFrame) -> DataFrame:
        if not self.sizes:
            return neighbour_ratings
        exploded = neighbour_ratings.withColumn(
            "n_neighbours", F.explode(F.lit(list(self.sizes)))
        )
        return exploded.withColumn(
            "vote", F.when(F.col("closeness") <= F.col("n_neighbours"), F.col("vote"))
        )

    def _weighted_mean(self, rating: Column) -> Column:
        total_weight = F.sum(F.when(F.isnotnull(rating), F.col("sim")))
        mean = F.when(
            F.count(rating) >= MIN_VOTES,
            F.try_divide(F.sum(F.col("sim") * rating), total_weight),
        )
        if self.rating_range is None:
            return mean
        return F.when(
            F.abs(total_weight) >= MIN_TOTAL_WEIGHT, clamp(mean, *self.rating_range)
        )

    def _best_unrated(
        self,
        n: int,
        rating: Column,
        score_fn: Callable[[Column], Column],
        count_name: str,
    ) -> DataFrame:
        """Return each user's top ``n`` unrated items, scored by ``score_fn``.

        Neighbour ratings are shuffled only once, by user. All neighbourhood sizes are then computed in a single
        aggregation, and items the user has already rated are filtered out.
        """
        neighbour_ratings = many_to_many_join(
            self._neighbours(),
            self._votes(rating),
            ["other_id"],
            grouped_by=["user_id"],
        ).drop("other_id")
        rated = self.profiles.select(*USER_ITEM_KEY, F.lit(True).alias("is_rated"))
        if fits_broadcast(rated):
            neighbour_ratings = neighbour_ratings.join(
                F.broadcast(rated), USER_ITEM_KEY, "left"
            )
        else:
            neighbour_ratings = neighbour_ratings.unionByName(
                rated, allowMissingColumns=True
            )
        if not (fits_broadcast(rated) and fits_broadcast(self._votes(rating))):
            shuffle_partitions = int(
                neighbour_ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            neighbour_ratings = neighbour_ratings.repartition(
                max(shuffle_partitions, self.neighbours.count() // NEIGHBOURS_PER_TASK),
                "user_id",
            )

        def aggregate_ratings(values: Column, *labels: Column) -> Column:
            return F.struct(
                *labels,
                score_fn(values).alias("score"),
                F.count(values).cast("int").alias(count_name),
            )

        aggregates = [
            aggregate_ratings(
                F.when(F.col("closeness") <= size, F.col("vote")),
                F.lit(size).alias("n_neighbours"),
            )
            for size in dict.fromkeys(self.sizes)
        ]
        aggregates = F.array(*aggregates or [aggregate_ratings(F.col("vote"))]).alias(
            "tallies"
        )
        unrated = (
            neighbour_ratings.groupBy(*USER_ITEM_KEY)
            .agg(aggregates, F.count("is_rated").alias("n_own"))
            .filter("n_own = 0")
        )
        group_keys = [*self._variant, "user_id"]
        top_items = top_n(
            unrated.select(*USER_ITEM_KEY, F.inline("tallies")).filter(
                F.isnotnull("score")
            ),
            n,
            group_keys,
        )
        return top_items.select(*group_keys, "rnk", "item_id", "score", count_name)


def fit(
    ratings: DataFrame,
    measure: str | Measure = "euclidean",
    n_neighbours: int = 10,
    profiles: DataFrame | None = None,
    similarity_from: DataFrame | None = None,
) -> NeighbourModel:
    """Find neighbours among the users of ``ratings``, for all of them or for the given ``profiles``.

    If ``similarity_from`` is given, similarities are computed on that table, while scoring still uses ``ratings``.
    """
    if similarity_from is None:
        neighbours = nearest_users(ratings, measure, n_neighbours, profiles)
    else:
        neighbours = nearest_users(similarity_from, measure, n_neighbours)
    return from_neighbours(
        materialise(neighbours), ratings, profiles, resolve_measure(measure).signed
    )


def from_neighbours(
    neighbours: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame | None = None,
    signed: bool = True,
) -> NeighbourModel:
    """Build a model from precomputed ``(user_id, rnk, other_id, sim)`` rows. If ``signed``, ``sim`` may be negative."""
    rating_range = (
        tuple(ratings.agg(F.min("rating"), F.max("rating")).first()) if signed else None
    )
    return NeighbourModel(
        neighbours, ratings, ratings if profiles is None else profiles, rating_range
    )


def fit_lsh(
    ratings: DataFrame,
    banding: lsh.BandingConfig,
    n_neighbours: int = 10,
    profiles: DataFrame | None = None,
) -> NeighbourModel:
    """Fit a model like ``fit`` with Tanimoto similarity, but compare only users who share an LSH bucket."""
    queries = None if profiles is None else to_memberships(profiles)
    matches = lsh.nearest_sets(to_memberships(ratings), n_neighbours, banding, queries)
    neighbours = materialise(
        matches.withColumnsRenamed({"id": "user_id", "jaccard": "sim"})
    )
    return from_neighbours(neighbours, ratings, profiles, signed=False)
