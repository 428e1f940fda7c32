"""Matrix factorisation models and ALS hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.functions.vectors import compact_vector, dot, expand_vector
from kinrank.operators.als.search import top_items
from kinrank.operators.joins import lookup_join, prefilter_by_keys
from kinrank.session import materialise

SIDES = ("user", "item")


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``regularisation`` is scaled by each user's or item's number of ratings.

    Setting ``confidence`` enables implicit feedback: each user-item pair has target 1 if its rating is positive and 0
    otherwise, with weight ``1 + confidence * abs(rating)``.
    """

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    confidence: float | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations) < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive in {self}"
            )

    @property
    def implicit(self) -> bool:
        """Whether ratings are treated as implicit feedback."""
        return self.confidence is not None


EXPLICIT = AlsSettings()
IMPLICIT = AlsSettings(rank=50, iterations=20, regularisation=0.01, confidence=8.0)


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for every user and item in the training data. A score is the dot product of their vectors.

    ``factors`` has the schema ``(side, id, n_ratings, factors)``, where ``side`` is ``user`` or ``item``. It may hold
    several models, keyed by the ``variant`` columns; rows to be scored must then include those columns too.
    """

    factors: DataFrame
    settings: AlsSettings
    variant: tuple[str, ...] = ()

    def vectors(self, side: str) -> DataFrame:
        """Return one side's vectors as ``(user_id, factors)`` or ``(item_id, factors)``, plus any variant columns."""
        side_df = self.factors.filter(F.col("side") == side)
        return side_df.select(*self.variant, F.col("id").alias(f"{side}_id"), "factors")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` column to user-item pairs. It is null if the user or item was not seen in training."""
        df = pairs
        for side in SIDES:
            vectors = prefilter_by_keys(self.vectors(side), pairs, [f"{side}_id"])
            vectors = vectors.withColumn(
                f"_{side}", compact_vector(F.col("factors"))
            ).drop("factors")
            df = lookup_join(
                df, vectors, [*self.variant, f"{side}_id"], keys_as_in=pairs
            )
        return df.select(
            *pairs.columns,
            dot(expand_vector(F.col("_user")), expand_vector(F.col("_item"))).alias(
                "score"
            ),
        )

    def recommend(
        self, n: int, exclude: DataFrame | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``n`` items per user as ``(user_id, rnk, item_id, score)``.

        Covers all users unless ``users`` is given. Pairs in ``exclude`` are omitted.
        """
        vectors = self.vectors("user")
        if users is not None:
            user_ids = materialise(users.select("user_id").distinct())
            filtered = prefilter_by_keys(vectors, user_ids, ["user_id"]).withColumn(
                "factors", compact_vector(F.col("factors"))
            )
            vectors = filtered.join(user_ids, "user_id", "left_semi").withColumn(
                "factors", expand_vector(F.col("factors"))
            )
        return top_items(vectors, self.vectors("item"), n, exclude)

    def penalty(self) -> DataFrame:
        """Return the L2 ``penalty`` per variant that an explicit-feedback model adds to its squared training error."""
        weighted_sq_norms = F.sum(
            F.col("n_ratings") * dot(F.col("factors"), F.col("factors"))
        )
        return self.factors.groupBy(*self.variant).agg(
            (weighted_sq_norms * self.settings.regularisation).alias("penalty")
        )
