"""Jobs that persist nearest neighbours and publish user-based collaborative filtering recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinrank.operators import similarity, user_cf
from kinrank.operators.catalog import add_current_titles
from kinrank.operators.ratings import current_preferences
from kinrank.plans import ingest
from kinrank.plans.publish import publish
from kinrank.session import run_in_parallel, materialise
from kinrank.sources.store import AppendOnlyTable, load, save


def nearest_users(
    preferences: DataFrame,
    output: str,
    measure: str = "euclidean",
    n_neighbours: int = 10,
) -> DataFrame:
    """Find every user's most similar users.

    Writes ``neighbours`` and ``votes``, a snapshot of the ratings used to compute the similarities.
    """
    ratings = save(current_preferences(preferences), f"{output}/votes")
    neighbours = similarity.nearest_users(ratings, measure, n_neighbours)
    return save(
        neighbours, f"{output}/neighbours", measure=measure, n_neighbours=n_neighbours
    )


def user_cf_serve_users(
    users: DataFrame, model: str, films: DataFrame | None = None, n: int = 5
) -> DataFrame:
    """Recommend items for each ``user_id`` in ``users`` from stored neighbours, without recomputing similarities.

    Users without stored neighbours are omitted from the result.
    """
    neighbour_table = AppendOnlyTable(users.sparkSession, f"{model}/neighbours")
    ratings = load(users.sparkSession, f"{model}/votes")
    user_neighbours = materialise(
        neighbour_table.read().join(
            users.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    signed = similarity.resolve_measure(neighbour_table.settings()["measure"]).signed
    return add_current_titles(
        user_cf.from_neighbours(user_neighbours, ratings, signed=signed)
        .recommend(n)
        .drop("n_raters"),
        films,
    )


def user_cf_recommend(
    preferences: DataFrame,
    output: str,
    films: DataFrame | None = None,
    measure: str = "euclidean",
    n_neighbours: int = 10,
    n: int = 5,
) -> DataFrame:
    """Recommend to every user the items that their neighbours rate highest.

    Writes ``recommendations``.
    """
    model = user_cf.fit(
        materialise(current_preferences(preferences)), measure, n_neighbours
    )
    return publish(model.recommend(n), output, films)


def boolean_cf_recommend(
    preferences: DataFrame,
    output: str,
    films: DataFrame | None = None,
    n_neighbours: int = 10,
    n: int = 5,
) -> DataFrame:
    """Recommend items to every user from binary user-item interactions, ignoring rating values.

    Writes ``recommendations``.
    """
    model = user_cf.fit(
        materialise(current_preferences(preferences)), "tanimoto", n_neighbours
    )
    return publish(model.recommend_boolean(n), output, films)


def user_cf_titles_from_files(
    rating_lines: DataFrame,
    catalog_lines: DataFrame,
    output: str,
    measure: str = "euclidean",
    n_neighbours: int = 10,
    n: int = 5,
) -> DataFrame:
    """Load raw preference and catalogue files, and publish user-based CF recommendations with item titles.

    Writes the loaded tables, their quarantine tables and ``recommendations``.
    """
    ratings, films = run_in_parallel(
        rating_lines.sparkSession,
        lambda: ingest.load_preference_files(rating_lines, output),
        lambda: ingest.load_catalog(catalog_lines, output),
    )
    return publish(
        user_cf.fit(ratings, measure, n_neighbours).recommend(n), output, films
    )
