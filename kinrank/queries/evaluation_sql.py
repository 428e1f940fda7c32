"""DuckDB reference SQL for the queries in ``evaluation``."""

from __future__ import annotations

from kinrank.queries.ratings_sql import RELEVANT_ITEMS
from kinrank.queries.shared_sql import (
    PANEL,
    best,
    lsh_candidates_sql,
    neighbours,
    similarities_sql,
    exclude_rated_sql,
    neighbour_scores_sql,
)

_NEIGHBOURHOOD_SIZES = "range(1, 10)"


def _holdout_ctes(
    train_hash_threshold: str = "b333", user_hash_threshold: str = "g"
) -> str:
    return f"""
    WITH drawn AS (SELECT * FROM {PANEL} WHERE md5(user_id::VARCHAR) < '{user_hash_threshold}'),
    train AS (SELECT * FROM drawn WHERE md5(user_id || ':' || item_id) < '{train_hash_threshold}'),
    test AS (SELECT * FROM drawn WHERE md5(user_id || ':' || item_id) >= '{train_hash_threshold}')"""


def _errors_for_measure(
    measure: str, ratings_table: str = "train", sizes: str = "[10]"
) -> str:
    return _errors_for_neighbourhoods(
        neighbours(measure, ratings_table, ratings_table), sizes
    )


def _errors_for_neighbourhoods(neighbourhoods: str, sizes: str = "[10]") -> str:
    return f"""(
    SELECT n_neighbours::INT AS n_neighbours, count(rating) AS n_test, count(score) AS n_scored,
        sqrt(avg((score - rating) ** 2)) AS rmse
    FROM (SELECT unnest({sizes}) AS n_neighbours) LEFT JOIN test ON true
    LEFT JOIN {neighbour_scores_sql(neighbourhoods, "train", sizes)} USING (n_neighbours, user_id, item_id)
    GROUP BY n_neighbours)"""


def _error_summary_query(measure: str) -> str:
    return f"SELECT (SELECT count(*) FROM train) AS n_train, n_test, n_scored, rmse FROM {_errors_for_measure(measure)}"


def _relevance_split_ctes(relevant_items: str) -> str:
    return f"""
    WITH panel AS {PANEL},
    relevant AS (
        SELECT user_id, item_id FROM {relevant_items}
        WHERE user_id IN (SELECT user_id FROM panel GROUP BY user_id HAVING count(*) >= 10)),
    visible AS (SELECT * FROM {exclude_rated_sql("panel", "relevant")} WHERE user_id IN (SELECT user_id FROM relevant))"""


RELEVANT_ITEMS_HOLDOUT_CTE = _relevance_split_ctes(f"({RELEVANT_ITEMS})")


def retrieval_per_user_sql(recommendations: str, sizes: str = "[10]") -> str:
    """Build SQL for retrieval counts and nDCG per neighbourhood size and user.

    The enclosing query must define the ``relevant`` CTE, as ``RELEVANT_ITEMS_HOLDOUT_CTE`` does.
    """
    return f"""(
    SELECT n_neighbours, user_id, n_relevant, n_recommended, n_hits,
        gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n_relevant, n_recommended))]) AS ndcg
    FROM (
        SELECT n_neighbours, user_id, n_relevant, count(rnk)::INT AS n_recommended, count(hit)::INT AS n_hits,
            coalesce(sum(hit / log2(rnk + 1)), 0) AS gain
        FROM (SELECT user_id, count(*)::INT AS n_relevant, unnest({sizes}) AS n_neighbours
              FROM relevant GROUP BY user_id)
        LEFT JOIN {recommendations} USING (n_neighbours, user_id)
        LEFT JOIN (SELECT *, 1 AS hit FROM relevant) USING (user_id, item_id)
        GROUP BY n_neighbours, user_id, n_relevant))"""


def _neighbourhood_retrieval_sql(
    neighbourhoods: str, score: str = "score", sizes: str = "[10]"
) -> str:
    recommendations = best(
        exclude_rated_sql(
            neighbour_scores_sql(neighbourhoods, "panel", sizes), "visible"
        ),
        5,
        "n_neighbours, user_id",
        score,
    )
    return _retrieval_metrics_sql(recommendations, sizes)


def _retrieval_metrics_sql(recommendations: str, sizes: str = "[10]") -> str:
    return f"""(
    SELECT n_neighbours::INT AS n_neighbours, count(user_id) AS n_users,
        count(*) FILTER (n_recommended > 0) AS n_reached,
        avg(n_hits / nullif(n_recommended, 0)) AS "precision", avg(n_hits / n_relevant) AS recall, avg(ndcg) AS ndcg,
        avg((n_recommended - n_hits) / ((SELECT count(DISTINCT item_id) FROM panel) - n_relevant)) AS fall_out
    FROM (SELECT unnest({sizes}) AS n_neighbours) LEFT JOIN {retrieval_per_user_sql(recommendations, sizes)} USING (n_neighbours)
    GROUP BY n_neighbours)"""


def _retrieval_stats_sql(retrieval_metrics: str) -> str:
    return f"""
    {RELEVANT_ITEMS_HOLDOUT_CTE}
    SELECT n_users, "precision", recall, fall_out, ndcg, n_reached / nullif(n_users, 0) AS reach,
        2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
    FROM {retrieval_metrics}"""


EUCLIDEAN_ERROR = f"{_holdout_ctes()} {_error_summary_query('euclidean')}"
PEARSON_ERROR = f"{_holdout_ctes()} {_error_summary_query('pearson')}"
SAMPLED_SPEARMAN_ERROR = (
    f"{_holdout_ctes('e666', '199a')} {_error_summary_query('spearman')}"
)
ERROR_BY_SIZE = f"{_holdout_ctes()} SELECT * FROM {_errors_for_measure('euclidean', sizes=_NEIGHBOURHOOD_SIZES)}"

ERROR_WITH_AND_WITHOUT_LEAK = f"""
    {_holdout_ctes()}, trained_users AS (SELECT * FROM drawn SEMI JOIN train USING (user_id))
    SELECT 'train' AS similarity_on, n_test, n_scored, rmse FROM {_errors_for_measure("euclidean")}
    UNION ALL SELECT 'all', n_test, n_scored, rmse FROM {_errors_for_measure("euclidean", "trained_users")}"""

_COSINE_SIMILARITIES = """(
    WITH measured AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS length FROM train)
    SELECT a.user_id, b.user_id AS other_id, sum(a.rating * b.rating) / any_value(a.length * b.length) AS sim
    FROM measured a JOIN measured b ON a.item_id = b.item_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id HAVING sim > 0)"""

COSINE_ERROR = f"""
    {_holdout_ctes()} SELECT (SELECT count(*) FROM train) AS n_train, n_test, n_scored, rmse
    FROM {_errors_for_neighbourhoods(best(_COSINE_SIMILARITIES, 10, score="sim", ties="other_id"))}"""

RETRIEVAL_STATS = _retrieval_stats_sql(
    _neighbourhood_retrieval_sql(neighbours("euclidean", "visible", "panel"))
)
LEAKED_RETRIEVAL_STATS = _retrieval_stats_sql(
    _neighbourhood_retrieval_sql(neighbours("euclidean", "panel", "panel"))
)

_OTHER_RATER_COUNTS = """(
    SELECT 10 AS n_neighbours, user_id, item_id, nullif(n_raters - (rating IS NOT NULL)::INT, 0) AS score
    FROM (SELECT DISTINCT user_id FROM visible) CROSS JOIN (SELECT item_id, count(*) AS n_raters FROM panel GROUP BY 1)
    LEFT JOIN panel USING (user_id, item_id))"""

MOST_RATED_RETRIEVAL_STATS = _retrieval_stats_sql(
    _retrieval_metrics_sql(best(exclude_rated_sql(_OTHER_RATER_COUNTS, "visible"), 5))
)

RETRIEVAL_BY_SIZE = f"""
    {RELEVANT_ITEMS_HOLDOUT_CTE}
    SELECT * EXCLUDE (fall_out) FROM {_neighbourhood_retrieval_sql(neighbours("euclidean", "visible", "panel"), sizes=_NEIGHBOURHOOD_SIZES)}"""

BOOLEAN_RETRIEVAL_BY_SIZE = f"""
    {_relevance_split_ctes(best("panel", 5, score="1.0"))}
    SELECT * EXCLUDE (fall_out) FROM {_neighbourhood_retrieval_sql(neighbours("tanimoto", "visible", "panel"), "weight", _NEIGHBOURHOOD_SIZES)}"""

_BANDED_SIMILARITIES = f"""(
    SELECT * FROM {similarities_sql("tanimoto", "visible", "panel")}
    SEMI JOIN {lsh_candidates_sql("visible", "panel")} USING (user_id, other_id))"""

BANDED_RETRIEVAL_LOSS = f"""
    {RELEVANT_ITEMS_HOLDOUT_CTE},
    exact AS {_neighbourhood_retrieval_sql(neighbours("tanimoto", "visible", "panel"), "weight")},
    banded AS {_neighbourhood_retrieval_sql(best(_BANDED_SIMILARITIES, 10, score="sim", ties="other_id"), "weight")}
    SELECT own.* EXCLUDE (n_neighbours, fall_out), exact."precision" - own."precision" AS precision_loss,
        exact.recall - own.recall AS recall_loss, exact.ndcg - own.ndcg AS ndcg_loss
    FROM (SELECT 'exact' AS search, * FROM exact UNION ALL SELECT 'lsh', * FROM banded) own, exact"""
