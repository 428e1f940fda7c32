"""DuckDB reference SQL for the queries in ``neighbours``."""

from __future__ import annotations

from kinrank.queries.shared_sql import (
    LATEST_RATINGS,
    PANEL,
    REQUESTS,
    TITLES,
    USER_PAIRS,
    best,
    neighbours,
    similarities_sql,
    exclude_rated_sql,
    neighbour_scores_sql,
)


def _all_pair_similarities_sql(measure: str) -> str:
    return f"SELECT * FROM {similarities_sql(measure, PANEL, PANEL, 'a.user_id < b.user_id')}"


def _join_requested_similarities_sql(measure: str) -> str:
    pair_filter = (
        f"(a.user_id, b.user_id) IN (SELECT (user_id, other_id) FROM {USER_PAIRS})"
    )
    return f"LEFT JOIN {similarities_sql(measure, LATEST_RATINGS, LATEST_RATINGS, pair_filter)} {measure} USING (user_id, other_id)"


def _recommendations_sql(measure: str, ratings: str, score: str = "score") -> str:
    return best(
        exclude_rated_sql(
            neighbour_scores_sql(neighbours(measure, ratings, ratings), ratings),
            ratings,
        ),
        5,
        score=score,
    )


EUCLIDEAN_PAIRS = _all_pair_similarities_sql("euclidean")
PEARSON_PAIRS = _all_pair_similarities_sql("pearson")
SPEARMAN_PAIRS = _all_pair_similarities_sql("spearman")
TANIMOTO_PAIRS = _all_pair_similarities_sql("tanimoto")

REQUESTED_SIMILARITIES = f"""
    SELECT user_id, other_id, coalesce(euclidean.n_common, 0) AS n_common, euclidean.sim AS euclidean,
        pearson.sim AS pearson, spearman.sim AS spearman, tanimoto.sim AS tanimoto
    FROM {USER_PAIRS} {_join_requested_similarities_sql("euclidean")} {_join_requested_similarities_sql("pearson")} {_join_requested_similarities_sql("spearman")}
    {_join_requested_similarities_sql("tanimoto")}"""

EUCLIDEAN_NEIGHBOURS = f"SELECT user_id, rnk, other_id, sim, n_common FROM {neighbours('euclidean', PANEL, PANEL)}"

PEARSON_NEIGHBOURS = f"SELECT user_id, rnk, other_id, sim, n_common FROM {neighbours('pearson', LATEST_RATINGS, LATEST_RATINGS)}"

REQUESTED_ESTIMATES = f"""
    SELECT request_id, user_id, item_id, coalesce(rating, v.score) AS score,
        CASE WHEN rating IS NOT NULL THEN 'known' WHEN v.score IS NOT NULL THEN 'neighbours' ELSE 'none' END AS basis
    FROM {REQUESTS} LEFT JOIN {PANEL} USING (user_id, item_id)
    LEFT JOIN {neighbour_scores_sql(f"({EUCLIDEAN_NEIGHBOURS})", PANEL)} v USING (user_id, item_id)"""

PEARSON_RECOMMENDATIONS = f"""
    SELECT user_id, rnk, item_id, title, score, n_votes AS n_raters
    FROM {_recommendations_sql("pearson", PANEL)} LEFT JOIN {TITLES} USING (item_id)"""

SERVED_RECOMMENDATIONS = f"""
    SELECT user_id, rnk, item_id, title, score FROM {_recommendations_sql("euclidean", PANEL)} LEFT JOIN {TITLES} USING (item_id)
    WHERE user_id IN (SELECT user_id FROM score_requests)"""

EUCLIDEAN_RECOMMENDATIONS = f"SELECT user_id, rnk, item_id, score, n_votes AS n_raters FROM {_recommendations_sql('euclidean', LATEST_RATINGS)}"

BOOLEAN_RECOMMENDATIONS = f"""
    SELECT user_id, rnk, item_id, title, weight AS score, n_votes AS n_holders
    FROM {_recommendations_sql("tanimoto", PANEL, score="weight")} LEFT JOIN {TITLES} USING (item_id)"""
