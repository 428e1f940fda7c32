"""DuckDB reference SQL for the queries in ``slope_one``."""

from __future__ import annotations

from kinrank.queries.evaluation_sql import (
    RELEVANT_ITEMS_HOLDOUT_CTE,
    retrieval_per_user_sql,
)
from kinrank.queries.shared_sql import (
    COMBINED_RATING_LOGS,
    LATEST_RATINGS,
    REQUESTS,
    TEST_FOLDS,
    TITLES,
    TRAINING_FOLDS,
    best,
    latest_ratings_sql,
    slope_one_recommendations_sql,
    slope_one_model_sql,
    slope_one_scores_sql,
    exclude_rated_sql,
)

DIFFERENCE_COUNTS = f"""
    SELECT a.item_id AS item_i, b.item_id AS item_j, b.rating::BIGINT - a.rating AS diff, count(*) AS n_users
    FROM {LATEST_RATINGS} a JOIN {LATEST_RATINGS} b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL"""

MODEL = f"SELECT * FROM {slope_one_model_sql(LATEST_RATINGS)}"

PAIRS_OF_MOST_REQUESTED = f"""
    SELECT item_i, item_j, n, mean_diff FROM ({MODEL}) WHERE item_i IN (
        SELECT item_id FROM score_requests WHERE item_id IS NOT NULL
        GROUP BY item_id ORDER BY count(DISTINCT request_id) DESC, item_id LIMIT 10)"""

CANDIDATE_SCORES = f"""
    SELECT request_id, r.item_id AS rated_item_id, rating, rating + mean_diff AS candidate, n
    FROM {REQUESTS} q JOIN {LATEST_RATINGS} r USING (user_id) JOIN ({MODEL}) ON item_i = r.item_id AND item_j = q.item_id"""

REQUESTED_SCORES = f"""
    SELECT request_id, user_id, item_id, score, coalesce(support, 0) AS support
    FROM {REQUESTS} LEFT JOIN {slope_one_scores_sql(LATEST_RATINGS, LATEST_RATINGS)} USING (user_id, item_id)"""

TOP_UNRATED_ITEMS = f"""
    SELECT user_id, rnk, item_id, score, support
    FROM {best(exclude_rated_sql(slope_one_scores_sql(LATEST_RATINGS, LATEST_RATINGS), LATEST_RATINGS), 10)}"""

TOP_ITEMS_INCLUDING_RATED = f"""
    SELECT user_id, rnk, item_id, title, score, support
    FROM {best(slope_one_scores_sql(LATEST_RATINGS, LATEST_RATINGS), 10)} LEFT JOIN {TITLES} USING (item_id)"""

NEW_PROFILE_RECOMMENDATIONS = slope_one_recommendations_sql(
    latest_ratings_sql("new_ratings"), LATEST_RATINGS
)

HELD_OUT_ERROR = f"""
    SELECT count(*) AS n_test, count(score) AS n_scored, coalesce(sum((score - rating) ** 2), 0) AS sse,
        sqrt(sse / nullif(n_scored, 0)) AS rmse, sqrt(sse / nullif(n_test, 0)) AS rmse_all
    FROM {TEST_FOLDS} LEFT JOIN {slope_one_scores_sql(TRAINING_FOLDS, TRAINING_FOLDS)} USING (user_id, item_id)"""

_LEAVE_ONE_USER_OUT_SCORES = """(
    SELECT v.user_id, j.item_id, avg(v.rating + j.rating - i.rating) AS score, 10 AS n_neighbours
    FROM visible v JOIN panel i ON i.item_id = v.item_id AND i.user_id <> v.user_id
    JOIN panel j ON j.user_id = i.user_id AND j.item_id <> i.item_id GROUP BY v.user_id, j.item_id)"""

RETRIEVAL_PER_USER = f"""
    {RELEVANT_ITEMS_HOLDOUT_CTE}
    SELECT * EXCLUDE (n_neighbours) FROM {retrieval_per_user_sql(best(exclude_rated_sql(_LEAVE_ONE_USER_OUT_SCORES, "visible"), 5))}"""

MODEL_WITH_NEW_USERS = f"""
    WITH newcomers AS (SELECT * FROM {latest_ratings_sql("new_ratings")} ANTI JOIN {LATEST_RATINGS} USING (user_id)),
    everyone AS (SELECT * FROM {LATEST_RATINGS} UNION ALL SELECT * FROM newcomers)
    SELECT whole.*, coalesce(added.n, 0) AS n_added
    FROM {slope_one_model_sql("everyone")} whole LEFT JOIN {slope_one_model_sql("newcomers")} added USING (item_i, item_j)"""

CHANGED_PAIRS = f"""
    SELECT later.*, coalesce(earlier.n, 0) AS old_n, coalesce(earlier.sum_diff, 0) AS old_sum_diff
    FROM {slope_one_model_sql(latest_ratings_sql(COMBINED_RATING_LOGS))} later LEFT JOIN ({MODEL}) earlier USING (item_i, item_j)
    WHERE later.n <> old_n OR later.sum_diff <> old_sum_diff"""

REFRESHED_RECOMMENDATIONS = f"""
    WITH merged AS {latest_ratings_sql(COMBINED_RATING_LOGS)},
    refreshed AS (SELECT * FROM merged SEMI JOIN {latest_ratings_sql("new_ratings")} USING (user_id))
    {slope_one_recommendations_sql("refreshed", "merged")}"""
