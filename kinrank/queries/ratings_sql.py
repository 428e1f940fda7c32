"""DuckDB reference SQL for the queries in ``ratings``."""

from __future__ import annotations

from kinrank.queries.ratings import HOLDOUT_SEED
from kinrank.queries.shared_sql import (
    COMBINED_RATING_LOGS,
    LATEST_RATINGS,
    PANEL,
    REQUESTS,
    TITLES,
    best,
    latest_ratings_sql,
    exclude_rated_sql,
)

RATINGS_WITH_FOLDS = """
    SELECT *, ((ts % 10 + 10) % 10)::INT AS fold, if(fold < 8, 'train', 'test') AS split FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL"""

ROW_COUNTS = f"""
    SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test, (SELECT count(*) FROM ratings) - count(*) AS n_incomplete
    FROM ({RATINGS_WITH_FOLDS})"""

SAMPLED_HOLDOUT = f"""
    SELECT *, if(md5(concat_ws(':', {HOLDOUT_SEED}, user_id, item_id)) < 'e666', 'train', 'test') AS split
    FROM {PANEL} WHERE md5(concat_ws(':', {HOLDOUT_SEED}, user_id)) < '199a'"""

BOOLEAN_PREFERENCES = f"SELECT user_id, item_id FROM {PANEL}"

USER_PROFILES = f"""
    SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
        list(rating ORDER BY item_id) AS item_ratings
    FROM {LATEST_RATINGS} GROUP BY user_id"""

RATED_ITEMS = """
    SELECT user_id, count(item_id) AS n_ratings, count(DISTINCT item_id) AS n_items,
        list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT user_id FROM user_pairs UNION SELECT other_id FROM user_pairs) LEFT JOIN ratings USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id"""

RATINGS_WITH_TITLES = (
    f"SELECT ratings.*, title FROM ratings LEFT JOIN {TITLES} USING (item_id)"
)

UNRATED_REQUESTS = f"SELECT * FROM {exclude_rated_sql(REQUESTS, 'ratings')} WHERE user_id IS NOT NULL AND item_id IS NOT NULL"

TOP_RATED = f"""
    SELECT user_id, rnk, item_id, rating, title
    FROM {best(LATEST_RATINGS, 10, score="rating")} LEFT JOIN {TITLES} USING (item_id)"""

MATRIX_ROWS = f"""
    SELECT user_id, max(max(item_id)) OVER () + 1 AS width, list(item_id ORDER BY item_id) AS indices,
        list(rating::DOUBLE ORDER BY item_id) AS entries
    FROM {LATEST_RATINGS} WHERE item_id >= 0 AND item_id < 9223372036854775807 GROUP BY user_id"""

_PANEL_WITH_THRESHOLDS = f"""(
    SELECT *, round(avg(rating) OVER own + stddev_samp(rating) OVER own, 9) AS threshold FROM {PANEL}
    WINDOW own AS (PARTITION BY user_id) QUALIFY round(rating, 9) >= threshold)"""

RELEVANT_ITEMS = f"SELECT user_id, rnk, item_id, rating, threshold FROM {best(_PANEL_WITH_THRESHOLDS, 5, score='rating')}"

MERGED_RATINGS = f"""
    SELECT merged.*, CASE
        WHEN earlier.ts IS NULL THEN 'inserted'
        WHEN earlier.ts = merged.ts AND earlier.rating = merged.rating THEN 'unchanged'
        ELSE 'updated' END AS outcome
    FROM {latest_ratings_sql(COMBINED_RATING_LOGS)} merged LEFT JOIN {LATEST_RATINGS} earlier USING (user_id, item_id)"""
