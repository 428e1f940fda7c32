"""DuckDB reference SQL for the queries in ``similar_sets``."""

from __future__ import annotations

from kinrank.queries.shared_sql import (
    COMBINED_RATING_LOGS,
    TITLES,
    USER_PAIRS,
    lsh_buckets_sql,
    best,
    lsh_candidates_sql,
    neighbours,
    rated,
    minhash_signatures_sql,
    similarities_sql,
    exclude_rated_sql,
)

_USER_ITEM_SETS = rated("ratings")
_ITEM_USER_SETS = (
    f"(SELECT item_id AS user_id, user_id AS item_id FROM {_USER_ITEM_SETS})"
)
_SET_SIZES = (
    f"(SELECT user_id AS id, count(*) AS size FROM {_USER_ITEM_SETS} GROUP BY user_id)"
)


def _pairs_with_signatures_sql(n_hashes: int) -> str:
    return f"""(
    WITH signed AS {minhash_signatures_sql("ratings", n_hashes)}
    SELECT pair.*, a.signature AS own, b.signature AS other FROM ({REQUESTED_OVERLAPS}) pair
    LEFT JOIN signed a ON a.user_id = pair.user_id LEFT JOIN signed b ON b.user_id = pair.other_id)"""


REQUESTED_OVERLAPS = f"""
    WITH shared AS (
        SELECT pair.user_id, pair.other_id, count(*) AS n FROM {USER_PAIRS} pair
        JOIN {_USER_ITEM_SETS} a ON a.user_id = pair.user_id JOIN {_USER_ITEM_SETS} b ON b.user_id = pair.other_id AND b.item_id = a.item_id
        GROUP BY ALL)
    SELECT user_id, other_id, coalesce(a.size, 0) AS n_user, coalesce(b.size, 0) AS n_other, coalesce(n, 0) AS n_common,
        n_common / nullif(n_user + n_other - n_common, 0) AS jaccard
    FROM {USER_PAIRS} LEFT JOIN shared USING (user_id, other_id)
    LEFT JOIN {_SET_SIZES} a ON a.id = user_id LEFT JOIN {_SET_SIZES} b ON b.id = other_id"""

JACCARD_SIMILAR_USERS = f"""
    SELECT user_id, other_id, n_common, sim AS jaccard
    FROM {similarities_sql("tanimoto", _USER_ITEM_SETS, _USER_ITEM_SETS, "a.user_id < b.user_id")} WHERE sim >= 0.5"""

JACCARD_NEAREST_USERS = f"SELECT user_id, rnk, other_id, n_common, sim AS jaccard FROM {neighbours('tanimoto', _USER_ITEM_SETS, _USER_ITEM_SETS)}"

RELATED_ITEMS = f"""
    SELECT user_id AS item_id, rnk, other_id AS other_item_id, title AS other_title, n_common, sim AS jaccard
    FROM {neighbours("tanimoto", _ITEM_USER_SETS, _ITEM_USER_SETS)} LEFT JOIN {TITLES} t ON t.item_id = other_id"""

USER_SIGNATURES = f"SELECT * FROM {minhash_signatures_sql('ratings')}"

ITEM_SIGNATURES = f"""
    SELECT item_id, n_users, signature FROM {minhash_signatures_sql("ratings", owner="item_id", element="user_id")}
    JOIN (SELECT item_id, count(*) AS n_users FROM {_USER_ITEM_SETS} GROUP BY item_id) USING (item_id)"""

ESTIMATED_OVERLAPS = f"""
    SELECT user_id, other_id, list_avg([(own[seed] = other[seed])::INT FOR seed IN range(1, 11)]) AS by_position,
        CASE WHEN least(n_user, n_other) > 0 THEN len(list_intersect(own, other)) / list_unique(own || other) END
            AS as_sets
    FROM {_pairs_with_signatures_sql(10)}"""

ERROR_BY_SIGNATURE_LENGTH = f"""
    SELECT n_hashes, count(error) AS n_pairs, sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_error
    FROM (
        SELECT n_hashes,
            list_avg([(own[seed] = other[seed])::INT FOR seed IN range(1, n_hashes + 1)]) - jaccard AS error
        FROM (SELECT unnest([10, 27, 50, 100]) AS n_hashes) LEFT JOIN {_pairs_with_signatures_sql(100)} ON true)
    GROUP BY n_hashes"""

MERGED_SIGNATURES = f"""
    SELECT user_id, later.signature,
        len([1 FOR seed IN range(1, 28) IF later.signature[seed] IS DISTINCT FROM earlier.signature[seed]])::INT
            AS n_changed
    FROM {minhash_signatures_sql(COMBINED_RATING_LOGS)} later LEFT JOIN {minhash_signatures_sql("ratings")} earlier USING (user_id)"""

INDEX_ENTRIES = f"SELECT *, count(*) OVER (PARTITION BY band, bucket) AS n_members FROM {lsh_buckets_sql('ratings')}"

QUERY_CANDIDATES = f"""
    SELECT user_id AS query_id, other_id AS user_id, n_bands FROM {lsh_candidates_sql("new_ratings", "ratings")}"""

REQUESTING_USER_CANDIDATES = f"""
    SELECT user_id AS query_id, other_id AS user_id, n_bands FROM {lsh_candidates_sql("ratings", "ratings")} mates
    WHERE mates.user_id <> other_id AND mates.user_id IN (SELECT user_id FROM score_requests)"""

CHANGED_INDEX_ENTRIES = f"""
    SELECT user_id, band, earlier.bucket AS old_bucket, later.bucket AS new_bucket
    FROM {lsh_buckets_sql(COMBINED_RATING_LOGS)} later LEFT JOIN {lsh_buckets_sql("ratings")} earlier USING (user_id, band)
    WHERE later.bucket IS DISTINCT FROM earlier.bucket"""

VERIFIED_CANDIDATES = f"""
    SELECT * FROM ({JACCARD_SIMILAR_USERS}) SEMI JOIN {lsh_candidates_sql("ratings", "ratings")} USING (user_id, other_id)"""

BUCKETS_BY_WIDTH = f"""
    WITH widths AS (SELECT width::INT AS band_width, range(1, 28, width) AS starts FROM range(1, 7) widths(width)),
    buckets AS (
        SELECT band_width, count(*) AS n_buckets, max(members) AS largest
        FROM (SELECT band_width, count(*) AS members
              FROM {minhash_signatures_sql("ratings")}, (SELECT band_width, unnest(starts) AS start FROM widths)
              GROUP BY band_width, start, signature[start : start + band_width - 1])
        GROUP BY band_width),
    judged AS (
        SELECT band_width, jaccard >= 0.5 AS alike, list_bool_or(
            [own[start : start + band_width - 1] = other[start : start + band_width - 1] FOR start IN starts]) AS met
        FROM {_pairs_with_signatures_sql(27)}, widths WHERE user_id <> other_id AND least(n_user, n_other) > 0)
    SELECT band_width, len(starts)::INT AS n_bands, coalesce(n_buckets, 0) AS n_buckets,
        coalesce(largest, 0) AS largest_bucket, count(*) FILTER (met) AS n_candidates,
        count(*) FILTER (alike) AS n_similar, count(*) FILTER (met AND alike) AS n_found
    FROM widths LEFT JOIN buckets USING (band_width) LEFT JOIN judged USING (band_width) GROUP BY ALL"""

LSH_RECOMMENDATIONS = f"""
    WITH compared AS (
        SELECT * FROM {similarities_sql("tanimoto", _USER_ITEM_SETS, _USER_ITEM_SETS)}
        SEMI JOIN {lsh_candidates_sql("ratings", "ratings")} USING (user_id, other_id)),
    scores AS (
        SELECT n.user_id, item_id, sum(sim) AS score
        FROM {best("compared", 10, score="sim", ties="other_id")} n JOIN {_USER_ITEM_SETS} held ON held.user_id = n.other_id
        GROUP BY ALL)
    SELECT user_id, rnk, item_id, score FROM {best(exclude_rated_sql("scores", _USER_ITEM_SETS), 5)}"""
