"""Shared DuckDB SQL fragments, mostly parenthesised subqueries that can be used in place of a table name."""

from __future__ import annotations


def latest_ratings_sql(table: str) -> str:
    """Build SQL for the latest complete rating per user and item, breaking ties by highest rating."""
    return f"""(
    SELECT user_id, item_id, rating, ts FROM {table}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1)"""


def rated(table: str) -> str:
    """Build SQL for the distinct non-null user-item pairs."""
    return f"(SELECT DISTINCT user_id, item_id FROM {table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"


COMBINED_RATING_LOGS = "(SELECT * FROM ratings UNION ALL SELECT * FROM new_ratings)"
LATEST_RATINGS = latest_ratings_sql("ratings")
TRAINING_FOLDS = f"(SELECT * FROM {LATEST_RATINGS} WHERE (ts % 10 + 10) % 10 < 8)"
TEST_FOLDS = f"(SELECT * FROM {LATEST_RATINGS} WHERE (ts % 10 + 10) % 10 >= 8)"
REQUESTS = "(SELECT DISTINCT request_id, user_id, item_id FROM score_requests)"
USER_PAIRS = "(SELECT DISTINCT user_id, other_id FROM user_pairs WHERE user_id IS NOT NULL AND other_id IS NOT NULL)"

PANEL = """(
    SELECT user_id, item_id, rating FROM preferences
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no DESC) = 1)"""

TITLES = """(
    SELECT item_id, title FROM films QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)"""

SIMILARITY_FORMULAS = {
    "euclidean": "1 / (1 + sqrt(avg((x - y) * (x - y))))",
    "pearson": "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END",
    "spearman": "1 - 6 * sum((x_rank - y_rank) ** 2) / nullif(count(*) * (count(*) ** 2 - 1), 0)",
    "tanimoto": "count(*) / (any_value(x_size) + any_value(y_size) - count(*))",
}


def best(
    table: str,
    n: int,
    partition_by: str = "user_id",
    score: str = "score",
    ties: str = "item_id",
) -> str:
    """Build SQL for the top ``n`` rows by score in each partition, with their rank in ``rnk``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {ties})::INT AS rnk
    FROM {table} WHERE {score} IS NOT NULL QUALIFY rnk <= {n})"""


def similarities_sql(
    measure: str,
    profiles: str,
    ratings: str,
    pair_filter: str = "a.user_id <> b.user_id",
) -> str:
    """Build SQL for ``(user_id, other_id, n_common, sim)`` of user pairs that share items and match ``pair_filter``."""
    with_size_template = (
        "(SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {})"
    )
    rank_columns = """, row_number() OVER (PARTITION BY a.user_id, b.user_id ORDER BY a.rating, a.item_id) AS x_rank,
        row_number() OVER (PARTITION BY a.user_id, b.user_id ORDER BY b.rating, a.item_id) AS y_rank"""
    value_columns = (
        "a.size AS x_size, b.size AS y_size"
        if measure == "tanimoto"
        else "a.rating::DOUBLE AS x, b.rating AS y"
    )
    return f"""(
    SELECT user_id, other_id, count(*) AS n_common, {SIMILARITY_FORMULAS[measure]} AS sim
    FROM (
        SELECT a.user_id, b.user_id AS other_id, {value_columns} {rank_columns if measure == "spearman" else ""}
        FROM {with_size_template.format(profiles)} a JOIN {with_size_template.format(ratings)} b ON a.item_id = b.item_id WHERE {pair_filter})
    GROUP BY user_id, other_id)"""


def neighbours(measure: str, profiles: str, ratings: str, n: int = 10) -> str:
    """Build SQL for the ``n`` nearest neighbours of each profile, excluding the user themselves."""
    return best(
        similarities_sql(measure, profiles, ratings), n, score="sim", ties="other_id"
    )


def neighbour_scores_sql(
    neighbourhoods: str, ratings: str, neighbourhood_sizes: str = "[10]"
) -> str:
    """Build SQL for weighted mean ``score``, total ``weight`` and ``n_votes`` per neighbourhood size, user and item."""
    return f"""(
    SELECT n_neighbours::INT AS n_neighbours, n.user_id, r.item_id, sum(sim) AS weight, count(*)::INT AS n_votes,
        CASE WHEN count(*) >= 2 AND abs(sum(sim)) >= 1e-8 THEN greatest(
            least(sum(sim * rating) / sum(sim), (SELECT max(rating) FROM {ratings})),
            (SELECT min(rating) FROM {ratings})) END AS score
    FROM {neighbourhoods} n JOIN {ratings} r ON r.user_id = n.other_id
    JOIN (SELECT unnest({neighbourhood_sizes}) AS n_neighbours) ON n.rnk <= n_neighbours
    GROUP BY n_neighbours, n.user_id, r.item_id)"""


def exclude_rated_sql(table: str, ratings: str) -> str:
    """Build an anti join that drops the rows whose user has already rated the item."""
    return f"(SELECT * FROM {table} ANTI JOIN {ratings} USING (user_id, item_id))"


def slope_one_model_sql(ratings: str, sum_type: str = "BIGINT") -> str:
    """Build SQL for the support and the summed and mean rating difference of each ordered item pair."""
    return f"""(
    SELECT a.item_id AS item_i, b.item_id AS item_j, count(*) AS n,
        sum(b.rating::{sum_type} - a.rating)::{sum_type} AS sum_diff, avg(b.rating::{sum_type} - a.rating) AS mean_diff
    FROM {ratings} a JOIN {ratings} b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id)"""


def slope_one_scores_sql(profiles: str, ratings: str) -> str:
    """Build SQL for ``(user_id, item_id, score, support)`` of every item that Slope One can score for a profile."""
    return f"""(
    SELECT user_id, item_j AS item_id, sum((rating + mean_diff) * n) / sum(n) AS score, sum(n)::BIGINT AS support
    FROM {profiles} p JOIN {slope_one_model_sql(ratings, "DOUBLE")} m ON m.item_i = p.item_id
    GROUP BY user_id, item_j)"""


def slope_one_recommendations_sql(
    profiles: str, ratings: str, titles: str = TITLES
) -> str:
    """Build SQL for the top ten unrated items of each profile, with their titles."""
    return f"""
    SELECT user_id, rnk, item_id, title, score, support
    FROM {best(exclude_rated_sql(slope_one_scores_sql(profiles, ratings), profiles), 10)} LEFT JOIN {titles} USING (item_id)"""


def murmur3_sql(table: str, n_seeds: int) -> str:
    """Build SQL for ``(text, seed, hash)``: the signed 32-bit x86 MurmurHash3 of each distinct ``text`` in UTF-16LE."""

    def multiply32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::BIGINT"

    def rotate_left32(value: str, bits: int) -> str:
        return f"((({value}) << {bits}) % 4294967296 + (({value}) >> {32 - bits}))"

    def mix_block(block: str) -> str:
        return multiply32(rotate_left32(multiply32(block, 0xCC9E2D51), 15), 0x1B873593)

    return f"""(
    WITH encoded AS (
        SELECT text, flatten([
            CASE WHEN point < 65536 THEN [point] ELSE [55232 + point // 1024, 56320 + point % 1024] END
            FOR point IN [unicode(text[place])::BIGINT FOR place IN range(1, length(text) + 1)]]) AS units
        FROM (SELECT DISTINCT text FROM {table} WHERE text IS NOT NULL)),
    blocked AS (
        SELECT text, 2 * len(units) AS n_bytes, {mix_block("if(len(units) % 2 = 1, units[-1], 0)")} AS tail,
            [{mix_block("units[2 * b + 1] + 65536 * units[2 * b + 2]")} FOR b IN range(len(units) // 2)] AS blocks
        FROM encoded),
    folded AS (
        SELECT text, seed, xor(xor(list_reduce(
            list_prepend(seed, blocks), lambda h, k: ({rotate_left32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296
        ), tail), n_bytes) AS h
        FROM blocked, range({n_seeds}) seeds(seed)),
    stirred AS (SELECT text, seed, {multiply32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM folded),
    shaken AS (SELECT text, seed, {multiply32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM stirred)
    SELECT text, seed, ((xor(h, h >> 16) + 2147483648) % 4294967296 - 2147483648)::INT AS hash FROM shaken)"""


def minhash_signatures_sql(
    table: str, n_hashes: int = 27, owner: str = "user_id", element: str = "item_id"
) -> str:
    """Build SQL for the MinHash ``signature`` of the ``element`` values grouped by ``owner``."""
    hashes = murmur3_sql(f"(SELECT {element}::VARCHAR AS text FROM {table})", n_hashes)
    return f"""(
    SELECT {owner}, list(lowest ORDER BY seed) AS signature
    FROM (SELECT {owner}, seed, min(hash) AS lowest FROM {rated(table)} JOIN {hashes} ON text = {element}::VARCHAR
          GROUP BY {owner}, seed)
    GROUP BY {owner})"""


def lsh_buckets_sql(table: str) -> str:
    """Build SQL for ``(user_id, band, bucket)``, splitting each signature into nine bands of three hashes."""
    return f"""(
    SELECT user_id, band::INT AS band, signature[3 * band + 1 : 3 * band + 3] AS bucket
    FROM {minhash_signatures_sql(table)}, range(9) bands(band))"""


def lsh_candidates_sql(query_ratings: str, indexed_ratings: str) -> str:
    """Build SQL for ``(user_id, other_id, n_bands)`` of the query and indexed users who share an LSH bucket."""
    return f"""(
    SELECT a.user_id, b.user_id AS other_id, count(*)::INT AS n_bands
    FROM {lsh_buckets_sql(query_ratings)} a JOIN {lsh_buckets_sql(indexed_ratings)} b USING (band, bucket) GROUP BY a.user_id, b.user_id)"""
