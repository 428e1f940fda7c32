"""DuckDB reference SQL for the queries in ``bloom``."""

from __future__ import annotations

from kinrank.queries.shared_sql import murmur3_sql

_ALL_TITLES = "(SELECT title FROM films UNION SELECT title FROM title_probes)"


def _bit_positions(titles: str, bits_per_title: str, n_hashes: int = 5) -> str:
    return f"""(
    SELECT bits_per_title, m, text AS title, seed, (hash % m + m) % m AS place
    FROM {murmur3_sql(f"(SELECT title AS text FROM {titles})", n_hashes)},
        (SELECT bits_per_title, bits_per_title * (SELECT count(DISTINCT title) FROM films) AS m
         FROM (SELECT unnest({bits_per_title}) AS bits_per_title))
    WHERE m > 0)"""


def words(titles: str, bits_per_title: int) -> str:
    """Build SQL for the non-zero 64-bit words of a Bloom filter of ``titles``, sized by the catalogue's title count."""
    return f"""
    SELECT place // 64 AS word_idx,
        bit_or(if(place % 64 = 63, -9223372036854775807 - 1, 1::BIGINT << (place % 64))) AS bits, m
    FROM {_bit_positions(titles, f"[{bits_per_title}]")} GROUP BY word_idx, m"""


TITLE_FILTER = words("films", 8)

PROBE_RESULTS = f"""
    WITH answers AS (
        SELECT title, bool_and(place IN (SELECT place FROM {_bit_positions("films", "[8]")})) AS all_set
        FROM {_bit_positions("title_probes", "[8]")} GROUP BY title)
    SELECT probe_id, CASE WHEN title IS NOT NULL THEN coalesce(all_set, false) END AS maybe_known
    FROM title_probes LEFT JOIN answers USING (title)"""

MERGED_FILTER = f"""
    SELECT later.*, later.bits IS DISTINCT FROM earlier.bits AS changed
    FROM ({words(_ALL_TITLES, 32)}) later LEFT JOIN ({words("films", 32)}) earlier USING (word_idx)"""

FALSE_POSITIVES_BY_SIZE = f"""
    WITH settings AS (FROM (SELECT unnest([4, 8, 16]) AS bits_per_title), (SELECT unnest([1, 3, 5, 7]) AS n_hashes)),
    strangers AS (SELECT DISTINCT title FROM title_probes ANTI JOIN films USING (title) WHERE title IS NOT NULL),
    placed AS (
        FROM {_bit_positions(_ALL_TITLES, "[4, 8, 16]", 7)} JOIN settings USING (bits_per_title) WHERE seed < n_hashes),
    filled AS (SELECT DISTINCT bits_per_title, n_hashes, place, 1 AS is_set FROM placed SEMI JOIN films USING (title)),
    fooled AS (
        SELECT bits_per_title, n_hashes, title
        FROM placed JOIN strangers USING (title) LEFT JOIN filled USING (bits_per_title, n_hashes, place)
        GROUP BY ALL HAVING count(is_set) = count(*))
    SELECT bits_per_title, n_hashes, bits_per_title * (SELECT count(DISTINCT title) FROM films) AS m,
        coalesce(n_set, 0) AS bits_set, (SELECT count(*) FROM strangers) AS n_absent,
        coalesce(n_fooled, 0) AS n_false_positive
    FROM settings
    NATURAL LEFT JOIN (SELECT bits_per_title, n_hashes, count(*) AS n_set FROM filled GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT bits_per_title, n_hashes, count(*) AS n_fooled FROM fooled GROUP BY ALL)"""
