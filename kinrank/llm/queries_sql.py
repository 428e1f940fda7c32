"""DuckDB SQL reference implementations of the phrase and search queries in ``queries``."""

from __future__ import annotations

import string

_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_TERM_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

TOP_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang,
            regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents),
    runs AS (
        SELECT lang, unnest(list_transform(range(len(words) - k + 1), lambda i: words[i + 1:i + k])) AS run
        FROM pieces, range(1, 4) lengths(k)),
    counts AS MATERIALIZED (SELECT lang, run, count(*) AS f FROM runs GROUP BY ALL HAVING f >= 10),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL),
    cuts AS (SELECT *, run[:k] AS head, run[k + 1:] AS tail FROM counts, range(1, 3) places(k) WHERE k < len(run)),
    weakest AS (
        SELECT c.lang, c.run, array_to_string(c.run, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r,
            (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts c JOIN counts x ON x.lang = c.lang AND x.run = head JOIN counts y ON y.lang = c.lang AND y.run = tail
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1),
    held AS (SELECT lang, unnest([run[1:2], run[2:3]]) AS run, f FROM counts WHERE len(run) = 3)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM weakest w JOIN totals USING (lang)
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.lang = w.lang AND h.run = w.run AND 100 * f >= 50 * a)
    QUALIFY rank <= 2000"""

BENCHMARK_MATCHES = f"""
    WITH tfs AS MATERIALIZED (SELECT *, count(*) AS tf FROM (SELECT doc_id, {_TERM_SQL} FROM documents) GROUP BY ALL),
    lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tfs GROUP BY ALL),
    corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
    norms AS (SELECT doc_id, 100 - 90 + 90 * n * n_docs // n_terms AS m FROM lengths, corpus),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT AS weight
        FROM (SELECT term, count(*) AS df FROM tfs GROUP BY ALL), corpus),
    asked AS (SELECT DISTINCT item_id, {_TERM_SQL} FROM benchmark),
    scores AS (
        SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM asked JOIN tfs USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""
