"""DuckDB reference SQL for the queries in ``files``."""

from __future__ import annotations

from kinrank.queries.shared_sql import (
    best,
    lsh_candidates_sql,
    slope_one_recommendations_sql,
    neighbours,
    exclude_rated_sql,
    neighbour_scores_sql,
)


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _parse_catalog_sql(lines_table: str, separator: str) -> str:
    return f"""(
    SELECT item_id, title, line_no, count(*) OVER (PARTITION BY item_id) AS n_lines
    FROM (SELECT line_no, {_parse_integer_sql("fields[1]")} AS item_id, nullif(fields[2], '') AS title
          FROM (SELECT line_no, string_split(raw_line, '{separator}') AS fields FROM {lines_table}))
    WHERE item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)"""


_VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN coalesce(trim(raw_line, ' ' || chr(9)), '') = '' THEN 'blank'
        WHEN len(numbers) < 3 THEN 'too_few_fields'
        WHEN misspelt IS NOT NULL THEN 'not_integer'
        WHEN unparsed IS NOT NULL THEN 'out_of_range' END AS reason
    FROM (
        SELECT *, [{_parse_integer_sql("field")} FOR field IN fields] AS numbers,
            list_position([regexp_full_match(field, '[+-]?[0-9]+') FOR field IN fields], false) AS misspelt,
            list_position([{_parse_integer_sql("field")} IS NULL FOR field IN fields], true) AS unparsed
        FROM (SELECT *, string_split(rtrim(raw_line, chr(9)), chr(9)) AS fields FROM rating_lines)))"""

LOADED_RATINGS = f"""
    SELECT line_no, numbers[1] AS user_id, numbers[2] AS item_id, numbers[3] AS rating, numbers[4] AS ts,
        ((numbers[4] % 10 + 10) % 10)::INT AS fold
    FROM {_VALIDATED_LINES} WHERE reason IS NULL"""

INVALID_LINES = f"""
    SELECT line_no, file_name, raw_line, reason,
        (CASE reason WHEN 'not_integer' THEN misspelt WHEN 'out_of_range' THEN unparsed END)::INT AS field_no
    FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"""

LINE_COUNTS = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (fold < 8) AS n_train, count(*) FILTER (fold >= 8) AS n_test,
        count(*) FILTER (fold IS NULL) AS n_rejected
    FROM rating_lines LEFT JOIN ({LOADED_RATINGS}) USING (line_no) GROUP BY file_name"""

LOADED_PREFERENCES = f"""
    SELECT user_id, item_id, rating, line_no, count(*) OVER (PARTITION BY user_id, item_id) AS n_lines
    FROM (
        SELECT line_no, {_parse_integer_sql("fields[1]")} AS user_id, {_parse_integer_sql("fields[2]")} AS item_id,
            try_cast(fields[3] AS DOUBLE) AS rating
        FROM (SELECT line_no, string_split(replace(raw_line, ',', chr(9)), chr(9)) AS fields FROM rating_lines)
        WHERE regexp_full_match(fields[3], '[+-]?[0-9]+([.][0-9]+)?')
            AND {_parse_integer_sql("split_part(fields[3], '.', 1)")} IS NOT NULL)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no DESC) = 1"""

ITEM_CATALOG = f"SELECT * FROM {_parse_catalog_sql('catalog_lines', '|')}"

MOVIE_CATALOG = f"SELECT * FROM {_parse_catalog_sql('movie_lines', '::')}"

MERGED_CATALOG = f"""
    SELECT item_id, if(later.line_no IS NULL, stored.title, later.title) AS title, CASE
        WHEN stored.line_no IS NULL THEN 'inserted'
        WHEN later.line_no IS NOT NULL AND later.title IS DISTINCT FROM stored.title THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM ({ITEM_CATALOG}) AS stored FULL JOIN ({MOVIE_CATALOG}) AS later USING (item_id)"""

SLOPE_ONE_TITLES = f"""
    WITH kept AS (SELECT user_id, item_id, arg_max(rating, line_no) AS rating FROM ({LOADED_RATINGS}) GROUP BY ALL)
    {slope_one_recommendations_sql("kept", "kept", f"({ITEM_CATALOG})")}"""

USER_CF_TITLES = f"""
    WITH kept AS ({LOADED_PREFERENCES})
    SELECT user_id, rnk, item_id, title, score
    FROM {best(exclude_rated_sql(neighbour_scores_sql(neighbours("euclidean", "kept", "kept"), "kept"), "kept"), 5)}
    LEFT JOIN ({ITEM_CATALOG}) USING (item_id)"""

CANDIDATE_PAIRS = f"""
    WITH kept AS ({LOADED_RATINGS}) SELECT * FROM {lsh_candidates_sql("kept", "kept")} WHERE user_id < other_id"""
