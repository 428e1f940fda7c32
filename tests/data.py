"""Small test tables. All rows, titles and deliberately malformed lines are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kinrank.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

CURRENT_RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

TINY_PROFILES = {
    1: {1: 5, 2: 3, 3: 2},
    2: {1: 3, 2: 4, 4: 4, 5: 2},
    3: {2: 2, 3: 5, 4: 3},
    4: {1: 4, 2: 4, 3: 4, 5: 5},
    5: {1: 5, 2: 2, 3: 1, 4: 5, 5: 4},
    6: {6: 3},
}

USERS = [*range(1, 46), 0, -7, 2**42, LARGEST, SMALLEST]
ITEMS = [*range(1, 32), 0, -3, 2**36, LARGEST]
HOT_ITEM, HOT_USER = 5, 3

EDGE_CASE_RATING_LINES = [
    None,
    "",
    " \t ",
    "# exported",
    "user\titem\trating\ttime",
    "1\t2",
    "1\t2\t3",
    "001\t+2\t4\t-1\t\t",
    "1\t3\t5\t18\t7",
    "1\t4\t5\t18\tweb",
    "1\t\t5\t18",
    "\t1\t5\t18",
    "2,3,4.5",
    "2\t4,-0.5,anything",
    "2,5,3.",
    "2,5,.5",
    "2,5,NaN",
    "2,5,1e1",
    "2,6,99999999999999999999.5",
    "2 3 4 5",
    " 2\t3\t4\t5",
    "2\t3\t4\t5\n",
    "2\t3\t4\t5\r",
    '"2"\t3\t4\t5',
    "٢\t3\t4\t5",
    "+\t3\t4\t5",
    f"{LARGEST}\t{SMALLEST}\t4\t{SMALLEST}",
    f"{LARGEST + 1}\t3\t4\t5",
    f"{LARGEST + 1}\t3\tx\t5",
    "0" * 40 + "7\t3\t4\t5",
    "\t".join(["1"] * 3000),
]

EDGE_CASE_TITLES = [
    "",
    None,
    '"Quoted start',
    "Café (1999)",
    "Café (1999)",
    "café (1999) ",
    "Pipe | and :: colons: too",
    "カナ \U0001f600",
    "Long " * 300,
]


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema like ``"id bigint, name string"``."""
    fields = dict(field.split(" ") for field in schema.split(", "))
    columns = [
        pa.array([row[i] for row in rows], ARROW_TYPES[type_name])
        for i, type_name in enumerate(fields.values())
    ]
    return pa.table(columns, names=list(fields))


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and either a DDL schema or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def tiny_ratings(spark: SparkSession) -> DataFrame:
    """Return ratings for six users and six items, few enough to compute expected results by hand."""
    rows = [
        (user, item, rating)
        for user, profile in TINY_PROFILES.items()
        for item, rating in profile.items()
    ]
    return create_df(spark, rows, CURRENT_RATINGS_SCHEMA)


def write_parquet_file(path: Path, rows: Sequence[tuple], table_name: str) -> str:
    """Write rows of the named input table as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", rows, table_name)
    return str(data_dir)


def get_latest_ratings(log: Sequence[tuple]) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the latest ``(ts, rating)`` for each user and item, skipping rows with nulls."""
    latest: dict[tuple[int, int], tuple[int, int]] = {}
    for user, item, rating, ts in (row for row in log if None not in row):
        latest[user, item] = max(latest.get((user, item), (ts, rating)), (ts, rating))
    return latest


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Generate all input tables, with learnable preferences, hot keys, identical users, extreme ids and dirty data."""
    rng = np.random.default_rng(5)
    log, new_ratings = _generate_rating_log(rng, USERS, 12), _generate_rating_log(
        rng, [*USERS[:8], *range(200, 208)], 4
    )
    log += [(HOT_USER, item, 3, 20) for item in ITEMS]
    log += [
        (user, item, 4, 50) for user in range(100, 114) for item in (HOT_ITEM, 8, 9)
    ]
    log += [(user, HOT_ITEM, user % 3 + 1, 61) for user in range(120, 126)]
    log += [
        (1, 1, 2, 5000),
        (1, 1, 5, 5000),
        (130, 40, 0, -1),
        (131, 41, 0, 10),
        (132, 2, -2, 10),
        *log[:20],
    ]
    new_ratings += [
        (1, 1, 4, 5000),
        (2, 42, 3, 9000),
        (100, 8, 4, 51),
        (300, HOT_ITEM, 1, 1),
        *log[:5],
    ]
    null_rows = [
        (None, 1, 3, 7),
        (1, None, 3, 7),
        (1, 43, None, 7),
        (140, 1, 3, None),
        (None, None, None, None),
    ]

    preferences = [(user, item, rating - ts % 2 / 2) for user, item, rating, ts in log]
    preferences += [
        (None, 1, 3.0),
        (1, None, 3.0),
        (1, 1, None),
        (1, 2, nan),
        (1, 3, inf),
        (150, 1, -inf),
    ]
    preferences += [(151, item, 3.3) for item in range(1, 12)]
    lines = ["\t".join(map(str, row)) for row in log] + EDGE_CASE_RATING_LINES
    films = (
        [(item, f"Film {item}") for item in ITEMS[2:]]
        + list(zip(ITEMS[3:], EDGE_CASE_TITLES))
        + [(None, "No id")]
    )
    query_users = [*USERS, 100, 120, 131, 999, None]
    query_items = [*ITEMS, 41, 999, None]
    requests = [
        (i, _random_choice(rng, query_users), _random_choice(rng, query_items), i)
        for i in range(150)
    ]
    pairs = [
        (_random_choice(rng, query_users), _random_choice(rng, query_users))
        for _ in range(80)
    ]
    pairs += [
        (HOT_USER, HOT_USER),
        (100, 101),
        (101, 100),
        (100, 101),
        (120, 120),
        (999, 999),
        (130, 131),
    ]

    specimens = (rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4)) + 5).tolist()
    specimens += [
        specimens[0],
        [nan, 1, 1, 1],
        [1, None, 1, 1],
        [1, 1, inf, 1],
        [50, 3, 4, 1],
    ]
    points = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], 40).tolist()
    points += [points[0], [nan, 1], [1, None], [-inf, 0], [0, 0]]
    embeddings = (rng.normal(size=(40, 64)) + 1000).tolist()
    embeddings += [embeddings[0], None, [], [1.0] * 65, [None] * 64, [nan] * 64]

    return {
        "ratings": log + null_rows,
        "new_ratings": new_ratings + null_rows,
        "preferences": _add_line_numbers(preferences),
        "rating_lines": _add_line_numbers(
            [(f"part-{i % 3}.tsv", line) for i, line in enumerate(lines)]
        ),
        "catalog_lines": _generate_catalog_lines(films, "|"),
        "movie_lines": _generate_catalog_lines(
            [*films[10:30], (7, "Renamed"), (20, ""), (77, "Only here")], "::"
        ),
        "films": _add_line_numbers(films),
        "score_requests": requests + requests[:10],
        "user_pairs": pairs,
        "title_probes": _add_line_numbers(
            [
                (title,)
                for title in EDGE_CASE_TITLES * 2
                + [f"Film {item}" for item in range(300)]
            ]
        ),
        "specimens": _add_line_numbers(
            [
                (*row, ["lunaris", "solaris", None][i % 3])
                for i, row in enumerate(specimens)
            ]
        ),
        "point_cloud": _add_line_numbers(points),
        "embeddings": _add_line_numbers([(row,) for row in embeddings]),
    }


def _generate_rating_log(
    rng: np.random.Generator, users: Sequence[int], min_per_user: int
) -> list[tuple]:
    """Generate ratings that are high when the user id and item id have the same parity."""
    rows = []
    for user in users:
        for item in [
            HOT_ITEM,
            *[
                _random_choice(rng, ITEMS)
                for _ in range(min_per_user + int(rng.integers(8)))
            ],
        ]:
            rating = (4 if (user + item) % 2 == 0 else 1) + int(rng.integers(2))
            rows.append((user, item, rating, int(rng.integers(1000))))
    return rows


def _generate_catalog_lines(films: Sequence[tuple], separator: str) -> list[tuple]:
    lines = [separator.join([str(item), title or "", "1999"]) for item, title in films]
    edge_case_fields = [
        [""],
        ["21"],
        ["0022", "Padded"],
        [" 23", "Spaced"],
        ["", "No id"],
        ["24", ":x"],
    ]
    lines += [None, *map(separator.join, edge_case_fields)]
    return _add_line_numbers([("catalogue.txt", line) for line in lines])


def _add_line_numbers(rows: Sequence[Sequence]) -> list[tuple]:
    """Prepend ascending line numbers with gaps, then reverse the rows so that no code can rely on physical order."""
    return [(3 * i + 1, *row) for i, row in enumerate(rows)][::-1]


def _random_choice(rng: np.random.Generator, options: Sequence):
    return options[rng.integers(len(options))]
