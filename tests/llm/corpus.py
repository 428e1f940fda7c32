"""Small test corpora covering the edge cases that operators must handle. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
VOCABULARY = [
    "".join(parts)
    for parts in product("ka lo mi ren tü sho é vax qui dor".split(), repeat=3)
]
ZIPF_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

# Names that the operators use for their temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = "row _row _piece _pieces _range counts lines group part rank node digest wanted words label a.b c`d".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, cum_weights=ZIPF_CUMULATIVE_WEIGHTS, k=n_words)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return ``(doc_id, text, source)`` rows with nulls, blank and very long texts, and duplicate texts and ids."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c ",
        "one",
        "ONE",
        "Two  words",
        "two\nwords\n\n",
        "École ÉCOLE école",
        "no break space\u0085and\x1fcontrol\x00bytes",
        "emoji 😀😀 and 漢字、かな。 Привет мир",
        "it's  they'll <|endoftext|> 12.5%  \n\n  end ",
        "x" * 20_000,
        generate_text(1, 30_000),
        *[generate_text(2, 60)] * 3,
        *(generate_text(seed, 10 * seed) for seed in range(3, 25)),
    ]
    sources = ["web", "books", None, "Zine", "été"]
    rows = [
        (7 * i - 20, text, sources[i % len(sources)]) for i, text in enumerate(texts)
    ]
    duplicate_row = (2**40, generate_text(30, 40), "web")
    null_id_rows = [
        (None, generate_text(31, 30), "web"),
        (None, generate_text(2, 60), None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        (2**41, generate_text(32, 25), "web"),
        (2**41, generate_text(33, 25), "books"),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame, using null for a missing source.

    If ``clashing`` is set, add each of ``CONFLICTING_COLUMNS`` with its own name as the value.
    """
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return (
        docs_df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        if clashing
        else docs_df
    )


def read_stored_rows(
    data_dir: str,
    table_name: str = "documents",
    columns: tuple[str, ...] = tuple(SCHEMA.names),
) -> list[tuple]:
    table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, for order-independent comparison of results that contain nulls and duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
