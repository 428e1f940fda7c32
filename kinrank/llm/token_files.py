"""ORC storage for token ids, supporting both stripe-by-stripe scans and point lookups of single documents.

Each row holds one document: ``doc_id``, ``n_tokens`` and the list ``ids``. ORC stores the lists of a stripe as one
run-length encoded integer stream. Rows are sorted by ``doc_id``, both within files and across files in name order, so
file, stripe and row group statistics prune most of the data for range queries. A Bloom filter per row group also
prunes point lookups for ids that are within its range but absent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.llm.batches import lengths_to_offsets, iter_text_chunks
from kinrank.llm.text import prepare_texts_for_arrow
from kinrank.llm.tokens import ID_TYPE, SharedTokenizer
from kinrank.operators.ordering import with_running_totals
from kinrank.session import materialise

TOKEN_FILE_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids as ORC to the new directory ``path``.

    Null or empty text is stored as just ``end_id``. Duplicate rows are preserved, null ``doc_id`` values sort first,
    other columns are ignored, and empty input produces a directory that reads back empty. ``index_stride`` is the
    number of rows per index entry and Bloom filter, and must be at least 1000.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids, offsets = tokenizer.encode(chunk["text"], end_id)
            lists = pa.ListArray.from_arrays(offsets, ids.view("<i4"))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": lists,
                }
            )

    # Sort before tokenizing: token ids are larger than the texts, and range sampling would compute them twice.
    ordered = (
        prepare_texts_for_arrow(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "SPEED",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    ordered.mapInArrow(encode_batches, TOKEN_FILE_SCHEMA).write.options(**options).orc(
        path
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the tokenized documents. Tasks read separate stripes, and ``doc_id`` filters use predicate pushdown."""
    return spark.read.schema(TOKEN_FILE_SCHEMA).orc(path)


def build_token_index(tokenized: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids_crc32``.

    Rows with the same ``doc_id`` are ordered by checksum.
    """
    checksum = F.arrow_udf(_checksums, "long")("ids")
    summaries = tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        checksum.alias("ids_crc32"),
    )
    with_offsets = with_running_totals(
        materialise(summaries), ["doc_id", "ids_crc32"], {"start": F.col("n_tokens")}
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def _checksums(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().view(ID_TYPE)
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())],
        pa.int64(),
    )
