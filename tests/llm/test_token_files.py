"""Tests for token IDs against whole-text encoding with the tokenizers library, and for their ORC file layout."""

from __future__ import annotations

import glob
import struct
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinrank.llm import queries
from kinrank.llm.token_files import read_tokens, build_token_index, write_tokens
from kinrank.llm.tokens import SharedTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

FRAGMENTS = [
    *" \n\t\r'.,!-/<|1aZéßя \u0085 😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def expected_index(rows, encode):
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text, _ in rows]
    summaries = [
        (doc_id, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), len(ids))
        for doc_id, ids in encoded
    ]
    summaries.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    starts = accumulate((n_tokens for *_, n_tokens in summaries), initial=0)
    return sort_rows(
        (doc_id, start, n_tokens, crc)
        for (doc_id, crc, n_tokens), start in zip(summaries, starts)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    shared = SharedTokenizer(spark, resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = shared.encode(pa.array(texts, pa.string()), end_id=7)
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_encodings_match()


def test_edge_case_documents_round_trip_in_id_order(
    spark, as_if_large_corpus, output, vocabulary, encode
):
    rows = edge_case_documents()
    write_tokens(
        create_documents_df(spark, rows, clashing=True).withColumn(
            "ids", F.lit("theirs")
        ),
        output,
        vocabulary,
        end_id=0,
    )

    stored = pa.concat_tables(
        orc.read_table(path) for path in sorted(glob.glob(f"{output}/*.orc"))
    ).to_pylist()
    assert sort_rows((row["doc_id"], row["ids"]) for row in stored) == sort_rows(
        (i, [*encode(t), 0]) for i, t, _ in rows
    )
    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(i for i, *_ in rows if i is not None),
    ]
    assert sort_rows(build_token_index(read_tokens(spark, output))) == expected_index(
        rows, encode
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, output, vocabulary
):
    docs = create_documents_df(
        spark, [(2 * index, generate_text(index, 40)) for index in range(6000)]
    ).coalesce(1)
    write_tokens(docs, output, vocabulary, end_id=0, stripe_bytes=64 << 10)
    files = [orc.ORCFile(path) for path in glob.glob(f"{output}/*.orc")]
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
        for file in files
    )

    def count_scanned_rows(doc_id: int) -> int:
        filtered = read_tokens(spark, output).filter(F.col("doc_id") == doc_id)
        assert len(filtered.collect()) == 1 - doc_id % 2
        scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4242) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(4243) == 0

    spark.conf.set("spark.sql.files.maxPartitionBytes", 64 << 10)
    try:
        partition_counts = (
            read_tokens(spark, output).groupBy(F.spark_partition_id()).count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        len(partition_counts) > len(files)
        and sum(row["count"] for row in partition_counts) == 6000
    )


def test_empty_table_round_trips(spark, output, vocabulary):
    write_tokens(create_documents_df(spark, []), output, vocabulary, end_id=0)
    assert build_token_index(read_tokens(spark, output)).isEmpty()


def test_stored_token_index_on_sample_data(spark, sample_folder, encode):
    index = queries.stored_token_index(spark, sample_folder)
    assert sort_rows(index) == expected_index(read_stored_rows(sample_folder), encode)
