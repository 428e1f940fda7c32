"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram with count ``c`` is inserted ``1 + floor(log2 c)`` times, once per level. A lookup probes successive levels
until the first miss. The filter stores no keys, and false positives can only overestimate the quantized count.

The model is a DataFrame with one row per n-gram hash range, holding a filter sized to that range's entries and its
exact word counts. It grows with the corpus and is never pruned. Up to a size threshold it is broadcast, and scoring is
a single scan. Above the threshold, each block of texts shuffles its distinct n-grams to their ranges for lookup, which
gives identical results.

A word is keyed by a 64-bit hash. A *phrase* (an n-gram with n > 1) is keyed by its range and a 32-bit fingerprint. This
halves the shuffle size, and because ranges are bounded in size, collisions are far rarer than filter false positives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.llm.batches import (
    GOLDEN,
    lengths_to_offsets,
    pack,
    assign_ranges,
    unique_with_offsets,
    mix_hash,
    split_words,
    iter_text_chunks,
    unpack,
    hash_windows,
    hash_words,
)
from kinrank.llm.text import prepare_texts_for_arrow
from kinrank.session import materialise

# Bytes of training text per hash range. This bounds the memory of the task that builds the range's filter.
RANGE_BYTES = 16 << 20
MIN_RANGES = 64

# Number of text chunks whose counts are pre-aggregated before the shuffle.
CHUNKS_PER_COUNT_BATCH = 4

# Tasks holding the broadcast model have less memory for intermediate arrays, so they use smaller chunks.
SCORING_CHUNK_FRACTION = 1 / 8

# Bits set per entry. They all fall in one 64-bit word, so a probe needs a single memory read.
NUM_HASH_BITS = 5

# Hash of the boundary token, which ends a text and also serves as the context of its first word.
BOUNDARY_HASH = GOLDEN

# Smoothing: for a context seen c times, the lower-order estimate gets a pseudo-count of PRIOR_COUNT + PRIOR_SHARE * c.
PRIOR_COUNT, PRIOR_SHARE = 32.0, 1.0

COUNTS_SCHEMA = "range bigint, words binary, phrases binary, word_counts binary, phrase_counts binary"
LOOKUP_REQUEST_SCHEMA = "block bigint, range bigint, words binary, phrases binary"
LOOKUP_RESPONSE_SCHEMA = "block bigint, range bigint, counts binary, word_levels binary, phrase_levels binary"
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Most word counts fit in one byte. Words that overflow it are also listed in frequent_words, with their excess counts.
MODEL_ARRAY_DTYPES = {
    "words": np.uint64,
    "counts": np.uint8,
    "frequent_words": np.uint64,
    "excess": np.int64,
    "filter": np.uint64,
}
MAX_BYTE_COUNT = 255
MODEL_SCHEMA = ", ".join(
    [
        "range bigint, n_tokens bigint",
        *(f"{name} binary" for name in MODEL_ARRAY_DTYPES),
    ]
)


class ModelShape(NamedTuple):
    """Model metadata: n-gram order, number of hash ranges, and total and distinct training token counts."""

    order: int
    n_ranges: int
    n_tokens: int
    n_distinct: int


class _LookupResult(NamedTuple):
    """The result of a model lookup: exact word counts, and filter levels for both words and phrases."""

    counts: np.ndarray
    word_levels: np.ndarray
    phrase_levels: np.ndarray


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model: a DataFrame with ``MODEL_SCHEMA``, its shape, and its in-memory size in bytes."""

    ranges: DataFrame
    shape: ModelShape
    n_bytes: int

    def score(self, docs: DataFrame, max_broadcast_bytes: int = 256 << 20) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities per document.

        ``score`` comes from the smoothed n-gram model, and ``base_score`` from exact unigram counts with add-one
        smoothing. Null or empty text is scored as just the end token. Duplicate rows and rows with a null id are each
        scored, other columns are ignored, and empty input gives empty output. ``max_broadcast_bytes`` only selects the
        execution strategy and never affects the results.
        """
        texts = prepare_texts_for_arrow(docs)
        return (
            self._score_in_place(texts)
            if self.n_bytes <= max_broadcast_bytes
            else self._score_by_ranges(texts)
        )

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        shape = self.shape
        broadcast_tables = texts.sparkSession.sparkContext.broadcast(
            _concat_ranges(self.ranges.toLocalIterator(True))
        )

        def score_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, SCORING_CHUNK_FRACTION):
                yield _score_chunk(
                    chunk,
                    shape,
                    partial(_look_up, broadcast_tables.value, shape.n_ranges),
                )

        scored = materialise(texts.mapInArrow(score_chunks, SCORES_SCHEMA))
        broadcast_tables.destroy()
        return scored

    def _score_by_ranges(self, texts: DataFrame) -> DataFrame:
        shape = self.shape

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                    keys, _ = _ngram_keys(
                        _deserialize_batch(rows)["text"], shape.order, shape.n_ranges
                    )
                    key_columns, _, _ = _partition_by_range(
                        _count_keys(keys[0])[0],
                        _count_keys(keys[1:].ravel())[0],
                        shape.n_ranges,
                    )
                    yield pa.record_batch(
                        {
                            "block": np.full(len(key_columns["range"]), block_id),
                            **key_columns,
                        }
                    )

        def serve_requests(requests: pa.Table, model_range: pa.Table) -> pa.Table:
            words, word_bounds = unpack(requests["words"], np.uint64)
            phrases, phrase_bounds = unpack(requests["phrases"], np.uint32)
            ranges = np.repeat(
                requests["range"].to_numpy().view(np.uint64), np.diff(phrase_bounds)
            )
            result = _look_up(
                _concat_ranges(model_range.to_pylist()),
                shape.n_ranges,
                words,
                ranges << 32 | phrases,
            )
            packed = map(pack, result, (word_bounds, word_bounds, phrase_bounds))
            return pa.table(
                [requests["block"], requests["range"], *packed],
                ["block", "range", *_LookupResult._fields],
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses, dtypes = responses.sort_by("range"), (
                np.int64,
                np.uint8,
                np.uint8,
            )
            result = _LookupResult(
                *(
                    unpack(responses[name], dtype)[0]
                    for name, dtype in zip(_LookupResult._fields, dtypes)
                )
            )
            return pa.table(
                _score_chunk(
                    _deserialize_batch(block["rows"][0]),
                    shape,
                    lambda words, phrases: result,
                )
            )

        # Responses are matched to a block's keys by position. Sort so that a retried task produces the same blocks.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        # Request building and scoring reuse this shuffle, so the texts are written only once.
        blocks = sorted_texts.mapInArrow(
            _zipped_blocks, "block bigint, rows binary"
        ).repartition("block")

        # When the input is larger than the training corpus, salt the requests and replicate each range to spread load.
        n_salts = max(
            1, round(_total_text_bytes(texts) / (shape.n_ranges * RANGE_BYTES))
        )
        requests = blocks.mapInArrow(build_requests, LOOKUP_REQUEST_SCHEMA).withColumn(
            "lane", F.pmod(F.hash("block"), F.lit(n_salts))
        )
        replicas = self.ranges.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        cogrouped = requests.groupBy("range", "lane").cogroup(
            replicas.groupBy("range", "lane")
        )
        responses = cogrouped.applyInArrow(serve_requests, LOOKUP_RESPONSE_SCHEMA)
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, SCORES_SCHEMA)
        )


def fit_language_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 12
) -> BloomLanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in the full text of every document.

    Tokens are ASCII-lowercased words plus one end token per text, including null and empty texts. Duplicate rows are
    counted each time they occur. With 12 bits per entry, the false positive rate is about 1% per probe. A model fitted
    on empty input has an empty vocabulary and assigns every text a log probability of 0.
    """
    if order < 1 or bits_per_entry < 8:
        raise ValueError("order must be at least 1, and bits_per_entry at least 8")
    texts = prepare_texts_for_arrow(docs).select("text")
    n_ranges = max(MIN_RANGES, math.ceil(_total_text_bytes(texts) / RANGE_BYTES))

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_chunks = (chunk["text"] for chunk in iter_text_chunks(batches))
        while chunk_group := list(islice(text_chunks, CHUNKS_PER_COUNT_BATCH)):
            yield _count_by_range(chunk_group, order, n_ranges)

    def build_range(partial_counts: pa.Table) -> pa.Table:
        words, counts = _merge_counts(
            partial_counts["words"], np.uint64, partial_counts["word_counts"]
        )
        phrases, phrase_counts = _merge_counts(
            partial_counts["phrases"], np.uint32, partial_counts["phrase_counts"]
        )
        bloom_filter = build_filter(
            np.append(words, phrases), np.append(counts, phrase_counts), bits_per_entry
        )
        is_frequent = counts > MAX_BYTE_COUNT
        row = {
            "range": partial_counts["range"][0].as_py(),
            "n_tokens": int(counts.sum()),
            "words": words.tobytes(),
            "counts": np.minimum(counts, MAX_BYTE_COUNT).astype(np.uint8).tobytes(),
            "frequent_words": words[is_frequent].tobytes(),
            "excess": (counts[is_frequent] - MAX_BYTE_COUNT).tobytes(),
            "filter": bloom_filter.tobytes(),
        }
        return pa.Table.from_pylist([row])

    ranges = materialise(
        texts.mapInArrow(count_chunks, COUNTS_SCHEMA)
        .groupBy("range")
        .applyInArrow(build_range, MODEL_SCHEMA)
    )
    totals = ranges.agg(
        F.sum("n_tokens"),
        F.sum(F.length("counts")),
        F.sum(sum(map(F.length, MODEL_ARRAY_DTYPES))),
    ).first()
    n_tokens, n_distinct, n_bytes = (total or 0 for total in totals)
    return BloomLanguageModel(
        ranges, ModelShape(order, n_ranges, n_tokens, n_distinct), n_bytes
    )


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words, inserting each key at ``1 + floor(log2(count))`` levels."""
    levels = np.frexp(counts)[1]
    words = np.zeros(math.ceil(int(levels.sum()) * bits_per_entry / 64), np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_filter_slots_and_masks(keys, level, len(words)))
    return words


def probe_filter(
    words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Count the consecutive levels each key matches in its own filter, the ``sizes`` words at offset ``starts``."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(sizes)
    for level in range(1, 64):
        slots, masks = _filter_slots_and_masks(
            keys[active], level, sizes[active].astype(np.uint64)
        )
        active = active[(words[starts[active] + slots] & masks) == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def _filter_slots_and_masks(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_hash(keys + np.uint64(level * GOLDEN % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(NUM_HASH_BITS):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return assign_ranges(hashes, n_words), masks


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _ngram_keys(
    texts: pa.Array, order: int, n_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram keys and the offsets delimiting each text's tokens.

    Row ``n - 1`` holds the key of the n-gram ending at each token. The upper 32 bits of a phrase key are its range.
    Each text is padded with a boundary token at both ends. Keys of n-grams that start before their text are invalid.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    bounds = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)) + 2)
    tokens = np.full(bounds[-1], BOUNDARY_HASH, np.uint64)
    tokens[np.arange(len(text_indices)) + 2 * text_indices + 1] = hash_words(words)
    hashes_by_order = (
        np.roll(hash_windows(tokens, n), n - 1) for n in range(2, order + 1)
    )
    phrases = (
        assign_ranges(hashes, n_ranges).view(np.uint64) << 32 | hashes.astype(np.uint32)
        for hashes in hashes_by_order
    )
    return np.stack([tokens, *phrases]), bounds


def _history_lengths(bounds: np.ndarray) -> np.ndarray:
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _extract_occurrence_keys(
    texts: pa.Array, order: int, n_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all tokens and of all phrases that lie within a single text."""
    keys, bounds = _ngram_keys(texts, order, n_ranges)
    history_lengths = _history_lengths(bounds)
    return (
        keys[0, history_lengths > 0],
        keys[1:][history_lengths >= np.arange(1, order)[:, None]],
    )


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    distinct, bounds = unique_with_offsets(keys)
    return distinct, np.diff(bounds.astype(np.uint32))


def _merge_counts(
    keys: pa.ChunkedArray, kind: type, counts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed partial counts, returning the distinct keys and their total counts."""
    distinct, inverse = np.unique(unpack(keys, kind)[0], return_inverse=True)
    return distinct, np.bincount(inverse, unpack(counts, np.uint32)[0]).astype(np.int64)


def _partition_by_range(
    words: np.ndarray, phrases: np.ndarray, n_ranges: int
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Pack sorted keys into one row per non-empty range, returning the columns and the word and phrase offsets."""
    range_ids = assign_ranges(words, n_ranges), (phrases >> 32).view(np.int64)
    ranges = np.union1d(*(unique_with_offsets(ids)[0] for ids in range_ids))
    word_bounds, phrase_bounds = (
        ids.searchsorted(np.append(ranges, n_ranges)) for ids in range_ids
    )
    packed_keys = {
        "words": pack(words, word_bounds),
        "phrases": pack(phrases.astype(np.uint32), phrase_bounds),
    }
    return {"range": ranges, **packed_keys}, word_bounds, phrase_bounds


def _count_by_range(
    chunks: list[pa.Array], order: int, n_ranges: int
) -> pa.RecordBatch:
    occurrences = zip(
        *(_extract_occurrence_keys(texts, order, n_ranges) for texts in chunks)
    )
    (words, word_counts), (phrases, phrase_counts) = (
        _count_keys(np.concatenate(keys)) for keys in occurrences
    )
    key_columns, word_bounds, phrase_bounds = _partition_by_range(
        words, phrases, n_ranges
    )
    count_columns = {
        "word_counts": pack(word_counts, word_bounds),
        "phrase_counts": pack(phrase_counts, phrase_bounds),
    }
    return pa.record_batch({**key_columns, **count_columns})


def _zipped_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each text chunk to one row with a block id, using zstd to compress better than the shuffle codec."""
    for block_id, chunk in enumerate(
        iter_text_chunks(batches), TaskContext.get().partitionId() << 32
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"block": [block_id], "rows": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_batch(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _concat_ranges(rows: Iterable[Mapping]) -> dict[str, bytearray]:
    """Concatenate model rows into flat arrays ordered by range, which also keeps the word hashes sorted."""
    tables = {name: bytearray() for name in ("range", "size", *MODEL_ARRAY_DTYPES)}
    rows = sorted(rows, key=lambda row: -row["range"])
    while rows:
        row = rows.pop()
        tables["range"] += np.int64(row["range"]).tobytes()
        tables["size"] += np.int64(len(row["filter"]) // 8).tobytes()
        for name in MODEL_ARRAY_DTYPES:
            tables[name] += row[name]
    return tables


def _look_up(
    tables: Mapping[str, bytearray],
    n_ranges: int,
    words: np.ndarray,
    phrases: np.ndarray,
) -> _LookupResult:
    ranges, sizes = (
        np.frombuffer(tables[name], np.int64) for name in ("range", "size")
    )
    vocab, counts, frequent_words, excess, filters = (
        np.frombuffer(tables[name], dtype) for name, dtype in MODEL_ARRAY_DTYPES.items()
    )

    def probe_levels(keys: np.ndarray, range_ids: np.ndarray) -> np.ndarray:
        starts = _lookup_or_zero(ranges, lengths_to_offsets(sizes), range_ids)
        return probe_filter(
            filters, keys, starts, _lookup_or_zero(ranges, sizes, range_ids)
        )

    return _LookupResult(
        counts=_lookup_or_zero(vocab, counts, words)
        + _lookup_or_zero(frequent_words, excess, words),
        word_levels=probe_levels(words, assign_ranges(words, n_ranges)),
        phrase_levels=probe_levels(
            phrases & 0xFFFFFFFF, (phrases >> 32).view(np.int64)
        ),
    )


def _lookup_or_zero(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(query_keys), np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], 0)


def _score_chunk(
    chunk: pa.RecordBatch,
    shape: ModelShape,
    lookup_fn: Callable[[np.ndarray, np.ndarray], _LookupResult],
) -> pa.RecordBatch:
    """Score a chunk of texts, calling ``lookup_fn`` with its distinct word and phrase keys in ascending order."""
    keys, bounds = _ngram_keys(chunk["text"], shape.order, shape.n_ranges)
    words, word_inverse = np.unique(keys[0], return_inverse=True)
    phrases, phrase_inverse = np.unique(keys[1:], return_inverse=True)
    result = lookup_fn(words, phrases)
    levels = np.vstack(
        [result.word_levels[word_inverse], result.phrase_levels[phrase_inverse]]
    )
    return _compute_scores(
        chunk["doc_id"], bounds, result.counts[word_inverse], levels, shape
    )


def _compute_scores(
    ids: pa.Array,
    bounds: np.ndarray,
    exact: np.ndarray,
    levels: np.ndarray,
    shape: ModelShape,
) -> pa.RecordBatch:
    """Sum each text's log probabilities, given the exact count of every token and the levels of its n-grams."""
    history_lengths = _history_lengths(bounds)
    # Decode each level to the midpoint of its count bucket.
    counts = np.append(0, 1.5 * 2.0 ** np.arange(63) - 0.5)[levels]
    denominator = shape.n_tokens + shape.n_distinct + 1

    ngram_counts = np.minimum(counts[0], shape.n_tokens)
    probability = (ngram_counts + 1) / denominator
    for context_length in range(1, shape.order):
        context_counts = np.where(
            history_lengths >= context_length, np.roll(ngram_counts, 1), 0
        )
        # An n-gram cannot be more frequent than its prefix or suffix, so capping its count fixes many false positives.
        ngram_counts = np.minimum(
            counts[context_length], np.minimum(context_counts, ngram_counts)
        )
        prior = PRIOR_COUNT + PRIOR_SHARE * context_counts
        probability = (ngram_counts + prior * probability) / (context_counts + prior)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(history_lengths > 0, values, 0), bounds[:-1])

    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": np.diff(bounds) - 1,
            "n_known": sum_per_text(exact > 0),
            "base_score": sum_per_text(np.log10((exact + 1) / denominator)),
            "score": sum_per_text(np.log10(probability)),
        }
    )
