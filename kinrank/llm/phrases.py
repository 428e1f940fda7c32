"""Frequent phrase mining by sampling and verification (Toivonen, 1996), and collocation ranking.

A phrase can only be frequent if both its *subphrases* are: the phrase without its last word, and without its first.

1. Mine a sample of the documents with a lowered threshold to generate candidate phrases.
2. Make one pass over all documents to get exact counts for every phrase whose subphrases are candidates. This covers
   the candidates and their *negative border*, which includes all single words. The border is never materialised, as it
   contains every pair of candidate words; occurrences are identified by their subphrases instead.
3. A border phrase that turns out to be frequent is a *failure*, since its extensions have not been counted. Count only
   those extensions in another pass, and repeat until there are no failures. This takes at most one pass per word.

Candidates are broadcast to tasks as a Bloom filter of bounded size. False positives only cause extra phrases to be
counted, and counts are keyed by the phrase bytes, so the result is exact regardless of the sample and the filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.llm.batches import (
    GOLDEN,
    pack,
    assign_ranges,
    unique_with_offsets,
    mix_hash,
    iter_text_chunks,
    unpack,
    hash_words,
)
from kinrank.llm.text import limit_arrow_batch_size
from kinrank.operators.joins import lookup_join
from kinrank.operators.ranking import first_n
from kinrank.session import materialise, temporary_scratch

UNKNOWN_LANGUAGE = "und"

# BREAKS split text into segments, which phrases never cross. BLANKS separate the words within a segment.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

# Bytes of input text per phrase hash range. Bounds the number of distinct phrases that one task aggregates.
RANGE_BYTES = 8 << 20

# A task merges its buffered partial counts whenever there are more than this many.
PENDING_COUNTS = 1 << 20

# Bloom filter sizing: about one 64-bit word per PHRASES_PER_WORD phrases, capped. Each phrase sets bits in one word.
PHRASES_PER_WORD, BITS_PER_PHRASE = 4, 4
MAX_FILTER_WORDS = 1 << 21

# Fan-in of the per-language top-N: the top phrases of this many buckets are merged into one bucket of the next round.
PILES_PER_MERGE = 64

BUCKET_SCHEMA = "lang string, range bigint, phrases binary, counts binary"
COUNTS_SCHEMA = "lang string, phrase string, count bigint"


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Mining settings. A phrase of up to ``max_words`` is frequent if it occurs ``min_count`` times in a language.

    ``sample_rate`` is the fraction of documents sampled, and ``lowering`` scales down the sample's threshold. These
    two and ``seed`` affect how the work is divided between passes, but not the result.
    """

    min_count: int = 10
    max_words: int = 3
    sample_rate: float = 0.2
    lowering: float = 0.8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or not 0 <= self.sample_rate <= 1:
            raise ValueError(
                f"min_count must be 1 or more, max_words 2 or more, and sample_rate a share in {self}"
            )


def mine_frequent_phrases(
    docs: DataFrame, settings: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Return the exact frequent phrases in ``(lang, text)`` as ``(lang, phrase, count, n_words, found_in_pass)``.

    ASCII letters are lowercased, the words of a phrase are joined by a single space, and overlapping occurrences are
    all counted. The empty phrase occurs before every word, so its count is the language's total word count.

    A null language becomes ``und``, and null or empty text has no words. Text is never truncated, duplicate rows are
    each counted, other columns are ignored, and empty input returns no phrases.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    lang = F.nvl(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = docs.select(lang, F.col("text").cast("string"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    filters, pass_results = [], []
    with temporary_scratch(spark) as materialise_result:
        try:
            candidates = materialise(_generate_candidates(texts, n_bytes, settings))
            while True:
                filters.append(
                    spark.sparkContext.broadcast(
                        _build_bloom_filter(candidates, settings.max_words)
                    )
                )
                new_phrases = materialise(
                    _count_phrases(
                        texts,
                        n_bytes,
                        settings.max_words,
                        settings.min_count,
                        tuple(filters),
                    )
                )
                pass_results.append(
                    new_phrases.withColumn("found_in_pass", F.lit(len(filters)))
                )
                frequent = reduce(DataFrame.union, pass_results)
                if (
                    _filter_extensible(new_phrases, settings)
                    .join(candidates, ["lang", "phrase"], "left_anti")
                    .isEmpty()
                ):
                    return materialise_result(frequent)
                candidates = _filter_extensible(frequent, settings)
        finally:
            for broadcast in filters:
                broadcast.destroy()


def rank_collocations(
    frequent: DataFrame, n: int = 2000, absorbed_percent: int = 50
) -> DataFrame:
    """Return the top ``n`` collocations per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    ``frequent`` is the output of ``mine_frequent_phrases``. A phrase of two or more words occurs ``a`` times in a
    language with ``n`` words in total. Splitting it in two gives phrases that occur ``l`` and ``r`` times, and
    ``score`` is the minimum of ``floor(1000000 * a * a / (l * r))`` over all splits, computed exactly. If splits tie,
    the first is used. A phrase is excluded if any single longer phrase containing it has at least ``absorbed_percent``
    of its count. Ranking ties are broken by higher count, then by the byte order of the phrase.
    """
    subphrases = F.expr(
        "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    )
    extension_counts = frequent.filter(F.col("n_words") > 2).select(
        "lang", "count", F.explode(subphrases).alias("phrase")
    )
    # Checking one-word extensions is enough: no longer phrase containing a given phrase can be more frequent.
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("held")
    )
    scored = _find_weakest_splits(frequent).join(
        max_extension_counts, ["lang", "phrase"], "left"
    )
    eligible = scored.filter(
        F.isnull("held") | (100 * F.col("held") < absorbed_percent * F.col("a"))
    )

    totals = frequent.filter(F.col("n_words") == 0).select(
        "lang", F.col("count").alias("n")
    )
    top_phrases = _top_n_per_language(materialise(eligible), n).join(totals, "lang")
    return top_phrases.select(
        "lang",
        F.col("rnk").cast("long").alias("rank"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def _find_weakest_splits(frequent: DataFrame) -> DataFrame:
    splits = frequent.filter(F.col("n_words") > 1).selectExpr(
        "*", "explode(sequence(1, n_words - 1)) as k"
    )
    splits = splits.selectExpr(
        "lang",
        "phrase",
        "count as a",
        "k",
        "substring_index(phrase, ' ', k) as l_part",
        "substring_index(phrase, ' ', k - n_words) as r_part",
    )
    with_counts = splits
    for side in "lr":
        part_counts = frequent.select(
            "lang", F.col("phrase").alias(f"{side}_part"), F.col("count").alias(side)
        )
        with_counts = lookup_join(
            with_counts,
            part_counts,
            ["lang", f"{side}_part"],
            "inner",
            keys_as_in=splits,
        )
    score = F.expr(
        "(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)"
    ).alias("score")
    weakest = with_counts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _top_n_per_language(scored: DataFrame, n: int) -> DataFrame:
    """Select the top ``n`` in rounds, so no task ranks more than about ``PILES_PER_MERGE * n`` phrases per language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    n_buckets = math.ceil(scored.count() / max(n, 1))
    while (n_buckets := math.ceil(n_buckets / PILES_PER_MERGE)) > 1:
        bucketed = scored.withColumn(
            "pile", F.pmod(F.xxhash64(F.lit(n_buckets), "phrase"), F.lit(n_buckets))
        )
        scored = first_n(bucketed, n, ["lang", "pile"], order).drop("pile", "rnk")
    return first_n(scored, n, ["lang"], order)


def _generate_candidates(
    texts: DataFrame, n_bytes: int, settings: PhraseMiningConfig
) -> DataFrame:
    """Mine candidates from a sample. Maximum-length phrases are skipped, as they are counted via their subphrases."""
    sample_hash = F.pmod(F.xxhash64(F.lit(settings.seed), "text"), F.lit(1 << 32))
    sample = texts.filter(sample_hash < settings.sample_rate * (1 << 32))
    threshold = max(
        1, math.ceil(settings.lowering * settings.sample_rate * settings.min_count)
    )
    return _filter_extensible(
        _count_phrases(
            sample, settings.sample_rate * n_bytes, settings.max_words - 1, threshold
        ),
        settings,
    )


def _filter_extensible(phrases: DataFrame, settings: PhraseMiningConfig) -> DataFrame:
    return phrases.filter(F.col("n_words").between(1, settings.max_words - 1)).select(
        "lang", "phrase"
    )


def _count_phrases(
    texts: DataFrame,
    n_bytes: float,
    max_words: int,
    min_count: int,
    filters: Sequence[Broadcast] = (),
) -> DataFrame:
    """Count phrases whose subphrases are both in the last filter but not both in an earlier one; keep the frequent.

    With no filters, all phrases are counted. Each chunk of text is pre-aggregated on the map side, so even the most
    common word is shuffled only once per chunk.
    """
    n_ranges = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / RANGE_BYTES),
    )

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, lang_texts in _iter_texts_by_language(batches):
            yield _bucket_counts_by_range(
                _TokenizedTexts.of(lang, lang_texts, max_words),
                [bc.value for bc in filters],
                n_ranges,
            )

    def aggregate_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for counts in (
            _merge_counts(batches).filter(pc.field("count") >= min_count).to_batches()
        ):
            phrases = counts["phrase"].view(pa.string())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(key[1], len(counts)),
                    "phrase": phrases,
                    "count": counts["count"],
                }
            )

    partial_counts = texts.mapInArrow(count_chunks, BUCKET_SCHEMA).repartition(
        n_ranges, "range", "lang"
    )
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return (
        partial_counts.groupBy("range", "lang")
        .applyInArrow(aggregate_counts, COUNTS_SCHEMA)
        .withColumn("n_words", n_words)
    )


def _build_bloom_filter(phrases: DataFrame, max_words: int) -> np.ndarray:
    """Build a Bloom filter of the phrases on the executors, collecting only its 64-bit words to the driver."""
    n_words = min(max(1, phrases.count() // PHRASES_PER_WORD), MAX_FILTER_WORDS)

    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, lang_texts in _iter_texts_by_language(batches):
            keys = _TokenizedTexts.of(lang, lang_texts, max_words).keys_of_pieces()
            yield pa.record_batch(
                {
                    "word": assign_ranges(keys, n_words),
                    "bits": _bloom_masks(keys).view(np.int64),
                }
            )

    masks = phrases.toDF("lang", "text").mapInArrow(
        compute_masks, "word bigint, bits bigint"
    )
    merged = masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bitset.view(np.uint64)


def _bloom_masks(keys: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or,
        (np.uint64(1) << ((keys >> 6 * i) & 63) for i in range(BITS_PER_PHRASE)),
    )


def _might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = _bloom_masks(keys)
    return words[assign_ranges(keys, len(words))] & masks == masks


def _iter_texts_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for chunk in iter_text_chunks(batches):
        for lang in chunk["lang"].unique():
            yield lang.as_py(), chunk["text"].filter(pc.equal(chunk["lang"], lang))


class _TokenizedTexts(NamedTuple):
    """The concatenated words of a batch of texts in one language.

    ``pieces`` holds each word's segment ID. ``keys[k][i]`` is the hash of the ``k + 1`` words starting at word ``i``.
    """

    lang: str
    words: pa.DictionaryArray
    pieces: np.ndarray
    keys: list[np.ndarray]

    @classmethod
    def of(cls, lang: str, texts: pa.Array, max_words: int) -> _TokenizedTexts:
        data, text_offsets = unpack(pc.ascii_lower(texts), np.uint8)
        byte_class_table = bytes(
            2 if byte in BREAKS else 1 if byte in BLANKS else 0 for byte in range(256)
        )
        byte_classes = np.frombuffer(
            data.tobytes().translate(byte_class_table), np.uint8
        )
        in_word = byte_classes == 0
        is_boundary = np.append(True, ~in_word)
        is_boundary[text_offsets] = True
        word_bytes = data[in_word]
        words = pack(
            word_bytes,
            np.append(np.flatnonzero(is_boundary[:-1][in_word]), len(word_bytes)),
        ).dictionary_encode()

        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        breaks = np.append(np.flatnonzero(byte_classes == 2), text_offsets)
        segment_ids = np.bincount(
            np.searchsorted(starts, breaks), minlength=len(starts) + 1
        )[:-1].cumsum()
        keys = [
            mix_hash(
                hash_words(words) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
            )
        ]
        for k in range(1, max_words):
            keys.append(mix_hash(keys[-1][:-1] * GOLDEN + keys[0][k:]))
        return cls(lang, words, segment_ids, keys)

    def keys_of_pieces(self) -> np.ndarray:
        """Return the hash of each whole segment, in no particular order."""
        offsets = unique_with_offsets(self.pieces)[1]
        return np.concatenate(
            [
                keys[offsets[:-1][np.diff(offsets) == k + 1]]
                for k, keys in enumerate(self.keys)
            ]
        )

    def occurrences(self, length: int, filters: Sequence[np.ndarray]) -> np.ndarray:
        """Return the start indices of ``length``-word phrases whose subphrase pair matches only the last filter."""
        if length == 1:
            return np.arange(len(self.words) if len(filters) <= 1 else 0)
        starts = np.flatnonzero(self.pieces[: 1 - length] == self.pieces[length - 1 :])
        subphrase_keys = self.keys[length - 2]
        for passes_ago, bloom_filter in enumerate(reversed(filters)):
            has_subphrases = _might_contain(bloom_filter, subphrase_keys[starts])
            has_subphrases[has_subphrases] = _might_contain(
                bloom_filter, subphrase_keys[starts[has_subphrases] + 1]
            )
            starts = starts[~has_subphrases if passes_ago else has_subphrases]
        return starts

    def count(self, length: int, starts: np.ndarray) -> pa.RecordBatch:
        """Return the distinct phrases beginning at ``starts``, newline-terminated, with their counts and hashes."""
        word_ids = self.words.indices.to_numpy()
        phrase_ids = word_ids[starts]
        for k in range(1, length):
            pair_ids = (
                phrase_ids.astype(np.int64) * len(self.words.dictionary)
                + word_ids[starts + k]
            )
            phrase_ids = pa.array(pair_ids).dictionary_encode().indices.to_numpy()
        counts = np.bincount(phrase_ids)
        phrase_starts = np.empty(len(counts), np.int64)
        phrase_starts[phrase_ids] = starts
        words = (
            self.words.dictionary.take(word_ids[phrase_starts + k])
            for k in range(length)
        )
        phrases = pc.binary_join_element_wise(
            pc.binary_join_element_wise(*words, b" "), b"", b"\n"
        )
        return pa.record_batch(
            {
                "phrase": phrases,
                "count": counts,
                "key": self.keys[length - 1][phrase_starts],
            }
        )


def _bucket_counts_by_range(
    words: _TokenizedTexts, filters: Sequence[np.ndarray], n_ranges: int
) -> pa.RecordBatch:
    """Count the phrases in one chunk and pack the counts into one row per hash range."""
    count_batches = [
        words.count(length, words.occurrences(length, filters))
        for length in range(1, len(words.keys) + 1)
    ]
    if len(filters) == 1:
        count_batches.append(
            pa.record_batch([[b"\n"], [len(words.words)], [0]], count_batches[0].schema)
        )
    counts = pa.concat_batches(count_batches)
    range_ids = assign_ranges(counts["key"].to_numpy(), n_ranges)
    order = np.argsort(range_ids.astype(np.min_scalar_type(n_ranges)), kind="stable")
    ranges, range_offsets = unique_with_offsets(range_ids[order])
    phrase_bytes, phrase_offsets = unpack(counts["phrase"].take(order), np.uint8)
    return pa.record_batch(
        {
            "lang": pa.repeat(words.lang, len(ranges)),
            "range": ranges,
            "phrases": pack(phrase_bytes, phrase_offsets[range_offsets]),
            "counts": pack(
                counts["count"].to_numpy().astype(np.uint32)[order], range_offsets
            ),
        }
    )


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Sum streamed partial counts into ``(phrase, count)``. Memory use scales with the number of distinct phrases."""

    def sum_by_phrase(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("phrase", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(["phrase", "count"])

    buffered, n_pending = [], 0
    for batch in batches:
        phrases = pc.split_pattern(
            pc.binary_slice(batch["phrases"], 0, -1), b"\n"
        ).flatten()
        buffered.append(
            pa.table(
                {
                    "phrase": phrases,
                    "count": unpack(batch["counts"], np.uint32)[0].astype(np.int64),
                }
            )
        )
        n_pending += len(phrases)
        if n_pending > PENDING_COUNTS:
            buffered, n_pending = [sum_by_phrase(buffered)], 0
    return sum_by_phrase(buffered)
