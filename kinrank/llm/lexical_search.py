"""Index-free ranked lexical search that scans the documents with an automaton (Aho and Corasick, 1975).

The terms of the query items are compiled into one automaton, each padded with a space on both sides so that only whole
terms match. The automaton is broadcast and scans each partition of the texts twice. The first scan computes document
frequencies. The second computes term frequencies, maps each match to the items containing that term, and sums a BM25
score (Robertson and Zaragoza, 2009) using integer arithmetic.

Texts are never shuffled. Each task emits one count per term in the first scan, and its top documents per item in the
second. Items are processed in bounded-size blocks, each with its own automaton and scans.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.llm.batches import lengths_to_offsets, iter_text_chunks, unpack
from kinrank.llm.text import prepare_texts_for_arrow
from kinrank.operators.ordering import with_running_totals
from kinrank.operators.ranking import first_n
from kinrank.session import materialise, temporary_scratch

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The same rule for UTF-8 bytes: lowercase A to Z and replace every non-term byte with a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Limit on the bytes of terms in a block, excluding its last item. The automaton needs 40 times as much memory.
BLOCK_BYTES = 1 << 20

# Documents are scored in slices of at most this many (document, item term) pairs.
SLICE_PAIRS = 1 << 21


@dataclass(frozen=True)
class RankingConfig:
    """The number of results per item and the BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    n: int = 10
    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.n < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"n must be at least 1, k1 at least 0, and b from 0 to 100 percent in {self}"
            )


def search(
    docs: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top documents scoring above 0 for each item ``(item_id, text)``.

    Let ``N`` be the number of documents with at least one term, ``L`` their total term count, and ``df`` a term's
    document frequency. The term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms has
    length norm ``m = 100 - b + b * n * N div L``, and scores ``weight * (10**9 * tf div (1000 * tf + k1 * m))`` for each
    distinct item term that it contains ``tf`` times. Ties are broken by ascending ``doc_id``, with nulls last.

    Null or empty texts have no terms, and long texts are not truncated. Every document row is counted and ranked,
    including duplicates. Item rows with the same id, including a null id, are merged into one item. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    texts = prepare_texts_for_arrow(docs)
    with temporary_scratch(docs.sparkSession) as materialise_outside:
        item_blocks = _assign_blocks(items)
        block_ids = [
            block for (block,) in item_blocks.select("block").distinct().collect()
        ] or [0]
        block_results = [
            _search_block(texts, item_blocks.filter(F.col("block") == block), ranking)
            for block in block_ids
        ]
        results = reduce(DataFrame.union, block_results).join(
            item_blocks.select("item", "item_id"), "item"
        )
        return materialise_outside(
            results.select("item_id", F.col("rnk").alias("rank"), "doc_id", "score")
        )


class TermMatches(NamedTuple):
    """Parallel arrays of the text index, term id and term frequency of each match in a batch of texts."""

    docs: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


class TermAutomaton(NamedTuple):
    """An automaton that matches item terms in texts, with an inverted index from terms to items.

    It is broadcast as a plain tuple so that workers can deserialise it without this package.
    """

    patterns: ahocorasick.Automaton
    items: np.ndarray
    item_bounds: np.ndarray
    n_items: int
    n_terms: int

    @classmethod
    def of(cls, item_terms: pa.ListArray) -> TermAutomaton:
        """Build the automaton from each item's list of distinct terms."""
        terms = item_terms.flatten().cast(pa.binary()).dictionary_encode()
        term_ids = terms.indices.to_numpy()
        patterns = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms.dictionary.to_pylist()):
            patterns.add_word(_decode_and_pad(term), term_id)
        patterns.make_automaton()
        items = pc.list_parent_indices(item_terms).to_numpy()[
            np.argsort(term_ids, kind="stable")
        ]
        return cls(
            patterns,
            items,
            lengths_to_offsets(np.bincount(term_ids)),
            len(item_terms),
            len(terms.dictionary),
        )

    def scan(self, texts: pa.Array) -> tuple[TermMatches, np.ndarray]:
        """Return the term matches and each text's total term count, including unmatched terms."""
        data, offsets = unpack(texts, np.uint8)
        normalized = data.tobytes().translate(NORMALIZATION_TABLE)
        term_ids = [
            self._outputs(normalized[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        doc_indices = np.repeat(np.arange(len(texts)), list(map(len, term_ids)))
        pairs, frequencies = np.unique(
            doc_indices << 32 | np.concatenate([doc_indices[:0], *term_ids]),
            return_counts=True,
        )

        at_boundary = np.append(True, np.frombuffer(normalized, np.uint8) == 0x20)
        in_term = ~at_boundary[1:]
        at_boundary[offsets] = True
        lengths = np.diff(
            np.searchsorted(np.flatnonzero(at_boundary[:-1] & in_term), offsets)
        )
        return TermMatches(pairs >> 32, pairs & 0xFFFFFFFF, frequencies), lengths

    def sum_by_item(
        self, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Return a document-by-item matrix of sums, adding each value to every item that contains its term."""
        fan_out = np.diff(self.item_bounds)[terms]
        positions = np.repeat(
            self.item_bounds[terms] - lengths_to_offsets(fan_out)[:-1], fan_out
        ) + np.arange(fan_out.sum())
        sums = np.zeros(n_docs * self.n_items, np.int64)
        np.add.at(
            sums,
            np.repeat(docs * self.n_items, fan_out) + self.items[positions],
            np.repeat(values, fan_out),
        )
        return sums.reshape(n_docs, self.n_items)

    def _outputs(self, normalized: bytes) -> np.ndarray:
        matches = (
            self.patterns.iter(_decode_and_pad(normalized)) if self.n_terms else ()
        )
        return np.fromiter(map(itemgetter(1), matches), np.int64)


class _CorpusStats(NamedTuple):
    """Corpus-level statistics needed for BM25 scoring."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def term_scores(
        self, matches: TermMatches, lengths: np.ndarray, ranking: RankingConfig
    ) -> np.ndarray:
        # Use Python integers so that this product cannot overflow on a large corpus.
        scaled_lengths = [
            ranking.b_percent * length * self.n_docs // max(self.n_terms, 1)
            for length in lengths.tolist()
        ]
        length_norms = 100 - ranking.b_percent + np.array(scaled_lengths, np.int64)
        denominators = (
            1000 * matches.frequencies + ranking.k1_tenths * length_norms[matches.docs]
        )
        return self.weights[matches.terms] * (
            10**9 * matches.frequencies // denominators
        )


class _TopDocuments:
    """Tracks the top ``n`` documents per item within a task."""

    def __init__(self, n_items: int, n: int):
        self._n = n
        self._to_match = np.ones(n_items, np.int64)
        self.rows = pa.table(
            dict.fromkeys(("item", "doc_id", "score"), pa.array([], pa.int64()))
        )

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        docs, items = np.nonzero(scores >= self._to_match)
        if not len(docs):
            return
        candidates = pa.table(
            {"item": items, "doc_id": doc_ids.take(docs), "score": scores[docs, items]}
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        rows = pa.concat_tables([self.rows, candidates]).sort_by(sort_keys)
        items = rows["item"].to_numpy()
        ranks = np.arange(1, len(items) + 1) - np.searchsorted(items, items)
        self._to_match[items[ranks == self._n]] = rows["score"].to_numpy()[
            ranks == self._n
        ]
        self.rows = rows.filter(ranks <= self._n)


def _decode_and_pad(normalized: bytes) -> str:
    """Decode to one character per byte and pad with a space on each side."""
    return f" {normalized.decode('latin-1')} "


def _assign_blocks(items: DataFrame) -> DataFrame:
    """Return the non-empty items with their ``terms``, their ``block`` and a unique numeric key ``item``."""
    lowercased = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = items.select(
        "item_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
            "term"
        ),
    ).distinct()
    size = F.sum(F.octet_length("term")).alias("size")
    item_terms = terms.groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), size
    )
    with_offsets = with_running_totals(item_terms, ["item_id"], {"item": F.col("size")})
    return materialise(
        with_offsets.withColumn("block", F.expr(f"item div {BLOCK_BYTES}"))
    )


def _search_block(
    texts: DataFrame, block: DataFrame, ranking: RankingConfig
) -> DataFrame:
    item_terms = block.select("item", "terms").toArrow()
    item_keys = item_terms["item"].to_numpy()
    automaton_broadcast = texts.sparkSession.sparkContext.broadcast(
        tuple(TermAutomaton.of(item_terms["terms"].combine_chunks()))
    )

    def rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(*automaton_broadcast.value)
        top_docs = _TopDocuments(automaton.n_items, ranking.n)
        slice_size = max(1, SLICE_PAIRS // max(len(automaton.items), 1))
        for chunk in iter_text_chunks(batches):
            for start in range(0, len(chunk), slice_size):
                doc_slice = chunk.slice(start, slice_size)
                matches, lengths = automaton.scan(doc_slice["text"])
                term_scores = corpus_stats.term_scores(matches, lengths, ranking)
                top_docs.offer(
                    doc_slice["doc_id"],
                    automaton.sum_by_item(
                        matches.docs, matches.terms, term_scores, len(doc_slice)
                    ),
                )
        yield from top_docs.rows.set_column(
            0, "item", [item_keys[top_docs.rows["item"].to_numpy()]]
        ).to_batches()

    try:
        corpus_stats = _compute_corpus_stats(texts, automaton_broadcast)
        candidates = texts.mapInArrow(
            rank_partition, "item bigint, doc_id bigint, score bigint"
        )
        return materialise(
            first_n(
                candidates,
                ranking.n,
                ["item"],
                [F.desc("score"), F.asc_nulls_last("doc_id")],
            )
        )
    finally:
        automaton_broadcast.destroy()


def _compute_corpus_stats(
    texts: DataFrame, automaton_broadcast: Broadcast
) -> _CorpusStats:
    """Compute term weights from document frequencies. Two extra counters hold the corpus's document and term totals."""
    n_counters = TermAutomaton(*automaton_broadcast.value).n_terms + 2

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for chunk in iter_text_chunks(batches):
            matches, lengths = TermAutomaton(*automaton_broadcast.value).scan(
                chunk["text"]
            )
            counts += np.bincount(matches.terms, minlength=n_counters)
            counts[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "place bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_counters, np.int64)
    counts[totals["place"].to_numpy()] = totals["count"].to_numpy()
    *doc_freqs, n_docs, n_terms = counts.tolist()
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in doc_freqs
    ]
    return _CorpusStats(n_docs, n_terms, np.array(weights, np.int64))
