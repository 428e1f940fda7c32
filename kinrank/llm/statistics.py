"""Document-level text statistics for quality rules and quality models."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinrank.llm.batches import (
    chunk_slices,
    release_memory,
    run_start_mask,
    split_words,
    unpack,
    hash_windows,
    hash_words,
)

REPEAT_WINDOW = 8

# The UTF-8 bytes counted for each character class. A non-ASCII character has exactly one leading byte >= 0xC0.
CHARACTER_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in (*range(0x80), *range(0xC0, 0x100))
        if byte not in b" \t\n\v\f\r"
    ),
    "n_symbols": b"#*$%&|<>",
    "n_marks": string.punctuation.encode(),
    "n_sentence_marks": b".!?",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``COUNT_FIELDS`` for a text. All counts are 0 for null or empty text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word 8-gram that occurs more than once, including its first
    occurrence. ``word_chars`` counts code points; the other character classes are ASCII only.
    """
    return F.arrow_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text)


def _compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    release_memory()
    for texts in batches:
        yield pa.concat_arrays(
            [
                _compute_chunk_statistics(texts[rows].fill_null(""))
                for rows in chunk_slices(texts)
            ]
        )


def _compute_chunk_statistics(texts: pa.Array) -> pa.Array:
    counts = {**_word_counts(texts), **_line_counts(texts), **_character_counts(texts)}
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_indices = split_words(texts)
    return {
        "n_words": np.bincount(doc_indices, minlength=len(texts)),
        "n_distinct_words": _distinct_counts(words, doc_indices, len(texts)),
        "n_repeat_words": np.bincount(
            doc_indices[_repeated_window_mask(words, doc_indices)], minlength=len(texts)
        ),
    }


def _repeated_window_mask(
    words: pa.DictionaryArray, doc_indices: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(
        doc_indices[REPEAT_WINDOW - 1 :] == doc_indices[: 1 - REPEAT_WINDOW]
    )
    hashes = (
        hash_windows(hash_words(words), REPEAT_WINDOW) + doc_indices.astype(np.uint64)
    )[starts]
    sorted_hashes = np.sort(hashes)
    repeat_starts = starts[
        pc.is_in(
            hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
        ).to_numpy(zero_copy_only=False)
    ]
    covered = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    doc_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = _distinct_counts(
        lines.filter(has_word).dictionary_encode(), doc_indices, len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack(texts, np.uint8)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        histograms[row] = np.bincount(data[start:stop], minlength=256)
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in CHARACTER_CLASSES.items()
    }


def _distinct_counts(
    values: pa.DictionaryArray, doc_indices: np.ndarray, n_docs: int
) -> np.ndarray:
    pairs = np.sort(doc_indices << 32 | values.indices.to_numpy())
    return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=n_docs)
