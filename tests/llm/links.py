"""Brute-force reference implementations of similarity links and connected components."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import split_lowercase_words


def components_and_degrees(ids, links) -> list[tuple[int | None, int]]:
    """Return ``(minimum id in its component, degree)`` for each id. ``links`` holds pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in links:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    min_ids = (
        min((ids[index] for index in members if ids[index] is not None), default=None)
        for members in components
    )
    return list(zip(min_ids, degrees))


def expected_document_components(rows, n: int, threshold: Fraction) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` rows computed from all-pairs Jaccard similarity."""
    ids = [row[0] for row in rows]
    word_lists = [split_lowercase_words(row[1]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in word_lists
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    links = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return [
        (doc_id, len(shingles), *stats)
        for doc_id, shingles, stats in zip(
            ids, shingle_sets, components_and_degrees(ids, links)
        )
    ]
