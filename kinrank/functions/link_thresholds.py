"""The threshold algorithm (Fagin, Lotem and Naor, 2001) for scores that are a weighted mean of per-link estimates.

A link's estimate is the query component (``lead``) plus the target component (``reach``). Each element's posting list
of targets must be sorted by ``reach`` in descending order.

1. Take seed targets from the heads of a query's lists and score them exactly. The n-th best score is the *threshold*.
2. Scan each list down to the threshold. Later links have lower estimates and cannot lift a mean up to the threshold, so
   a target is pruned if it was not seen, or if its partial mean is already below the threshold.
3. Look up the other links of the remaining *candidates*. If that takes more lookups than the query has links, fall back
   to summing all of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from kinrank.functions.link_sums import Group, Links, concat_ranges

# Approximate number of links per batch of queries, before pruning. Only some of them are materialised.
LINKS_PER_SLICE = 1 << 18

# Number of seed targets scored per requested match.
CANDIDATES_PER_MATCH = 2

# Subtracted from thresholds so that rounding error or a tie never prunes a valid target.
THRESHOLD_TOLERANCE = 1e-6


def iter_candidate_links(group: Group, n: int) -> Iterator[Links]:
    """Yield a superset of the links of each query's top ``n`` pairs, in batches that never split a query."""
    queries, targets = group.asks, group.offers
    query_component = queries.flat("lead")
    target_component = targets.flat("reach")
    target_index = pd.Index(
        np.repeat(np.arange(len(targets.lengths)) * len(targets.ids), targets.lengths)
        + targets.owner
    )
    n_entries = np.bincount(queries.owner)
    n_links = np.bincount(queries.owner, group.n_offers)

    def lookup_links(
        entries: np.ndarray, query: np.ndarray, target: np.ndarray
    ) -> Links:
        query_entry = entries[
            concat_ranges(
                np.searchsorted(queries.owner[entries], query), n_entries[query]
            )
        ]
        target_entry = target_index.get_indexer(
            group.bundle[query_entry] * len(targets.ids)
            + np.repeat(target, n_entries[query])
        )
        return query_entry[target_entry >= 0], target_entry[target_entry >= 0]

    def compute_thresholds(entries: np.ndarray) -> np.ndarray:
        seeds = group.best(
            group.links(entries, np.minimum(group.n_offers[entries], n)),
            CANDIDATES_PER_MATCH * n,
        )
        scored = group.best(lookup_links(entries, seeds["id"], seeds["other_id"]), n)
        thresholds = np.full(len(n_entries), -np.inf)
        thresholds[scored["id"][scored["rnk"] == n]] = (
            scored["score"][scored["rnk"] == n] - THRESHOLD_TOLERANCE
        )
        return thresholds

    for batch in group.slices(LINKS_PER_SLICE):
        use_pruning = n_links > (1 + CANDIDATES_PER_MATCH) * n * n_entries
        entries = batch[use_pruning[queries.owner[batch]]]
        thresholds = compute_thresholds(entries)
        depths = _count_at_least(
            target_component,
            group.first_offer[entries],
            group.n_offers[entries],
            thresholds[queries.owner[entries]] - query_component[entries],
        )
        seen_pairs, has_score = group.scored(group.links(entries, depths))
        is_candidate = ~has_score | (
            seen_pairs["score"] >= thresholds[seen_pairs["id"]]
        )

        use_pruning &= (
            np.bincount(seen_pairs["id"][is_candidate], minlength=len(n_entries))
            * n_entries
            < n_links
        )
        is_candidate &= use_pruning[seen_pairs["id"]]
        yield lookup_links(
            entries,
            seen_pairs["id"][is_candidate],
            seen_pairs["other_id"][is_candidate],
        )
        yield group.links(batch[~use_pruning[queries.owner[batch]]])


def _count_at_least(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the values at or above the threshold in each descending run, using a vectorised binary search."""
    low, high = np.zeros_like(lengths), lengths.copy()
    while len(active_runs := np.flatnonzero(low < high)):
        mid = (low[active_runs] + high[active_runs]) // 2
        is_above = values[starts[active_runs] + mid] >= thresholds[active_runs]
        low[active_runs[is_above]], high[active_runs[~is_above]] = (
            mid[is_above] + 1,
            mid[~is_above],
        )
    return low
