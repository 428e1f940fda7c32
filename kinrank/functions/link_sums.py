"""Scores aggregated over links (joined query and target entries), and executor-side ranking for ``operators.matching``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinrank.functions.numeric import RANKING_SCALE

# Scorers use only arithmetic and comparisons, so that one definition works for both Spark columns and NumPy arrays.
Numbers = TypeVar("Numbers", Column, np.ndarray)
Arrays = dict[str, np.ndarray]

# The query entry index and target entry index of each link, sorted by query.
Links = tuple[np.ndarray, np.ndarray]

# Sentinel ``rnk`` of the single row emitted for a query whose candidate list was too short to guarantee its top N.
UNRESOLVED_MARKER = 0

# Approximate number of links per batch when processing a group, sized to fit the CPU cache.
LINKS_PER_SLICE = 32_768


class Scorer(NamedTuple):
    """Defines how a pair's links are aggregated into a score.

    ``terms`` takes both sides' values as keyword arguments and returns the named terms of one link. ``score`` takes the
    sums of those terms and the link count, ``n_common``. It returns the score and whether it is defined, which is never
    the case with fewer than ``min_common`` links. The optional ``bound`` returns an upper bound on the score of each
    query's pattern within a cluster of patterns (see ``functions.hub_patterns``).

    If the score is a weighted mean of per-link estimates, ``suggestion`` may give the query and target components of
    the estimate as SQL expressions. Most links can then be pruned (see ``functions.link_thresholds``).
    """

    terms: Callable[..., dict[str, Any]]
    score: Callable[..., tuple[Any, Any]]
    min_common: int = 1
    bound: Callable[..., np.ndarray] | None = None
    suggestion: tuple[str, str] | None = None

    def aggregates(self, **values: Column) -> dict[str, Column]:
        """Return the aggregate expressions that count a pair's links and sum their terms."""
        sums = {
            name: F.sum(term.cast("double"))
            for name, term in self.terms(**values).items()
        }
        return {"n_common": F.count("*"), **sums}

    def column(self, sums: dict[str, Column]) -> Column:
        """Return the score as a column, null where it is undefined."""
        score, is_defined = self.score(
            **{name: total.cast("double") for name, total in sums.items()}
        )
        return F.when(is_defined, score)


def safe_divide(dividend: Numbers, divisor: Numbers) -> Numbers:
    """Divide without raising on a zero divisor, regardless of where Spark evaluates the expression."""
    return (
        F.try_divide(dividend, divisor)
        if isinstance(divisor, Column)
        else dividend / divisor
    )


def hub_column_name(value_name: str, hub: int) -> str:
    """Return the name of the column that holds a query's or target's value at a hub."""
    return f"{value_name}_at_{hub}"


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class _Entries:
    """A group's query or target entries as flat arrays. ``owner`` holds each entry's index into the sorted ``ids``."""

    def __init__(
        self, packed: pa.ChunkedArray, owner: str, values: Sequence[str], n_hubs: int
    ):
        self._arrays = packed.combine_chunks()
        self.lengths = (
            self._arrays.field(owner).value_lengths().to_numpy().astype(np.int64)
        )
        self.owner, self.ids = pd.factorize(self.flat(owner), sort=True)
        self.id_type = self._arrays.field(owner).type.value_type
        self.values = {name: self.flat(name) for name in values}
        entry_idx = np.empty(len(self.ids), dtype=np.int64)
        entry_idx[self.owner] = np.arange(len(self.owner))
        self.at_hubs = [
            {name: self.flat(hub_column_name(name, hub))[entry_idx] for name in values}
            for hub in range(n_hubs)
        ]

    def flat(self, name: str) -> np.ndarray:
        """Return one field of all entries as a flat array."""
        return self._arrays.field(name).flatten().to_numpy(zero_copy_only=False)


class Group:
    """Queries and their targets. Each input row cross-joins query entries (``asks``) with target entries (``offers``)."""

    def __init__(
        self,
        table: pa.Table,
        scorer: Scorer,
        own: Sequence[str],
        other: Sequence[str],
        n_hubs: int,
        skip_self: bool,
    ):
        self.asks = _Entries(table["asks"], "id", own, n_hubs)
        self.offers = _Entries(table["offers"], "other_id", other, n_hubs)
        self.bundle = np.repeat(np.arange(len(table)), self.asks.lengths)
        self.n_offers = self.offers.lengths[self.bundle]
        self.first_offer = np.cumsum(self.offers.lengths)[self.bundle] - self.n_offers
        self._cuts = (
            table["cut"].combine_chunks().take(self.bundle)
            if "cut" in table.column_names
            else None
        )
        self._scorer, self._skip_self = scorer, skip_self

    def slices(self, n_links: int = LINKS_PER_SLICE) -> list[np.ndarray]:
        """Return query entry indices sorted by query, in batches of about ``n_links`` links that never split a query."""
        order = np.argsort(self.asks.owner)
        batch_by_query = (
            np.cumsum(np.bincount(self.asks.owner, self.n_offers)) // n_links
        )
        return np.split(
            order, np.flatnonzero(np.diff(batch_by_query[self.asks.owner[order]])) + 1
        )

    def links(self, entry_idx: np.ndarray, depths: np.ndarray | None = None) -> Links:
        """Return the links from the given query entries to all their target entries, or to the first ``depths``."""
        depths = self.n_offers[entry_idx] if depths is None else depths
        return np.repeat(entry_idx, depths), concat_ranges(
            self.first_offer[entry_idx], depths
        )

    def scored(self, links: Links) -> tuple[Arrays, np.ndarray]:
        """Aggregate links and hub terms by pair. Return the scored pairs and a mask of those with a defined score."""
        queries, targets, (query_entry, target_entry) = self.asks, self.offers, links
        pair_idx, pair_keys = pd.factorize(
            queries.owner[query_entry] * len(targets.ids) + targets.owner[target_entry]
        )
        query, target = np.divmod(pair_keys, len(targets.ids))
        terms = compute_link_terms(
            self._scorer, queries.values, query_entry, targets.values, target_entry
        )
        sums = {
            name: np.bincount(pair_idx, term).astype(float, copy=False)
            for name, term in terms.items()
        }
        for query_values, target_values in zip(queries.at_hubs, targets.at_hubs):
            for name, term in compute_link_terms(
                self._scorer, query_values, query, target_values, target
            ).items():
                sums[name] += term
        with np.errstate(all="ignore"):
            score, is_defined = self._scorer.score(**sums)
        if self._skip_self:
            is_defined = is_defined & (queries.ids[query] != targets.ids[target])
        return {"id": query, "other_id": target, **sums, "score": score}, is_defined

    def best(self, links: Links, n: int) -> Arrays:
        """Return each query's top ``n`` scored pairs, with their rank in ``rnk``."""
        pairs, is_defined = self.scored(links)
        valid_idx = np.flatnonzero(is_defined)
        top_idx, rank = _select_top_n(
            *(pairs[name][valid_idx] for name in ("id", "other_id", "score")), n
        )
        return {
            **{name: column[valid_idx[top_idx]] for name, column in pairs.items()},
            "rnk": rank,
        }

    def matches(self, batches: Iterable[Links], n: int) -> pa.Table:
        """Return the top ``n`` pairs from all batches with their original ids, or a marker row per unresolved query."""
        queries = self.asks
        targets = self.offers
        batch_results = [self.best(links, n) for links in batches]
        result = {
            name: np.concatenate([batch[name] for batch in batch_results])
            for name in batch_results[0]
        }
        if self._cuts is not None:
            result = _mark_unresolved_queries(result, self._cuts, queries, targets, n)
        result["id"] = pa.array(queries.ids[result["id"]], queries.id_type)
        result["other_id"] = pa.array(targets.ids[result["other_id"]], targets.id_type)
        return pa.table(
            {
                **result,
                "n_common": result["n_common"].astype(np.int64),
                "rnk": result["rnk"].astype(np.int32),
            }
        )


def compute_link_terms(
    scorer: Scorer,
    own: Arrays,
    own_idx: np.ndarray,
    other: Arrays,
    other_idx: np.ndarray,
) -> Arrays:
    """Compute the scorer's terms for each link. A link with a missing value (NaN) on either side contributes zero."""
    own = {name: values[own_idx] for name, values in own.items()}
    other = {name: values[other_idx] for name, values in other.items()}
    is_valid = ~np.isnan(next(iter(own.values())) + next(iter(other.values())))
    terms = scorer.terms(**own, **other)
    return {
        "n_common": is_valid,
        **{name: np.where(is_valid, term, 0.0) for name, term in terms.items()},
    }


def _select_top_n(
    query: np.ndarray, target: np.ndarray, score: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's top ``n`` pairs. ``query`` must be sorted in ascending order."""
    sort_key = np.rint(score * RANKING_SCALE)
    local_query = query - query[:1]
    # Over n round-robin buckets, the smallest maximum is at most a query's n-th best score. Lower pairs skip the sort.
    bucket_max = np.full((local_query.max(initial=0) + 1) * n, -np.inf)
    np.maximum.at(bucket_max, local_query * n + np.arange(len(sort_key)) % n, sort_key)
    candidates = np.flatnonzero(
        sort_key >= bucket_max.reshape(-1, n).min(axis=1)[local_query]
    )
    candidates = candidates[
        np.lexsort((target[candidates], -sort_key[candidates], local_query[candidates]))
    ]
    rank = np.arange(1, len(candidates) + 1) - np.searchsorted(
        local_query[candidates], local_query[candidates]
    )
    return candidates[rank <= n], rank[rank <= n]


def _mark_unresolved_queries(
    matches: Arrays,
    entry_cutoffs: pa.StructArray,
    queries: _Entries,
    targets: _Entries,
    n: int,
) -> Arrays:
    """Replace a query's matches with a marker row if fewer than ``n`` rank ahead of its candidate list's cutoff."""
    cutoffs = entry_cutoffs.drop_null()
    truncated_queries = queries.owner[
        entry_cutoffs.is_valid().to_numpy(zero_copy_only=False)
    ]
    is_nth = matches["rnk"] == n
    nth_key = np.full(len(queries.ids), -np.inf)
    nth_target = np.zeros(len(queries.ids), dtype=np.int64)
    nth_key[matches["id"][is_nth]] = np.rint(matches["score"][is_nth] * RANKING_SCALE)
    nth_target[matches["id"][is_nth]] = matches["other_id"][is_nth]

    margin = nth_key[truncated_queries] - np.rint(
        cutoffs.field("score").to_numpy() * RANKING_SCALE
    )
    loses_tie = targets.ids[nth_target[truncated_queries]] > cutoffs.field(
        "other_id"
    ).to_numpy(zero_copy_only=False)
    unresolved = truncated_queries[(margin < 0) | ((margin == 0) & loses_tie)]
    markers = {
        name: np.full(len(unresolved), UNRESOLVED_MARKER) for name in matches
    } | {"id": unresolved}
    is_resolved = ~np.isin(matches["id"], unresolved)
    return {
        name: np.concatenate([column[is_resolved], markers[name]])
        for name, column in matches.items()
    }
