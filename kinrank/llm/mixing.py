"""Resample sources to target mixture weights with Pareto order sampling (Rosén, 1997).

Each source is first repeated in full as many times as fits in its target. The remainder is sampled: each document gets
an inclusion probability proportional to its priority and is ranked by the odds of a seeded uniform random number
divided by the odds of that probability. The lowest-ranked documents get one extra copy. The sample size is fixed in
words, not documents, so a source misses its target by at most half a document however skewed the lengths are.

The resulting sampling plan is a few numbers per source. Applying it does not shuffle the texts, unless there are too
many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.text import flatten_row_struct, text_or_empty, word_count
from kinrank.operators.joins import lookup_join
from kinrank.operators.ordering import with_running_totals
from kinrank.session import materialise

UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling priority for corpus mixing.

    The output has ``share`` times the corpus word count, with at most ``max_copies`` copies of a document. ``priority``
    maps a document's word count to a positive weight, and may also reference its columns, such as a quality score.
    The default mildly favours longer documents, which carry more context.
    """

    share: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = F.log1p
    seed: int = 0


def mix_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated the number of times given by ``allocate_copies``."""
    allocated = _sample_copies(docs, weights, config, ["*"])
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return each document's ``carry`` columns plus ``size``, ``source_size``, ``target``, ``inclusion``, ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. Targets are in words and proportional to the weights, capped
    at ``max_copies`` times the source size; the excess is redistributed to the other sources by weight.

    A null source is treated like any other. A source with no positive weight or no words gets no copies. A null or
    empty text has size 0 and gets only its source's full copies. Long documents are never truncated. Duplicate rows
    have the same rank and are sampled together. The result does not depend on the partitioning, added columns overwrite
    existing columns of the same name, and empty input gives empty output.
    """
    added_columns = ("size", "source_size", "target", "inclusion", "copies")
    return flatten_row_struct(
        _sample_copies(docs, weights, config, carry),
        {name: F.col(name) for name in added_columns},
    )


def cyclic_source_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"place": F.lit(1)}
    )
    weight = F.array(*map(F.lit, cycle))[(F.col("place") % len(cycle)).cast("int")]
    return materialise(ranked.select("source", weight.alias("weight")))


def _sample_copies(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    carry: Sequence[Column | str],
) -> DataFrame:
    size = word_count(text_or_empty())
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()), 64 - UNIFORM_BITS
    )
    rows = docs.select(
        F.struct(*carry).alias("row"),
        _stratum(),
        size.alias("size"),
        F.greatest(config.priority(size).cast("double"), F.lit(0.0)).alias("priority"),
        ((doc_hash + 0.5) / 2.0**UNIFORM_BITS).alias("uniform"),
    )
    doc_stats = materialise(rows.drop("row"))
    plan = _with_cutoffs(
        doc_stats,
        _with_sampling_rates(
            doc_stats, _compute_source_targets(doc_stats, weights, config)
        ),
    )
    is_sampled = F.nvl(_sampling_rank() <= F.col("cutoff"), F.lit(False))
    allocation = {
        "inclusion": _inclusion_probability(),
        "copies": (F.col("whole") + is_sampled.cast("int")).cast("int"),
    }
    return lookup_join(rows, plan, ["stratum"], keys_as_in=doc_stats).withColumns(
        allocation
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, number of full copies, and remaining words to sample."""
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_stratum())
        .agg(F.sum("weight").cast("double").alias("width"))
    )
    source_sizes = doc_stats.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    capacity = F.when(
        F.col("width").isNotNull(), F.col("source_size") * config.max_copies
    ).otherwise(0)
    sources = materialise(
        source_sizes.join(positive_weights, "stratum", "left").withColumn(
            "volume", capacity
        )
    )

    total_words, total_capacity = sources.agg(
        F.sum("source_size"), F.sum("volume")
    ).first()
    bins = sources.withColumn(
        "spare", F.lit((total_capacity or 0) - config.share * (total_words or 0))
    )
    level = _solve_water_filling(bins, by=[]).first().level or 0.0

    target = F.least(F.col("width") * level, F.col("volume").cast("double"))
    full_copies = F.nvl(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    remainder = target - full_copies * F.col("source_size")
    return sources.select(
        "stratum",
        "source_size",
        target.alias("target"),
        full_copies.alias("whole"),
        remainder.alias("remainder"),
    )


def _with_sampling_rates(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``level``, which scales priorities to probabilities (capped at 1) so expected words equal the remainder."""
    priority_groups = doc_stats.groupBy("stratum", "priority").agg(
        F.sum("size").alias("volume")
    )
    bins = lookup_join(priority_groups, plan, ["stratum"], keys_as_in=doc_stats).select(
        "stratum",
        "volume",
        (F.col("priority") * F.col("volume")).alias("width"),
        (F.col("source_size") - F.col("remainder")).alias("spare"),
    )
    return materialise(
        plan.join(_solve_water_filling(bins, by=["stratum"]), "stratum", "left")
    )


def _with_cutoffs(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``cutoff``, the last rank whose document brings the sampled word count closer to the remainder."""
    ranked = (
        lookup_join(doc_stats, plan, ["stratum"])
        .withColumn("rank", _sampling_rank())
        .filter(F.col("rank").isNotNull())
    )
    rank_sizes = ranked.groupBy("stratum", "remainder", "rank").agg(
        F.sum("size").alias("size")
    )
    cumulative = with_running_totals(
        rank_sizes, ["rank"], {"before": F.col("size")}, by=["stratum"]
    )
    sampled = cumulative.filter(
        F.col("before") + F.col("size") / 2 < F.col("remainder")
    )
    return materialise(
        plan.join(
            sampled.groupBy("stratum").agg(F.max("rank").alias("cutoff")),
            "stratum",
            "left",
        )
    )


def _solve_water_filling(bins: DataFrame, by: list[str]) -> DataFrame:
    """Per group, find the ``level`` at which bins filled to ``min(level * width, volume)`` leave ``spare`` unused.

    Each candidate level assumes that only the k bins with the highest ``volume / width`` are below capacity. A wrong k
    underestimates the level, so the solution is the maximum over all candidates.
    """
    height_order = [(F.col("volume") / F.col("width")).desc(), "stratum"]
    running_totals = {"taller_width": F.col("width"), "taller_volume": F.col("volume")}
    cumulative = with_running_totals(
        bins.filter(F.col("width") > 0), height_order, running_totals, by
    )
    level = F.expr("(taller_volume + volume - spare) / (taller_width + width)")
    return cumulative.groupBy(*by).agg(
        F.greatest(F.max(level), F.lit(0.0)).alias("level")
    )


def _stratum() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("stratum")


def _inclusion_probability() -> Column:
    return F.least(F.nvl("level", F.lit(0.0)) * F.col("priority"), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    uniform = F.col("uniform")
    inclusion = _inclusion_probability()
    return F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
