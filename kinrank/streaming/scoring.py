"""Streaming jobs that score requests with a stored model, deduplicating by request id.

The ``answers`` table is the only state. There is no watermark, so duplicates are detected however late they arrive,
and no request ids are held in executor memory between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators.joins import prefilter_by_keys
from kinrank.operators.ratings import USER_ITEM_KEY
from kinrank.plans import factors, slope_one
from kinrank.session import materialise
from kinrank.sources.store import AppendOnlyTable
from kinrank.streaming.runner import MicroBatch, run_stream

REQUEST_KEY = ["request_id"]


def stream_slope_one_scoring(
    score_requests: DataFrame, model: str, output: str, every: str | None = None
) -> None:
    """Score a stream of requests with a stored Slope One model.

    Appends to ``answers``.
    """
    _score_deduplicated_requests(
        score_requests,
        output,
        lambda requests_df: slope_one.slope_one_predict(requests_df, model),
        every,
    )


def stream_als_scoring(
    score_requests: DataFrame, model: str, output: str, every: str | None = None
) -> None:
    """Score a stream of requests with a stored ALS model. ``scored`` is true if both user and item are in the model.

    Appends to ``answers``.
    """

    def score_batch(requests_df: DataFrame) -> DataFrame:
        scored_df = factors.load_model_for(requests_df, model).predict(requests_df)
        return scored_df.select(
            *requests_df.columns, F.isnotnull("score").alias("scored"), "score"
        )

    _score_deduplicated_requests(score_requests, output, score_batch, every)


def _score_deduplicated_requests(
    requests_df: DataFrame,
    output: str,
    score_fn: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> None:
    def append_scores(batch_df: DataFrame, batch: MicroBatch) -> None:
        answers_table = AppendOnlyTable(
            batch_df.sparkSession, f"{output}/answers", looked_up_by=REQUEST_KEY
        )
        deduplicated_df = batch_df.dropDuplicates(REQUEST_KEY)
        processed_df = prefilter_by_keys(
            answers_table.read_if_any(like=batch_df), batch_df, REQUEST_KEY
        )
        answers_table.append(
            score_fn(
                materialise(
                    deduplicated_df.join(processed_df, REQUEST_KEY, "left_anti")
                )
            ),
            batch.name,
        )

    run_stream(
        requests_df.select(*REQUEST_KEY, *USER_ITEM_KEY), output, append_scores, every
    )
