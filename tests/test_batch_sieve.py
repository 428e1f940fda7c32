"""Tests that joining a batch too large to broadcast shuffles only the stored rows that may match it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinrank.operators import joins
from kinrank.operators.changes import with_change_column
from kinrank.session import materialise
from tests.compare import assert_rows
from tests.data import create_df
from tests.traffic import measure_shuffle_bytes


def test_with_change_column_avoids_full_shuffle(spark, as_if_large):
    table = materialise(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    changes = materialise(spark.range(0, 20_000, 40).withColumn("step", F.lit(1)))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: materialise(table.repartition(2, "id"))
    )
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            materialise(with_change_column(table, changes, ["id"], "step", 0))
        ),
    )
    assert sorted(row[::2] for row in results[0].collect()) == [
        (key, int(key % 40 == 0)) for key in range(20_000)
    ]
    assert shuffle_bytes < full_shuffle_bytes / 4


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_batch_join_matches_plain_join_on_duplicate_and_null_keys(
    spark, as_if_large, kind
):
    table = create_df(
        spark,
        [(key % 40 or None, key % 3, key) for key in range(200)],
        "a bigint, b bigint, value bigint",
    )
    batch = create_df(
        spark,
        [(1, 1, 5), (1, 1, 6), (None, 0, 7), (2, None, 8), (9, 9, 9)],
        f"a {kind}, b bigint, step int",
    )
    for how in ("left", "left_anti"):
        assert_rows(
            joins.join_batch(table, batch, ["a", "b"], how),
            table.join(batch, ["a", "b"], how).collect(),
        )
    assert_rows(
        joins.prefilter_by_keys(table, batch, ["a", "b"]).join(batch, ["a", "b"]),
        table.join(batch, ["a", "b"]).collect(),
    )
