"""Skew-aware joins match a plain join and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinrank.operators.joins import (
    lookup_join,
    prefilter_by_broadcast,
    many_to_many_join,
)
from tests.compare import assert_rows
from tests.data import create_df

SKEWED_KEYS = [0] * 200 + [1, 1, 2, 3, None]


@pytest.fixture
def eight_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    skewed_df = create_df(
        spark,
        [(key, i // 2) for i, key in enumerate(SKEWED_KEYS)],
        "key bigint, number int",
    )
    lookup_df = create_df(
        spark,
        [(0, "hot"), (1, "a"), (1, "b"), (4, "unused"), (None, "none")],
        "key bigint, label string",
    )
    assert_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_many_to_many_join_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large, eight_partitions
):
    left_df = create_df(
        spark, [(key, i) for i, key in enumerate(SKEWED_KEYS)], "key bigint, a int"
    )
    right_df = left_df.filter("a >= 150").withColumnRenamed("a", "b")
    joined_df = many_to_many_join(left_df, right_df, ["key"], grouped_by=["a"])
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert largest_partition_share(joined_df) < 0.25


def test_prefilter_deduplicates_keys_before_broadcast(spark):
    keys_df = spark.range(5).selectExpr("explode(array_repeat(id, 1000)) AS id")
    filtered_df = prefilter_by_broadcast(spark.range(5_000_000), keys_df, ["id"])
    assert_rows(filtered_df, [(key,) for key in range(5)])
    assert "Aggregate" in filtered_df._jdf.queryExecution().optimizedPlan().toString()
