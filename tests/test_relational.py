"""Tests that compare the scalable operators with naive single-task implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    floor,
    lit,
    log2,
    median,
    randn,
    when,
)

from barlake.operators import relational
from barlake.operators.as_of import RANGE_JOIN_MAX_VERSIONS, as_of_join
from barlake.operators.order_statistics import (
    bracketed_median,
    median_bracket,
    with_position,
    with_ranks,
)
from barlake.operators.relational import fits_broadcast, join_null_safe
from tests.builders import settings, values
from tests.compare import assert_same_rows


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)

    def random_timestamp() -> datetime:
        return datetime(2024, 3, 9) + timedelta(minutes=20 * rng.randrange(200))

    events = [(n, rng.choice("aaabcd"), random_timestamp()) for n in range(400)]
    versions = [(rng.choice("aaaabce"), random_timestamp(), n) for n in range(150)]
    version_counts = Counter(key for key, _, _ in versions)
    assert version_counts["a"] > RANGE_JOIN_MAX_VERSIONS > version_counts["b"] > 1
    joined = as_of_join(
        spark.createDataFrame(events, "id int, key string, at timestamp_ntz"),
        spark.createDataFrame(
            versions, "key string, since timestamp_ntz, version_id int"
        ),
        "key",
        "at",
        ["since", "version_id"],
    )

    def get_version_as_of(key: str, at: datetime) -> int | None:
        candidates = [
            (since, n)
            for version_key, since, n in versions
            if version_key == key and since <= at
        ]
        return max(candidates)[1] if candidates else None

    assert values(joined, "id", "version_id") == [
        (n, get_version_as_of(key, at)) for n, key, at in events
    ]


def test_with_ranks_matches_window_rank(spark):
    random_value = F.round(randn(1) * F.pow(lit(10), col("id") % 7 - 3), 3)
    df = spark.range(6000).select(
        "id",
        (col("id") % 2).alias("day"),
        when(col("id") % 5 > 0, col("id") % 5).alias("sector"),
        when(col("id") % 3 == 0, 1.5).otherwise(random_value).alias("value"),
    )
    scopes = {"market": ["day"], "sector": ["day", "sector"]}
    expected = df
    for name, partition_cols in scopes.items():
        window = Window.partitionBy(*partition_cols)
        rank = F.rank().over(window.orderBy(desc("value"))).cast("bigint")
        row_count = count("*").over(window)
        expected = expected.withColumns(
            {f"{name}_rank": rank, f"{name}_count": row_count}
        )
    assert_same_rows(with_ranks(df, "value", scopes).select(expected.columns), expected)


def test_bracketed_median_is_exact_and_brackets_contain_few_rows(spark):
    tiny_group = floor(log2(col("id") + 1))
    group = when(col("id") < 11, tiny_group).otherwise(10 + col("id") % 2)
    value = when(col("id") % 97 != 0, exp(randn(2) * 3))
    df = spark.range(0, 600_012, numPartitions=6).select(
        group.alias("group"), value.alias("v")
    )
    brackets = df.groupBy("group").agg(median_bracket(col("v")).alias("bracket"))
    joined = join_null_safe(df, brackets, ["group"])
    medians = joined.groupBy("group").agg(
        bracketed_median(col("v"), col("bracket")).alias("m")
    )
    assert values(medians) == values(df.groupBy("group").agg(median("v")))
    assert (
        joined.filter(col("v").between(col("bracket")[0], col("bracket")[1])).count()
        < 300
    )


def test_with_position_uses_binary_key_order(spark):
    keys = [
        f"{prefix}{n}" for prefix in ("a", "B", "É", "😀", "Ｚ") for n in range(300)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = with_position(spark.createDataFrame(zip(keys), "key string"), "key")
    assert values(numbered, "position", "key") == list(
        enumerate(sorted(keys, key=str.encode), 1)
    )


def test_fits_broadcast_checks_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.createDataFrame([("x" * n,), (None,)], "text string") for n in (10, 2000)
    )
    assert fits_broadcast(small_df)
    assert not fits_broadcast(small_df, copies=100)
    assert not fits_broadcast(large_df)
