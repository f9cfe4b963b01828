"""Test cumulative aggregates and exact quantiles against pandas and numpy, and skew handling in lookup joins."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from staygauge.operators import lookup, quantiles
from staygauge.operators.ordering import (
    BLOCK,
    add_cumulative_columns,
    add_row_numbers,
    with_hash_blocks,
    with_range_blocks,
)
from staygauge.session import temporary_settings
from tests.support import executed_plan, collect_as_pandas


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with one hot key on two thirds of the rows, some null keys and very sparse ids."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "key": rng.choice(
                np.array(["hot", "warm", None], dtype=object), 3000, p=[0.67, 0.3, 0.03]
            ),
            "id": rng.permutation(np.arange(-1500, 1500) ** 5),
            "amount": rng.integers(-5, 50, 3000),
            "score": np.round(rng.lognormal(size=3000), 1),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, skewed):
    return spark.createDataFrame(pa.Table.from_pandas(skewed))


@pytest.mark.parametrize(
    ("combine", "running", "final"),
    [(F.sum, "cumsum", "sum"), (F.max, "cummax", "max")],
)
def test_cumulative_columns_match_pandas(rows, skewed, combine, running, final):
    blocked_df = with_range_blocks(rows, "id")
    result_df = add_cumulative_columns(
        blocked_df, ["key"], ["id"], {"so_far": "amount"}, combine, {"end": "so_far"}
    )
    groups = skewed.sort_values("id").groupby("key", dropna=False)["amount"]
    actual = collect_as_pandas(result_df, "id")
    assert actual.so_far.tolist() == groups.transform(running).tolist()
    assert actual.end.tolist() == groups.transform(final).tolist()


def test_range_blocks_split_hot_key(rows):
    block_sizes = collect_as_pandas(
        with_range_blocks(rows, "id").groupBy("key", BLOCK).count()
    )
    assert block_sizes["count"].max() < 0.1 * block_sizes["count"].sum()


def test_rows_are_numbered_in_hash_order(rows):
    hashed_df = with_hash_blocks(rows.withColumn("hash", xxhash64("id")), "hash")
    assert collect_as_pandas(
        add_row_numbers(hashed_df, [], ["hash"], "place"), "hash"
    ).place.tolist() == list(range(3000))


def test_quantiles_and_moments_are_exact(rows, skewed):
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    agg_exprs = (
        *map(quantiles.quantile, probabilities),
        quantiles.ranked_mean(),
        quantiles.ranked_sample_stddev(),
    )
    for key, *actual in (
        quantiles.rank_values(rows, ["key"], "score")
        .groupBy("key")
        .agg(*agg_exprs)
        .collect()
    ):
        scores = skewed.score[skewed.key.fillna("") == (key or "")]
        assert actual == pytest.approx(
            [*np.quantile(scores, probabilities), scores.mean(), scores.std()],
            rel=1e-12,
        )


def test_quantile_grid_matches_numpy_nearest_quantiles(rows, skewed):
    grid = (
        quantiles.rank_values(rows, [], "score")
        .agg(quantiles.quantile_grid(49))
        .first()[0]
    )
    actual = [
        point.value
        for point in grid
        for _ in range(point.first_step, point.last_step + 1)
    ]
    assert (
        actual
        == np.quantile(skewed.score, np.arange(50) / 49, method="nearest").tolist()
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, rows, monkeypatch):
    counts_df = rows.groupBy("key").count()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = lookup.join_lookup(
            rows, lookup.materialize_lookup(counts_df), ["key"]
        )
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
        shuffle_join_df = lookup.join_lookup(
            rows, lookup.materialize_lookup(counts_df), ["key"]
        )
        assert "Broadcast" in executed_plan(broadcast_join_df)
        assert "Broadcast" not in executed_plan(shuffle_join_df)
    assert collect_as_pandas(broadcast_join_df, "id").equals(
        collect_as_pandas(shuffle_join_df, "id")
    )
    assert collect_as_pandas(broadcast_join_df)["count"].notna().all()


def test_lookup_uses_skew_join_when_not_broadcast(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, low_threshold_conf):
        assert "skew=true" in executed_plan(
            lookup.join_lookup(df, df.groupBy("key").count(), ["key"])
        )
