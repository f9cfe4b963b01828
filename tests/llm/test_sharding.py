import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from staygauge.llm import queries
from staygauge.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    shard_bounds,
    write_shards,
)
from staygauge.session import temporary_settings
from staygauge.sources.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    write_data_folder,
    count_values,
)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = "xyz"[:n_axes]
    cells_df = create_small_table(
        spark,
        product(range(1 << bits), repeat=n_axes),
        ", ".join(f"{axis} int" for axis in axes),
    )
    path = sorted(
        cells_df.select(
            hilbert_index([col(axis) for axis in axes], bits), "*"
        ).collect()
    )
    assert [row[0] for row in path] == list(range(1 << bits * n_axes))
    assert {
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:]))
        for previous, current in pairwise(path)
    } == {1}


def assert_balanced_contiguous_shards(rows, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize("n_copies", [0, 500])
def test_query_balances_shards_with_few_rows_or_many_duplicates(
    spark, tmp_path, n_copies
):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "one text") for doc_id in range(n_copies))]
    result_df = queries.hilbert_shards(spark, write_data_folder(spark, tmp_path, rows))
    assert_balanced_contiguous_shards(result_df.collect(), 16)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    )
    assert (
        count_values(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )


def test_sharding_is_independent_of_input_partitioning_and_prunes_on_either_dimension(
    spark, tmp_path
):
    rng = random.Random(0)
    dimensions = ["site", "length"]
    rows = [
        (doc_id, f"site{rng.randrange(40):02}", rng.expovariate(0.01))
        for doc_id in range(3000)
    ]
    docs = create_small_table(spark, rows, "doc_id bigint, site string, length double")
    sharded_df = assign_shards(docs, dimensions)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert Counter(
            assign_shards(docs.repartition(7), dimensions).collect()
        ) == Counter(sharded_df.collect())

    bounds_df = shard_bounds(sharded_df, dimensions)
    assert (
        bounds_df.where("low.site <= 'site03'").count() <= 8
        and bounds_df.where("high.length > 300").count() <= 8
    )
    write_shards(sharded_df, dimensions, f"{tmp_path}/shards")
    filtered_df = read_shards(
        spark, f"{tmp_path}/shards", {"site": ("site00", "site03"), "length": (50, 90)}
    )
    assert count_values(filtered_df, "doc_id") == Counter(
        (row[0],) for row in rows if row[1] <= "site03" and 50 <= row[2] <= 90
    )


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    sharded_rows = assign_shards(
        make_corpus(spark, EDGE_CASE_ROWS),
        ["doc_id", "dotted.name", "value"],
        n_shards=3,
    ).collect()
    assert_balanced_contiguous_shards(sharded_rows, 3)
    assert {
        (row["rank"], row["row"], row["place"], row["dotted.name"])
        for row in sharded_rows
    } == {("own",) * 4}
