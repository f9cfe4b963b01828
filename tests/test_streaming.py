"""Test streaming jobs under mid-batch failures and replays. Failure-free runs are compared with SQL elsewhere."""

import pytest
from pyspark.errors import StreamingQueryException

from staygauge.plans import streams, streams_sql
from staygauge.sources.batched_table import BatchedTable
from staygauge.streaming import arrivals, listings
from tests.support import assert_same_rows, collect_as_pandas, run_sql


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the second micro-batch after its first write but before the stream commits it, then restart the query."""
    original_add_batch = BatchedTable.add_batch
    original_catch_up = arrivals.catch_up
    failed_paths = []

    def add_batch_then_crash(table, df, batch):
        original_add_batch(table, df, batch)
        if batch == 1 and not failed_paths:
            failed_paths.append(table.path)
            raise ConnectionError("cluster lost")

    def restart_after_crash(writer):
        try:
            original_catch_up(writer)
        except StreamingQueryException:
            original_catch_up(writer)

    monkeypatch.setattr(BatchedTable, "add_batch", add_batch_then_crash)
    monkeypatch.setattr(arrivals, "catch_up", restart_after_crash)
    yield
    assert failed_paths


@pytest.mark.parametrize(
    "name",
    [
        "stream_spend_monitor",
        "stream_enrich_listings",
        "stream_upsert_text_scores",
        "stream_prediction_summary",
        "stream_preprocess_listings",
    ],
)
def test_batch_replay_is_idempotent(spark, odd_dir, crash_once, name):
    actual = getattr(streams, name)(spark, odd_dir).toArrow()
    assert_same_rows(
        actual, run_sql(odd_dir, getattr(streams_sql, f"{name.upper()}_SQL"))
    )


def test_ingestion_loads_each_file_exactly_once_despite_crash(
    spark, odd_dir, tmp_path, crash_once
):
    tables = listings.IngestTables.under(spark, str(tmp_path))
    files_df = spark.read.parquet(f"{odd_dir}/listing_files.parquet")
    arrivals.replay(
        files_df, lambda stream_df: listings.ingest_files(stream_df, tables), batches=2
    )
    manifest = collect_as_pandas(tables.manifest.rows()).set_index("file_id")
    assert len(manifest) == files_df.count()
    loaded_counts = collect_as_pandas(tables.listings.rows()).file_id.value_counts()
    assert loaded_counts.to_dict() == manifest.query("n_loaded > 0").n_loaded.to_dict()
    assert tables.quarantine.rows().count() == manifest.n_quarantined.sum() == 1


def test_partial_write_is_ignored_and_later_batches_upsert_by_key(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path))
    uncommitted_dir = tmp_path / "span-1" / "from-1" / "attempt-lost"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    table.add_batch(spark.range(2).selectExpr("id", "'old' AS state"), 0)
    assert not table.has_batch(1)
    for state in ("new", "repeated"):
        table.add_batch(spark.range(1, 3).selectExpr("id", f"'{state}' AS state"), 1)
    assert dict(table.current(["id"]).collect()) == {0: "old", 1: "new", 2: "new"}


def test_compaction_bounds_directory_count_despite_crash(spark, tmp_path, monkeypatch):
    table = BatchedTable(spark, str(tmp_path))
    original_write = BatchedTable._write

    def crash_mid_write(self, df, first, span):
        uncommitted_dir = tmp_path / f"span-{span}" / f"from-{first}" / "attempt-lost"
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text("cut off")
        raise ConnectionError("cluster lost")

    for batch_id in range(66):
        table.add_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
                "id", "id % 5 AS key"
            ),
            batch_id,
        )
        if batch_id == 15:
            monkeypatch.setattr(BatchedTable, "_write", crash_mid_write)
            with pytest.raises(ConnectionError):
                table.compact()
            monkeypatch.setattr(BatchedTable, "_write", original_write)
            assert table.rows().count() == 16
        else:
            table.compact()
        assert len(table.parts()) <= 14
    assert [part.span for part in table.parts()] == [64, 1, 1]
    assert sorted(row.id for row in table.rows().collect()) == list(range(66))


def test_compaction_by_key_keeps_only_latest_rows(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path))
    for batch_id in range(9):
        table.add_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
                "id % 3 AS key", "id"
            ),
            batch_id,
        )
        table.compact(["key"])
    assert (table.rows().count(), dict(table.current(["key"]).collect())) == (
        4,
        {0: 6, 1: 7, 2: 8},
    )
    with pytest.raises(ValueError, match="can't follow"):
        table.add_batch(spark.range(1), 11)
