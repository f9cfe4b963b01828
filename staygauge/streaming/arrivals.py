"""File streaming helpers, including replay of a stored table as a stream for backfills and test runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staygauge.operators.partitioning import state_partitions
from staygauge.session import temporary_settings
from staygauge.sources import storage
from staygauge.sources.batched_table import BatchedTable
from staygauge.sources.workspace import scratch_path, short_lived_scratch


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from the ``inbox`` folder and its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def write_stream_to_table(
    stream: DataFrame,
    table: BatchedTable,
    transform: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
    keys: Sequence[str] = (),
) -> DataStreamWriter:
    """Apply ``transform`` to each micro-batch (the updated rows, for a streaming aggregation) and write the result.

    The table is compacted as it grows. Compaction drops rows superseded by later rows with the same ``keys``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Batch retried after a crash: it is already written, but must be consumed to update the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(table.spark):
            table.add_batch(transform(batch_df, batch_id), batch_id)
        table.compact(keys)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", table.checkpoint_path)


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    batches: int = 3,
    together: str | None = None,
) -> None:
    """Replay all rows of a DataFrame, unchanged, through a streaming job in several batches.

    Rows with the same value in the ``together`` column go into the same batch. The job stops after each batch and
    restarts from its checkpoint for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    staging = scratch_path(spark, "waiting")
    inbox = scratch_path(spark, "inbox")
    batch_index = pmod(
        xxhash64(together or monotonically_increasing_id()), lit(batches)
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging
    )
    if df.isEmpty():
        df.write.parquet(f"{staging}/delivery=0")
    storage.make_folder(spark, inbox)
    writer = job(read_parquet_stream(spark, inbox, df.schema))
    partition_names = [
        name
        for name in storage.list_names(spark, staging)
        if name.startswith("delivery=")
    ]
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": state_partitions(df)}
    ):
        for name in partition_names:
            storage.move(spark, f"{staging}/{name}", f"{inbox}/{name}")
            catch_up(writer)
