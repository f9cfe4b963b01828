"""Spark settings tuned for these jobs. They don't affect results, so any other session also works."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can be applied to a running session.
_RUNTIME_SETTINGS = {
    # The JVM doesn't JIT-compile methods over 8,000 bytes. Whole-stage codegen exceeds that at around sixty columns
    # and then runs several times slower than the same operators without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds, trials and micro-batches repeat the same plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Streaming queries retain state for every key seen, so clusters need an off-heap state store.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Loopback TCP to a Python worker can stall when the buffers in both directions are full.
    "spark.python.unix.domain.socket.enabled": "true",
}


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session without overriding values that are already set."""
    for name, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode with ``local_cores`` threads or else on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("staygauge").config(map=_STARTUP_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    else:
        builder = builder.config(map=_CLUSTER_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_runtime_settings(spark)
    return spark
