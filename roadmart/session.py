"""A SparkSession with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "roadmart",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: UTC, ANSI, adaptive execution with skew handling,
    and the RocksDB state store for streams.

    On a cluster, pass no master and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # streaming state (latest row per record) grows with the data: keep it on local disk, not the heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (conf or {}).items():
        b = b.config(k, v)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
