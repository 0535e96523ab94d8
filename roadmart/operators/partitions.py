"""Partition counts that keep every core busy without shuffling large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan keeps less than half of them busy.

    A small file of a few row groups scans as one or two partitions, and
    CPU-heavy parsing after it would run on that many cores. Large inputs
    already have many more splits than cores and pass through unchanged, so
    they never pay for a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df
