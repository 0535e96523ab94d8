"""Weighted rendezvous hashing: a record's key and the list of shards decide its shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.common import numbered_within


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard (position in ``weights``) that wins a record.

    Each shard draws an exponential time from the hash of key and shard number, at a rate
    equal to its weight, and the earliest wins. A shard therefore gets its share of the
    weights, and a new shard only takes records that it wins; no record moves between
    old shards. NULL keys hash alike and so share a shard. Ties go to the lower number.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative, and one at least positive")
    times = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
            uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
            times.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("t"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*times))["shard"]


def assign_shards(docs: DataFrame, keys: Sequence[str], weights: Sequence[float],
                  grown_weight: float | None = None) -> DataFrame:
    """Add ``shard``, a gapless ``slot`` within it, and ``grown_shard``.

    ``grown_shard`` is the record's shard once a further shard of weight
    ``grown_weight`` (by default the mean weight) exists. Columns of these names are
    replaced. Repeated rows share a shard and get slots of their own; an empty table
    stays empty.
    """
    grown = sum(weights) / len(weights) if grown_weight is None else grown_weight
    cols = [F.col(k) for k in keys]
    placed = docs.withColumns({
        "shard": rendezvous_shard(cols, weights),
        "grown_shard": rendezvous_shard(cols, [*weights, grown]),
    })
    return numbered_within(placed.drop("slot"), "shard", "slot")
