"""Mixing a corpus to target shares by iterative proportional fitting.

Token counts are summed per cell, that is, per combination of source, language and topic.
Each sweep scales the cells so that one dimension after the other has its target shares;
what is left is the weight table closest to the corpus that meets them all. Documents are
then drawn with a probability proportional to their cell's factor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.common import staged

NONE = "(none)"
#: A cell's documents are drawn in so many bits' worth of slices.
SLICE_BITS = 10
#: Topics by pattern; the first that a text has decides.
TOPIC_PATTERNS = {
    "legal": r"(?i)\b(licen[cs]e|copyright|all rights reserved)",
    "contact": r"[\w.]@\w|\+\d+ \(\d+\)",
}


def topic_of(text: Column, patterns: Mapping[str, str] = TOPIC_PATTERNS) -> Column:
    """The first topic whose pattern occurs in the text, else ``general``."""
    topic = F.lit("general")
    for name, pattern in reversed(patterns.items()):
        topic = F.when(text.rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def tempered_shares(cells: DataFrame, dim: str, power: float) -> DataFrame:
    """Target ``share`` per ``value`` of a dimension: its token share to ``power``, rescaled.

    1 keeps the corpus as it is, 0 makes all values equal.
    """
    parts = cells.groupBy(F.col(dim).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(float(power))).alias("part"))
    total = parts.agg(F.sum("part")).first()[0] or 1.0
    return parts.select("value", (F.col("part") / F.lit(total)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], sweeps: int = 30, tolerance: float = 1e-3,
         most: float | None = None) -> DataFrame:
    """Add ``factor`` to cells with ``tokens``: the weight of one token of the cell.

    ``targets`` has, for each dimension, a table of ``value`` and ``share``. A value without
    a target gets factor 0; one without tokens can't be met. Stops once no share was off by
    more than ``tolerance``, or after ``sweeps``: targets that contradict each other are met
    for the last dimension. No factor exceeds ``most``: other cells of the same value make up for
    those that would.
    """
    for dim, table in targets.items():
        cells = cells.join(table.select(F.col("value").alias(dim), F.col("share").alias(f"_share_{dim}")), dim, "left")
    goals = [f"_share_{dim}" for dim in targets]
    cells = staged(cells.fillna(0.0, goals).withColumn("factor", F.lit(1.0)), "cells")
    for _ in range(sweeps):
        cells = cells.withColumn("_off", F.lit(0.0))
        for dim, goal in zip(targets, goals):
            # summed by value and joined back, so a value with most of the cells needs no task of its own
            sums = cells.groupBy(F.col(dim).alias("_value")).agg(F.sum(F.col("tokens") * F.col("factor")).alias("_sum"))
            scaled = F.when(F.col("_sum") > 0, F.col("factor") * F.col(goal) / F.col("_sum")).otherwise(0.0)
            cells = cells.join(sums, F.col(dim) == F.col("_value")).withColumns({
                "_off": F.greatest("_off", F.abs(F.col("_sum") - F.col(goal))),
                "factor": F.least(scaled, F.lit(most)) if most else scaled}).drop("_value", "_sum")
            cells = staged(cells, "cells")
        if (cells.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
    return cells.drop("_off", *goals)


def drawable_tokens(cells: DataFrame, targets: Mapping[str, DataFrame], least_share: float) -> float:
    """How many tokens can be drawn before a value with a target of ``least_share`` or more runs out."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    most = total
    for dim, table in targets.items():
        held = cells.groupBy(F.col(dim).alias("value")).agg(F.sum("tokens").alias("tokens"))
        reach = held.where("tokens > 0").join(table.where(F.col("share") >= least_share), "value")
        most = min(most, reach.agg(F.min(F.col("tokens") / F.col("share"))).first()[0] or total)
    return most


def draw_scale(factors: DataFrame, share: float) -> float:
    """The scale at which drawing each cell with probability ``min(1, scale * weight)`` is expected
    to give ``share`` of all tokens.

    Cells whose probability has reached 1 can't give more, so the others make up for them. The
    scale only grows from step to step and is exact once no further cell reaches 1.
    """
    scale = 0.0
    while True:
        full = F.col("weight") * F.lit(scale) >= 1
        r = factors.where("weight > 0").agg(
            F.sum("tokens").alias("all"), F.coalesce(F.sum(F.when(full, F.col("tokens"))), F.lit(0.0)).alias("full"),
            F.sum(F.when(~full, F.col("tokens") * F.col("weight"))).alias("open")).first()
        if not r["open"]:
            return scale or 1.0
        new = (share * r["all"] - r["full"]) / r["open"]
        if new <= scale * (1 + 1e-9):
            return scale
        scale = new


def last_slices(slices: DataFrame, factors: DataFrame, keys: list[str]) -> DataFrame:
    """``weight``, ``probability`` and the ``_last`` slice to draw of each cell, NULL for none.

    Slices are taken in order until they hold the expected tokens. Whether the one that crosses
    the limit belongs to them is drawn per cell, so cells of a single document get their chance.
    """
    chance = F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)
    before = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("_slice")) - F.col("tokens")
    goal = F.col("_all") * F.col("probability")
    cells = factors.withColumnRenamed("tokens", "_all")
    taken = (F.col("_before") + chance * F.col("tokens") < goal) | (F.col("probability") >= 1)
    return slices.withColumn("_before", before).join(cells, keys).groupBy(*keys).agg(
        F.first("weight").alias("weight"), F.first("probability").alias("probability"), F.max(F.when(taken, F.col("_slice"))).alias("_last"))


def sample_mixture(
    docs: DataFrame, dims: Sequence[str] = ("source", "lang", "topic"), tokens_col: str = "tokens",
    id_col: str = "doc_id", targets: Mapping[str, DataFrame] | None = None, power: float = 0.7, seed: int = 11,
    draw_share: float | None = None, least_share: float = 0.01,
) -> DataFrame:
    """Add ``weight``, ``probability`` and ``selected``; columns of these names are replaced.

    ``weight`` is the cell's factor. ``probability`` is proportional to it, so the expected tokens
    of the selected documents have the target shares, and as high as the tokens of all values
    with a target of ``least_share`` or more allow. Rarer values are taken as far as they go,
    so they don't decide how much is drawn. ``selected`` takes each cell's documents in hash order
    of their ids until they have the expected tokens, so a few long texts don't upset the
    shares; rows with equal ids in one cell share their fate. NULL is a value of its
    own in every dimension. Without ``targets``, each dimension's shares are tempered by ``power``.

    With ``draw_share``, that share of all tokens is drawn instead: scarce cells are taken whole,
    and the others keep their proportions, so the shares are then met only in part.
    """
    keys = {f"_cell_{i}": F.coalesce(F.col(d).cast("string"), F.lit(NONE)) for i, d in enumerate(dims)}
    rows = docs.drop("weight", "probability", "selected").withColumns(keys)
    count = F.coalesce(F.col(tokens_col), F.lit(0)).cast("double")
    cells = staged(rows.groupBy(*keys).agg(F.sum(count).alias("tokens")), "cells")
    goals = {
        k: targets[d] if targets and d in targets else tempered_shares(cells, k, power) for k, d in zip(keys, dims)}
    # a little is left in reserve, so that cells of scarce values can make up for each other
    scale = 0.95 * drawable_tokens(cells, goals, least_share) if draw_share is None else None
    raked = rake(cells, goals, most=1 / scale if scale else None)
    factors = staged(raked.select(*keys, "tokens", F.col("factor").alias("weight")), "factors")
    if scale is None:
        scale = draw_scale(factors, draw_share)
    factors = factors.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(scale)))
    rows = rows.withColumn("_slice", F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 64 - SLICE_BITS))
    drawn = last_slices(rows.groupBy(*keys, "_slice").agg(F.sum(count).alias("tokens")), factors, list(keys))
    return (
        rows.join(drawn, list(keys), "left")
        .withColumn("selected", F.coalesce(F.col("_slice") <= F.col("_last"), F.lit(False))).drop("_slice", "_last", *keys)
    )
