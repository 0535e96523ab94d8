"""From similar pairs of texts to groups of documents.

Documents with equal shingle sets are one *node*, named by a digest of the set, so thousands of
copies cost no more than one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.words import shingle_sets


def set_hashes(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's shingles as sorted hashes that fit a signed 64-bit column."""
    for s in shingle_sets(column, words):
        yield np.unique((s >> np.uint64(1)).astype(np.int64))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def full_set(text: Column, words: int) -> Column:
    """All shingle hashes of a text in ascending order."""

    @F.arrow_udf("array<bigint>")
    def shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(list(set_hashes(column, words)), pa.list_(pa.int64()))

    return shingles(F.coalesce(text, F.lit("")))


def one_row_per_node(coded: DataFrame) -> DataFrame:
    """Of the rows with each ``node``, the one with the smallest ``_id``; ``_row`` must be unique."""
    chosen = coded.where("n > 0").groupBy("node").agg(F.min(F.struct("_id", "_row")).alias("_least")).select("_least._row")
    return coded.join(chosen, "_row", "left_semi")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the component's smallest node) for every end of links ``a``, ``b``.

    Each round takes the smallest label around a node and then that label's own label, which
    halves long chains, until nothing changes.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        labels = staged(moved.join(jump, "next").select("node", "old", F.least("next", "far").alias("label")), "labels")
        if labels.where(F.col("old") != F.col("label")).isEmpty():
            return labels.select("node", "label")


def with_components(coded: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every document, from its node's label.

    A component is named by its smallest id. Documents with an empty set stand for themselves.
    """
    nodes = coded.where("n > 0").groupBy("node").agg(F.min("_id").alias("id"))
    joined = staged(nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "named-nodes")
    smallest = joined.groupBy("label").agg(F.min("id").alias("component_id"))
    found = joined.join(smallest, "label").select("node", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("_id"))
    return coded.select("_id", "n", "node").join(found, "node", "left").select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
