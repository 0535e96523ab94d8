"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's sketch is the k smallest hashes of its shingles, all from one hash function.
Inverted lists of retained values show which documents overlap, and only those of which enough
values are shared go on. Each of them enters the lists of its rarest shared values: two
similar documents agree on so much that they meet in one of these. Short lists give their
pairs. In a long list, documents are first compared with one centre, and then only with
documents that no link has joined to them yet; so a large group of near copies costs about one
comparison per copy. The sketch of a pair's union estimates its similarity, and the full sets
decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.words import shingle_sets

SKETCH = 64
#: Standard deviations by which a sketch may understate a similarity.
SLACK = 5.0
#: Lists of up to this many sets give all their pairs.
SHORT_LIST = 16
#: Ratio between the set sizes that one size class spans.
CLASS_RATIO = 1.04


def _hashes(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for s in shingle_sets(column, words):
        yield np.unique((s >> np.uint64(1)).astype(np.int64))


def sketched(text: Column, words: int, k: int = SKETCH) -> Column:
    """Struct of the shingle set's size ``n``, a digest of the set, and its ``k`` smallest hashes."""

    @F.arrow_udf("struct<n: bigint, digest: binary, sketch: array<bigint>>")
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            n, digest, low = [], [], []
            for s in _hashes(column, words):
                n.append(len(s))
                digest.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                low.append(s[:k].copy())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(low, pa.list_(pa.int64()))],
                ["n", "digest", "sketch"])

    return sketch(F.coalesce(text, F.lit("")))


def full_set(text: Column, words: int) -> Column:
    """All shingle hashes of a text in ascending order."""

    @F.arrow_udf("array<bigint>")
    def shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(list(_hashes(column, words)), pa.list_(pa.int64()))

    return shingles(F.coalesce(text, F.lit("")))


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


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, k: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets are similar enough; the union's sketch sorts out most others."""
    one = sets.select(F.col("node").alias("a"), F.col("set").alias("_a"))
    two = sets.select(F.col("node").alias("b"), F.col("set").alias("_b"))
    low = F.slice(F.array_sort(F.array_union(F.slice("_a", 1, k), F.slice("_b", 1, k))), 1, k)
    held = F.size(F.array_intersect(low, F.array_intersect(F.slice("_a", 1, k), F.slice("_b", 1, k))))
    p = percent / 100
    hopeful = held >= p * F.size(low) - SLACK * F.sqrt(F.size(low) * F.lit(p * (1 - p)))
    common = F.size(F.array_intersect("_a", "_b"))
    alike = 100 * common >= percent * (F.size("_a") + F.size("_b") - common)
    return pairs.join(one, "a").join(two, "b").where(F.when(hopeful, alike).otherwise(False)).select("a", "b")


def _candidates(nodes: DataFrame, docs: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """``node`` and full ``set`` of the documents whose retained values overlap enough with others."""
    p = percent / 100
    values = nodes.select("node", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("df")).where(F.col("df") > 1)
    overlap = values.join(counts.select("value"), "value").groupBy("node", "m").agg(F.count("*").alias("held"))
    # of m retained values, a similar document has p m, less the sketch's spread
    least = F.col("m") * F.lit(p) - SLACK * F.sqrt(F.col("m") * F.lit(p * (1 - p)))
    chosen = nodes.join(overlap.where(F.col("held") >= least).select("node"), "node", "left_semi").select("node", "id")
    sets = docs.join(chosen, docs["_id"] == chosen["id"]).select("node", full_set(F.col(text_col), words).alias("set"))
    return staged(sets.dropDuplicates(["node"]), "shingle-sets")


def _meetings(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs from short lists, and the places in long lists where other similar documents meet.

    In the order from rare to common values, two similar sets share one of the first few. If
    that one is in few sets, its list gives the pair. Else they have none of their rare values
    in common; so each can only be similar to sets of limited size, and documents with many
    changes of their own stay out of a group's long lists.
    """
    p = percent / 100
    values = sets.select("node", F.size("set").alias("n"), F.explode("set").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("df")).where(F.col("df") > 1)
    node = Window.partitionBy("node")
    ranked = values.join(counts, "value").withColumns({
        "unique": F.col("n") - F.count("*").over(node),
        "common": F.count(F.when(F.col("df") > SHORT_LIST, 1)).over(node),
        "rank": F.row_number().over(node.orderBy("df", "value")),
    })
    low = F.ceil(F.col("n") * percent / 100)
    entries = staged(
        ranked.where(F.col("unique") + F.col("rank") <= F.col("n") - low + 1)
        .select("node", "n", "value", "df", "common"), "lists")

    short = entries.where(F.col("df") <= SHORT_LIST)
    other = short.select("value", F.col("node").alias("b"), F.col("n").alias("_n"))
    fits = (F.col("n") * 100 >= F.col("_n") * percent) & (F.col("_n") * 100 >= F.col("n") * percent)
    pairs = short.join(other, "value").where((F.col("node") < F.col("b")) & fits).select(F.col("node").alias("a"), "b")

    def size_class(n: Column) -> Column:
        return F.floor(F.ln(n.cast("double")) / F.lit(float(np.log(CLASS_RATIO))) + 1e-9)

    high = F.floor(F.col("common") * (1 + p) / p + 1e-9) - F.col("n")
    long = entries.where(F.col("df") > SHORT_LIST).withColumns({"low": low, "high": high}).where("low <= high")
    own = size_class(F.col("n"))
    upto = F.least(own, size_class(F.col("high")))
    places = long.select(
        "value", "node", own.alias("own"), (F.col("n") - F.col("common")).alias("odd"),
        F.explode(F.sequence(F.least(size_class(F.col("low")), upto), upto)).alias("class"))
    return pairs.distinct(), staged(places.withColumn("host", F.col("own") == F.col("class")).drop("own"), "places")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, k: int = SKETCH) -> DataFrame:
    """Group documents that are linked by similarity; returns one row for each row of ``docs``.

    Words are parted by ASCII white space, with A-Z folded. A document's set has its distinct
    shingles of ``words`` words, or its whole word sequence if that is shorter. Two documents
    are linked if their sets' intersection is at least ``percent`` per cent of their union.
    Columns: the id, ``n_shingles``, ``component_id`` (the smallest id that links reach) and
    ``kept``, true for that document only. Documents without words, NULL included, have an
    empty set and are linked with nothing. Rows with equal ids are one document.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    coded = rows.withColumn("_s", sketched(F.col("_text"), words, k))
    coded = staged(coded.select("_id", "_s.n", F.col("_s.digest").alias("node"), "_s.sketch"), "sketches")
    # documents with equal sets are one node, whatever their number
    classes = staged(
        coded.where(F.col("n") > 0).groupBy("node").agg(F.min("_id").alias("id")), "classes")
    nodes = coded.join(classes, (coded["node"] == classes["node"]) & (coded["_id"] == classes["id"])).select(
        classes["node"], "id", "sketch")
    sets = _candidates(nodes, rows, "_text", words, percent)
    pairs, places = _meetings(sets, percent)

    group = ["value", "class"]
    centres = places.where("host").groupBy(*group).agg(F.min(F.struct("odd", "node")).alias("centre"))
    spokes = places.join(centres, group).select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
    links = staged(_verified(spokes.where("a != b").union(pairs).distinct(), sets, percent, k), "links")
    labels = connected_components(links)

    # what the centres have not joined is compared pair by pair
    named = places.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_groups = named.groupBy(*group).agg(F.min("label").alias("_l"), F.max("label").alias("_h")).where("_l != _h")
    named = staged(named.join(open_groups.select(*group), group), "open-places")
    other = named.select(*group, F.col("node").alias("b"), F.col("label").alias("_other"), F.col("host").alias("_host"))
    rest = named.withColumnRenamed("node", "a").join(other, group).where(
        F.col("host") & (F.col("label") != F.col("_other")) & (~F.col("_host") | (F.col("a") < F.col("b"))))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = staged(_verified(rest.join(links, ["a", "b"], "left_anti"), sets, percent, k), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    joined = classes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = joined.groupBy("label").agg(F.min("id").alias("component_id"))
    found = staged(joined.join(smallest, "label").select("node", "component_id"), "components")
    out = coded.select("_id", "n", "node").join(found, "node", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("_id"))
    return out.select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("_id")).alias("kept"))
