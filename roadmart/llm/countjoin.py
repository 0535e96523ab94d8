"""Similarity join on word n-grams with an R-tree over count vectors.

A text's n-grams are hashed into groups, and the number in each group makes the text a point. Two
texts share at most the sum of the smaller counts, group by group, so the points tell which pairs
can't be similar. An R-tree keeps the largest count of each group below every tree node, which
rules out many points at once. The full sets decide about the pairs that survive.

Similar texts differ in few n-grams. If the n-grams are dealt to more parts than can differ, one
part at least is the same in both texts. So texts that share no whole part never meet, and each
tree holds only texts that such parts connect.

Within a tree, points are first compared with the most central point of each tree node, which
links most of a large group of near copies at the cost of a few pairs per copy. After that, only
pairs of points that are still apart are looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.links import connected_components, full_set, one_row_per_node, set_digest, set_hashes, with_components
from roadmart.llm.words import mixed

GROUPS = 256
LEAF = 64
#: Texts in one tree; more of them are spread over several trees that are searched in pairs.
TREE_TEXTS = 8192


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First set size of each class, its number of parts, and how many empty parts a text may leave out.

    For sets from a class and larger ones, at most (1 - t) / t of the smaller size can differ.
    """
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, first[-1] * 11 // 10))
    first = np.array(first)
    differ = (100 - percent) * (np.r_[first[1:], first[-1] * 2] - 1) // percent
    spare = differ // 10
    return first, differ + 1 + spare, spare


def shared_parts(s: np.ndarray, percent: int, classes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Hashes of a set's parts; sets that differ but are similar enough have one in common."""
    first, parts, spare = classes
    n = len(s)
    keys = [s[:0]]
    low, high = np.searchsorted(first, [max(1, -(-percent * n // 100)), n], "right") - 1
    total = np.r_[np.uint64(0), np.cumsum(mixed(s.view(np.uint64)))]
    for c in range(low, high + 1):
        k = int(parts[c])
        if k == 1:  # too small to differ
            continue
        edge = np.r_[np.searchsorted(s, np.arange(k) * (2**63 // k)), n]
        part = total[edge[1:]] - total[edge[:-1]]
        held = edge[1:] > edge[:-1]
        if np.count_nonzero(~held) > spare[c]:
            held[:] = True
        tag = np.uint64(c << 40) + np.arange(k, dtype=np.uint64)
        keys.append(mixed(part + mixed(tag))[held].view(np.int64))
    return np.concatenate(keys)


def _coded(text: Column, words: int, percent: int) -> Column:
    """Struct of the set's size ``n``, its digest ``node``, its ``parts`` and its ``counts`` by group."""
    classes = size_classes(percent)

    @F.arrow_udf("struct<n: bigint, node: binary, parts: array<bigint>, counts: binary>")
    def code(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            n, node, parts, counts = [], [], [], []
            for s in set_hashes(column, words):
                held = np.bincount(s & (GROUPS - 1), minlength=GROUPS)
                n.append(len(s))
                node.append(set_digest(s))
                parts.append(shared_parts(s, percent, classes))
                counts.append(held.astype("<u2" if held.max() < 1 << 16 else "<u4").tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(node, pa.binary()), pa.array(parts, pa.list_(pa.int64())),
                 pa.array(counts, pa.binary())], ["n", "node", "parts", "counts"])

    return code(F.coalesce(text, F.lit("")))


def points(counts: pa.ChunkedArray) -> np.ndarray:
    """The count vectors of a column, one row each."""
    rows = [np.frombuffer(c.as_buffer(), "<u2" if len(c.as_buffer()) == 2 * GROUPS else "<u4") for c in counts]
    return np.stack(rows).astype(np.int32) if rows else np.zeros((0, GROUPS), np.int32)


@dataclass
class Node:
    """A part of the tree: its points, the largest count of each group, and the range of set sizes."""

    at: np.ndarray
    top: np.ndarray
    least: int
    most: int
    below: tuple[Node, Node] | None = None

    def walk(self) -> Iterator[Node]:
        yield self
        for node in self.below or ():
            yield from node.walk()


def grow(point: np.ndarray, at: np.ndarray | None = None) -> Node:
    """An R-tree over points: split by set size first, then by the group whose count varies most."""
    at = np.arange(len(point)) if at is None else at
    here = point[at]
    size = here.sum(axis=1)
    node = Node(at, here.max(axis=0), int(size.min()), int(size.max()))
    if len(at) > LEAF:
        by = size if node.most > 1.05 * node.least else here[:, here.var(axis=0).argmax()]
        order = at[np.argsort(by, kind="stable")]
        half = len(at) // 2
        node.below = grow(point, order[:half]), grow(point, order[half:])
    return node


def may_be_alike(shared: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of two sizes that share at most so many n-grams can be similar enough."""
    return (100 + percent) * shared >= percent * (one + other)


def central_pairs(point: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of the most central point of each tree node with the node's other points."""
    size = point.sum(axis=1)
    pairs = []
    for node in grow(point).walk():
        here = point[node.at]
        centre = node.at[np.abs(here - np.median(here, axis=0)).sum(axis=1).argmin()]
        shared = np.minimum(here, point[centre]).sum(axis=1)
        near = node.at[may_be_alike(shared, size[node.at], size[centre], percent) & (node.at != centre)]
        pairs.append(np.stack([np.full(len(near), centre), near], axis=1))
    return np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)


def open_pairs(one: np.ndarray, other: np.ndarray, percent: int, label: np.ndarray, other_label: np.ndarray) -> np.ndarray:
    """Pairs of points with different labels that may be similar, found by walking both trees."""
    size, other_size = one.sum(axis=1), other.sum(axis=1)
    pairs = [np.zeros((0, 2), np.int64)]
    root = grow(other)
    names = {id(node): np.unique(other_label[node.at]) for node in root.walk()}
    for leaf in grow(one).walk():
        if leaf.below:
            continue
        open_nodes = [(root, leaf.at)]
        while open_nodes:
            node, at = open_nodes.pop()
            if len(names[id(node)]) == 1:
                at = at[label[at] != names[id(node)][0]]
            shared = np.minimum(one[at], node.top).sum(axis=1)
            easiest = np.clip(shared, node.least, node.most)  # size that would be the most similar one
            at = at[may_be_alike(np.minimum(shared, easiest), size[at], easiest, percent)]
            if not len(at):
                continue
            if node.below:
                open_nodes += [(n, at) for n in node.below]
                continue
            shared = np.minimum(one[at][:, None], other[node.at][None]).sum(axis=2)
            found = may_be_alike(shared, size[at][:, None], other_size[node.at][None], percent)
            found &= label[at][:, None] != other_label[node.at][None]
            i, j = np.nonzero(found)
            pairs.append(np.stack([at[i], node.at[j]], axis=1))
    return np.concatenate(pairs)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("set").alias("_a"))
    two = sets.select(F.col("node").alias("b"), F.col("set").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    alike = 100 * common >= percent * (F.size("_a") + F.size("_b") - common)
    return pairs.join(one, "a").join(two, "b").where(alike).select("a", "b")


def _named(node: pa.ChunkedArray, other: pa.ChunkedArray, pairs: np.ndarray) -> list[pa.ChunkedArray]:
    return [node.take(pa.array(pairs[:, 0])), other.take(pa.array(pairs[:, 1]))]


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                      percent: int = 90) -> DataFrame:
    """Join documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` per cent, and return the group of each.

    Words are parted by ASCII white space, with A-Z folded. A text with fewer words has its whole
    word sequence as its only shingle. Columns: the id, ``n_shingles`` and ``component_id``, the
    smallest id that links reach. Texts without words, NULL included, have an empty set and are
    linked with nothing. Repeated rows each have a row in the result. No link is missed.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    coded = rows.withColumn("_c", _coded(F.col("_text"), words, percent)).select("_id", "_c.*")
    coded = staged(coded.withColumn("_row", F.monotonically_increasing_id()), "count-vectors")
    nodes = one_row_per_node(coded)

    parts = nodes.select("_row", F.explode("parts").alias("part"))
    hubs = parts.groupBy("part").agg(F.min("_row").alias("hub"), F.max("_row").alias("_last")).where("hub != _last")
    # a text is tied to the least of its parts' hubs, and that one to the others: few ties, whatever a part's texts
    met = parts.join(hubs.select("part", "hub"), "part").groupBy("_row").agg(F.min("hub").alias("a"), F.collect_set("hub").alias("hubs"))
    ties = met.select("a", F.explode(F.array_union("hubs", F.array("_row"))).alias("b")).where("a != b")
    areas = connected_components(ties.distinct()).select(F.col("node").alias("_row"), F.col("label").alias("area"))
    trees = areas.groupBy("area").agg(F.ceil(F.count("*") / TREE_TEXTS).alias("trees"), F.count("*").alias("texts"))
    members = staged(
        nodes.select("_row", "_id", "node", "counts").join(areas, "_row").join(trees, "area")
        .withColumn("tree", F.pmod(F.xxhash64("node"), F.col("trees"))), "areas")
    sets = staged(
        rows.join(members.select("_id", "node"), "_id").withColumn("set", full_set(F.col("_text"), words))
        .select("node", "set").dropDuplicates(["node"]), "shingle-sets")

    def central(part: pa.Table) -> pa.Table:
        point = points(part["counts"])
        middle = np.abs(point - np.median(point, axis=0)).sum(axis=1).argmin()
        pairs = np.r_[[[middle, middle]], central_pairs(point, percent)]
        return pa.table([pa.chunked_array([[part["area"][0].as_py()] * len(pairs)], pa.int64()),
                         *_named(part["node"], part["node"], pairs)], ["area", "a", "b"])

    found = staged(members.select("area", "tree", "node", "counts").groupBy("area", "tree").applyInArrow(
        central, "area bigint, a binary, b binary"), "central-pairs")
    # the centres of an area's trees are compared among themselves too
    centres = found.where("a = b").select("area", "a")
    across = centres.join(centres.groupBy("area").agg(F.min("a").alias("b")), "area").where("a != b").select("a", "b")
    links = staged(_verified(found.where("a != b").select("a", "b").union(across), sets, percent), "links")
    labels = connected_components(links)

    named = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = named.groupBy("area").agg(F.min("label").alias("_l"), F.max("label").alias("_h"), F.first("texts").alias("_n"))
    apart = apart.where("_l != _h AND _n > 2").select("area")
    tree, other = F.col("tree"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1))
    named = named.join(apart, "area").withColumn("_with", other).select(
        "area", F.least(tree, "_with").alias("low"), F.greatest(tree, "_with").alias("high"), "tree", "node", "label", "counts")

    def apart_pairs(part: pa.Table) -> pa.Table:
        tree, low, high = part["tree"].to_numpy(), part["low"][0].as_py(), part["high"][0].as_py()
        one, two = (part.take(pa.array(np.flatnonzero(tree == t))) for t in (low, high))
        pairs = np.zeros((0, 2), np.int64)
        if one.num_rows and two.num_rows:
            names = np.unique(np.array(part["label"].to_pylist(), object), return_inverse=True)[1]
            pairs = open_pairs(points(one["counts"]), points(two["counts"]), percent, names[tree == low], names[tree == high])
        if low == high:
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        return pa.table(_named(one["node"], two["node"], pairs), ["a", "b"])

    rest = named.groupBy("area", "low", "high").applyInArrow(apart_pairs, "a binary, b binary")
    more = staged(_verified(rest, sets, percent), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    return with_components(coded, labels, id_col)
