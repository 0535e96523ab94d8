"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Rows are the leaves of one tree per group, in order; every eight neighbours share a parent whose
digest covers theirs. The groups' roots are the leaves of a last tree, whose root stands for the
whole dataset.

Proofs are made for many leaves at once: each block of leaves works out which nodes of the trees
it can't derive from its own leaves, fetches each of them once, derives the nodes that its leaves
share, and spreads them into one proof per leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.common import numbered_in_order, staged

FANOUT = 8
#: Neighbouring leaves whose proofs are made together.
BLOCK_LEAVES = FANOUT**4
#: The tree over the groups' roots.
TOP = -1


def row_digest(*fields: Column) -> Column:
    """SHA-256 over fields, each written as ``-`` if NULL and else as its UTF-8 length, a colon and itself."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


@dataclass
class Manifest:
    """``leaves`` has the given rows with their ``tree``, place ``at`` in it, its ``size`` and the
    number of ``trees``; ``nodes`` every node's ``digest`` by ``tree``, ``level`` and ``at``.
    ``root`` is None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes over leaves with ``tree``, ``at``, ``size``, ``digest``; and each tree's root."""
    level, levels = leaves.withColumn("level", F.lit(0)), []
    while True:
        levels.append(level)
        below = level.where("size > 1")
        if below.isEmpty():
            break
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        level = staged(
            below.groupBy("tree", F.expr(f"at DIV {FANOUT}").alias("up"), F.ceil(F.col("size") / FANOUT).alias("size"))
            .agg(run.alias("run")).select(
                "tree", F.col("up").alias("at"), "size",
                F.sha2(F.array_join("run.digest", "").cast("binary"), 256).alias("digest"), F.lit(len(levels)).alias("level")),
            "tree-level")
    nodes = reduce(DataFrame.unionByName, levels)
    return nodes.select("tree", "level", "at", "digest"), nodes.where("size = 1").select("tree", "digest")


def build_manifest(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> Manifest:
    """Build the trees over rows whose digests are in ``leaf_col``.

    Leaves of a group are ordered by ``order_col`` and then by digest, groups by UTF-8 bytes;
    NULL comes first in both. So repeated rows are leaves of their own, and the root doesn't
    depend on how the table is stored. Columns with a name that the result uses are replaced.
    """
    rows = rows.drop("tree", "at", "size", "trees", "subroot", "proof")
    order = [F.col(c).asc_nulls_first() for c in (group_col, order_col, leaf_col)]
    numbered = staged(numbered_in_order(rows, order, "_number"), "leaves")
    groups = numbered.groupBy(F.col(group_col).alias("_group")).agg(F.min("_number").alias("_first"), F.count("*").alias("size"))
    groups = staged(numbered_in_order(groups, [F.col("_first").asc()], "tree"), "groups")
    trees = groups.count()
    leaves = numbered.join(groups, F.col(group_col).eqNullSafe(F.col("_group"))).select(
        *rows.columns, "tree", (F.col("_number") - F.col("_first")).alias("at"), "size", F.lit(trees).cast("long").alias("trees"))
    nodes, subroots = _grown(leaves.select("tree", "at", "size", F.col(leaf_col).alias("digest")))
    tops = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("size"), "digest")
    top_nodes, root = _grown(staged(tops, "subroots"))
    found = root.first()
    return Manifest(leaves, nodes.unionByName(top_nodes), found["digest"] if found else None)


def missing_nodes(at: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level of a tree with ``size`` leaves, the fewest nodes that the leaves ``at`` need
    from outside to reach the root."""
    at, level = np.unique(at), 0
    while size > 1:
        above = np.unique(at // FANOUT)
        family = (above[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(family[family < size], at, assume_unique=True)
        at, size, level = above, -(-size // FANOUT), level + 1


def _climbed(at: list[int], digests: list[str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[list], str]:
    """Each leaf's steps, as (digests before it, digests after it) by level, and the tree's root."""
    known, level, ups = dict(zip(at, digests)), 0, []
    while size > 1:
        steps, above = {}, {}
        for up in {a // FANOUT for a in known}:
            family = range(up * FANOUT, min(size, (up + 1) * FANOUT))
            run = "".join([known[a] if a in known else fetched[level, a] for a in family])
            above[up] = hashlib.sha256(run.encode()).hexdigest()
            for i, a in enumerate(family):
                if a in known:
                    steps[a] = run[:64 * i], run[64 * (i + 1):]
        ups.append(steps)
        known, size, level = above, -(-size // FANOUT), level + 1
    paths = [[steps[a // FANOUT**i] for i, steps in enumerate(ups)] for a in at]
    return paths, next(iter(known.values()))


def prove(manifest: Manifest, leaves: DataFrame | None = None, leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot`` and ``proof`` to rows of the manifest's leaves (all of them by default).

    A proof has one step per level up to the root: the digests ``before`` and ``after`` the
    node among its siblings, each joined to one text.
    """
    leaves = (manifest.leaves if leaves is None else leaves).withColumn("_block", F.expr(f"at DIV {BLOCK_LEAVES}"))

    def needed(key: tuple, part: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        out = [(tree, level, a) for level, at in missing_nodes(part["at"].to_numpy(), part["size"][0].as_py()) for a in at]
        out += [(TOP, level, a) for level, at in missing_nodes(np.array([tree]), part["trees"][0].as_py()) for a in at]
        names = ("_tree", "_block", "tree", "level", "at")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*[(tree, block, *o) for o in out]))}
                        if out else {n: pa.array([], pa.int64()) for n in names})

    wanted = leaves.select("tree", "_block", "at", "size", "trees").groupBy("tree", "_block").applyInArrow(
        needed, "_tree bigint, _block bigint, tree bigint, level bigint, at bigint")
    fetched = staged(manifest.nodes.join(wanted, ["tree", "level", "at"]).select(
        "_tree", "_block", (F.col("tree") == TOP).alias("top"), "level", "at", "digest"), "fetched-nodes")
    given = [c for c in leaves.columns if c not in ("tree", "at", "size", "trees", "_block")]

    def expand(own: pa.Table, nodes: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.select(given).append_column("subroot", pa.array([], pa.string())).append_column("proof", pa.array([], steps))
        held = {}, {}
        for r in nodes.to_pylist():
            held[r["top"]][r["level"], r["at"]] = r["digest"]
        paths, subroot = _climbed(own["at"].to_pylist(), own[leaf_col].to_pylist(), own["size"][0].as_py(), held[0])
        (last,), _ = _climbed([own["tree"][0].as_py()], [subroot], own["trees"][0].as_py(), held[1])
        flat = [step for path in paths for step in (*path, *last)]
        before, after = zip(*flat) if flat else ((), ())
        both = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = np.arange(len(paths) + 1, dtype=np.int32) * (len(paths[0]) + len(last))
        return own.select(given).append_column("subroot", pa.array([subroot] * len(paths))).append_column(
            "proof", pa.ListArray.from_arrays(pa.array(ends), both))

    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    kinds = ", ".join(f"`{c}` {leaves.schema[c].dataType.simpleString()}" for c in given)
    return leaves.groupBy("tree", "_block").cogroup(fetched.groupBy("_tree", "_block")).applyInArrow(
        expand, f"{kinds}, subroot string, proof array<struct<before: string, after: string>>")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives together with a proof."""
    return F.aggregate(
        proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)
