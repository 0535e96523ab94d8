"""Ranked word search over a block-compressed index, by Block-Max MaxScore.

The index consists of segments, each with the postings of a bounded stretch of documents.
Within a segment, documents are numbered from short to long, and every posting list is cut into
blocks. A block's highest term frequency and its first, shortest document bound the score of all
its documents, whatever the corpus statistics are; so segments stay valid as the corpus grows.

A search takes one segment after the other. Lists whose bounds together can't reach the scores
found so far are not essential: they are only asked about documents that the essential lists
have named, and only if the bound of the block in question still leaves such a document a
chance. Other blocks are never unpacked. Every task keeps the best documents of its segments,
and the tasks' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.words import text_buffers, word_pieces

BLOCK = 128
SEGMENT_BYTES = 16 << 20
#: Terms of all queries that are searched for together.
BATCH_TERMS = 200_000
INDEX_SCHEMA = "segment bigint, term bigint, docs int, words bigint, blocks binary, data binary"
_NO_ID = np.iinfo(np.int64).max

#: Terms are runs of ASCII letters and digits and of all characters outside ASCII.
_GAP = np.ones(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _GAP[_low:_high] = False


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 in as few 7-bit groups each as they need, and where each one ends."""
    size = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        size += values >= 1 << bits
    end = np.cumsum(size)
    out = np.zeros(int(end[-1]) if len(end) else 0, np.uint8)
    for k in range(int(size.max(initial=0))):
        held = size > k
        more = np.where(size[held] > k + 1, 128, 0)
        out[end[held] - size[held] + k] = (values[held] >> (7 * k)) & 127 | more
    return out, end


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    if not len(data) or data.max() < 128:
        return data.astype(np.int64)
    last = np.flatnonzero(data < 128)
    first = np.r_[0, last[:-1] + 1]
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), first)


def _lists(column: pa.Array, ids: pa.Array, segment: int) -> pa.RecordBatch:
    """A segment: one row with its documents' ids and lengths, then one row per term."""
    pieces = [*word_pieces(column, True, _GAP)]
    row = np.concatenate([p[0] for p in pieces] or [np.zeros(0, np.int64)])
    term = np.concatenate([p[1] for p in pieces] or [np.zeros(0, np.uint64)]).view(np.int64)
    length = np.bincount(row, minlength=len(column))
    by_length = np.argsort(length, kind="stable")
    number = np.empty(len(column), np.int64)
    number[by_length] = np.arange(len(column))
    doc = number[row]
    order = np.lexsort((doc, term))
    term, doc = term[order], doc[order]
    new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])][:len(term)])
    count = np.diff(np.r_[new, len(term)])
    term, doc = term[new], doc[new]

    first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]][:len(term)])
    docs = np.diff(np.r_[first, len(term)])
    block = np.flatnonzero((np.arange(len(term)) - np.repeat(first, docs)) % BLOCK == 0)
    blocks = np.cumsum(-(-docs // BLOCK))
    step = np.diff(doc, prepend=0)
    step[block] = 0
    data, end = packed(np.stack([step, count - 1], axis=1).ravel())
    end = end[1::2]  # of each posting
    list_end = end[first + docs - 1]
    block_end = end[np.r_[block[1:], len(term)][:len(block)] - 1] - np.repeat(np.r_[0, list_end[:-1]][:len(first)], -(-docs // BLOCK))
    highest = np.maximum.reduceat(count, block) if len(block) else count

    known = ids.cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)[by_length]
    head = np.stack([length[by_length], known]).astype("<i8").tobytes()
    heads = np.stack([doc[block], highest, block_end], axis=1).astype("<i4")

    def binary(ends: np.ndarray, data: bytes) -> pa.Array:
        at = np.r_[0, ends].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])

    rows = len(first)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows + 1, segment)), pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(term[first])]),
         pa.array(np.r_[np.count_nonzero(length), docs].astype(np.int32)),
         pa.concat_arrays([pa.array([len(row)], pa.int64()), pa.nulls(rows, pa.int64())]),
         binary(np.r_[0, 12 * blocks], heads.tobytes()), binary(np.r_[len(head), len(head) + list_end], head + data.tobytes())],
        ["segment", "term", "docs", "words", "blocks", "data"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index the whole texts of a table, without a shuffle; returns the written segments.

    Terms are runs of ASCII letters, digits and characters outside ASCII, with only A-Z folded.
    Ids must be whole numbers. A row without an id is indexed too. NULL and empty texts have no
    terms and are never found. Repeated rows are documents of their own.

    Rows have a ``segment`` and, except for the row of its documents, a ``term`` (as a 64-bit
    hash), the number of ``docs`` that hold it, its postings as ``data``, and of each of its
    ``blocks`` the first document, the highest frequency and the end in ``data``.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.columns
            at, _ = text_buffers(texts)
            low = 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(at, at[low] + SEGMENT_BYTES, "right")) - 1)
                yield _lists(texts.slice(low, high - low), ids.slice(low, high - low), segment)
                low, segment = high, segment + 1

    return staged(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(segments, INDEX_SCHEMA), "word-index")


class Postings:
    """A term's list in one segment. ``tops`` bounds the score within each block."""

    def __init__(self, weight: int, damping: np.ndarray, blocks: bytes, data: bytes, docs: int):
        self.weight, self.damping, self.data, self.docs = weight, damping, data, docs
        self.starts, highest, ends = np.frombuffer(blocks, "<i4").reshape(-1, 3).T
        self.ends = [0, *ends.tolist()]
        self.tops = self.scores(highest.astype(np.int64), self.starts)
        self.top = int(self.tops.max())
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def scores(self, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * count // (1000 * count + 8 * self.damping[doc]))

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of some blocks, given in order."""
        if self.whole is not None:
            return self.whole
        if len(blocks) == len(self.starts):
            data = np.frombuffer(self.data, np.uint8)
        else:
            data = np.frombuffer(b"".join(self.data[self.ends[b]:self.ends[b + 1]] for b in blocks.tolist()), np.uint8)
        step, count = unpacked(data).reshape(-1, 2).T
        doc = np.cumsum(step)
        size = np.minimum(BLOCK, self.docs - blocks * BLOCK)
        first = np.arange(len(blocks)) * BLOCK
        doc += np.repeat(self.starts[blocks] - doc[first], size)
        found = doc, self.scores(count + 1, doc)
        if len(blocks) == len(self.starts):
            self.whole = found
        return found


def best_in_segment(lists: list[Postings], size: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that may be among the ``k`` best, with their exact scores.

    Documents that score less than ``floor`` are left out.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    lists = sorted(lists, key=lambda p: p.top)
    reach = np.cumsum([p.top for p in lists])
    floor = max(1, floor)
    essential = int(np.searchsorted(reach, floor))
    total = np.zeros(size, np.int64)
    for p in lists[essential:]:
        doc, score = p.unpack(np.arange(len(p.starts)))
        total[doc] += score
    chosen = np.flatnonzero(total)
    for i in range(essential - 1, -1, -1):
        if len(chosen) > k:  # what the k-th best has by now, it keeps
            floor = max(floor, int(np.partition(total[chosen], -k)[-k]))
        block = np.searchsorted(lists[i].starts, chosen, "right") - 1
        most = np.where(block >= 0, lists[i].tops[block], 0) + (int(reach[i - 1]) if i else 0)
        hopeful = total[chosen] + most >= floor
        chosen, block = chosen[hopeful], block[hopeful]
        if not len(chosen):
            return none
        block = np.unique(block[block >= 0])
        if len(block):
            doc, score = lists[i].unpack(block)
            wanted = np.isin(doc, chosen, assume_unique=True)
            total[doc[wanted]] += score[wanted]
    chosen = chosen[total[chosen] >= floor]
    return chosen, total[chosen]


def _searcher(queries: list[np.ndarray], weights: dict[int, int], docs: int, words: int, k: int):
    """A function that searches the segments in a partition's rows for all ``queries``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        found: dict[int, Postings] = {}
        ids = damping = np.zeros(0, np.int64)

        def finish():
            for q, terms in enumerate(queries):
                lists = [found[t] for t in terms if t in found]
                if not lists:
                    continue
                scores, names = best[q]
                doc, score = best_in_segment(lists, len(ids), k, int(scores[-1]) if len(scores) == k else 0)
                if len(doc):
                    scores, names = np.r_[scores, score], np.r_[names, ids[doc]]
                    order = np.lexsort((names, -scores))[:k]
                    best[q] = scores[order], names[order]

        for batch in batches:
            docs_held = batch.column("docs").to_pylist()
            blocks, data = batch.column("blocks"), batch.column("data")
            for row, term in enumerate(batch.column("term").to_pylist()):
                if term is None:
                    finish()
                    length, ids = np.frombuffer(data[row].as_py(), "<i8").reshape(2, -1)
                    damping = 10 + 90 * length * docs // max(1, words)
                    found = {}
                elif weights[term]:
                    found[term] = Postings(weights[term], damping, blocks[row].as_py(), data[row].as_py(), docs_held[row])
        finish()
        sizes = [len(s) for s, _ in best]
        names = np.concatenate([n for _, n in best] or [ids[:0]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(names, mask=names == _NO_ID),
             pa.array(np.concatenate([s for s, _ in best] or [ids[:0]]))], ["query", "doc_id", "score"])

    return search


def query_terms(text: Column) -> Column:
    """The distinct terms of a text, as the index has them."""

    @F.arrow_udf("array<bigint>")
    def terms(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            held = [[] for _ in range(len(column))]
            for row, words in word_pieces(column, True, _GAP):
                for r in np.unique(row):
                    held[r].append(np.unique(words[row == r]))
            yield pa.array([np.unique(np.concatenate(h)).view(np.int64) if h else [] for h in held], pa.list_(pa.int64()))

    return terms(F.coalesce(text, F.lit("")))


def _batches(queries: DataFrame) -> Iterator[list]:
    """All queries, in lists of at most ``BATCH_TERMS`` terms together (or one query)."""
    batch, size = [], 0
    for row in queries.toLocalIterator():
        if batch and size + len(row["terms"]) > BATCH_TERMS:
            yield batch
            batch, size = [], 0
        batch.append(row)
        size += len(row["terms"])
    yield batch


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: its id, ``rank``, ``doc_id``, ``score``.

    N is the number of documents with a term, L the number of all their terms, n that of one
    document, df the number of documents with a term, tf its frequency in one. A term weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))), and a document scores the sum of
    w * (10^9 tf div (1000 tf + 8m)) over the query's distinct terms, with m = 10 + 90nN div L.
    Equal scores go by ascending id, rows without an id last. Documents with score 0 are left
    out, so a query without known terms, NULL included, has no rows. Rows of ``queries`` that
    share an id are ranked each for itself.
    """
    spark = index.sparkSession
    total = index.where("term IS NULL").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    docs, words = total["docs"] or 0, total["words"] or 0
    kind = queries.schema[id_col].dataType.simpleString()
    results = []
    for batch in _batches(queries.select(F.col(id_col).alias("id"), query_terms(F.col(text_col)).alias("terms"))):
        asked = spark.createDataFrame(pa.table({"term": pa.array(sorted({t for r in batch for t in r["terms"]}), pa.int64())}))
        held = index.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("docs").alias("docs")).collect()
        weights = {r["term"]: math.floor(1000 * math.log((2 * docs + 2) / (2 * r["docs"] + 1))) for r in held}
        wanted = index.join(F.broadcast(asked), "term", "left_semi").unionByName(index.where("term IS NULL"))
        lists = wanted.repartition("segment").sortWithinPartitions("segment", F.col("term").asc_nulls_first())
        found = lists.select("term", "docs", "blocks", "data").mapInArrow(
            _searcher([np.array(r["terms"], np.int64).tolist() for r in batch], weights, docs, words, k),
            "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(batch)], f"query bigint, {id_col} {kind}")
        results.append(ranked.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
