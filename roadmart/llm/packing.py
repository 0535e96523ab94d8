"""Packing documents into training sequences that follow a source mixture.

Each source's documents form a queue, cut into packets. Deficit round-robin serves the
queues: in every window each source earns tokens in proportion to its target share, sends
the packets that its savings cover, and carries the rest to the next window. Since a packet
leaves in the first window whose savings reach its end, its window and its place follow
from its position in the queue alone. So all partitions place their documents at once, with
nothing but the sources' token totals in common, and deficits carry over between them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.tokens import width_of, with_token_ids

REST = "(rest)"
#: Into so many slices at most the shared queue is cut.
MOST_SLICES = 1000


class Schedule:
    """Places in the packed stream, from each queue's total tokens and its tokens per window."""

    def __init__(self, totals: np.ndarray, quanta: np.ndarray, packet: int):
        self.totals, self.quanta, self.packet = totals, np.maximum(1, quanta), packet
        self.known: dict[int, tuple[list[int], list[int]]] = {}

    def sent(self, windows: int) -> np.ndarray:
        """Tokens that each queue has sent after so many windows."""
        earned = windows * self.quanta
        return np.where(earned >= self.totals, self.totals, earned // self.packet * self.packet)

    def window(self, number: int) -> tuple[list[int], list[int]]:
        """For each queue: what to add to a position sent in this window to get its place in the
        stream, and the position at which the window ends."""
        if number not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            before, after = self.sent(number), self.sent(number + 1)
            turn = np.cumsum(after - before) - (after - before)
            self.known[number] = (before.sum() + turn - before).tolist(), after.tolist()
        return self.known[number]

    def runs(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """(first token, place in the stream, length) of each unbroken part of a document."""
        at, end = start, start + length
        total, quantum = int(self.totals[queue]), int(self.quanta[queue])
        while at < end:
            packet_end = min((at // self.packet + 1) * self.packet, total)
            shift, stops = self.window(-(-packet_end // quantum) - 1)
            stop = min(end, stops[queue])
            yield at - start, at + shift[queue], stop - at
            at = stop


def _positions(batches: Iterator[pa.RecordBatch], item: int) -> Iterator[pa.RecordBatch]:
    """Adds the partition, each document's length and its source's tokens before it in the partition."""
    part, before = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = [len(x.as_buffer()) // item for x in batch.column("ids")]
        starts = []
        for source, n in zip(batch.column("source").to_pylist(), lengths):
            starts.append(before.get(source, 0))
            before[source] = starts[-1] + n
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([part] * len(lengths), pa.int32()), pa.array(lengths, pa.int64()),
             pa.array(starts, pa.int64())],
            [*batch.schema.names, "part", "doc_tokens", "at"])


def _shared_queue(coded: DataFrame, small: DataFrame, slices: int) -> DataFrame:
    """Places in the queue that the sources of ``small`` share, for runs of their documents.

    The queue has so many slices, and each source is dealt over all of them evenly, from a slice
    of its own on; so sources advance together, however the input is ordered. A run has the
    documents of one partition and source whose ``at`` is from ``first`` to below ``last``.
    """
    source = Window.partitionBy("_source")
    earlier = source.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    small = small.select(
        "_part", "_source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"), F.sum("n").over(source).alias("all"))
    step = F.floor((F.col("ahead") + F.col("at")) * F.lit(slices) / F.col("all"))
    here = (coded["part"] == small["_part"]) & coded["source"].eqNullSafe(small["_source"])
    runs = staged(
        coded.join(small, here)
        .groupBy("_part", "_source", F.pmod(step + F.xxhash64("_source") % slices, F.lit(slices)).alias("slice"))
        .agg(F.sum("doc_tokens").alias("n"), F.min("at").alias("first")), "runs")
    lower = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.groupBy("slice").agg(F.sum("n").alias("_n")).select(
        "slice", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("start"))
    inside = Window.partitionBy("slice").orderBy("_part", "_source").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("n").over(inside), F.lit(0)) - F.col("first")
    return runs.join(starts, "slice").select(
        "_part", "_source", before.alias("before"), "first", (F.col("first") + F.col("n")).alias("last"))


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    targets: Mapping[str, float] | None = None, sequence_tokens: int = 1024, window_sequences: int = 256,
    most_queues: int = 1000, tokenizer: str | None = None, with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens`` and return their pieces.

    Each window of ``window_sequences`` sequences holds the sources in proportion to
    ``targets`` (by default their shares of all tokens), to within a packet of one sequence
    for each source. Once a source is used up, the others go on in proportion. Only the last
    sequence has padding. Each of the ``most_queues`` largest sources has a queue, those with
    a target first; the rest share one, in which they alternate and which has their targets'
    sum. NULL is a source of its own, without a target.

    A piece has the document's id, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` (all of
    the document's ids, the end id included), ``sequence_id``, ``offset`` there, ``source`` and,
    unless ``with_ids`` is false, ``ids``. Every document has at least its end id, so NULL and empty texts have a piece too,
    and repeated rows are packed each for itself.
    """
    width = width_of(tokenizer)
    item = np.dtype(width).itemsize
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    coded = staged(
        with_token_ids(rows, "_text", tokenizer).mapInArrow(
            lambda batches: _positions(batches, item),
            f"_id {kind}, source string, ids binary, part int, doc_tokens bigint, at bigint"), "token-ids")
    parts = staged(coded.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n")), "parts")
    top = parts.groupBy("source").agg(F.sum("n").alias("n"))
    aimed = F.coalesce(F.col("source").isin(list(targets or {})), F.lit(False))
    top = top.orderBy(F.desc(aimed), F.desc("n"), "source").limit(most_queues).collect()
    queues = {r["source"]: i for i, r in enumerate(top)}
    numbers = docs.sparkSession.createDataFrame([*queues.items()] or [(None, 0)], "name string, number int")
    parts = parts.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("part").alias("_part"), F.col("source").alias("_source"), "n",
        F.coalesce("number", F.lit(len(top))).alias("queue"))
    # a queue holds its sources' partitions one after the other
    earlier = Window.partitionBy("queue").orderBy("_source", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    totals = np.zeros(len(top) + 1, np.int64)
    for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        totals[r["queue"]] = r["n"]
    share = totals / max(1, totals.sum())
    if targets:
        named = parts.where((F.col("queue") == len(top)) & F.col("_source").isin(list(targets))).select("_source").distinct()
        rest = targets.get(REST, 0.0) + sum(targets[r["_source"]] for r in named.collect() if r["_source"] != REST)
        share = np.array([targets.get(s, 0.0) for s in queues] + [rest], float)
        share = share / max(share.sum(), 1e-300)
    window = sequence_tokens * window_sequences
    parts = parts.select("_part", "_source", "queue", "before", "n")
    here = (coded["part"] == parts["_part"]) & coded["source"].eqNullSafe(parts["_source"])
    if totals[len(top)]:
        slices = int(min(MOST_SLICES, -(-totals.sum() // window)))
        shared = _shared_queue(coded, parts.where(F.col("queue") == len(top)), slices)
        parts = parts.where(F.col("queue") < len(top)).select(
            "_part", "_source", "queue", "before", F.lit(0).cast("long").alias("first"), F.col("n").alias("last")
        ).unionByName(shared.withColumn("queue", F.lit(len(top))))
        here = (coded["part"] == parts["_part"]) & coded["source"].eqNullSafe(parts["_source"])
        here = here & (coded["at"] >= parts["first"]) & (coded["at"] < parts["last"])
    schedule = Schedule(totals, np.rint(share * window).astype(np.int64), sequence_tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            starts = (np.array(batch.column("at")) + np.array(batch.column("before"))).tolist()
            for row, (queue, start, ids) in enumerate(zip(batch.column("queue").to_pylist(), starts, batch.column("ids"))):
                ids = np.frombuffer(ids.as_buffer(), width)
                for first, place, length in schedule.runs(queue, start, len(ids)):
                    while length:
                        n = min(length, sequence_tokens - place % sequence_tokens)
                        piece = ids[first:first + n]
                        rows.append(row)
                        out.append((first, n, zlib.crc32(piece.astype("<u4").tobytes()), place // sequence_tokens,
                                    place % sequence_tokens, piece.tobytes() if with_ids else None))
                        first, place, length = first + n, place + n, length - n
            start, n, crc, sequence, offset, piece = zip(*out) if out else [()] * 6
            taken = batch.select(["_id", "doc_tokens", "source"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [taken.column(0), *[pa.array(x, pa.int64()) for x in (start, n, crc)], taken.column(1),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), taken.column(2), pa.array(piece, pa.binary())],
                ["_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "ids"])
        pa.default_memory_pool().release_unused()

    pieces = coded.join(parts, here).select("_id", "source", "ids", "doc_tokens", "at", "queue", "before").mapInArrow(
        cut, f"_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, source string, ids binary")
    return (pieces if with_ids else pieces.drop("ids")).withColumnRenamed("_id", id_col)
