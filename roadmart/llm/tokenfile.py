"""A compressed token file: static range asymmetric numeral systems (rANS) over whole corpora.

One frequency table, counted over all tokens, serves every block. A block holds whole
documents and encodes on its own, in interleaved lanes that numpy steps through together.
Checkpoints of the lanes' states let a reader start inside a block, and each stretch between
checkpoints has a checksum.

Each lane has a 32-bit state x in [2^16, 2^32) and writes 16-bit units. With frequencies f that
add up to 2^16 and their running sums c, encoding a token turns x into
(x // f) * 2^16 + x % f + c, after moving the low 16 bits of x out if x // 2^16 >= f. Decoding
reverses that, last token first; so tokens are encoded from the last to the first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.tokens import width_of, with_token_ids

SCALE_BITS = 16
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 64
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"RTB1"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2 ** 16, at least 1 for every token that occurs."""
    counts = np.asarray(counts, np.int64)
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.int64)
    if not len(used):
        return out
    if len(used) > 1 << SCALE_BITS:
        raise ValueError("more distinct tokens than the table can scale")
    free = (1 << SCALE_BITS) - len(used)
    exact = counts[used] * (free / counts[used].sum())
    part = np.floor(exact).astype(np.int64)
    left = free - int(part.sum())
    part[np.argsort(part - exact, kind="stable")[:left]] += 1
    out[used] = 1 + part
    return out


@dataclass
class Coder:
    """Encodes and decodes blocks with one frequency table."""

    freq: np.ndarray

    def __post_init__(self):
        self.freq = np.asarray(self.freq, np.uint32)
        self.start = (np.cumsum(self.freq, dtype=np.int64) - self.freq).astype(np.uint32)
        self.token = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq)

    def encode(self, tokens: np.ndarray) -> bytes:
        """A block: header, checkpoints (units before them, checksum, states), units."""
        n = len(tokens)
        steps = -(-n // LANES)
        state = np.full(LANES, 1 << SCALE_BITS, np.uint32)
        units, marks = [], []
        for step in range(steps - 1, -1, -1):
            now = tokens[step * LANES:(step + 1) * LANES]
            f, c, x = self.freq[now], self.start[now], state[:len(now)]
            full = (x >> np.uint32(16)) >= f
            units.append((x[full] & np.uint32(0xFFFF)).astype("<u2"))
            x = np.where(full, x >> np.uint32(16), x)
            over = x // f
            state[:len(now)] = (over << np.uint32(16)) + (x - over * f) + c
            if step % CHECKPOINT_STEPS == 0:
                part = tokens[step * LANES:(step + CHECKPOINT_STEPS) * LANES]
                marks.append((len(units), zlib.crc32(part.astype("<u4").tobytes()), state.astype("<u4").tobytes()))
        sizes = np.r_[0, np.cumsum([len(u) for u in units[::-1]], dtype=np.int64)]
        body = b"".join(u.tobytes() for u in units[::-1])
        table = b"".join(struct.pack("<II", int(sizes[len(units) - k]), crc) + lanes for k, crc, lanes in marks[::-1])
        return _HEAD.pack(_MAGIC, n, LANES, CHECKPOINT_STEPS, len(marks)) + table + body

    def decode(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """Tokens of the stretches ``first`` to ``last`` (not included) between checkpoints."""
        magic, n, lanes, every, marks = _HEAD.unpack_from(block)
        if magic != _MAGIC:
            raise ValueError("not a token block")
        entry, out = 8 + 4 * lanes, []
        units = np.frombuffer(block, "<u2", offset=_HEAD.size + marks * entry)
        for mark in range(first, marks if last is None else min(last, marks)):
            at = _HEAD.size + mark * entry
            place, crc = struct.unpack_from("<II", block, at)
            state = np.frombuffer(block, "<u4", lanes, at + 8).astype(np.uint32)
            part = np.empty(min(n - mark * every * lanes, every * lanes), np.uint32)
            for low in range(0, len(part), lanes):
                x = state[:min(lanes, len(part) - low)]
                slot = x & np.uint32(0xFFFF)
                now = self.token[slot]
                part[low:low + len(now)] = now
                x = self.freq[now] * (x >> np.uint32(16)) + slot - self.start[now]
                empty = np.flatnonzero(x < 1 << 16)
                if place + len(empty) > len(units):
                    raise ValueError("a block ends before its tokens do")
                x[empty] = (x[empty] << np.uint32(16)) | units[place:place + len(empty)]
                place += len(empty)
                state[:len(now)] = x
            if zlib.crc32(part.astype("<u4").tobytes()) != crc:
                raise ValueError("a block's checksum does not match its tokens")
            out.append(part)
        return np.concatenate(out) if out else np.zeros(0, np.uint32)


def _counted(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            part = np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=len(counts))
            part[:len(counts)] += counts
            counts = part
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["token", "n"])


def token_counts(coded: DataFrame, width: str) -> np.ndarray:
    """How often each token occurs in ``ids``; as long as the vocabulary at most."""
    sums = coded.select("ids").mapInArrow(lambda b: _counted(b, width), "token bigint, n bigint")
    rows = sums.groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["token"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        counts[r["token"]] = r["n"]
    return counts


def write_token_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       tokenizer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode all texts in ascending id order; returns the written blocks and frequency table.

    A block row has ``part`` and ``number`` (its order), ``tokens``, the documents' ``ids`` and
    ``lengths``, and ``data``, the encoded bytes. Each document's tokens end with the end id, so
    NULL and empty texts have one token. Documents never cross blocks. NULL ids come first;
    rows of equal ids keep no order of their own.
    """
    width = width_of(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    coded = staged(with_token_ids(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")), "_text", tokenizer), "token-ids")
    freq = scaled_frequencies(token_counts(coded, width))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = Coder(freq), TaskContext.get().partitionId(), 0
        names, texts, size = [], [], 0

        def block():
            data = coder.encode(np.concatenate(texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([names], pa.list_(id_type)), pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                 pa.array([data], pa.binary())], ["part", "number", "tokens", "ids", "lengths", "data"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids")):
                names.append(name)
                texts.append(np.frombuffer(ids.as_buffer(), width))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    names, texts, size, number = [], [], 0, number + 1
        if names:
            yield block()

    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = coded.repartitionByRange(parts, F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    blocks = staged(ordered.mapInArrow(
        encode, f"part int, number int, tokens bigint, ids array<{kind}>, lengths array<int>, data binary"), "token-blocks")
    table = docs.sparkSession.createDataFrame(
        pa.table({"token": np.flatnonzero(freq), "frequency": freq[freq > 0]}))
    return blocks, staged(table, "token-frequencies")


def read_token_blocks(blocks: DataFrame, table: DataFrame) -> DataFrame:
    """Decode blocks in parallel: ``id``, ``start`` (tokens of all documents before it) and ``tokens``."""
    rows = table.toPandas()  # as long as the vocabulary at most
    freq = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 0, np.int64)
    freq[rows["token"]] = rows["frequency"]
    # Blocks' positions: sums over partitions, then over the blocks of one partition.
    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "number", F.coalesce(F.sum("tokens").over(inside), F.lit(0)).alias("inside")).join(
        sizes.select("part", before.alias("before")), "part").select(
        "part", "number", (F.col("before") + F.col("inside")).alias("start"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(freq)
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = coder.decode(batch.column("data")[row].as_py()).astype("<u4")
                ends = np.cumsum(batch.column("lengths")[row].as_py())
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(starts + batch.column("start")[row].as_py(), pa.int64()),
                     pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["id", "start", "tokens"])

    return blocks.join(places, ["part", "number"]).select("ids", "lengths", "data", "start").mapInArrow(
        decode, f"id {kind}, start bigint, tokens binary")
