"""Exact token ids of whole texts, with the words' ids kept between texts.

Byte-level BPE merges only within the pieces that its split pattern cuts, so a text's ids are
those of its pieces in a row. Pieces repeat a lot, and looking them up is much cheaper than
merging them again.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

#: The usual split of byte-level BPE, for characters on which Python's classes agree with Unicode's.
_PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_PLAIN = re.compile("[\\t-\\r -~\\xa0-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-\\u024f\\u2010-\\u2027\\u2030-\\u205e]*")
#: Pieces kept in each of two generations; this bounds what a worker process holds on to.
_MOST_PIECES = 200_000


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, else the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_signs() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable character: printable Latin-1 bytes as
    themselves, the others as the characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; also the table of known pieces."""

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        #: Strings with an id of their own, which the split pattern knows nothing of.
        self.added = [t["content"] for t in rules.get("added_tokens") or []]
        split = rules.get("pre_tokenizer") or {}
        self.by_piece = (
            rules.get("normalizer") is None and rules["model"]["type"] == "BPE" and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.signs = _byte_signs()
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if piece.isascii() and piece.isprintable():  # only the blank is written as another character
                shown = piece.replace(" ", self.signs[32])
            else:
                shown = piece.encode().decode("latin-1").translate(self.signs)
            merged = [t.id for t in self.merge(shown)]
            ids = struct.pack(f"<{len(merged)}I", *merged)
        if len(self) >= _MOST_PIECES:  # what is still in use comes back from the older generation
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.by_piece and _PLAIN.fullmatch(text) and not any(t in text for t in self.added):
            return b"".join(map(self.__getitem__, _PIECE.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_encoders: dict[str, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and tokenizer."""
    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[definition] = TextEncoder(definition)
    return _encoders[definition]


def with_token_ids(docs: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """Replace the text by ``ids``: its token ids and the end id 0, as little-endian unsigned 16-bit
    numbers (32-bit for vocabularies of over 65,536). A NULL text is encoded as an empty one.
    """
    with open(tokenizer_path(path), encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = id_type(definition)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(shared.value)
        for column in texts:
            yield pa.array(
                [np.frombuffer(known.encode(t.as_py() or "") + b"\0\0\0\0", "<u4").astype(width).tobytes() for t in column],
                pa.binary())
        # workers live on after the task, and so would what they hold
        known.older = {}
        pa.default_memory_pool().release_unused()

    return docs.withColumn("ids", encode(F.coalesce(F.col(text_col), F.lit("")))).drop(text_col)


def id_type(definition: str) -> str:
    tokenizer = Tokenizer.from_str(definition)
    return "<u2" if tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def width_of(path: str | None = None) -> str:
    """NumPy type of the ids that ``with_token_ids`` writes for a tokenizer."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return id_type(f.read())
