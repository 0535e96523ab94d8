"""Repetition within a text, from a suffix array over its words.

Suffixes of many texts are sorted together by doubling prefixes, with words that differ
from text to text, so that no repeat reaches from one text into another. Common prefixes
of neighbours in the sorted order give the longest repeat that starts at each word; the
union of these maximal repeats is what a text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.words import mixed, runs, word_hashes

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat")


def longest_repeats(tokens: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of tokens from there that also
    starts at another position."""
    n = len(tokens)
    if n < 2:
        return np.zeros(n, np.int64)
    _, rank = np.unique(tokens, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    first = np.r_[True, np.diff(rank[order]) != 0]
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, step = [np.r_[rank, np.int32(-1)]], 1  # equal ranks at level k: 2 ** k equal tokens
    while True:
        alone = first & np.r_[first[1:], True]
        tied = np.flatnonzero(~alone)  # places in the order whose group has several suffixes
        if not len(tied):
            break
        now = levels[-1]
        at = order[tied]
        key = now[at].astype(np.int64) * (n + 1) + now[np.minimum(at + step, n)] + 1
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[tied] = at
        new = np.r_[True, np.diff(key) != 0]
        first[tied] = new
        rank = now[:-1].copy()
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        levels.append(np.r_[rank, np.int32(-1)])
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (levels[k][np.minimum(left, n)] == levels[k][np.minimum(right, n)]) & (left < n) & (right < n)
        for side in (left, right, common):
            side[same] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def _covered(longest: np.ndarray, least: int, span: int | None) -> np.ndarray:
    """Marks the tokens inside repeats of ``least`` or more; ``span`` cuts each to so many."""
    edge = np.zeros(len(longest) + 1, np.int64)
    hit = np.flatnonzero(longest >= least)
    edge[hit] += 1
    np.subtract.at(edge, hit + (longest[hit] if span is None else span), 1)
    return np.cumsum(edge[:-1]) > 0


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return total[at[1:]] - total[at[:-1]]


def _measured(column: pa.Array, least: int) -> pa.Array:
    parts = []
    for _, at, data in runs(column):
        words, first = word_hashes(at, data)
        size = np.diff(first)
        own = np.repeat(np.arange(1, len(size) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93), size)
        longest = longest_repeats(mixed(words ^ own))
        top = np.zeros(len(size), np.int64)
        full = np.flatnonzero(size)
        if len(full):
            top[full] = np.maximum.reduceat(longest, first[full])
        raw, repeats = data.tobytes(), np.zeros(len(size), np.int64)
        for row, (low, high) in enumerate(zip(at[:-1], at[1:])):
            lines = [line for line in raw[low:high].split(b"\n") if line.strip()]
            repeats[row] = len(lines) - len(set(lines))
        parts.append(np.stack([
            size, _per_text(((data & 0xC0) != 0x80) & ~_SPACE[data], at), _per_text(_SYMBOL[data], at), repeats,
            _per_text(_covered(longest, 3, 3), first), _per_text(_covered(longest, least, None), first), top]))
    values = np.concatenate(parts, axis=1) if parts else np.zeros((len(FIELDS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(v) for v in values], list(FIELDS))


def flag_repetition(docs: DataFrame, text_col: str = "text", least_repeat: int = 10,
                    most_share: float = 0.4, longest_allowed: int = 200) -> DataFrame:
    """Add what a text repeats, and whether it is fit to keep.

    Columns added (or replaced): ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``repeated_words`` (words inside maximal repeats of ``least_repeat`` words or more),
    ``longest_repeat``, ``base_failed`` (under 50 words, or over half of them in repeated
    windows) and ``kept``: not failed, at most ``most_share`` of the words repeated, and no
    repeat longer than ``longest_allowed`` words. A NULL or empty text has no words and so
    isn't kept. Equal texts get equal values.
    """
    kind = "struct<" + ", ".join(f"{f}: bigint" for f in FIELDS) + ">"

    @F.arrow_udf(kind)
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield _measured(column, least_repeat)

    out = docs.withColumn("_m", measure(F.coalesce(F.col(text_col), F.lit(""))))
    out = out.withColumns({f: F.col(f"_m.{f}") for f in FIELDS}).drop("_m")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fit = (F.col("repeated_words") <= most_share * F.col("n_words")) & (F.col("longest_repeat") <= longest_allowed)
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & fit)
