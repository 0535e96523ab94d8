"""Language identification by averaged hashed subword embeddings and a linear softmax.

Subwords are runs of two to four UTF-8 bytes in lower case, everything that is not a
letter being one boundary sign, so they also mark where words begin and end. Training is
plain stochastic gradient descent in numpy over a bounded sample of labelled rows; its
temperature and its rejection limit are calibrated on a part of the sample that training
does not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.words import RUN_BYTES, text_buffers

BUCKETS = 1 << 17
UNKNOWN = "und"
_FOLD = np.zeros(256, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _folded(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case, with accented Latin capitals folded too and non-letters as 0."""
    out = _FOLD[data]
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[capital] += 0x20
    return out


def _subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the subword of each length that starts at each byte."""
    b = np.concatenate([_folded(data), np.zeros(3, np.uint8)]).astype(np.uint32)
    n = len(data)
    gram, out = b[:n], []
    for size in (2, 3, 4):
        gram = (gram << np.uint32(8)) | b[size - 1:size - 1 + n]
        mixed = (gram ^ np.uint32(size * 0x1F123BB5 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
        out.append(mixed >> np.uint32(32 - 17))
    return out


@dataclass
class LanguageModel:
    """``table`` holds each subword's contribution to the languages' scores, that is, its
    embedding times the softmax weights; a text's scores are the mean over its subwords."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        at, data = text_buffers(column)
        out = np.empty((len(column), len(self.languages)), np.float64)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(at, at[row] + RUN_BYTES, "right")) - 1)
            out[row:end] = self._run(data, at[row:end + 1])
            row = end
        z = (out + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def _run(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Mean contribution of each text's subwords; three boundary signs part the texts."""
        size = np.diff(at)
        if len(size) == 1:  # a very long text is scored in parts
            total = np.zeros(len(self.languages))
            for low in range(int(at[0]), int(at[1]), 4 * RUN_BYTES):
                high = min(int(at[1]), low + 4 * RUN_BYTES)
                for grams in _subwords(data[low:min(high + 3, int(at[1]))]):
                    total += self.table[grams[:high - low]].sum(axis=0, dtype=np.float64)
            return total[None] / max(int(size[0]), 1) / 3
        start = at[:-1] - at[0] + 3 * np.arange(len(size))
        parted = np.zeros(int(at[-1] - at[0]) + 3 * len(size), np.uint8)
        parted[np.arange(int(at[-1] - at[0])) + np.repeat(3 * np.arange(len(size)), size)] = data[at[0]:at[-1]]
        part = sum(self.table[grams] for grams in _subwords(parted))
        bounds = np.stack([start, start + size], axis=1).ravel()
        total = np.add.reduceat(part.astype(np.float64), bounds, axis=0)[::2]
        total[size == 0] = 0
        return total / np.maximum(size, 1)[:, None] / 3


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Language of each text, and its subwords with their shares, which are bounded by the number of buckets."""
    for batch in batches:
        at, data = text_buffers(batch.column("text"))
        for row, lang in enumerate(batch.column("lang").to_pylist()):
            counts = np.zeros(BUCKETS, np.int64)
            for low in range(int(at[row]), int(at[row + 1]), 8 * RUN_BYTES):
                for g in _subwords(data[low:min(int(at[row + 1]), low + 8 * RUN_BYTES)]):
                    counts += np.bincount(g, minlength=BUCKETS)
            hit = np.flatnonzero(counts)
            shares = counts[hit].astype("<f4")
            yield lang, hit.astype("<u4"), shares / shares.sum()


def even_quotas(held: dict[str, int], total: int) -> dict[str, int]:
    """How many rows to take of each language, as even as their numbers of rows allow."""
    quotas, left = {}, total
    for i, lang in enumerate(sorted(held, key=lambda x: (held[x], x))):
        quotas[lang] = min(held[lang], left // (len(held) - i))
        left -= quotas[lang]
    return quotas


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_rows: int = 3000, dims: int = 16, epochs: int = 5, rate: float = 0.5, seed: int = 7,
    wrong_rejections: float = 0.001,
) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` labelled rows with a letter in their text.

    The sample takes rows in hash order of their id and text, as many from each language as
    the rarer ones leave room for, so no language is lost and repeated or NULL ids do no harm. A fifth of it calibrates: the temperature by log likelihood,
    and ``reject_below`` such that at most the share ``wrong_rejections`` of rightly
    labelled texts fall under it (never above 0.4). Without any labelled row the model
    knows no language and answers ``und``.
    """
    name = F.col(lang_col).cast("string")
    counts = docs.where(name.isNotNull()).groupBy(name.alias("lang")).count()
    held = {r["lang"]: r["count"] for r in counts.orderBy(F.desc("count"), "lang").limit(sample_rows).collect()}
    turns = even_quotas(held, sample_rows)
    # A few more rows than needed pass by their hash alone; the window then sees only those.
    shares = [(lang, turns[lang], min(1.0, (1.3 * turns[lang] + 50) / held[lang])) for lang in held]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, quota bigint, share double")
    order = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    labelled = docs.where(F.col(text_col).rlike(r"\p{L}")).select(name.alias("lang"), F.col(text_col).alias("text"), order.alias("_h"))
    drawn = labelled.join(F.broadcast(shares), "lang").where(F.shiftrightunsigned("_h", 11) * F.lit(2.0**-53) < F.col("share"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("_h"))
    chosen = drawn.withColumn("_turn", turn).where("_turn <= quota").select("lang", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(_histograms(batches))
        if rows:
            languages = sorted({lang for lang, _, _ in rows})
            target = np.array([languages.index(lang) for lang, _, _ in rows])
            model = _fit(languages, [row[1:] for row in rows], target, dims, epochs, rate, seed, wrong_rejections)
            yield pa.RecordBatch.from_pylist([{
                "languages": languages, "table": model.table.tobytes(), "bias": model.bias.tobytes(),
                "temperature": model.temperature, "reject_below": model.reject_below}])

    # the sample is bounded, so one task holds it; the driver gets the model alone
    fitted = chosen.coalesce(1).mapInArrow(
        fit, "languages array<string>, table binary, bias binary, temperature double, reject_below double").collect()
    if not fitted:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    languages, table, bias, temperature, reject_below = fitted[0]
    return LanguageModel(
        languages, np.frombuffer(table, np.float32).reshape(BUCKETS, -1), np.frombuffer(bias), temperature, reject_below)


def _fit(languages, features, target, dims, epochs, rate, seed, wrong_rejections) -> LanguageModel:
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(features))
    cut = len(order) // 5
    held, train = order[:cut], order[cut:]
    embed = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    soft = np.zeros((dims, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * max(1, len(train)), 0
    for _ in range(epochs):
        for i in rng.permutation(train):
            at, share = features[i]
            mean = share @ embed[at]
            z = mean @ soft + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[target[i]] -= 1
            now = rate * (1 - step / steps)
            back = soft @ p
            soft -= now * np.outer(mean, p)
            bias -= now * 0.01 * p
            # scaled so that the text's mean embedding moves by the step, however many subwords it has
            embed[at] -= np.outer(share * (now / (share @ share)), back)
            step += 1
    table = (embed @ soft).astype(np.float32)
    model = LanguageModel(languages, table, bias.astype(np.float64), 1.0, 0.0)
    if not len(held):
        return model
    z = np.array([features[i][1] @ table[features[i][0]] for i in held]) + bias
    best = None
    for temperature in np.geomspace(0.05, 20, 40):
        s = z / temperature
        logp = s - s.max(axis=1, keepdims=True)
        logp -= np.log(np.exp(logp).sum(axis=1, keepdims=True))
        loss = -logp[np.arange(len(held)), target[held]].mean()
        if best is None or loss < best[0]:
            best = (loss, float(temperature), np.exp(logp))
    model.temperature = best[1]
    right = best[2].argmax(axis=1) == target[held]
    if right.any():
        model.reject_below = float(min(0.4, np.quantile(best[2].max(axis=1)[right], wrong_rejections)))
    return model


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (its probability) and ``accepted``.

    A text that is NULL or has no letter gets ``und`` with score 0 and is not accepted.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, object)
        for column in texts:
            p = model.probabilities(column)
            best = p.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(p[np.arange(len(p)), best], pa.float64())],
                ["lang", "score"])
        pa.default_memory_pool().release_unused()

    guess = predict(F.coalesce(text, F.lit("")))
    legible = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(legible, guess["lang"]).otherwise(F.lit(UNKNOWN)).alias("lang"),
        F.when(legible, guess["score"]).otherwise(F.lit(0.0)).alias("score"),
        (legible & (guess["lang"] != UNKNOWN) & (guess["score"] >= model.reject_below)).alias("accepted"),
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted``; columns of these names are replaced."""
    named = docs.withColumn("_guess", predicted_language(F.col(text_col), model))
    return named.withColumns({
        "lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score"), "accepted": F.col("_guess.accepted"),
    }).drop("_guess")
