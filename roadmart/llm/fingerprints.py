"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often they occur. For each sample, every occurrence
of a word (its first, its second, and so on) draws a hash, and the smallest one is the sample.
Two texts agree in a sample with a probability equal to their generalised Jaccard similarity:
the sum of the smaller counts over the sum of the larger ones. Every sample is drawn over all
words, so a heavy word decides as many of them as its weight is worth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.common import staged

SAMPLES = 64
PERCENTILES = 200
_HEX = 4  # hexadecimal digits of each sample


def signatures(texts: DataFrame, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``signature``, the samples of each text, one row per key.

    Keys must tell the texts apart. Words are parted by white space. A text without words,
    NULL included, counts as one word of its own, so such texts agree with each other alone.
    When the rows are already distributed by one of the keys, nothing is shuffled.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"), "")
    bag = texts.select(*keys, F.explode_outer(words).alias("_w")).select(*keys, F.xxhash64("_w").alias("_word"))
    bag = bag.groupBy(*keys, "_word").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    each = bag.select(*keys, "_word", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_nth"))
    each = each.select(*keys, F.xxhash64("_word", "_nth").alias("_item"))
    least = each.groupBy(*keys).agg(*[F.min(F.xxhash64("_item", F.lit(k))).alias(f"_s{k}") for k in range(samples)])
    low = [F.col(f"_s{k}").bitwiseAND(F.lit(2**16 - 1)).cast("int") for k in range(samples)]
    return least.select(*keys, F.array(*low).alias("signature"))


def as_text(signature: Column) -> Column:
    """A signature as a hexadecimal string, four digits a sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.lower(F.hex(s)), _HEX, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of samples in which two signatures agree.

    It estimates the generalised Jaccard similarity, and is 1 for equal texts.
    """
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def with_neighbour(docs: DataFrame, id_col: str, text_col: str, rows_per_range: int = 2000) -> DataFrame:
    """``_range``, id, text, and the id and text of the document before it in ascending id order.

    The first document gets the last one. Ids must be unique integers; rows without one are left
    out. Ids are cut into ranges of about ``rows_per_range`` rows, each sorted on its own; only a
    range's first document looks its neighbour up in another range. Ranges follow the ids'
    percentiles, so ids far from all others don't widen them.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    docs = docs.where(F.col("_id").isNotNull())
    steps = [i / PERCENTILES for i in range(1, PERCENTILES)]
    facts = docs.agg(F.min("_id"), F.max("_id"), F.count("_id"), F.percentile_approx("_id", steps, 10 * PERCENTILES)).first()
    low, high, n = facts[0] or 0, facts[1] or 0, facts[2]
    marks = sorted({low, *(facts[3] or []), high + 1})
    edges = F.lit(marks)
    step = F.least(F.size(F.filter(edges, lambda mark: mark <= F.col("_id"))), F.lit(max(1, len(marks) - 1)))
    start, end = F.get(edges, step - 1), F.coalesce(F.get(edges, step), F.lit(high + 1))
    parts = max(1, -(-n // (max(1, len(marks) - 1) * rows_per_range)))
    inside = F.floor((F.col("_id") - start).cast("double") * parts / F.greatest(end - start, F.lit(1)))
    at = (step.cast("long") * parts + F.least(inside, F.lit(parts - 1))).cast("long")
    # a range's first document follows the last one of the nearest range below that has any
    tops = docs.groupBy(at.alias("_range")).agg(F.max("_id").alias("_top"))
    below = F.lag("_top", 1, high).over(Window.orderBy("_range"))
    tops = staged(tops.select("_range", below.alias("_id")), "range-tops")
    tops = tops.join(docs, "_id").select("_range", F.col("_id").alias("_far_id"), F.col("_text").alias("_far_text"))
    order = Window.partitionBy("_range").orderBy("_id")
    near = docs.withColumn("_range", at).withColumns(
        {"_near_id": F.lag("_id").over(order), "_near_text": F.lag("_text").over(order)})
    return near.join(tops, "_range").select(
        "_range", "_id", "_text", F.coalesce("_near_id", "_far_id").alias("_next"),
        F.coalesce("_near_text", "_far_text").alias("_next_text"))


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, to see how fingerprints follow edits.

    The edited text has its last half (rounded down) replaced by as many characters from the
    start of the next document in descending id order, or all that it has; the last document
    takes the first. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness ``near_edited`` to the edited text and
    ``near_next`` to the next document. NULL counts as empty; ids must be unique integers.
    """
    half = F.floor(F.char_length("_text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("_text"), F.lit(1), F.char_length("_text") - half),
        F.substring(F.col("_next_text"), F.lit(1), half))
    pairs = with_neighbour(docs, id_col, text_col).withColumn("_edited", edited)
    versions = pairs.select("_range", "_id", F.posexplode(F.array("_text", "_edited")).alias("_version", "text"))
    both = signatures(versions, ["_range", "_id", "_version"])
    own = F.max(F.when(F.col("_version") == 0, F.col("signature")))
    new = F.max(F.when(F.col("_version") == 1, F.col("signature")))
    both = both.groupBy("_range", "_id").agg(own.alias("_own"), new.alias("_new"))
    facts = pairs.select(
        "_range", "_id", "_next", F.char_length("_text").cast("long").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"))
    done = staged(facts.join(both, ["_range", "_id"]).drop("_range"), "fingerprints")
    other = done.select(F.col("_id").alias("_next"), F.col("_own").alias("_other"))
    return done.join(other, "_next").select(
        F.col("_id").alias(id_col), "n_chars", "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"), as_text(F.col("_new")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_new")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_other")).alias("near_next"))
