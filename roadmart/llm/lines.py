"""Recurring lines, found with a fixed-depth tree of line templates.

A line's leaf in the tree is its number of words and its first words, any word with a
digit counting as a variable field. Within a leaf, a word stays constant where enough
lines have it at that position, and becomes a variable field elsewhere. Lines with the
same constants form a template; templates that recur across documents are boilerplate.

In a large leaf, the values of a field recur as well. So a word is first held constant only
if a good share of the leaf's lines have it; where that leaves too few constants, a few
lines are enough; and where that does too, words with digits count as well. Each kind of
template only splits up the one before, so each line needs just the widest one that has
enough constants. A line that recurs word for word always has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.common import staged

FIELD = "<*>"
#: Words from which a line is a passage that two documents hardly share by chance.
LONG_LINE = 50


def _masked(word: Column) -> Column:
    return F.when(word.rlike("[0-9]"), F.lit(FIELD)).otherwise(word)


def _lines(docs: DataFrame, text_col: str) -> DataFrame:
    """One row per line: its document, number, words' hash and text."""
    at = F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text")
    return docs.where(F.col(text_col).isNotNull()).select("_row", at)


def _least_docs(size: Column, min_docs: int) -> Column:
    """Documents that make a line of so many words recur: two for a long passage."""
    return F.when(size >= LONG_LINE, F.lit(min(2, min_docs))).otherwise(F.lit(min_docs))


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, r"[ \t\r\f\x0B]+"), "")


def recurring_lines(docs: DataFrame, text_col: str, min_docs: int, depth: int, min_words: int,
                    least_constant: float, common_share: float) -> DataFrame:
    """``_row`` and ``line`` of each line whose template recurs, with ``template`` and ``first``.

    ``docs`` needs a unique ``_row``. ``first`` marks the template's first line, by
    ``_row`` and line number.
    """
    lines = _lines(docs, text_col).withColumn("words", _words(F.col("text")))
    lines = lines.where(F.size("words") >= min_words).withColumn(
        "leaf", F.xxhash64(F.size("words"), F.transform(F.slice("words", 1, depth), _masked)))
    # Most leaves hold lines of one document; only the others go on, a small part of all text.
    leaves = (
        lines.groupBy("leaf", F.size("words").alias("size"), "_row").count()
        .groupBy("leaf", "size").agg(F.count("*").alias("docs"), F.sum("count").alias("leaf_lines"))
        .where(F.col("docs") >= _least_docs(F.col("size"), min_docs)).select("leaf", "leaf_lines")
    )
    shared = staged(
        lines.select("_row", "line", "leaf", "text").join(leaves, "leaf").withColumn("same", F.xxhash64("text")), "shared-lines")
    # equal lines are cut into words once, with their number
    distinct = shared.groupBy("leaf", "leaf_lines", "same").agg(F.min("text").alias("text"), F.count("*").alias("copies"))
    line = ["leaf", "leaf_lines", "same", "size"]
    words = distinct.withColumn("words", _words(F.col("text"))).select(
        "leaf", "leaf_lines", "same", "copies", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    words = staged(words.select(
        *line, "copies", F.xxhash64("at", "word").alias("part"), (_masked(F.col("word")) == FIELD).alias("field")), "line-words")
    constant = words.groupBy("leaf", "part").agg(F.sum("copies").alias("held")).where(F.col("held") >= min(2, min_docs))
    marked = words.join(constant, ["leaf", "part"], "left")
    # from wide to narrow: each kind of constant includes the one before
    enough = F.col("held") >= _least_docs(F.col("size"), min_docs)
    plain = enough & ~F.col("field")
    kinds = [plain & (F.col("held") >= common_share * F.col("leaf_lines")), plain, enough]
    templates = marked.groupBy(*line).agg(*[
        f(F.when(kind, F.col("part"))).alias(f"{name}{i}")
        for i, kind in enumerate(kinds) for name, f in (("_parts", F.bit_xor), ("_held", F.count))])
    template = F.coalesce(*[
        F.when(F.col(f"_held{i}") >= least_constant * F.col("size"), F.xxhash64("leaf", F.lit(i), f"_parts{i}"))
        for i in range(len(kinds))])
    templates = templates.select("leaf", "same", "size", template.alias("template")).where("template IS NOT NULL")
    templates = staged(
        shared.select("_row", "line", "leaf", "same").join(templates, ["leaf", "same"]).drop("leaf", "same"), "line-templates")
    recurring = (
        templates.groupBy("template", "size", "_row").agg(F.min("line").alias("line"))
        .groupBy("template", "size").agg(F.count("*").alias("docs"), F.min(F.struct("_row", "line")).alias("lead"))
        .where(F.col("docs") >= _least_docs(F.col("size"), min_docs)).drop("size")
    )
    first = (F.col("_row") == F.col("lead._row")) & (F.col("line") == F.col("lead.line"))
    return templates.join(recurring, "template").select("_row", "line", "template", first.alias("first"))


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, depth: int = 3,
    min_words: int = 3, least_constant: float = 0.7, common_share: float = 0.1,
) -> DataFrame:
    """Drop lines whose template recurs in ``min_docs`` documents or more, or in two if it has 50 words or more.

    A template's first line, by document id and line number, stays, so a passage that many
    documents share survives once. Adds (or replaces) ``n_lines`` and
    ``n_dropped``; the text column holds the lines that stay, unchanged and in order.
    NULL and empty texts have no lines to drop. Rows that agree in id and text are one
    document: each of them loses the same lines.

    ``depth`` is the number of leading words that the tree branches on, ``min_words`` the
    shortest line it looks at, and ``least_constant`` the share of constant words from
    which a template means more than a common sentence pattern. ``common_share`` is the share
    of a leaf's lines that makes a word constant however large the leaf is.
    """
    rows = docs.withColumn("_row", F.struct(F.col(id_col), F.xxhash64(F.col(text_col))))
    dropped = recurring_lines(rows, text_col, min_docs, depth, min_words, least_constant, common_share).where(~F.col("first"))
    gone = dropped.groupBy("_row").agg(F.collect_set("line").alias("_gone"))
    same = rows["_row"].eqNullSafe(gone["_row"])
    out = rows.join(gone, same, "left").drop(gone["_row"])
    lines = F.split(F.col(text_col), "\n")
    gone_set = F.coalesce(F.col("_gone"), F.array().cast("array<int>"))
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(gone_set, i)), "\n")
    return out.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_dropped": F.size(gone_set).cast("long"),
        text_col: F.when(F.size(gone_set) > 0, kept).otherwise(F.col(text_col)),
    }).drop("_row", "_gone")
