"""Licence detection with a positional index of rare licence words.

Each template is indexed under its rarest words, by document frequency over the whole
corpus. A document's occurrences of those words, less their positions in the template,
say where the template would start; rare words must agree on the start, and the
template's mandatory phrase must stand there word for word.

Words are runs of digits, letters and characters outside ASCII, with A-Z lower-cased.
Everything is column expressions, so nothing is shuffled but the word counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.common import ascii_lower

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN = 1 << 40


@dataclass(frozen=True)
class Template:
    """``phrase`` must match word for word; the words of ``before`` and ``after`` may differ in part."""

    label: str
    phrase: str
    before: str = ""
    after: str = ""

    @property
    def words(self) -> list[str]:
        return f"{self.before} {self.phrase} {self.after}".split()


#: Short notices that name a licence.
NOTICES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Characteristic wording of common licences and other ways to name them.
WORDINGS = (
    Template("mit", "permission is hereby granted free of charge", after="to any person obtaining a copy of this software"),
    Template("apache-2", "licensed under the apache license"),
    Template("bsd", "redistribution and use in source and binary forms", after="with or without modification are permitted"),
    Template("isc", "permission to use copy modify and or distribute this software", after="for any purpose with or without fee"),
    Template("gpl", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nc", "attribution noncommercial", before="creative commons"),
    Template("cc0", "creative commons zero"),
    Template("unlicense", "free and unencumbered software released into the public domain", before="this is"),
)


def text_words(text: Column) -> Column:
    """The text's words in order; none for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_frequencies(docs: DataFrame, vocabulary: Sequence[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of the fixed ``vocabulary`` occurs."""
    known = F.lit(sorted(set(vocabulary)))
    found = docs.select(F.explode(F.array_intersect(text_words(F.col(text_col)), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def scan_licenses(
    docs: DataFrame, notices: Sequence[Template] = NOTICES, wordings: Sequence[Template] = WORDINGS,
    text_col: str = "text", rare_words: int = 3, least_agreement: float = 0.6,
) -> DataFrame:
    """Add the licences that each whole text names or quotes.

    Columns added (or replaced): ``n_words``; ``n_base``, the places where the phrase of
    one of ``notices`` stands; ``first_word`` and ``last_word``, the smallest and largest
    start of these (words from 0, else NULL); ``base_labels``, their distinct labels,
    sorted and joined by commas; ``labels``, the same with ``wordings``; and ``score``, the
    best share of a found template's word weight (inverse document frequency) that agrees,
    0 where none is found. NULL and empty texts have no words and no labels.

    ``rare_words`` says how many of a template's rarest words are indexed. A wording counts
    from the share ``least_agreement`` on; notices have only their mandatory phrase.
    """
    templates = [*notices, *wordings]
    words = [t.words for t in templates]
    seen = word_frequencies(docs, [w for ws in words for w in ws], text_col)
    top = 1 + max(seen.values(), default=0)
    idf = {w: 1 + math.log(top / (1 + seen.get(w, 0))) for ws in words for w in ws}

    # postings[r]: for each word, where the templates start whose r-th rarest word it is. The words
    # are taken from the mandatory phrase, so each place of it is found.
    postings: list[dict[str, list[int]]] = [{} for _ in range(rare_words)]
    for k, t in enumerate(templates):
        phrase, offset = t.phrase.split(), len(t.before.split())
        rarest = sorted(range(len(phrase)), key=lambda i: (-idf[phrase[i]], i))
        for r, table in enumerate(postings):
            i = rarest[min(r, len(rarest) - 1)]
            table.setdefault(phrase[i], []).append(k * _SPAN - (offset + i))

    rare = F.lit(sorted({w for table in postings for w in table}))
    out = docs.withColumn("_words", text_words(F.col(text_col)))
    out = out.withColumn("n_words", F.size("_words").cast("long"))
    places = F.filter(
        F.transform("_words", lambda w, i: F.when(
            F.array_contains(rare, w), F.struct(w.alias("w"), i.cast("long").alias("i")))),
        lambda p: p.isNotNull())
    none = F.array().cast("array<bigint>")
    out = out.withColumn("_places", F.when(F.arrays_overlap("_words", rare), places))

    def starts(table: dict[str, list[int]]) -> Column:
        """Template number and start in one number, for each place of an indexed word."""
        by_word = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
        return F.flatten(F.transform("_places", lambda p: F.transform(
            F.coalesce(by_word[p["w"]], none), lambda c: c + p["i"])))

    agreed = starts(postings[0])
    for table in postings[1:]:
        agreed = F.array_intersect(agreed, starts(table))
    out = out.withColumn("_codes", F.coalesce(F.array_distinct(agreed), none))

    def agreement(k: int) -> Column:
        """Starts of template k at which its phrase stands, with the agreeing share of word weight."""
        t, ws = templates[k], words[k]
        low, phrase = len(t.before.split()), t.phrase.split()
        total = sum(idf[w] for w in ws)
        mine = F.filter("_codes", lambda c: F.floor((c + _SPAN // 2) / F.lit(_SPAN)) == k)
        start = F.transform(mine, lambda c: c - k * _SPAN)
        exact = F.filter(start, lambda s: (s + low >= 0) & (
            F.slice("_words", F.greatest(s + low, F.lit(0)).cast("int") + 1, len(phrase)) == F.lit(phrase)))

        def share(s: Column) -> Column:
            parts = [F.when(F.coalesce(F.get("_words", (s + i).cast("int")), F.lit("")) == w, idf[w]).otherwise(0.0)
                     for i, w in enumerate(ws)]
            return sum(parts[1:], parts[0]) / F.lit(total)

        return F.transform(exact, lambda s: F.struct(
            s.alias("start"), F.lit(t.label).alias("label"), share(s).alias("score")))

    kind = "array<struct<start: bigint, label: string, score: double>>"
    some = F.size("_codes") > 0
    both = {}
    for name, ks in (("_base", range(len(notices))), ("_more", range(len(notices), len(templates)))):
        found = F.concat(*[agreement(k) for k in ks]) if len(ks) else F.array()
        both[name] = F.when(some, found.cast(kind)).otherwise(F.array().cast(kind))
    out = out.withColumns(both)
    out = out.withColumn("_more", F.filter("_more", lambda p: p["score"] >= least_agreement))

    def label(*found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{f}.label") for f in found]))), ",")

    return out.withColumns({
        "n_base": F.size("_base").cast("long"),
        "first_word": F.array_min("_base.start"),
        "last_word": F.array_max("_base.start"),
        "base_labels": label("_base"),
        "labels": label("_base", "_more"),
        "score": F.least(F.lit(1.0), F.coalesce(F.array_max(F.concat(F.col("_base.score"), F.col("_more.score"))), F.lit(0.0))),
    }).drop("_words", "_places", "_codes", "_base", "_more")
