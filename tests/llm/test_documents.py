"""Licences, repetition, near copies, lines, mixtures, shards, languages and fingerprints against
direct computations on small made-up tables."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadmart.llm.fingerprints import fingerprint_with_edits, likeness, signatures, with_neighbour
from roadmart.llm.language import identify_languages, train_language_model
from roadmart.llm.licenses import scan_licenses
from roadmart.llm.lines import drop_recurring_lines
from roadmart.llm.mixing import sample_mixture
from roadmart.llm.neardup import near_duplicates
from roadmart.llm.repetition import flag_repetition, longest_repeats
from roadmart.llm.sharding import assign_shards


def test_licence_places(docs):
    rows = scan_licenses(docs([
        "Under the MIT License, cc-by-nc x CC BY NC", None, "", "license version 2", "é apache LICENSE, version 2.0",
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this software",
        "hereby granted free of charge",
    ]).withColumn("score", F.lit("old"))).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (3, 0, None, None, "", ""), (6, 1, 1, 1, "apache-2", "apache-2"), (16, 0, None, None, "", "mit"),
        (5, 0, None, None, "", "")]
    assert 0.6 < rows[5].score < 1


def test_longest_repeats_match_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a = rng.integers(0, 3, rng.integers(0, 30)).tolist()
        def common(i, j):
            n = 0
            while max(i, j) + n < len(a) and a[i + n] == a[j + n]:
                n += 1
            return n
        want = [max([common(i, j) for j in range(len(a)) if j != i], default=0) for i in range(len(a))]
        assert longest_repeats(np.array(a, np.int64)).tolist() == want


def test_repetition_is_measured_per_text(docs, prose):
    block = prose(30)
    texts = [prose(200), f"{prose(60)}\n{block}\n{block}\n\n{block}", None, "", "a b c d", "x #1　y", prose(200)]
    for r, t in zip(flag_repetition(docs(texts)).orderBy("doc_id").collect(), texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t or "")
    rows = flag_repetition(docs(texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False, False, False, False, True]
    assert rows[1].n_dup_lines == 2 and rows[1].longest_repeat >= 30


def _groups(texts, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_copies_equal_all_pairs(docs, prose):
    rng = np.random.default_rng(8)
    base = prose(150).split()
    family = []
    for _ in range(45):  # more than a short list, with one to six changed words
        w = list(base)
        for at in rng.integers(0, 150, rng.integers(1, 7)):
            w[at] = f"new{rng.integers(0, 9)}"
        family.append(" ".join(w))
    texts = [prose(80), None, "", "  ", "Two words", "two WORDS", *family, " ".join(base[:140]), prose(80), family[3]]
    rows = near_duplicates(docs(texts), percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == _groups(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates(docs([])).count() == 0


def test_recurring_lines_stay_once(docs, prose):
    texts = [f"{prose(9)}\nReport made on 2024-01-{i:02d} by user{i} at noon sharp today\n{prose(8)}" for i in range(1, 7)]
    rows = drop_recurring_lines(docs([*texts, None, "", "a b c\n\na b c"])).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    for r, t in zip(rows[1:6], texts[1:]):
        assert r.text == "\n".join(t.split("\n")[::2]) and r.n_dropped == 1
    assert [r.text for r in rows[6:]] == [None, "", "a b c\n\na b c"]


def test_fields_whose_values_recur_stay_fields(docs):
    # made-up names: each in 12 lines, each pair of names in one
    texts = [f"Written by staff writer First{chr(97 + i % 20)} Last{chr(97 + i // 20)} for the daily news" for i in range(240)]
    rows = drop_recurring_lines(docs(texts)).orderBy("doc_id").collect()
    assert [r.n_dropped for r in rows] == [0] + [1] * 239


def test_exactly_repeated_lines_are_dropped(docs, prose):
    passage, line = prose(60), "Tel 555-0100 Fax 555-0101 ZIP 90210"  # a made-up address
    texts = [passage, f"own words\n{passage}", *[f"{line}\nx{i}" for i in range(4)], "one two three", "one two three"]
    rows = drop_recurring_lines(docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [passage, "own words", texts[2], "x1", "x2", "x3", *texts[6:]]


def test_mixture_meets_all_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, f"s{rng.choice(3, p=[.6, .3, .1])}", ["en", "fr", None][rng.integers(3)], "t", 10 + int(rng.integers(20)))
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, tokens bigint")
    table = {"source": spark.createDataFrame([("s0", .2), ("s1", .3), ("s2", .5)], "value string, share double")}
    out = sample_mixture(docs, targets=table, power=1.0).toPandas()
    assert len(out) == 6000 and out.probability.between(0, 1).all()
    weighed = (out.weight * out.tokens).groupby(out.source).sum()
    assert np.allclose(weighed, [.2, .3, .5], atol=2e-3)
    drawn = out[out.selected].groupby("source").tokens.sum()
    assert np.allclose(drawn / drawn.sum(), [.2, .3, .5], atol=.05)


def test_scarce_values_make_up_for_each_other(spark):
    rng = np.random.default_rng(9)
    rows = [(i, str(rng.choice(["web", "books", "code"], p=[.8, .15, .05])), str(rng.choice(["en", "fr"], p=[.9, .1])), "t", 10)
            for i in range(20_000)] + [(20_000, "tiny", "en", "t", 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, tokens bigint")
    out = sample_mixture(docs, power=0.7).toPandas()
    drawn = out[out.selected]
    for dim in ("source", "lang"):
        held = out[dim].value_counts(normalize=True) ** 0.7
        assert np.allclose(drawn[dim].value_counts(normalize=True).reindex(held.index).fillna(0), held / held.sum(), atol=.015)
    assert len(drawn) > 8000


def test_mixture_draws_the_given_share(spark):
    rows = [(i, "rare" if i % 50 == 0 else "small" if i % 5 == 0 else "large", None, "t", 10) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, tokens bigint")
    out = sample_mixture(docs, power=0.5, draw_share=0.8).toPandas()
    by = out.groupby("source").probability.first()
    assert by["rare"] == by["small"] == 1 and by["large"] < 1
    assert abs(out.probability.mean() - 0.8) < 1e-6 and abs(out.selected.mean() - 0.8) < 0.02
    assert sample_mixture(docs.limit(0), draw_share=0.8).count() == 0
    assert sample_mixture(docs, draw_share=1.0).where("selected").count() == 8000


def test_new_shards_only_take(spark):
    rows = assign_shards(spark.range(5000), ["id"], [1, 1, 2]).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {3} and abs(len(moved) / 5000 - .25) < .04
    assert np.allclose(rows["shard"].value_counts(normalize=True).sort_index(), [.25, .25, .5], atol=.04)
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    parts = {"aa": ["the", "of", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "über", "zu"], "cc": ["eau", "é", "qu", "les", "oi"]}
    rows = []
    for i in range(900):
        lang = list(parts)[i % 3]
        rows.append((i, " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(12)), lang))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_language_model(docs.where("doc_id < 600"))
    out = identify_languages(docs.where("doc_id >= 600"), model).toPandas()
    assert (out.lang == out.lang_pred).mean() > .98 and out.accepted.mean() > .97
    none = identify_languages(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model).collect()
    assert all(r.lang_pred == "und" and not r.accepted for r in none)


def test_fingerprints_follow_similarity(docs, prose):
    texts = [prose(int(n)) for n in np.linspace(20, 400, 40)] + [None, "", "same text", "same text"]
    rows = fingerprint_with_edits(docs(texts)).orderBy("doc_id").collect()
    off = []
    for i, r in enumerate(rows):
        text, after = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        a, b = Counter(text.split()), Counter((text[:len(text) - half] + after[:half]).split())
        if a or b:
            off.append(r.near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(off)) < .05 and np.std(off) < .15
    assert rows[42].fingerprint == rows[43].fingerprint and rows[43].near_next == 1
    assert rows[40].fingerprint == rows[41].fingerprint != rows[42].fingerprint


def test_ids_far_from_all_others_dont_widen_the_ranges(spark):
    ids = [*range(4000), 2**60, -(2**59), None]
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    rows = with_neighbour(table, "doc_id", "text", rows_per_range=100).select("_range", "_id", "_next", "_next_text").collect()
    order = sorted(i for i in ids if i is not None)
    assert {r._id: (r._next, r._next_text) for r in rows} == {b: (a, f"text {a}") for a, b in zip([order[-1], *order], order)}
    assert max(Counter(r._range for r in rows).values()) < 300


def test_a_heavy_shared_word_decides_most_samples(docs):
    texts = [" ".join(["the"] * 1000 + [f"{own}{i}" for i in range(200)]) for own in "abcdefgh"]
    signed = signatures(docs(texts), ["doc_id"])
    other = signed.select(F.col("doc_id").alias("other"), F.col("signature").alias("_s"))
    pairs = signed.join(other, F.col("other") == F.col("doc_id") + 1)
    near = [r[0] for r in pairs.select(likeness(F.col("signature"), F.col("_s"))).collect()]
    assert len(near) == 7 and abs(np.mean(near) - 1000 / 1400) < .1


def test_the_driver_gets_the_language_model_and_not_its_sample(spark, monkeypatch):
    # made-up texts
    docs = spark.range(400).selectExpr("id AS doc_id", "if(id % 2 = 0, 'the house and ', 'das haus und ') || id AS text",
                                       "if(id % 2 = 0, 'en', 'de') AS lang")
    sizes, collect = [], type(docs).collect

    def counted(df):
        rows = collect(df)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(docs), "collect", counted)
    model = train_language_model(docs)
    assert max(sizes) == 2
    assert model.languages == ["de", "en"] and model.table.shape[1] == 2
