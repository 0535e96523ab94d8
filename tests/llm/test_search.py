"""Ranked search against direct scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

import roadmart.llm.search as search_module
from roadmart.llm.search import build_index, packed, search, unpacked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(texts, queries, k):
    held = [Counter(_terms(t)) for t in texts]
    sizes = [sum(h.values()) for h in held]
    docs, words = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for h in held for t in h)
    rows = []
    for item, query in enumerate(queries):
        scores = []
        for doc, (h, n) in enumerate(zip(held, sizes)):
            m = 10 + 90 * n * docs // max(1, words)
            scores.append((-sum(
                math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1))) * (10**9 * h[t] // (1000 * h[t] + 8 * m))
                for t in set(_terms(query)) if h[t]), doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return rows


def test_numbers_survive_packing():
    values = np.r_[0, 1, 127, 128, 16383, 16384, np.random.default_rng(0).integers(0, 2**31, 500)]
    data, end = packed(values)
    assert unpacked(data).tolist() == values.tolist() and end[-1] == len(data)
    assert len(unpacked(packed(values[:0])[0])) == 0


@pytest.mark.parametrize("segment", [400, 1 << 24])
def test_search_equals_scoring_everything(docs, prose, spark, monkeypatch, segment):
    monkeypatch.setattr(search_module, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(search_module, "BATCH_TERMS", 20)
    rng = np.random.default_rng(2)
    texts = [prose(int(n)) for n in rng.geometric(0.02, 400)] + [None, "", "...", "ÉCOLE école Karа 1st", *["kara ran"] * 12]
    texts.append("kara " * 300_000)
    queries = [prose(6), prose(15), "KARA, kara ran!", "École 1st", "nowhere", None, "kara"]
    table = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = search(build_index(docs(texts).repartition(3)), table, k=5)
    assert sorted(tuple(r) for r in found.collect()) == _ranked(texts, queries, 5)


def test_search_without_documents_or_queries(docs, spark):
    none = spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(build_index(docs([])), some).count() == 0
    assert search(build_index(docs(["a b"])), none).count() == 0


def test_rows_without_an_id_are_found_last(spark):
    table = spark.createDataFrame([(None, "a b"), (3, "a b"), (2, "a b"), (2, "a b"), (9, "c")], "doc_id bigint, text string")
    query = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [r.doc_id for r in search(build_index(table), query).orderBy("rank").collect()] == [2, 2, 3, None]
