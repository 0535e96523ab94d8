"""The count-vector join against all pairs."""

import re

import numpy as np
import pytest

import roadmart.llm.countjoin as countjoin
from roadmart.llm.countjoin import grow, may_be_alike, open_pairs, shared_parts, similarity_groups, size_classes


def _groups(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    changed = True
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("tree_texts", [20, 8192])
def test_groups_equal_all_pairs(docs, prose, monkeypatch, tree_texts):
    monkeypatch.setattr(countjoin, "TREE_TEXTS", tree_texts)
    rng = np.random.default_rng(8)
    texts = [None, "", " ", "one", "ONE", "two words", "two  words", prose(300), prose(300)]
    for size, copies in ((9, 10), (14, 10), (40, 25), (200, 80)):
        base = prose(size).split()
        for _ in range(copies):  # copies with some changed words and a cut end
            w = list(base[:size - int(rng.integers(0, 2 + size // 20))])
            for at in rng.integers(0, len(w), rng.integers(0, 1 + size // 25)):
                w[at] = f"new{rng.integers(0, 3)}"
            texts.append(" ".join(w))
    rows = similarity_groups(docs(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == _groups(texts, 3, 90)


def test_repeated_rows_and_no_rows(docs):
    rows = docs(["a b c d e f g h i j k l", "x"])
    assert [tuple(r) for r in similarity_groups(rows.union(rows)).orderBy("doc_id").collect()] == [(0, 10, 0)] * 2 + [(1, 1, 1)] * 2
    assert similarity_groups(docs([])).count() == 0


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(5)
    classes = size_classes(90)
    for _ in range(500):
        n = int(rng.integers(9, 400))
        a = np.unique(rng.integers(0, 2**63, n))
        gone = int(rng.integers(0, n // 19 + 1))
        new = min(gone, int((n - gone) / 0.9 - n))
        b = np.unique(np.r_[rng.permutation(a)[gone:], rng.integers(0, 2**63, max(0, new))])
        both = len(np.intersect1d(a, b))
        if 100 * both >= 90 * (len(a) + len(b) - both) and len(a) != both:
            assert np.isin(shared_parts(a, 90, classes), shared_parts(b, 90, classes)).any()


def test_the_tree_finds_what_all_pairs_give():
    rng = np.random.default_rng(6)
    base = rng.poisson(1, (12, countjoin.GROUPS))
    point = np.maximum(0, np.repeat(base, 30, axis=0) + (rng.random((360, countjoin.GROUPS)) < 0.05)).astype(np.int32)
    label, size = rng.integers(0, 3, 360), point.sum(axis=1)
    shared = np.minimum(point[:, None], point[None]).sum(axis=2)
    want = may_be_alike(shared, size[:, None], size[None], 90) & (label[:, None] != label[None])
    pairs = open_pairs(point, point, 90, label, label)
    assert len(pairs) == want.sum() > 0 and want[pairs[:, 0], pairs[:, 1]].all()
    assert sorted(np.concatenate([n.at for n in grow(point).walk() if not n.below])) == list(range(360))
