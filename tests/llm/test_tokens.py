"""Token ids, packing and the compressed token file against plain encodings."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadmart.llm.packing import pack_documents
from roadmart.llm.tokenfile import LANES, Coder, read_token_blocks, scaled_frequencies, write_token_blocks
from roadmart.llm.tokens import encoder, tokenizer_path


def _plain():
    t = Tokenizer.from_file(tokenizer_path())
    return lambda text: np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(max_codepoint=0x24F), st.characters(), st.sampled_from(" \n\t'sS1")), max_size=60))
def test_ids_by_piece_equal_the_tokenizers(text):
    with open(tokenizer_path(), encoding="utf-8") as f:
        known = encoder(f.read())
    text = text.encode("utf-8", "ignore").decode()
    assert known.encode(text) == _plain()(text)[:-1].tobytes()


def test_added_tokens_in_a_text_have_their_own_id():
    with open(tokenizer_path(), encoding="utf-8") as f:
        known = encoder(f.read())
    assert np.frombuffer(known.encode("a<|endoftext|>b"), "<u4").tolist() == [64, 50256, 65]


@pytest.fixture
def odd(docs, prose):
    texts = [prose(n) for n in (3, 900, 2500, 40, 700, 1)] + [None, "", "日本語 ½ <|endoftext|>", prose(5), "same", "same"]
    return docs(texts, [None if i % 5 == 4 else f"s{i % 3}" for i in range(len(texts))])


def test_every_id_is_packed_once(odd):
    want = {r.doc_id: _plain()(r.text) for r in odd.collect()}
    pieces = sorted(pack_documents(odd, sequence_tokens=64, window_sequences=8).collect(),
                    key=lambda r: (r.sequence_id, r.offset))
    ends, got = {}, {}
    for r in pieces:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes()) and r.doc_tokens == len(want[r.doc_id])
        got.setdefault(r.doc_id, []).extend(range(r.start, r.start + r.length))
    assert {k: sorted(v) for k, v in got.items()} == {k: list(range(len(v))) for k, v in want.items()}
    assert sorted(ends) == list(range(len(ends))) and all(ends[s] == 64 for s in range(len(ends) - 1))


def test_windows_follow_the_targets(docs, prose):
    table = docs([prose(300) for _ in range(60)], ["a" if i % 3 else "b" for i in range(60)])
    pieces = pack_documents(table, sequence_tokens=32, window_sequences=40, targets={"a": 1, "b": 1}).toPandas()
    first = pieces[pieces.sequence_id < 80]
    for _, window in first.groupby(first.sequence_id // 40):
        share = window[window.source == "a"].length.sum() / window.length.sum()
        assert abs(share - 0.5) <= 2 * 32 / (32 * 40)


def test_small_sources_alternate_in_their_shared_queue(docs, prose):
    names = ["large"] * 100 + [f"small{i // 20}" for i in range(100)]  # ordered by source
    table = docs([prose(30) for _ in names], names).coalesce(1)
    pack = {"sequence_tokens": 32, "window_sequences": 64, "most_queues": 1}
    pieces = pack_documents(table, **pack).toPandas()
    assert pieces.groupby("doc_id").length.sum().equals(pieces.groupby("doc_id").doc_tokens.first().rename("length"))
    assert not pieces.duplicated(["sequence_id", "offset"]).any()
    half = pieces[pieces.sequence_id < pieces.sequence_id.max() / 2]
    assert half.source.nunique() == 6
    aimed = pack_documents(table, targets={"large": 1, "small1": 1, "small2": 2}, **pack).toPandas()
    first = aimed[aimed.sequence_id < 64]
    assert abs(first[first.source != "large"].length.sum() / first.length.sum() - 0.75) < 0.05


def test_token_file_round_trip(odd):
    rows = read_token_blocks(*write_token_blocks(odd)).orderBy("id").collect()
    at = 0
    for r, doc in zip(rows, odd.orderBy("doc_id").collect(), strict=True):
        ids = _plain()(doc.text)
        assert (r.id, r.start, r.tokens) == (doc.doc_id, at, ids.tobytes())
        at += len(ids)


def test_blocks_decode_from_checkpoints_and_notice_damage():
    tokens = np.random.default_rng(2).zipf(1.4, 200 * LANES + 5) % 3000
    coder = Coder(scaled_frequencies(np.bincount(tokens)))
    block = coder.encode(tokens)
    assert np.array_equal(coder.decode(block), tokens)
    assert np.array_equal(coder.decode(block, 1, 2), tokens[64 * LANES:128 * LANES])
    broken = bytearray(block)  # deliberately corrupted
    broken[-9] ^= 1
    with pytest.raises(ValueError, match="a block"):
        coder.decode(bytes(broken))


def test_empty_tables(docs):
    assert pack_documents(docs([])).count() == 0
    assert read_token_blocks(*write_token_blocks(docs([]))).count() == 0
