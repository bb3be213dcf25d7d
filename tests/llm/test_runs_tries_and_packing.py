"""Periodic runs, conversation tries and sequence packing against plain Python versions.

All texts and conversation turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import packing
from starloom.llm.conversation_trie import digests_of_members, prefix_trie, turn_positions
from starloom.llm.packing import allowed_cuts, best_cuts, pack_documents
from starloom.llm.periodic_runs import collapse_runs
from starloom.llm.token_ids import TokenIds
from starloom.llm.words import chunks


def plain_runs(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    """All maximal runs, by trying every period from the smallest on."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n and period % p == 0 for (s, n), p in found.items())
            if end > start and length >= max(least, times * period) and not inside:
                found[start, length] = period
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive_texts() -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, " a\n" * 500, "a b " * 12 + "a", "a b c " * 8 + "a b d"]
    for _ in range(150):
        parts = []
        while len(parts) < draw.randrange(20, 260):
            unit = [draw.choice("abcdé") for _ in range(draw.randrange(1, 12))]
            parts += (unit * draw.randrange(1, 9))[: draw.randrange(1, 70)]
        texts.append(draw.choice([" ", "  ", "\n"]).join(parts))
    return texts


def test_runs_equal_those_of_every_period(spark):
    texts = repetitive_texts()
    rows = [(i, t, "kept", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, runs int").repartition(3)
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, 24, 3)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["text"], found[i]["row"]) == (len(words), text, "kept")
    assert collapse_runs(docs.limit(0)).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
        if prefix:
            children[prefix[:-1]].append(prefix)
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()
    }


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(11)
    conversations = {0: [], 1: [("user", "é")] * 37}
    for conv_id in range(2, 90):
        lender = conversations[draw.randrange(conv_id)]
        shared = lender[: draw.randrange(len(lender) + 1)]
        conversations[conv_id] = shared + [(draw.choice(["user", "", "bot"]), draw.choice(["hi", "", "größer", "a b"])) for _ in range(draw.randrange(5))]
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id bigint, turn bigint, role string, text string, prefix string")
    trie = prefix_trie(turns.repartition(4), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = trie.nodes.collect()
    assert {tuple(r[c] for c in columns) for r in nodes} == plain_trie(conversations) and len(nodes) == len(plain_trie(conversations))
    ends = {r["conv_id"]: r["prefix"] for r in trie.ends.collect()}
    depth = {bytes(r["prefix"]): r["depth"] for r in nodes}
    assert {c: depth[bytes(p)] for c, p in ends.items()} == {c: len(t) for c, t in conversations.items()}


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    trie = prefix_trie(turns)
    assert trie.nodes.count() == trie.ends.count() == 0
    lone = prefix_trie(turns, spark.createDataFrame([(4,), (4,), (9,)], "conv_id bigint")).nodes.collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in lone] == [(4, 0, 2, 1)]


def test_positions_follow_the_turn_with_null_first(spark):
    rows = [(1, 5, "c"), (1, None, "a"), (1, 2, "b"), (2, 9, "d"), (1, 5, "c")]
    placed = turn_positions(spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string"), F.col("text"))
    assert sorted((r["conv_id"], r["position"], r["text"]) for r in placed.collect()) == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, "c"), (2, 0, "d")]


def test_member_digests_span_partitions(spark):
    members = spark.range(7000).select(F.when(F.col("id") % 7 < 5, F.lit(b"big")).otherwise(F.col("id").cast("string").cast("binary")).alias("group"), "id")
    digests = {bytes(r["group"]): r["digest"] for r in digests_of_members(members.repartition(6), "group", "id").collect()}
    assert len(digests) == 2001
    assert digests[b"big"] == hashlib.sha256(",".join(str(i) for i in range(7000) if i % 7 < 5).encode()).hexdigest()
    assert digests[b"6"] == hashlib.sha256(b"6").hexdigest()


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_cheapest(seed):
    draw = random.Random(seed)
    window, size = 16, 90
    docs, sentences = (np.array(sorted(draw.sample(range(1, size), n))) for n in (6, 20))
    places, penalties = allowed_cuts(size, docs, sentences)
    assert places[0] == 0 and places[-1] == size
    cost = {0: 0}
    for place, penalty in list(zip(places.tolist(), penalties.tolist()))[1:]:
        ways = []
        for start in cost:
            n = place - start
            if 0 < n <= window:
                ways.append(cost[start] + window - n)
                if n & (n - 1) == 0 and n < window:
                    ways.append(cost[start] + packing.SHORT_SEQUENCE)
        cost[place] = min(ways) + penalty
    cuts, total = best_cuts(places, penalties, window, to_end=True)
    assert total == cost[size] and cuts[0] == 0 and cuts[-1] == size
    assert max(np.diff(cuts)) <= window and set(cuts) <= set(places.tolist())


def test_blocks_hand_on_what_follows_the_last_cut(monkeypatch):
    monkeypatch.setattr(packing, "_BLOCK", 64)
    encoder = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(8)
    schema = pa.schema([*[(n, pa.int64()) for n in "abcdef"], ("ids", pa.binary())])
    packer = packing.Packer(16, packing.Sentences(encoder), 0, schema)
    docs = [np.array([draw.randrange(50_000) for _ in range(draw.choice([1, 5, 40, 700]))], np.uint32) for _ in range(40)]
    batches = []
    for at in range(0, len(docs), 7):
        some = docs[at : at + 7]
        batches += packer.add(np.concatenate(some), np.array([len(d) for d in some]), pa.array(range(at, at + len(some))))
    rows = pa.Table.from_batches([*batches, *packer.finish()]).to_pylist()
    assert len(batches) > 40
    for i, ids in enumerate(docs):
        own = [r for r in rows if r["a"] == i]
        assert b"".join(r["ids"] for r in own) == ids.tobytes() and {r["d"] for r in own} == {len(ids)}
        assert [r["b"] for r in own] == np.cumsum([0, *[r["c"] for r in own]])[:-1].tolist()
    assert sorted({r["e"] for r in rows}) == list(range(max(r["e"] for r in rows) + 1))


def test_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    draw = random.Random(2)
    texts = [None, "", "<|endoftext|> x", "word " * 900, "a" * 700, *[" ".join(draw.choice(["An", "end.", "né", "\n", "12"]) for _ in range(draw.randrange(90))) for _ in range(60)]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int").repartition(2)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, 1, window=64).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == [sum(r["length"] for r in rows[:k]) for k in range(len(rows))]
        assert sum(r["length"] for r in rows) <= 64
    assert pack_documents(docs.limit(0), path, 1).count() == 0


@pytest.mark.parametrize("name, drops_space", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_chunks_encode_like_whole_texts(name, drops_space):
    encoder = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], name), drops_space)
    draw = random.Random(4)
    parts = ["a", "Bc", "é", "Σ", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "'s", "'", ".", ",", "<|endoftext|>", "<|", "23", "漢", "́", "-", "“", "ing", "≠"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(5000)]
    for first, last, data, offsets in chunks(pa.array(texts)):
        ids, begins = encoder(data, offsets)
        for i in range(first, last):
            expected = encoder.tokenizer.encode(texts[i], add_special_tokens=False).ids
            assert ids[begins[i - first] : begins[i - first + 1]].tolist() == expected
