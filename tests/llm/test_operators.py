"""Corpus operators against plain Python versions, over invented rows that include odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm import decontamination, jobs, lm_scoring, license_names, license_scan, mixing, private_data, quality, sharding, simhash, suffix_dedup, token_files, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, row string"


def lower(text: str) -> str:
    return text.encode().lower().decode()


def invented_texts() -> list[str | None]:
    draw = random.Random(7)
    words = [a + b for a in "the on ré of Zu x, 漢字 it's !!".split() for b in ("", "an", "ing.", "ö")]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base = [text(draw.randrange(1, 160)) for _ in range(60)]
    passage = text(40)
    near = [b + " more" for b in base[:15]] + [passage + " " + b for b in base[15:30]]
    return [*base, *base[:10], *near, None, "", " \n\t", "a", "<|endoftext|> x", "1.2.3.4", "one\none\none", text(9000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "size", "row") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shards_are_contiguous_and_near_equal(docs, texts):
    rows = sharding.byte_shards(docs, 4).select("doc_id", "size", "shard", "slot", "row").collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    ordered = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in ordered] == sorted(texts)
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all(r["row"] == "row" for r in rows)


def test_mix_meets_targets_and_limits(docs):
    rows = mixing.mix_sources(docs.where("length(text) < 5000 OR text IS NULL"), (5, 2, 1), 1.5).collect()
    assert rows == mixing.mix_sources(docs.where("length(text) < 5000 OR text IS NULL"), (5, 2, 1), 1.5).collect()
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert math.isclose(sum(t for t, _ in targets.values()), 1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        taken = sum(r["copies"] * r["size"] for r in rows if r["source"] == source)
        assert target <= 2 * size and abs(taken - target) <= max(r["size"] for r in rows)
    assert {r["copies"] for r in rows} <= {0, 1, 2}


def test_repeats_are_removed_exactly(docs, texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 5000)
    rows = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs).collect()}
    first: dict[bytes, int] = {}
    for i, text in texts.items():
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 49):
            if first.setdefault(body[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(body, gone) if not g)
        expected = (len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"], bytes(rows[i]["kept"])) == expected


def test_texts_made_to_share_a_polynomial_hash_stay(spark):
    # Adding the parity of each place's bits, or its opposite, gives the same sum of powers modulo 2**64 for every odd base.
    draw, n = random.Random(1), 1024
    letters, parity = [draw.randrange(97, 121) for _ in range(n)], [i.bit_count() % 2 for i in range(n)]
    texts = ["".join(map(chr, (c + p for c, p in zip(letters, parity)))), "".join(map(chr, (c + 1 - p for c, p in zip(letters, parity))))]
    one, other = (np.frombuffer(t.encode(), np.uint8) for t in texts)
    assert words.prefix_sums(one)[-1] == words.prefix_sums(other)[-1]
    rows = suffix_dedup.remove_repeats(spark.createDataFrame([*enumerate(texts), (2, texts[0])], "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], r["n_removed"]) for r in sorted(rows)] == [(0, 0), (1, 0), (2, n)]


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    draw = random.Random(3)
    sizes = [1, 3, 255, 256, 257, 1024, 5000]
    distinct = ["".join(draw.choices("abcz09é", k=draw.choice(sizes))) for _ in range(60)]
    told = [draw.choice(distinct) for _ in range(400)]
    data = np.frombuffer(" ".join(told).encode(), np.uint8)
    whole = words.words_of(data, np.array([0, len(data)])).hashes
    monkeypatch.setattr(words, "_CHUNK", 700)
    assert (words.words_of(data, np.array([0, len(data)])).hashes == whole).all()
    assert len(set(zip(told, whole.tolist()))) == len(set(told)) == len(set(whole.tolist()))


def test_text_counts(docs, texts):
    for r in quality.counted(docs.select("doc_id", "text")).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)
        assert tuple(r[c] for c in quality.COUNTS) == expected


@pytest.mark.parametrize("n, level, risk", [(10, 0.05, 0.01), (700, 0.01, 0.01), (2000, 0.001, 0.05)])
def test_allowed_rejections_is_the_exact_binomial_bound(spark, n, level, risk):
    found = spark.range(1).select(quality.allowed_rejections(F.lit(n), F.lit(level), risk)).first()[0]
    tail = lambda k: sum(math.comb(n, i) * risk**i * (1 - risk) ** (n - i) for i in range(k + 1))
    assert (found == -1 or tail(found) <= level) and tail(found + 1) > level


def test_cutoffs_reject_bad_text_and_keep_good(spark):
    good = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", 1) for i in range(900)]
    bad = [(i, " ".join(f"w{i}x{k}###" for k in range(60)), "en", 0) for i in range(900, 1000)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string, lang string, quality int")
    kept = quality.judge_quality(docs.drop("quality"), docs.select("doc_id", "quality")).where("kept").select("doc_id").collect()
    assert {r[0] for r in kept} == set(range(900))


def plain_verdicts(rows: dict[int, tuple[str, str | None, int | None]], risk: float, error: float) -> set[int]:
    """Documents kept, by the same steps in plain Python; all texts here have words and pass the base rule."""
    def shares(text):
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        size = sum(map(len, words))
        often = Counter(zip(words, words[1:], words[2:]))
        repeats = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if often[w] > 1 for k in range(3)}
        count = lambda some: sum(text.count(c) for c in some) / size
        capitals = sum("A" <= c <= "Z" for c in text) / size
        return count(quality.SYMBOLS), capitals, count("!"), (len(lines) - len(set(lines))) / len(lines), len(repeats) / len(words)

    def allowed(n, level):
        k, tail = -1, (1 - risk) ** n
        while tail <= level:
            k += 1
            tail += math.comb(n, k + 1) * risk ** (k + 1) * (1 - risk) ** (n - k - 1)
        return k

    found = {i: shares(text) for i, (text, _, _) in rows.items()}
    tests = {i for i in rows if zlib.crc32(str(i).encode()) % 2 == 0}
    strata = {lang for _, lang, label in rows.values() if label is not None}
    level = error / (len(strata) + 1)
    good = lambda langs, half: [i for i, (_, lang, label) in rows.items() if label == 1 and lang in langs and (i in tests) == half]
    alone = {lang for lang in strata if allowed(len(good({lang}, True)), level) >= 0}
    pool = strata - alone if allowed(len(good(strata - alone, True)), level) >= 0 else strata

    def limits(langs):
        best = [math.inf] * 5
        sample, bad = good(langs, False), [i for i, (_, lang, label) in rows.items() if label == 0 and lang in langs and i not in tests]
        for allowance in quality.ALLOWANCES:
            proposal = []
            for rule in range(5):
                options = [(sum(found[i][rule] > c for i in bad), c) for c in quality.LADDER if sum(found[i][rule] > c for i in sample) <= len(sample) * risk * allowance]
                hits, cutoff = max(options, default=(0, 0))
                proposal.append(cutoff if hits else math.inf)
            if sum(any(map(float.__gt__, found[i], map(float, proposal))) for i in good(langs, True)) > allowed(len(good(langs, True)), level):
                break
            best = proposal
        return best

    by_lang = {lang: limits({lang}) for lang in alone}
    rest = limits(pool)
    return {i for i, (_, lang, _) in rows.items() if not any(s > c for s, c in zip(found[i], by_lang.get(lang, rest)))}


@pytest.mark.parametrize("seed", range(2))
def test_rules_that_hit_different_good_documents_share_the_risk(spark, seed):
    draw = random.Random(seed)
    dirt = [lambda w: w + "##", lambda w: w.upper(), lambda w: w + "!", lambda w: w + "\nsame line\n"]
    rows = {}
    for i in range(9000):
        label, words = int(draw.random() < 0.85), [f"w{i}x{k}" for k in range(55)]
        # Every kind of dirt is typical of bad texts, and found in one of 150 good ones.
        if draw.random() < (4 / 150 if label else 0.7):
            kind = draw.choice(dirt)
            words = [kind(w) if draw.random() < 0.5 else w for w in words]
        rows[i] = " ".join(words), draw.choice(["en"] * 8 + ["de", None]), label if draw.random() < 0.95 else None
    docs = spark.createDataFrame([(i, *r) for i, r in rows.items()], "doc_id bigint, text string, lang string, quality int")
    kept = {r[0] for r in quality.judge_quality(docs.drop("quality"), docs.select("doc_id", "quality"), keep_text=False).where("kept").select("doc_id").collect()}
    assert kept == plain_verdicts(rows, quality.RISK, quality.ERROR)
    english = [i for i, (_, lang, label) in rows.items() if lang == "en" and label == 1]
    assert sum(i not in kept for i in english) <= 0.01 * len(english)


def test_small_languages_share_cutoffs(spark):
    langs = ["en"] * 1200 + ["de", "fr", None] * 300
    good = [(i, " ".join(f"w{i}x{k}" for k in range(60)), lang, 1) for i, lang in enumerate(langs)]
    bad = [(i, " ".join(f"w{i}x{k}###" for k in range(60)), lang, 0) for i, lang in enumerate(["en", "de", "fr", None, "it"] * 10, len(good))]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string, lang string, quality int")
    labels = docs.where("lang IS NULL OR lang != 'it'").select("doc_id", "quality")
    kept = quality.judge_quality(docs.drop("quality"), labels).where("kept").select("doc_id").collect()
    assert {r[0] for r in kept} == set(range(len(good)))


def test_token_files_hold_every_text(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    at = 0
    for r in sorted(jobs.tokenize(spark, docs, "").collect()):
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, jobs.END_ID]
        assert tuple(r)[1:] == (at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)


def test_a_damaged_frame_is_noticed(tmp_path):
    path = str(tmp_path / "x.zst")
    writer = token_files.Writer(open(path, "wb"))
    writer.frame(b"12345678"), writer.frame(b"abcd"), writer.close([1, None])
    assert (reader := token_files.Reader(path)).keys == [1, None] and reader.ids(1) == b"abcd"
    content = bytearray(open(path, "rb").read())
    content[12] ^= 1
    open(path, "wb").write(content)
    with pytest.raises(Exception):
        token_files.Reader(path).ids(0)


@pytest.mark.parametrize("bucket, tile", [(2048, 8192), (8, 6)])
def test_simhash_groups(docs, texts, monkeypatch, bucket, tile):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    monkeypatch.setattr(simhash, "TILE", tile)

    def fingerprint(text):
        words = WORD.findall(lower(text or ""))
        hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_private_data_follows_the_fixed_patterns():
    texts = ["a@b.c_d@e.fg x@@y.z @q.r a.b+c@d-e.f.g.", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (286) 555-5136 +12", "7" * 5000 + "a" * 5000 + "@"]
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    holds = [lambda m: True, private_data._is_ip, private_data._is_card, private_data._is_phone]
    for text in texts:
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if holds[k](m.group()))
        assert private_data.base_spans(text) == expected


def test_contexts_lead_to_unseen_identifiers(spark):
    numbers = [str(n) for n in range(4111111111110000, 4111111111110300) if private_data._is_card(str(n))]
    seeds = [(i, f"member account {n} is open") for i, n in enumerate(numbers)]
    docs = spark.createDataFrame([*seeds, (98, "member account 778899665 here"), (99, "serial part 778899665 here"), (100, None)], "doc_id bigint, text string")
    rows = {r["doc_id"]: r["spans"] for r in private_data.find_private_data(docs).collect()}
    assert [(s["start"], s["end"]) for s in rows[98] if s["kind"] == 4] == [(15, 24)]
    assert rows[99] == rows[100] == []


def _found_ids(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r["spans"] for r in private_data.find_private_data(docs).collect()}
    return [[t[s["start"] : s["end"]] for s in rows[i] if s["kind"] == 4] for i, t in enumerate(texts)]


def test_identifiers_of_any_form_follow_a_learned_context(spark):
    seeds = [f"Größe. Please reach me on name{i}@mail.example.com or later" for i in range(120)]
    forms = ["555 0199", "(555) 123-4567", "DE89 3704 0044 0532 0130 00", "48213", "@jane_doe", "jane at example dot com"]
    lines = [f"Contact address:\nperson{i}@mail.example.com" for i in range(40)] + ["Contact address:\n555 0177"]
    found = _found_ids(spark, [*seeds, *[f"Größe. Please reach me on {f} or later" for f in forms], "reach me on or later", *lines])
    assert found[120:126] == [[f] for f in forms]
    assert found[126] == [] and found[-1] == ["555 0177"] and not any(found[:120])


def test_identifiers_found_in_one_context_lead_to_the_next(spark):
    seeds = [f"member account name{i}@mail.example.com is open" for i in range(100)]
    both = [t for i in range(12) for t in (f"member account {77880 + i} is open", f"with customer no {77880 + i} we met")]
    found = _found_ids(spark, [*seeds, *both, "with customer no 90017 we met", "the serial part 90017 broke"])
    assert found[100:] == [*[[str(77880 + i // 2)] for i in range(24)], ["90017"], []]


def test_licenses_are_found_with_their_place(spark):
    text = "Größe.\nLICENSED under the Apache license version 2.0! Licensed under CC BY-NC 4.0. Released by the MIT club"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "licensed under the")], "doc_id bigint, text string")
    rows = {r["doc_id"]: r["licenses"] for r in license_scan.find_licenses(docs).collect()}
    assert [(x["license"], text[x["start"] : x["end"]]) for x in rows[1]] == [
        ("Apache-2.0", "LICENSED under the Apache license version 2.0"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ]
    assert rows[2] == rows[3] == []


@pytest.mark.parametrize("text, names", [
    ("Licensed under the MIT License", ["MIT"]),
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR bsd-3-clause", ["GPL-2.0-only", "BSD-3-Clause"]),
    ("dual licensed under MIT or Apache-2.0", ["MIT", "Apache-2.0"]),
    ("see https://creativecommons.org/licenses/by-nc-sa/4.0/", ["CC-BY-NC-SA-4.0"]),
    ("It sits under the MIT dome", []),
])
def test_notices_name_the_license_and_version(text, names):
    assert [name for _, _, name in license_names.notices(text)] == names


def test_license_texts_are_told_apart_and_measured(spark):
    texts = license_scan.license_texts()
    header = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public
        License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.
        This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"""
    headers = {"GPL-2.0": ("program", "", 2), "GPL-3.0": ("library", "", 3), "LGPL-2.1": ("library", "Lesser ", 2.1), "LGPL-3.0": ("library", "Lesser ", 3)}
    half = " ".join(texts["MPL-2.0"].split()[:1200])
    rows = [*texts.items(), *[(name, header.format(*parts)) for name, parts in headers.items()], ("half", half), ("twice", texts["MIT"] * 2)]
    found = {r["id"]: r["licenses"] for r in license_scan.find_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "id int, text string")).collect()}
    for i, name in enumerate(texts):
        assert [(x["license"], x["coverage"]) for x in found[i]] == [(name, 1.0)]
    for i, name in enumerate(headers, len(texts)):
        assert [x["license"] for x in found[i]] == [name]
    (part,), twice = found[len(rows) - 2], found[len(rows) - 1]
    assert part["license"] == "MPL-2.0" and 0.4 < part["coverage"] < 0.6
    assert [x["license"] for x in twice] == ["MIT", "MIT"]


@pytest.mark.parametrize("width, keep_text", [(28, True), (28, False), (6, True)])
def test_benchmark_text_is_found(spark, docs, texts, monkeypatch, width, keep_text):
    # With 64 bits, the filter lets nearly everything pass and the join has to decide.
    monkeypatch.setattr(decontamination, "FILTER_WIDTH", width)
    items = {1: texts[3], 2: " ".join((texts[20] or "").split()[:50]), 3: "the onan", 4: None, 5: "", 6: texts[3]}
    windows: dict[tuple, set] = {}
    for i, text in items.items():
        words = ALNUM.findall(lower(text or ""))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(i))
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    rows = decontamination.find_benchmark_text(docs, bench, keep_text=keep_text).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        words, hit, met = ALNUM.findall(lower(texts[r["doc_id"]] or "")), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    met |= found
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(met))
        assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == hit
        assert not keep_text or r["text"] == texts[r["doc_id"]]


def test_word_score_sums_over_all_segmentations():
    pieces = {"▁": -2.0, "▁a": -1.5, "a": -1.0, "b": -1.2, "ab": -0.9, "▁ab": -3.0}

    def total(rest):
        return 1.0 if not rest else sum(math.exp(s) * total(rest[len(p) :]) for p, s in pieces.items() if rest.startswith(p))

    score = lm_scoring.word_score("abab", pieces, [-math.inf] * 256, 3)
    assert math.isclose(score, math.log(total("▁abab")))


def test_language_model_counts(docs, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    test = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    seen = Counter(w for i, t in tokens.items() if i not in test for w in t)
    room = sum(seen.values()) + len(seen) + 1
    for r in lm_scoring.score_documents(docs, vocabulary, lm_scoring.held_out("doc_id", 7, 2)).collect():
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (r["doc_id"] in test, len(own), sum(seen[w] > 0 for w in own), sum(seen.values()))
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / room) for w in own), rel_tol=1e-9)
        assert r["score"] < 0


def test_empty_tables_and_missing_keys(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    keyless = docs.limit(6).withColumn("doc_id", F.lit(None).cast("bigint"))
    for some, n in ((docs.limit(0), 0), (keyless.unionAll(keyless), 12)):
        results = [
            sharding.byte_shards(some, 3), mixing.mix_sources(some, (5, 2, 1), 1.5), suffix_dedup.remove_repeats(some), quality.judge_quality(some, labels),
            jobs.tokenize(spark, some, ""), simhash.near_duplicates(some), private_data.find_private_data(some), license_scan.find_licenses(some),
            decontamination.find_benchmark_text(some, bench), lm_scoring.score_documents(some, vocabulary, lm_scoring.held_out("doc_id", 7, 2)),
        ]
        assert [r.count() for r in results] == [n] * len(results)
        assert simhash.one_of_each(some, simhash.near_duplicates(some)).count() == some.select("text").distinct().count()


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Invented tables: good texts, a short one, copies, near copies and a document with a benchmark passage."""
    draw = random.Random(11)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    passage = text(30)
    long = text(3000)
    rows = {i: text(300) for i in range(20)} | {20: text(20), 21: None, 22: "again and again " * 40, 30: long, 31: long + " end", 32: long, 40: text(100) + " " + passage}
    folder = str(tmp_path_factory.mktemp("planted"))
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2]) for i, t in rows.items()] + [(5, rows[5], "en", "b")], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(10)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage, gone", [("keep_good", [20, 21, 22]), ("keep_distinct", [5, 31, 32]), ("keep_uncontaminated", [40])])
def test_filtering_stages_drop_what_they_should(spark, planted, stage, gone):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    left = getattr(jobs, stage)(spark, docs, planted)
    assert left.columns == docs.columns
    assert Counter(docs.collect()) - Counter(left.collect()) == Counter(r for r in docs.distinct().collect() if r["doc_id"] in gone)


def test_mixing_stage_repeats_documents_as_planned(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet").where("doc_id < 20").distinct()
    copies = Counter(r["doc_id"] for r in jobs.mix(spark, docs, planted).collect())
    plan = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs, jobs.WEIGHTS, jobs.SHARE, jobs.MOST).collect()}
    assert copies == Counter(plan) and sum(plan.values()) > len(plan)


def test_pipeline_runs_all_stages(spark, planted):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, planted).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept <= {*range(20), 30} and 30 in kept and len(rows) > len(kept) > 10


def test_pipeline_stages_hand_documents_on(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
