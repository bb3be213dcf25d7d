"""Find licenses in documents: their texts, whole or in part, and notices that name them.

The license texts' runs of words are winnowed into fingerprints and kept in an inverted
index.  Fingerprints that a document shares with a license, in the same order and close
together, make a passage.  An alignment of the passage with the license tells how many of
the license's words it holds.  Licenses share much of their wording, so among overlapping
passages the one with most words counts.  A short part of a license that names another
license or version, as the usual notices do, is not taken for it.

The index has the licenses only, whose number is fixed, so it is broadcast and every
document is read once, without a shuffle.
"""

from __future__ import annotations

from bisect import bisect, bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import carried
from starloom.llm.decontamination import winnowed
from starloom.llm.license_names import SIGNS, notices
from starloom.llm.words import Words, chunks, words_of

ADDED = ("licenses",)
GRAM, WINDOW = 5, 4
#: Shared fingerprints at most so many words apart belong to one passage.
APART = 40
#: Longer passages may name other licenses than their own.
LONG = 300
#: Shorter passages are phrases that other texts use as well.
LEAST = 20


@cache
def license_texts() -> dict[str, str]:
    """The known license texts by license."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files("starloom.llm").joinpath("licenses").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


def _hashed(text: str) -> Words:
    data = np.frombuffer(text.encode(), np.uint8)
    return words_of(data, np.array([0, len(data)]))


_SIGNS = _hashed(" ".join(SIGNS)).hashes


@dataclass
class Index:
    """License names and words, and the sorted fingerprints with ``(license, place)`` of each."""

    names: list[str]
    words: list[list[int]]
    prints: np.ndarray
    where: np.ndarray


def index_of(texts: Mapping[str, str]) -> Index:
    out, prints = Index([], [], np.zeros(0), np.zeros(0)), []
    for name, text in texts.items():
        words = _hashed(text)
        grams = words.grams(GRAM)
        # A run that a license repeats tells no place in it.
        _, first, count = np.unique(grams, return_index=True, return_counts=True)
        single = set(first[count == 1].tolist())
        prints += [(int(grams[p]), len(out.names), p) for p in winnowed(grams, words.text[: len(grams)], WINDOW).tolist() if p in single]
        out.names.append(name)
        out.words.append(words.hashes.tolist())
    prints.sort()
    out.prints = np.array([p[0] for p in prints], np.uint64)
    out.where = np.array([p[1:] for p in prints], np.int64).reshape(-1, 2)
    return out


def matched(license: list[int], words: list[int]) -> int:
    """The most words of the license that appear in the same order: the longest common subsequence.

    One bit per license word; a clear bit marks where the longest match grows, so each
    document word costs a few operations on one long integer.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(license):
        places[word] |= 1 << i
    full = (1 << len(license)) - 1
    rest = full
    for word in words:
        if here := rest & places.get(word, 0):
            rest = ((rest + here) | (rest - here)) & full
    return len(license) - rest.bit_count()


def _passages(words: Words, index: Index) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(text, license, first word, end, first license word, end)`` of runs of shared fingerprints."""
    grams = words.grams(GRAM)
    slot = np.searchsorted(index.prints, grams, side="left")
    hits = np.flatnonzero((slot < len(index.prints)) & (index.prints[np.minimum(slot, len(index.prints) - 1)] == grams) & words.inside(GRAM))
    last = np.searchsorted(index.prints, grams[hits], side="right")
    open_runs: dict[tuple[int, int], list[int]] = {}
    for place, low, high in zip(hits.tolist(), slot[hits].tolist(), last.tolist()):
        text = int(words.text[place])
        for license, offset in index.where[low:high].tolist():
            run = open_runs.get((text, license))
            if run and place - run[1] <= APART and offset > run[3]:
                run[1], run[3] = place, offset
                continue
            if run:
                yield text, license, run[0], run[1] + GRAM, run[2], run[3] + GRAM
            open_runs[text, license] = [place, place, offset, offset]
    for (text, license), run in open_runs.items():
        yield text, license, run[0], run[1] + GRAM, run[2], run[3] + GRAM


def _license_text(words: Words, index: Index) -> Iterator[tuple[int, int, int, int, str, float]]:
    """``(text, first word, last word, matched, license, coverage)`` of every passage of a license."""
    for text, license, first, end, a, b in _passages(words, index):
        wanted, low, high = index.words[license], int(words.first[text]), int(words.first[text + 1])
        while first > low and a and int(words.hashes[first - 1]) == wanted[a - 1]:
            first, a = first - 1, a - 1
        while end < high and b < len(wanted) and int(words.hashes[end]) == wanted[b]:
            end, b = end + 1, b + 1
        if min(end - first, b - a) < LEAST:
            continue
        n = matched(wanted[a:b], words.hashes[first:end].tolist())
        if n >= LEAST:
            yield text, first, end - 1, n, index.names[license], n / len(wanted)


def _licenses(data: np.ndarray, offsets: np.ndarray, index: Index) -> Iterator[tuple[int, dict]]:
    """``(text, license)`` for everything found in the texts, in order."""
    words = words_of(data, offsets)
    found: dict[int, list[tuple[int, float, int, int, str]]] = defaultdict(list)
    for text, first, last, n, name, coverage in _license_text(words, index):
        found[text].append((n, coverage, int(words.start[first]), int(words.end[last]), name))
    for text in np.unique(words.text[np.isin(words.hashes, _SIGNS)]).tolist():
        base = int(offsets[text])
        body = bytes(data[base : offsets[text + 1]]).decode()
        at = done = 0
        named = []
        for start, end, name in notices(body):
            places = []
            for place in (start, end):
                at, done = at + len(body[done:place].encode()), place
                places.append(base + at)
            named.append((len(body[start:end].split()), 1.0, *places, name))
        found[text] = [f for f in found[text] if f[0] > LONG or _agrees(f, named)] + named
    for text in sorted(found):
        body, at, done = data[offsets[text] : offsets[text + 1]], 0, 0
        for start, end, name, coverage in _apart(found[text]):
            places = []
            for place in (start - int(offsets[text]), end - int(offsets[text])):
                # Bytes that do not continue a character start one.
                at, done = at + int(np.count_nonzero((body[done:place] & 0xC0) != 0x80)), place
                places.append(at)
            yield text, {"license": name, "coverage": coverage, "start": places[0], "end": places[1]}


def _agrees(passage: tuple[int, float, int, int, str], named: list[tuple[int, float, int, int, str]]) -> bool:
    """Whether the notices inside the passage name its own license, with or without a version."""
    _, _, start, end, own = passage
    inside = named[bisect_left(named, start, key=lambda n: n[3]) : bisect_left(named, end, key=lambda n: n[2])]
    return all(own.startswith(name) or name.startswith(own) for *_, name in inside)


def _apart(found: list[tuple[int, float, int, int, str]]) -> list[tuple[int, int, str, float]]:
    """What does not overlap anything with more words, or as many and a higher coverage; in order."""
    starts: list[int] = []
    kept: list[tuple[int, int, str, float]] = []
    for _, coverage, start, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
        at = bisect(starts, start)
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            starts.insert(at, start)
            kept.insert(at, (start, end, name, coverage))
    return kept


def find_licenses(docs: DataFrame, texts: Mapping[str, str] | None = None, text: str = "text") -> DataFrame:
    """The documents without their text, and ``licenses``: structs of license, coverage, start and end.

    ``start`` and ``end`` are code points, the end outside.  For a license's text,
    ``coverage`` is the share of it that the passage holds; a notice names its license in
    full and has 1.  Case, punctuation and small changes do not matter.  A license that a
    document repeats is reported each time.  Null and empty texts have none.  ``texts`` are
    the license texts to look for, by name; those in ``licenses/`` if left out.  An input
    column named ``licenses`` is replaced.
    """
    keep = [c for c in carried(docs, ADDED) if c != text]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(keep)], F.col(text).alias("body"))
    index = docs.sparkSession.sparkContext.broadcast(index_of(license_texts() if texts is None else texts))
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, _, data, offsets in chunks(batch.column("body")):
                for doc, license in _licenses(data, offsets, index.value):
                    found[first + doc].append(license)
            names = [n for n in batch.schema.names if n != "body"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(found, kind)], [*names, "licenses"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "body"], "licenses array<struct<license:string,coverage:double,start:bigint,end:bigint>>"])
    return rows.mapInArrow(scan, schema).select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(keep)], "licenses")
