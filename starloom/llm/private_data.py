"""Find personal data: fixed patterns first, then identifiers that appear in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that a
pattern can state.  What they cannot state is found by bootstrapping.  A mention is an
instance (a number in any grouping, an address, or a plain word) in a context (the two
words before it).  Instances that the fixed patterns recognise are the seeds.  A context
that holds enough trusted instances, and little else, is trusted; so are the instances
met there, unless they are mostly met elsewhere, as ordinary words are.  These in turn
make further contexts trusted, until none is new.  Numbers and words are judged apart, so
a context that ordinary words follow as well can still tell what a number there is.  Mentions in trusted contexts become
spans of kind ``id``.

Each step reads the texts past what it looks for, so only mentions that matter are
shuffled, with their sums taken map-side first.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import carried
from starloom.llm.words import Words, chunks, mixed, words_of
from starloom.operators.numbering import freeze

KINDS = ("email", "ip", "card", "phone", "id")
ADDED = ("spans",)
#: A context must reach this score, over at least so many different trusted instances.
TRUST, SEEDS = 0.8, 5
#: How often a context lends its trust to the other instances in it before it is judged.
ROUNDS = 3
#: An instance is trusted if at least this share of its mentions is in trusted contexts.
OWN = 0.1
#: Instances looked up in one reading of the texts.
BLOCK = 4 << 20
_LOCAL = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-"
# Possessive repeats match what the plain forms match, in linear time on any text.
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Non-ASCII characters count as letters, byte by byte.
_WORD = rb"[0-9A-Za-z_\x80-\xff]"
_NUMBER = rb"(?=[A-Za-z]*+[0-9])[0-9A-Za-z]++"
_RUN = re.compile(
    _NUMBER + rb"(?![_@\x80-\xff])(?:[\x20._/:()-]{1,2}" + _NUMBER + rb"(?![_@\x80-\xff]))*+"
    + rb"|%b++(?:[.+-]%b++)*+\x20?[\[({]?(?:\bat\b|@)[\])}]?\x20?%b++(?:(?:\x20?[\[({]?\bdot\b[\])}]?\x20?|[.-])%b++)++" % ((_WORD,) * 4)
    + rb"|%b++(?:[.'@+-]%b++)*+" % (_WORD, _WORD),
    re.IGNORECASE,
)
_BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]+")
_ZEROS = np.array([ord("0") if chr(b).isdigit() and b < 0x80 else b for b in range(256)], np.uint8)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for host in _HOST.finditer(text):
        at = host.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name:
            yield at - name, host.end()
            free = host.end()


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if not 12 <= len(digits) <= 19:
        return False
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns recognise, in code points and in order."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m.group())]
    return sorted(spans)


def _contexts(words: Words, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of the two words before each word, and of a line break right before it; digits are all alike.

    The lowest bit tells whether the word itself has a digit.
    """
    alike = words_of(_ZEROS[data], offsets).hashes
    before = lambda k: np.where(np.arange(len(alike)) - k >= words.first[words.text], np.roll(alike, k), np.uint64(0))
    lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    begins = (before(1) == 0) | (lines[words.start] != np.roll(lines[words.end], 1))
    digits = np.concatenate([[0], np.cumsum((data >= ord("0")) & (data <= ord("9")))])
    hashes = mixed(before(1) * np.uint64(0xD6E8FEB86659FD93) + before(2) * np.uint64(0x9FB21C651E98DF25) + begins)
    return (hashes & ~np.uint64(1) | (digits[words.end] > digits[words.start])).view(np.int64)


def _value(run: bytes) -> int:
    """Hash of an instance, equal for all its groupings."""
    return int.from_bytes(hashlib.blake2b(_BETWEEN.sub(b"", run.lower()), digest_size=8).digest(), "little", signed=True)


def _run(data: bytes, at: int, low: int, high: int) -> tuple[int, int]:
    """Where the instance whose first word is at ``at`` starts and ends."""
    end = _RUN.match(data, at, high).end()
    while at > low and data[at - 1] in b"_@+" or at > low and data[at - 1] == ord("(") and b")" in data[at:end]:
        at -= 1
    return at, end


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the values that are in the sorted array."""
    if not len(known):
        return np.zeros(0, np.int64)
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values)


def _bytes_of(body: np.ndarray) -> np.ndarray:
    """Byte offset of every character, and of the end."""
    return np.append(np.flatnonzero((body & 0xC0) != 0x80), len(body))


def _counted(docs: DataFrame, look: Callable[[Words, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """``(context, value, first, n)``: how often ``look`` gives each mention, over all texts."""
    names = ["context", "value", "first", "n"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("body")):
                words = words_of(data, offsets)
                met = Counter(look(words, _contexts(words, data, offsets), data, offsets))
                columns = zip(*[(*mention, n) for mention, n in met.items()]) if met else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    found = docs.select("body").mapInArrow(scan, "context bigint, value bigint, first bigint, n bigint")
    return freeze(found.groupBy("context", "value").agg(F.min("first").alias("first"), F.sum("n").alias("n")), "private-mentions")


def _seeds(words: Words, contexts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        body = bytes(data[low:high])
        spans = base_spans(body.decode())
        places = _bytes_of(data[low:high]) if spans else None
        for start, _, end in spans:
            start, end = int(places[start]), int(places[end])
            word = int(np.searchsorted(words.start, low + start))
            yield int(contexts[word]), _value(body[start:end]), int(words.hashes[word].view(np.int64))


def _in_contexts(known: np.ndarray) -> Callable:
    """Every mention in these contexts."""

    def look(words, contexts, data, offsets):
        whole = data.tobytes()
        for word in _among(contexts, known).tolist():
            text = words.text[word]
            start, end = _run(whole, int(words.start[word]), int(offsets[text]), int(offsets[text + 1]))
            yield int(contexts[word]), _value(whole[start:end]), int(words.hashes[word].view(np.int64))

    return look


def _of_values(firsts: np.ndarray, values: set[int]) -> Callable:
    """Every mention of these instances, found by their first words."""

    def look(words, contexts, data, offsets):
        whole = data.tobytes()
        for word in _among(words.hashes.view(np.int64), firsts).tolist():
            text = words.text[word]
            start, end = _run(whole, int(words.start[word]), int(offsets[text]), int(offsets[text + 1]))
            if (value := _value(whole[start:end])) in values:
                yield int(contexts[word]), value, int(words.hashes[word].view(np.int64))

    return look


def _sizes(known: np.ndarray) -> Callable:
    """Every place in these contexts, whatever stands there."""
    return lambda words, contexts, data, offsets: ((c, 0, 0) for c in contexts[_among(contexts, known)].tolist())


def _sorted(values: Iterable[int]) -> np.ndarray:
    return np.unique(np.fromiter(values, np.int64))


def _mentions_of(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All mentions of the instances found, in blocks of bounded size."""
    out, firsts, values = None, [], set()
    rows = found.groupBy("value").agg(F.min("first").alias("first")).toLocalIterator()
    while True:
        row = next(rows, None)
        if row:
            values.add(row["value"]), firsts.append(row["first"])
        if row is None or len(values) >= BLOCK:
            part = _counted(docs, _of_values(_sorted(firsts), values))
            out, firsts, values = part if out is None else out.unionAll(part), [], set()
        if row is None:
            return out


def _trust(known: int, size: int) -> float:
    """The score of a context in which so many of all mentions are trusted."""
    trust = 0.0
    for _ in range(ROUNDS):
        # The added mention keeps a rarely seen context from full trust.
        trust = (known + (size - known) * trust) / (size + 1)
    return trust


def trusted_contexts(docs: DataFrame) -> tuple[np.ndarray, set[int]]:
    """Contexts whose mentions deserve trust, and the instances that do not although they are met there."""
    support = _counted(docs, _seeds)
    sizes: dict[int, int] = {}
    trusted: set[int] = set()
    ordinary: set[int] = set()
    while True:
        # Only contexts with enough trusted instances reach the driver.
        numbers = F.sum(F.col("n") * F.col("context").bitwiseAND(F.lit(1)))
        known = support.groupBy(F.col("context").bitwiseAND(F.lit(-2)).alias("words")).agg(
            F.sum("n").alias("n"), numbers.alias("numbers"), F.count(F.lit(1)).alias("values")
        ).where(F.col("values") >= SEEDS).collect()
        if unseen := {r["words"] | form for r in known for form in (0, 1)} - sizes.keys():
            sizes |= dict.fromkeys(unseen, 0) | {r["context"]: r["n"] for r in _counted(docs, _sizes(_sorted(unseen))).collect()}
        new = set()
        for r in known:
            for form, others in ((0, r["numbers"]), (1, r["n"] - r["numbers"])):
                if _trust(r["n"], sizes[r["words"] | form] + others) >= TRUST:
                    new.add(r["words"] | form)
        new -= trusted
        if not new:
            return _sorted(trusted), ordinary
        trusted |= new
        found = _counted(docs, _in_contexts(_sorted(new))).join(support.select("value").distinct(), "value", "left_anti")
        marks = docs.sparkSession.createDataFrame([(c, True) for c in trusted], "context bigint, trusted boolean")
        mentions = freeze(_mentions_of(docs, found).join(F.broadcast(marks), "context", "left"), "private-found")
        own = F.sum(F.when(F.col("trusted"), F.col("n")).otherwise(0)) / F.sum("n")
        judged = freeze(mentions.groupBy("value").agg(own.alias("own")), "private-values")
        ordinary |= {r["value"] for r in judged.where(F.col("own") < OWN).select("value").collect()}
        support = support.unionByName(mentions.drop("trusted").join(judged.where(F.col("own") >= OWN), "value", "left_semi"))


def _identifiers(data: np.ndarray, offsets: np.ndarray, contexts: np.ndarray, ordinary: set[int]) -> Iterator[tuple[int, int, int]]:
    """``(text, start, end)`` of mentions in trusted contexts, in bytes of their text."""
    words, whole, reach = words_of(data, offsets), data.tobytes(), 0
    for word in _among(_contexts(words, data, offsets), contexts).tolist():
        text = int(words.text[word])
        low, high = int(offsets[text]), int(offsets[text + 1])
        start, end = _run(whole, int(words.start[word]), low, high)
        if start >= reach and _value(whole[start:end]) not in ordinary:
            yield text, start - low, end - low
            reach = end


def find_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents without their text, and ``spans``: ``(start, kind, end)`` structs in order.

    ``kind`` counts through ``KINDS``; offsets are code points, the end outside.  Spans of
    one kind never overlap; different fixed kinds may.  Null and empty texts have none.
    Equal rows are scanned alike and all returned.  A corpus without seeds adds nothing to
    the fixed patterns.  An input column named ``spans`` is replaced.
    """
    keep = [c for c in carried(docs, ADDED) if c != text]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(keep)], F.col(text).alias("body"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    contexts, ordinary = trusted_contexts(rows)
    learned = docs.sparkSession.sparkContext.broadcast((contexts, ordinary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, ordinary = learned.value
        for batch in batches:
            spans = [base_spans(value.as_py() or "") for value in batch.column("body")]
            for first, _, data, offsets in chunks(batch.column("body")) if len(contexts) else ():
                for text, start, end in _identifiers(data, offsets, contexts, ordinary):
                    places = _bytes_of(data[offsets[text] : offsets[text + 1]])
                    start, end = np.searchsorted(places, [start, end]).tolist()
                    if all(end <= a or b <= start for a, _, b in spans[first + text]):
                        spans[first + text].append((start, KINDS.index("id"), end))
            found = pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in sorted(s)] for s in spans], span)
            kept = [n for n in batch.schema.names if n != "body"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], found], [*kept, "spans"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "body"], "spans array<struct<start:bigint,kind:int,end:bigint>>"])
    return rows.mapInArrow(scan, schema).select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(keep)], "spans")
