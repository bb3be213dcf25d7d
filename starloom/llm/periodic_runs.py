"""Stretches in which the same words come round again and again.

A run is a stretch of words that repeats with a period, at least ``times`` times over and
``least`` words long, and as long as it can be.  They are found inside each text in two steps.

1. Splitting by frequency.  A word of a run occurs at least ``times`` times in it.  So a word
   that is rarer than that in its segment cannot belong to a run, and splits the segment.
   Words get rarer in the pieces, which are split again until nothing changes.  In ordinary
   prose hardly anything is left.
2. Scanning the lags in what is left.  For lengths g = 1, 2, 4, ... every place is given the
   distance to the next occurrence of its g words.  Inside a run whose period lies between
   g / 2 and g that distance is the period, and no shorter one is possible.  So places in
   a row with the same distance in that range are exactly one run.

The second step takes time n log n, also for a text that is one long repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import WHITE_SPACE, packed
from starloom.llm.words import chunks

_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_MOST_ROUNDS = 64  # a text made to split one word at a time; the scan is exact without further splits


def _frequent(codes: np.ndarray, segment: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that can belong to a run, and the segment of each."""
    place = np.arange(len(codes))
    for _ in range(_MOST_ROUNDS):
        _, which, count = np.unique(segment * (int(codes.max(initial=0)) + 1) + codes[place], return_inverse=True, return_counts=True)
        often = count[which] >= times
        kept, of = place[often], segment[often]
        opens = np.ones(len(kept), bool)
        opens[1:] = (np.diff(kept) != 1) | (np.diff(of) != 0)
        number = np.cumsum(opens) - 1
        long = np.bincount(number, minlength=1)[number] >= least
        done = len(place) == long.sum()
        place, segment = kept[long], number[long]
        if done:
            break
    return place, segment


def find_runs(codes: np.ndarray, text: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs, by start, then period.

    ``codes`` has a number for every different word, and ``text`` the ascending number of the
    text each word is in; no run leaves its text.
    """
    place, segment = _frequent(codes, text, least, times)
    # Segments lie end to end; behind each one comes a name of its own, which recurs nowhere.
    ends = np.flatnonzero(np.diff(segment, append=-1))
    names = np.insert(np.unique(codes[place], return_inverse=True)[1], ends + 1, len(place) + np.arange(len(ends)))
    place = np.insert(place, ends + 1, -1)
    longest = int(np.diff(np.concatenate([[-1], ends])).max(initial=0))
    found, g = [], 1
    while g < 2 * (longest // times):
        # Names of g words; the next occurrence of each is its neighbour in a stable order.
        order = np.argsort(names, kind="stable")
        lag = np.zeros(len(names), np.int64)
        again = names[order][1:] == names[order][:-1]
        lag[order[:-1][again]] = np.diff(order)[again]
        lag[(lag <= g // 2) | (lag > g)] = 0
        edges = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        first, last = edges[:-1], edges[1:]
        period = lag[first] if len(first) else first
        length = last - first - 1 + g + period
        run = (period > 0) & (length >= np.maximum(least, times * period))
        found.append((place[first[run]], length[run], period[run]))
        # Names of twice as many words: the ranks of pairs of names.
        if len(names) <= g:
            break
        names = np.unique(names[:-g] * (int(names.max()) + 1) + names[g:], return_inverse=True)[1]
        g *= 2
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *[f[i] for f in found]]) for i in range(3))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word with one space behind it, where words end, and the first word of each text.

    Texts end in white space, so no word crosses a border.
    """
    space = _SPACE[data]
    kept = ~space
    kept[1:] |= ~space[:-1]
    closes = np.flatnonzero(kept & space)
    first = np.searchsorted(closes, offsets)
    plain = data[kept]
    plain[_SPACE[plain]] = ord(" ")
    return plain, np.concatenate([[0], np.flatnonzero(plain == ord(" ")) + 1]), first


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, text: str = "text", keep_text: bool = True) -> DataFrame:
    """The documents with their ``n_words``, ``runs`` and ``collapsed`` text; without their own if ``keep_text`` is false.

    ``runs`` are structs ``(start, length, period)`` in words counted from 0, by start, then
    period.  In ``collapsed`` every run is cut down to its first period, and the words left are
    joined by one space.  Words are free of ASCII white space.  A null or empty text has no
    words and no runs, and an empty collapsed text.  Rows are looked at one by one, so repeated
    ones do not matter; an empty table gives no rows.  Input columns named like an added one
    are replaced.
    """
    if times < 3:
        raise ValueError("only runs of three periods or more can be told by their lags")
    added = ("n_words", "runs", "collapsed")
    # The row stays beside its text, packed, so that its columns cannot clash with others.
    rows = docs.select(packed(docs if keep_text else docs.drop(text), added), F.concat(F.coalesce(F.col(text), F.lit("")), F.lit(" ")).alias("body"))
    run = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in chunks(batch.column("body")):
                plain, edges, first = _words(data, offsets)
                words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(plain)])
                codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                sizes = np.diff(first)
                start, length, period = find_runs(codes, np.repeat(np.arange(len(sizes)), sizes), least, times)
                # A word goes if a run holds it after that run's first period.
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                if gone.any():
                    plain = plain[~np.repeat(gone, np.diff(edges))]
                left = np.concatenate([[0], np.cumsum(np.where(gone, 0, np.diff(edges)))])[first]
                of = np.searchsorted(start, first)
                runs = pa.StructArray.from_arrays([pa.array(start - first[np.searchsorted(first, start, side="right") - 1]), pa.array(length), pa.array(period)], fields=list(run))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(begin, end - begin), pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), runs),
                    pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(left), pa.py_buffer(plain)]).cast(pa.string()),
                ], names=["row", *added])

    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(collapse, f"row {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return out.select("row.*", "n_words", "runs", F.rtrim("collapsed").alias("collapsed"))
