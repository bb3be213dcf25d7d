"""Score documents by a subword language model that sums over all segmentations.

The vocabulary of an existing tokenizer gives the pieces.  Their probabilities come from
the training documents: pieces are counted in the tokenizer's own segmentation of every
training word, with one added to each count.  A text's probability is the sum over all
ways to write it in pieces, which the forward recursion takes in one pass from left to
right, in logarithms.  A piece never spans white space, so a text's score is the sum of
its words' scores, and each distinct word of the corpus is scored once.

Documents are dealt into batches of bounded bytes by a hash of their key.  A batch lists
its distinct words, the words are counted and scored over the whole corpus, and each batch
gets its own words' scores back.  So a frequent word costs one row per batch, nothing that
grows with the corpus is broadcast, and only the pieces, as many as the vocabulary has,
pass through the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import freeze

BATCH_BYTES = 24 << 20
_SPACE = "▁"  # marks the start of a word in the vocabulary


def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_counts(words: DataFrame, vocabulary: str) -> dict[int, int]:
    """How often each piece occurs in the tokenizer's segmentation of ``(word, n)`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = _vocabulary(vocabulary), Counter()
        for batch in batches:
            texts = [w.decode() for w in batch.column("word").to_pylist()]
            for ids, n in zip(model.encode(texts, num_threads=1), batch.column("n").to_pylist()):
                for piece in ids:
                    total[piece] += n
        yield pa.RecordBatch.from_pydict({"piece": pa.array(total.keys(), pa.int32()), "n": pa.array(total.values(), pa.int64())})

    counted = words.select("word", "n").mapInArrow(count, "piece int, n bigint")
    return dict(map(tuple, counted.groupBy("piece").agg(F.sum("n")).collect()))  # one row per piece of the vocabulary


def piece_scores(counts: dict[int, int], ends: int, vocabulary: str) -> tuple[dict[str, float], list[float], float]:
    """Natural logarithms: of each piece by its text, of each single byte, and of the end of a text."""
    model = _vocabulary(vocabulary)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    total = math.log(sum(counts.get(i, 0) + 1 for i in usable) + ends + 1)
    score = {i: math.log(counts.get(i, 0) + 1) - total for i in usable}
    pieces = {model.id_to_piece(i): score[i] for i in usable if not model.is_byte(i)}
    single = [score.get(model.piece_to_id(f"<0x{b:02X}>"), -total) for b in range(256)]
    return pieces, single, math.log(ends + 1) - total


def word_score(word: str, pieces: dict[str, float], single: list[float], longest: int) -> float:
    """Log-probability of a word over all its segmentations; a character may also be spelled in bytes."""
    text = _SPACE + word
    ahead = [0.0]
    for end in range(1, len(text) + 1):
        ways = [ahead[end - 1] + sum(single[b] for b in text[end - 1].encode())]
        for start in range(max(0, end - longest), end):
            score = pieces.get(text[start:end])
            if score is not None:
                ways.append(ahead[start] + score)
        best = max(ways)
        ahead.append(best + math.log(sum(math.exp(w - best) for w in ways)))
    return ahead[-1]


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether the key's CRC-32, as text, falls into ``part`` of ``parts``; a null key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def score_documents(docs: DataFrame, vocabulary: str, test: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    Documents for which ``test`` holds are scored but never learned from.  Tokens are the words
    between white space, A-Z lower-cased, and one end per document.  ``n_known`` counts tokens
    seen in training.  ``base_score`` is the log10 probability under single-word counts with one
    added; ``score`` the log10 probability under the subword model.  Null and empty texts have the
    end only.  Repeated rows are scored each.  An empty table gives no rows; without any training
    document all counts are zero.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), test.alias("test"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    size = rows.agg(F.coalesce(F.sum(F.length("body")), F.lit(0)), F.count_if(~F.col("test"))).first()
    batches = max(4 * spark.sparkContext.defaultParallelism, -(-size[0] // BATCH_BYTES))
    dealt = rows.withColumn("batch", F.pmod(F.xxhash64("key", "body"), F.lit(batches)))

    def distinct(group: pa.Table) -> pa.Table:
        every, train = Counter(), Counter()
        for body, test in zip(group.column("body"), group.column("test").to_pylist()):
            (every if test else train).update(body.as_py().lower().split())
        words = list(every.keys() | train.keys())
        number = group.column("batch")[0]
        return pa.table({"batch": pa.array([number.as_py()] * len(words), pa.int64()), "word": pa.array(words, pa.binary()), "n": pa.array([train[w] for w in words], pa.int64())})

    words = freeze(dealt.groupBy("batch").applyInArrow(distinct, "batch bigint, word binary, n bigint"), "lm-words")
    counts = freeze(words.groupBy("word").agg(F.sum("n").alias("n")), "lm-counts")
    ends = size[1]
    seen, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct_tokens = seen + ends, kinds + (ends > 0)
    model = spark.sparkContext.broadcast(piece_scores(piece_counts(counts.where("n > 0"), vocabulary), ends, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, single, _ = model.value
        longest = max(map(len, pieces))
        for batch in batches:
            scores = [word_score(w.as_py().decode(), pieces, single, longest) for w in batch.column("word")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["word", "n", "score"])

    scored = words.select("batch", "word").join(counts.mapInArrow(score, "word binary, n bigint, score double"), "word")
    room = total + distinct_tokens + 1
    end_score = model.value[2]

    def add_up(group: pa.Table, known: pa.Table) -> pa.Table:
        place = {w: i for i, w in enumerate(known.column("word").to_pylist())}
        n, lattice = known.column("n").to_numpy(), known.column("score").to_numpy()
        base = np.log10((n + 1) / room)
        out = []
        for name, test, body in zip(group.column("key").to_pylist(), group.column("test").to_pylist(), group.column("body")):
            at = np.array([place[w] for w in body.as_py().lower().split()], np.int64)
            out.append({
                "key": name, "held_out": test, "n_tokens": len(at) + 1, "n_known": int((n[at] > 0).sum()) + (ends > 0), "train_tokens": total,
                "base_score": float(base[at].sum()) + math.log10((ends + 1) / room), "score": (float(lattice[at].sum()) + end_score) / math.log(10),
            })
        kind = group.schema.field("key").type
        return pa.Table.from_pylist(out, pa.schema([
            ("key", kind), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
            ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
        ]))

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("batch").cogroup(scored.groupBy("batch")).applyInArrow(add_up, schema).withColumnRenamed("key", key)
