"""Corpus jobs over a folder of tables, and the stages of the corpus pipeline.

Each job reads the whole ``documents`` table and returns one row per document.

Stages take any table with the columns of ``documents``, also an empty one, and hand on
those columns.  Null and empty texts count as texts without words: the quality rules
drop them, and each later stage treats them like any other text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import contaminated, find_benchmark_text
from starloom.llm.license_scan import find_licenses
from starloom.llm.lm_scoring import held_out, score_documents
from starloom.llm.mixing import mix_sources, repeated
from starloom.llm.packing import pack_documents
from starloom.llm.private_data import KINDS, find_private_data
from starloom.llm.quality import COUNTS, judge_quality
from starloom.llm.sharding import byte_shards
from starloom.llm.simhash import near_duplicates, one_of_each
from starloom.llm.suffix_dedup import remove_repeats
from starloom.llm.token_files import read_tokens, write_tokens
from starloom.operators.numbering import freeze
from starloom.session import scratch_path
from starloom.sources.listings import read_table

SHARDS = 16
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2
END_ID = 2
REPEAT_BYTES = 50
WINDOW, PACKED_END_ID = 2048, 1


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *columns)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal bytes."""
    shards = byte_shards(_documents(spark, tables_dir), SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    return shards.select("doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the source mix takes of every document."""
    mixed = mix_sources(_documents(spark, tables_dir, "source"), WEIGHTS, SHARE, MOST)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    left = remove_repeats(_documents(spark, tables_dir), REPEAT_BYTES)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    judged = judge_quality(_documents(spark, tables_dir, "lang"), read_table(spark, tables_dir, "labels"), keep_text=False)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from its token file."""
    return _token_rows(spark, _documents(spark, tables_dir))


def _token_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    written = write_tokens(docs, scratch_path(spark, "tokens"), _tokenizer("word_bpe_49k.json"), END_ID, drops_space=True)
    return read_tokens(freeze(written, "token-files"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and its group of near copies."""
    return near_duplicates(_documents(spark, tables_dir))


def _joined(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def locate_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_private_data(_documents(spark, tables_dir))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("id"))
    return found.select("doc_id", *[count(k) for k in range(4)], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document, with their coverage and place."""
    found = find_licenses(_documents(spark, tables_dir))
    return found.select("doc_id", F.size("licenses").cast("bigint").alias("n_notices"), "licenses")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = find_benchmark_text(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )


def score_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents is held out of training."""
    return score_documents(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"), held_out("doc_id", 7, 2))


def pack_into_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    pieces = pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), PACKED_END_ID, WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: drop the documents that the quality rules reject."""
    return judge_quality(docs, read_table(spark, tables_dir, "labels")).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: keep the first document of each group of near copies, and one of repeated rows."""
    return one_of_each(docs, near_duplicates(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: drop the documents that consist of benchmark text to a twentieth or more."""
    return find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark")).where(~contaminated()).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: take each document as often as the source mix asks."""
    return repeated(mix_sources(docs, WEIGHTS, SHARE, MOST), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: write the token files; one row per document in them."""
    return _token_rows(spark, docs)
