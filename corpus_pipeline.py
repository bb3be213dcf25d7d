"""Prepare a training corpus in five stages.

Low-quality text goes first, then near copies, then text from benchmarks.  What is left
is mixed to the sources' weights and written as token ids.  Each stage is stored as
Parquet and read again by the next, so a lost job resumes from the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import jobs
from starloom.session import scratch_path

STAGES = [
    ("quality rules", jobs.keep_good),
    ("near duplicates", jobs.keep_distinct),
    ("benchmark text", jobs.keep_uncontaminated),
    ("source mix", jobs.mix),
    ("token files", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the token files' documents are returned."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
