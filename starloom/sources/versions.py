"""Replace stored tables without a moment in which a failure could lose them.

A new version is written beside the table and takes its place only when it is complete:

1. ``write_beside`` stores the new version as ``_<name>.new-<token>`` next to the table.
   If the write fails, the table is untouched.
2. ``switch`` notes the pending renames in a journal, moves every old version aside as
   ``_<name>.old-<token>`` and every new one to its table's path.
3. A run stopped between the renames is completed from its journal by ``finish_switches``,
   which every later replacement in that folder calls first.

Several tables that belong together, such as the dimensions and the fact of a star, can be
switched by one journal.  Replaced versions are kept; remove them when no reader needs them.
Renames of folders are single steps on HDFS and local disks.  On an object store they copy,
so readers should wait for a switch to end there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import located, move, names_in, path_exists, read_text, write_text

_PENDING, _DONE = "_switch-", "_switched-"


def _beside(path: str, token: str, state: str) -> str:
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_{name}.{state}-{token}"


@dataclass(frozen=True)
class Buckets:
    """Rows dealt into ``count`` files or more by the hash of ``column``, sorted by it in each."""

    column: str
    count: int


def write_files(df: DataFrame, path: str, buckets: Buckets | None = None) -> None:
    """Write ``df`` as Parquet files to a new folder."""
    if buckets is None:
        df.write.mode("errorifexists").parquet(path)
        return
    # Spark writes buckets only for tables, so the files belong to one while they are written.
    spark, name = df.sparkSession, f"_writing_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets.count, buckets.column)
    dealt.write.format("parquet").bucketBy(buckets.count, buckets.column).sortBy(buckets.column).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # an external table: the files stay


def write_beside(df: DataFrame, path: str, token: str, buckets: Buckets | None = None) -> None:
    """Store ``df`` as the new version ``token`` of the Parquet table at ``path``."""
    spark, new = df.sparkSession, _beside(path, token, "new")
    try:
        write_files(df, new, buckets)
    except Exception:
        # Nobody else knows this folder: its name was made for this write.
        system, place = located(spark, new)
        system.delete(place, True)
        raise


def switch(spark: SparkSession, paths: Sequence[str], token: str, journal_folder: str) -> None:
    """Put the new versions ``token`` of all ``paths`` in their places."""
    write_text(spark, f"{journal_folder}/{_PENDING}{token}", json.dumps({"token": token, "paths": list(paths)}))
    finish_switches(spark, journal_folder)


def finish_switches(spark: SparkSession, journal_folder: str) -> None:
    """Complete every switch that was begun from ``journal_folder``; harmless if there is none."""
    for name in names_in(spark, journal_folder):
        if not name.startswith(_PENDING) or name.endswith(".part"):
            continue
        journal = json.loads(read_text(spark, f"{journal_folder}/{name}"))
        for path in journal["paths"]:
            new, old = (_beside(path, journal["token"], state) for state in ("new", "old"))
            if not path_exists(spark, new):
                continue  # already in its place
            if path_exists(spark, path):
                move(spark, path, old)
            move(spark, new, path)
        move(spark, f"{journal_folder}/{name}", f"{journal_folder}/{_DONE}{name.removeprefix(_PENDING)}")


def replace_tables(tables: dict[str, DataFrame], journal_folder: str, buckets: dict[str, Buckets] | None = None) -> None:
    """Replace the Parquet tables at the given paths together; either all change or none.

    ``buckets`` says by path which tables are written in buckets.
    """
    if not tables:
        return
    spark, token = next(iter(tables.values())).sparkSession, uuid.uuid4().hex
    finish_switches(spark, journal_folder)
    for path, df in tables.items():
        write_beside(df, path, token, (buckets or {}).get(path))
    switch(spark, list(tables), token, journal_folder)
