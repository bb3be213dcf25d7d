"""Structured Streaming jobs over landed listing files.

Landed files arrive in a folder; a file stream source picks them up in arrival
order.  A micro-batch takes all files that have landed, up to a size, as its fixed
costs are far above those of a small file; no result depends on which files share
a batch.  Every job keeps its progress and state in
a checkpoint folder, so a stopped job restarts where it left off without losing
or repeating a file; sinks are either the exactly-once file sink or an idempotent
``foreachBatch`` write that a replayed batch simply repeats.

State and its bounds:

* city counts, daily counts and file ingest remember every ``(file, line)`` key, as a
  file can be loaded again, or land late, after any time;
* daily counts keep one row per (day, city) window and drop windows behind a
  three-day event-time watermark;
* latest state keeps one row per outlet;
* de-duplication remembers every emitted capture for the whole stream, as copies
  can arrive weeks apart.

New queries keep their state in RocksDB, so that the remembered keys lie on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.numbering import freeze
from starloom.operators.spreading import BYTES_PER_PART
from starloom.plans.history import latest_outlet_snapshot
from starloom.plans.listing_reports import utc_date
from starloom.schema import ATTRIBUTES, OUTLET_KEY
from starloom.sources import feed
from starloom.sources.tables import path_exists, read_upserted, upsert_latest

CAPTURE_COLUMNS = ATTRIBUTES + ["scraped_at"]
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor; else each of them has buffers of its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # A commit stores what the batch changed; whole stores are copied in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored keys would look up every key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS = "spark.sql.shuffle.partitions"
#: Stored bytes that a micro-batch takes in all, unless said otherwise.
BATCH_BYTES = 512 << 20
#: Stored bytes of a full micro-batch that one state store may take.
STORE_BYTES = 128 << 20


def file_stream(
    spark: SparkSession, landing: str, schema, max_files: int | None = None, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Rows of Parquet files landing below ``landing``, oldest file first.

    A micro-batch takes files of ``max_bytes`` in all, or ``max_files`` files if that is given.
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(landing)


def _state_parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, or fewer if a full micro-batch needs no more.

    Every batch opens and commits a state store per partition, however few rows it has.  So
    there is one for every task that can run at once, or more if a store would otherwise
    take over ``STORE_BYTES`` of a full micro-batch.
    """
    needed = max(spark.sparkContext.defaultParallelism, -(-BATCH_BYTES // STORE_BYTES))
    return min(int(spark.conf.get(_PARTITIONS)), BATCH_BYTES // BYTES_PER_PART, needed)


def _start(spark: SparkSession, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    settings = _STATE_STORE | {_PARTITIONS: str(_state_parts(spark))}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def city_counts(
    stream: DataFrame, checkpoint: str, table: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of listing rows per non-NULL city, stored at ``table``.

    A reloaded line (same file and line) counts once, however late it comes.  Each
    batch rewrites the small per-city table in full, so a replayed batch writes
    the same table.
    """
    counts = (
        stream.dropDuplicates(["source_file", "line_no"])
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _start(stream.sparkSession, counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint, available_now)


def ingest_files(
    lines: DataFrame, checkpoint: str, staged: str, available_now: bool = True
) -> StreamingQuery:
    """Parse landed CSV lines as they arrive and append the rows to ``staged``.

    The file sink commits each batch once, so restarts never duplicate rows.  A
    reloaded line is dropped, and a file that lands late is staged in full.
    """
    parsed = feed.parse_lines(lines).drop("landed_at")
    writer = parsed.writeStream.outputMode("append").format("parquet").option("path", staged)
    return _start(lines.sparkSession, writer, checkpoint, available_now)


def daily_city_counts(
    stream: DataFrame, checkpoint: str, table: str, delay_hours: int = 72, available_now: bool = True
) -> StreamingQuery:
    """Rows per city and UTC capture day, dropping captures behind the watermark.

    A file's watermark is the largest ``scraped_at`` of all files that landed before
    it minus ``delay_hours``; a row whose day-window ends at or before it is late and
    dropped.  Spark's built-in watermark moves with batches, not with files, so the
    rule is applied here.  Whether a row is late depends on its file and day alone:
    each batch is counted by file, city and day first, and the rule works on these
    counts.  What a batch leaves lies next to the output:

    * ``<table>/progress/batch_id=k`` holds batch ``k``'s largest ``scraped_at``;
    * ``<table>/counts/batch_id=k`` holds batch ``k``'s kept rows per (city, day).

    Both are replaced when a batch is replayed after a restart, so the stored
    state never double-counts; :func:`daily_counts_table` sums the batches.
    Closed windows are never touched again, which is their eviction.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        seen = _latest_before(batch.sparkSession, f"{table}/progress", batch_id)
        groups = freeze(
            batch.groupBy("source_file", "city", utc_date(F.col("scraped_at")).alias("scrape_day")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("landed_at").alias("landed_at"),
                F.max(F.unix_micros("scraped_at")).alias("max_micros"),
            ),
            "daily-groups",
        )
        # One row per file of the batch.
        files = groups.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.max("max_micros").alias("max_micros"))
        earlier = Window.orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        latest = F.greatest(F.max("max_micros").over(earlier), F.lit(seen).cast("bigint"))
        marks = files.select("source_file", (latest - F.lit(delay_hours * 3_600_000_000)).alias("watermark"))
        window_end = (F.unix_date("scrape_day").cast("bigint") + F.lit(1)) * F.lit(86_400_000_000)
        kept = groups.join(F.broadcast(marks), "source_file").where(
            F.col("city").isNotNull() & (F.col("watermark").isNull() | (window_end > F.col("watermark")))
        )
        counts = kept.groupBy("city", "scrape_day").agg(F.sum("rows").alias("rows"))
        counts.write.mode("overwrite").parquet(f"{table}/counts/batch_id={batch_id}")
        groups.agg(F.max("max_micros").alias("max_micros")).write.mode("overwrite").parquet(
            f"{table}/progress/batch_id={batch_id}"
        )

    # Lines seen in any earlier batch are dropped before the counts.
    lines = stream.select("source_file", "line_no", "city", "scraped_at", "landed_at").dropDuplicates(["source_file", "line_no"])
    return _start(stream.sparkSession, lines.writeStream.foreachBatch(store), checkpoint, available_now)


def _latest_before(spark: SparkSession, progress: str, batch_id: int) -> int | None:
    """The largest capture time before ``batch_id`` in epoch microseconds, or None for the first batch."""
    if not path_exists(spark, progress):
        return None
    return spark.read.parquet(progress).where(F.col("batch_id") < batch_id).agg(F.max("max_micros")).collect()[0][0]


def daily_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The final rows per (city, scrape_day) summed over all stored batches."""
    return (
        spark.read.parquet(f"{table}/counts")
        .groupBy("city", "scrape_day")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def latest_outlet_state(stream: DataFrame, checkpoint: str, table: str, available_now: bool = True) -> StreamingQuery:
    """Each outlet's latest capture; a late capture never replaces a newer one.

    Each batch's changed outlets are upserted into ``table`` bucket by bucket;
    :func:`latest_state_table` reads the result.
    """
    latest = latest_outlet_snapshot(stream)

    def store(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(F.col("scraped_at"), F.col("source_file"), F.col("line_no"))
        upsert_latest(batch, table, OUTLET_KEY, order)

    return _start(stream.sparkSession, latest.writeStream.outputMode("update").foreachBatch(store), checkpoint, available_now)


def dedupe_captures(stream: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Emit each capture once, from its earliest arriving file and smallest line.

    A streaming aggregation keyed by the full capture (NULL equals NULL) keeps,
    in the state store, the earliest copy and the timestamp of the micro-batch
    that first saw the capture.  In update mode every capture touched by a batch
    comes out; only those first seen in this batch are new, and they are
    appended under ``<output>/batch_id=<k>`` (a replayed batch rewrites its own
    folder, so nothing is emitted twice).
    """
    batch_time = F.current_timestamp()
    first = F.min(F.struct(F.col("landed_at"), F.col("source_file"), F.col("line_no"))).alias("__first")
    captures = (
        stream.withColumn("__seen", batch_time)
        .groupBy(*CAPTURE_COLUMNS)
        .agg(first, F.min("__seen").alias("__first_seen"), F.max("__seen").alias("__last_seen"))
        # Both, so that a clock that steps back cannot make an emitted capture look new.
        .where((F.col("__first_seen") == batch_time) & (F.col("__last_seen") == batch_time))
        .select(F.col("__first.source_file").alias("source_file"), F.col("__first.line_no").alias("line_no"),
                *CAPTURE_COLUMNS)
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _start(stream.sparkSession, captures.writeStream.outputMode("update").foreachBatch(store), checkpoint, available_now)


def latest_state_table(spark: SparkSession, table: str) -> DataFrame:
    """The current outlet state written by :func:`latest_outlet_state`."""
    return read_upserted(spark, table)
