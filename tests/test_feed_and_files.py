"""Landed-file parsing against Python's csv module, file round trips and publishing."""

from __future__ import annotations

import csv
import re

import pytest
from pyspark.sql import functions as F

from starloom.jobs import listing_jobs as L
from starloom.jobs import warehouse_jobs as W
from starloom.schema import ATTRIBUTES
from starloom.sources import feed
from starloom.sources.tables import completed_build, publish_table, write_parquet
from tests.helpers import assert_same_rows, duckdb_rows

_INT = re.compile(r"^-?[0-9]+$")
_DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _int(v):
    if v is None or not _INT.match(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _dec(v):
    return float(v) if v is not None and _DEC.match(v) else None


def _parse_reference(lines):
    """Parse ``(file_name, line_no, line)`` rows with the csv module."""
    out, bad = [], []
    for file_name, line_no, line in sorted(set(lines)):
        if line.endswith("\r"):
            line = line[:-1]
        if line_no == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        vals = [f if f != "" else None for f in (fields + [None] * 11)[:11]]
        typed = []
        for i, v in enumerate(vals, start=1):
            typed.append(_int(v) if i in (5, 10, 11) else _dec(v) if i == 8 else v)
        out.append((file_name, line_no, *typed))
        if len(fields) != 11:
            bad.append((file_name, line_no, "field_count", line))
        elif any(fields[i - 1] != "" and _int(fields[i - 1]) is None for i in (5, 10, 11)) or (
            fields[7] != "" and _dec(fields[7]) is None
        ):
            bad.append((file_name, line_no, "bad_number", line))
    return out, bad


def _invented_lines(spark):
    # Lines made up for the test: quoting, bad numbers, short and long rows.
    rows = [
        ("in/a.csv", 1, "whatever,header"),
        ("in/a.csv", 2, 'Cafe "X",Town,"Block 2, North ",Tea,450,Yes,No,4,Good,2,"1,234"'),
        ("in/a.csv", 3, "Dosa Hut,Town,Market,South Indian,oops,No,No,4,5,Good,2,10"),
        ("in/a.csv", 4, "Short,Town,Lane\r"),
        ("in/a.csv", 5, ""),
        ("in/a.csv", 6, 'Long,Town,Lane,Tea,450.0,No,No,NEW,Average,1,7,extra'),
        ("in/a.csv", 7, '"Q ""q""",Town,  two  spaces,Tea,-5,No,No,-,Good,,99999999999'),
        ("in/a.csv", 6, 'Long,Town,Lane,Tea,450.0,No,No,NEW,Average,1,7,extra'),
    ]
    return spark.createDataFrame(
        [(f, n, line) for f, n, line in rows], "file_name string, line_no bigint, line string"
    ).withColumn("landed_at", F.current_timestamp())


def test_parse_matches_csv_module_on_invented_lines(spark):
    lines = _invented_lines(spark)
    expected, bad = _parse_reference([tuple(r[:3]) for r in lines.collect()])
    got = feed.parse_lines(lines).select("file_name", "line_no", *ATTRIBUTES).collect()
    assert_same_rows(got, expected)
    assert_same_rows(feed.malformed_lines(lines).collect(), bad)


def test_parse_matches_csv_module_on_landed_lines(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    expected, bad = _parse_reference([(r[0], r[1], r[2]) for r in lines.select("file_name", "line_no", "line").collect()])
    got = feed.parse_lines(lines).select("file_name", "line_no", *ATTRIBUTES).collect()
    assert_same_rows(got, expected)
    assert_same_rows(L.quarantine_malformed_lines(spark, small_dir).collect(), bad)


def test_ingest_ids_follow_file_then_line(spark, small_dir):
    staged = L.ingest_listing_files(spark, small_dir)
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    expected, _ = _parse_reference([(r[0], r[1], r[2]) for r in lines.select("file_name", "line_no", "line").collect()])
    expected_rows = [(i + 1, *r[2:]) for i, r in enumerate(sorted(expected, key=lambda r: (r[0], r[1])))]
    assert_same_rows(staged.collect(), expected_rows)


def test_reconciliation_law(spark, small_dir):
    for r in L.ingest_reconciliation(spark, small_dir).collect():
        assert r["staged_rows"] == r["lines"] - 1 - r["empty_lines"]


def test_csv_export_round_trip_is_exact(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        got = W.export_listings_csv(spark, tables).collect()
        expected = duckdb_rows(tables, f"SELECT {', '.join(ATTRIBUTES)} FROM (SELECT DISTINCT * FROM outlet_listings)")
        assert_same_rows(got, expected)


def test_overwrite_of_a_path_being_read_is_refused(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 3


def test_publish_twice_and_from_a_new_session(spark, scratch_dir):
    df = spark.range(5).withColumnRenamed("id", "v")
    publish_table(df, "pub_db_a", "t", f"{scratch_dir}/db")
    publish_table(df, "pub_db_a", "t", f"{scratch_dir}/db")
    assert spark.table("pub_db_a.t").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/db/t").count() == 5
    other = spark.newSession()
    publish_table(other.range(5).withColumnRenamed("id", "v"), "pub_db_a", "t", f"{scratch_dir}/db")
    assert other.table("pub_db_a.t").count() == 5
    with pytest.raises(ValueError):
        publish_table(df, "pub_db_a", "t", f"{scratch_dir}/elsewhere")


def test_rebuild_twice_on_one_root(spark, small_dir, scratch_dir):
    first = W.rebuild_warehouse(spark, small_dir, output_root=scratch_dir).collect()
    token = completed_build(spark, scratch_dir)
    second = W.rebuild_warehouse(spark, small_dir, output_root=scratch_dir).collect()
    assert token is not None and completed_build(spark, scratch_dir) not in (None, token)
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    staged = spark.read.parquet(f"{scratch_dir}/staged")
    assert staged.count() == staged.select("id").distinct().count()


def test_csv_ingest_ids_follow_file_then_line_across_splits(spark, scratch_dir):
    from starloom.sources.csv_files import ingest_csv_files
    from starloom.schema import SOURCE_HEADER

    # Files made up for the test: a small file and a larger one read in many splits.
    small = [f'S{i},Town,"Lane, {i}",Tea,{100 + i},No,Yes,4.{i % 10},Good,1,{i}' for i in range(5)]
    large = [f"L{i:05d},City,Road {i % 7},Momos,{200 + i % 50},Yes,No,3.5,Good,2,{i}" for i in range(3000)]
    landed = f"{scratch_dir}/landed"
    import os

    os.makedirs(landed)
    for name, lines in (("1.csv", small), ("2.csv", large)):
        with open(f"{landed}/{name}", "w", encoding="utf-8") as fh:
            fh.write(SOURCE_HEADER + "\n" + "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        staged = ingest_csv_files(spark, landed, f"{scratch_dir}/staged")
        got = [(r["id"], r["restaurant_name"]) for r in staged.orderBy("id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    names = [line.split(",")[0] for line in small + large]
    assert got == [(i + 1, n) for i, n in enumerate(names)]


def _parsed_feed_table(spark, tables_dir, path):
    """Feed rows parsed by the (separately checked) line parser, stored for DuckDB."""
    feed.parse_lines(spark.read.parquet(f"{tables_dir}/feed_lines.parquet")).write.parquet(path)


def test_refresh_equals_a_full_rebuild_over_both_sources(spark, small_dir, scratch_dir):
    from starloom.plans.star_sql import _key
    from starloom.schema import FACT_KEY_ORDER, MEASURES

    got = W.refresh_star_with_feed(spark, small_dir, output_root=f"{scratch_dir}/out").collect()
    _parsed_feed_table(spark, small_dir, f"{scratch_dir}/parsed")
    attrs = ", ".join(ATTRIBUTES)
    sql = (
        f"WITH listing AS (SELECT source_file AS file, line_no, {attrs} FROM (SELECT DISTINCT * FROM outlet_listings) "
        f"UNION ALL SELECT file_name, line_no, {attrs} FROM '{scratch_dir}/parsed/*.parquet') "
        "SELECT ROW_NUMBER() OVER (ORDER BY restaurant_name NULLS FIRST, file, line_no) AS fact_id, "
        f"{', '.join(_key(a) for a in FACT_KEY_ORDER)}, {', '.join(MEASURES)} FROM listing"
    )
    assert_same_rows(got, duckdb_rows(small_dir, sql))


def test_rebuild_report_matches_the_parsed_rows(spark, small_dir, scratch_dir):
    got = W.rebuild_warehouse(spark, small_dir, output_root=f"{scratch_dir}/out").collect()
    _parsed_feed_table(spark, small_dir, f"{scratch_dir}/parsed")
    sql = (
        "SELECT city, cuisines, ROUND(AVG(average_cost_for_two), 0) FROM "
        f"'{scratch_dir}/parsed/*.parquet' WHERE city IS NOT NULL AND cuisines IS NOT NULL GROUP BY ALL "
        "ORDER BY 1, 3 DESC NULLS LAST, 2"
    )
    assert [tuple(r) for r in got] == [tuple(r) for r in duckdb_rows(small_dir, sql)]


def test_rebuild_after_a_stop_completes_cleanly(spark, small_dir, scratch_dir):
    from starloom.sources.tables import mark_build

    root = f"{scratch_dir}/out"
    # A stopped run: the root is marked as building and only the stage was written.
    mark_build(spark, root, "stopped", "building")
    feed.ingest_lines(spark.read.parquet(f"{small_dir}/feed_lines.parquet")).limit(5).write.parquet(f"{root}/staged")
    assert completed_build(spark, root) is None
    first = W.rebuild_warehouse(spark, small_dir, output_root=root).collect()
    clean = W.rebuild_warehouse(spark, small_dir, output_root=f"{scratch_dir}/clean").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in clean]
    assert spark.read.parquet(f"{root}/staged").count() == spark.read.parquet(f"{scratch_dir}/clean/staged").count()


def test_a_stopped_rebuild_goes_on_with_the_unfinished_step(spark, small_dir, scratch_dir, monkeypatch):
    from starloom.jobs import warehouse_jobs
    from starloom.plans import city_reports

    root, lines = f"{scratch_dir}/out", f"{scratch_dir}/lines"
    spark.read.parquet(f"{small_dir}/feed_lines.parquet").write.parquet(lines)
    build = lambda: warehouse_jobs.build_warehouse(spark, spark.read.parquet(lines), root, "resumed_dim", "resumed_fact")
    ran = []

    def counted(name, work):
        return lambda *args, **more: ran.append(name) or work(*args, **more)

    def stop(_):
        raise KeyboardInterrupt

    names = list(city_reports.CITY_REPORTS)
    reports = {name: counted(name, report) for name, report in city_reports.CITY_REPORTS.items()}
    monkeypatch.setattr(feed, "ingest_lines", counted("staged", feed.ingest_lines))
    monkeypatch.setattr(warehouse_jobs, "build_star", counted("star", warehouse_jobs.build_star))
    monkeypatch.setattr(city_reports, "CITY_REPORTS", {**reports, names[2]: stop})
    with pytest.raises(KeyboardInterrupt):
        build()
    assert ran == ["staged", "star", *names[:2]] and completed_build(spark, root) is None
    monkeypatch.setattr(city_reports, "CITY_REPORTS", reports)
    ran.clear()
    token = build()
    assert ran == names[2:] and completed_build(spark, root) == token
    # Other input: an unfinished build of the old files is of no use.
    monkeypatch.setattr(city_reports, "CITY_REPORTS", {names[0]: stop})
    with pytest.raises(KeyboardInterrupt):
        build()
    spark.read.parquet(f"{small_dir}/feed_lines.parquet").limit(50).write.mode("append").parquet(lines)
    monkeypatch.setattr(city_reports, "CITY_REPORTS", {names[0]: reports[names[0]]})
    ran.clear()
    build()
    assert ran == ["staged", "star", names[0]]


def test_publish_star_twice_gives_the_same_tables(spark, small_dir, scratch_dir):
    from starloom.jobs.star_jobs import publish_star

    names = dict(output_root=f"{scratch_dir}/star", dimension_database="star_dim_t", fact_database="star_fact_t")
    first = sorted(map(tuple, publish_star(spark, small_dir, **names).collect()))
    second = sorted(map(tuple, publish_star(spark.newSession(), small_dir, **names).collect()))
    assert first == second
    counts = dict(first)
    expected = duckdb_rows(small_dir, "SELECT COUNT(*), COUNT(DISTINCT city) + MAX(CASE WHEN city IS NULL THEN 1 ELSE 0 END) "
                                      "FROM (SELECT DISTINCT * FROM outlet_listings)")[0]
    assert counts["fact_table"] == expected[0] and counts["city"] == expected[1]
    assert spark.read.parquet(f"{scratch_dir}/star/fact/fact_table").count() == expected[0]


@pytest.mark.parametrize(
    "line, fields",
    [
        ('"a,b', ["\"a,b"]),
        ('a,"b,c', ["a", '"b,c']),
        ('a,b,2,"10', ["a", "b", "2", '"10']),
        (",,", ["", "", ""]),
        ("", [""]),
        ('"x,""y""",z', ['x,"y"', "z"]),
    ],
)
def test_fields_are_split_from_the_left(spark, line, fields):
    from starloom.functions.csv_line import split_fields

    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_a_line_of_many_quoted_fields_parses(spark):
    from starloom.functions.csv_line import split_fields

    rows = spark.range(1).select(F.array_join(F.array_repeat(F.lit('"1,2"'), 100_000), ",").alias("line"))
    assert rows.select(F.size(split_fields(F.col("line")))).first()[0] == 100_000


def test_a_second_carriage_return_spoils_a_number(spark):
    from starloom.functions.csv_line import parse_decimal, parse_int, strip_carriage_return

    value = strip_carriage_return(F.col("line"))
    row = spark.createDataFrame([("10\r\r",)], "line string").select(parse_int(value), parse_decimal(value)).first()
    assert tuple(row) == (None, None)


def test_overwrite_guard_sees_paths_with_spaces_and_schemes(spark, scratch_dir):
    path = f"{scratch_dir}/a folder"
    spark.range(5).write.parquet(path)
    for name in (path, f"file:{path}", f"file://{path}"):
        with pytest.raises(ValueError):
            write_parquet(spark.read.parquet(path), name)
    assert spark.read.parquet(path).count() == 5


def test_an_update_lacking_a_column_changes_nothing(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from starloom.sources.tables import read_upserted, upsert_latest

    table = f"{scratch_dir}/latest"
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("t"), F.lit("x").alias("v"))
    upsert_latest(rows, table, ["k"], F.col("t"), buckets=4)
    with pytest.raises(AnalysisException):
        upsert_latest(rows.drop("v").limit(10), table, ["k"], F.col("t"), buckets=4)
    upsert_latest(rows.limit(10).withColumns({"t": F.lit(2), "v": F.lit("y")}), table, ["k"], F.col("t"), buckets=4)
    upsert_latest(rows.limit(20).withColumns({"t": F.lit(0), "v": F.lit("z")}), table, ["k"], F.col("t"), buckets=4)
    assert {r["v"]: r["count"] for r in read_upserted(spark, table).groupBy("v").count().collect()} == {"x": 90, "y": 10}


def test_a_file_that_lands_late_is_counted_and_loading_it_again_changes_nothing(spark, scratch_dir):
    from starloom.streaming import listing_streams as streams

    rows = spark.range(2, 12).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"), F.lit("Pune").alias("city"))
    stamp = lambda day: F.lit(f"2026-02-{day:02d}").cast("timestamp")
    landing = f"{scratch_dir}/landing"
    late = rows.withColumns({"source_file": F.lit("late"), "landed_at": stamp(1), "scraped_at": stamp(20)})
    for i, batch in enumerate([rows.withColumns({"landed_at": stamp(20), "scraped_at": stamp(20)}), late, late]):
        batch.write.parquet(f"{landing}/{i}")
        stream = lambda: streams.file_stream(spark, f"{landing}/*", batch.schema)
        streams.city_counts(stream(), f"{scratch_dir}/c1", f"{scratch_dir}/counts").awaitTermination()
        streams.daily_city_counts(stream(), f"{scratch_dir}/c2", f"{scratch_dir}/daily").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/counts").first()["count"] == 20
    assert streams.daily_counts_table(spark, f"{scratch_dir}/daily").first()["rows"] == 20


def test_a_long_chain_of_links_is_one_component_in_few_rounds(spark, monkeypatch):
    from starloom.operators import components

    rounds = []
    step = components._round
    monkeypatch.setattr(components, "_round", lambda edges: rounds.append(1) or step(edges))
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components.connected_components(chain).collect()
    assert len(found) == 299 and {r["component"] for r in found} == {0}
    assert len(rounds) <= 12
