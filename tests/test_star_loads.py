"""Replacing, extending and thinning out a published star, with writes that fail and runs that stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.jobs import star_loads
from starloom.jobs.star_jobs import publish
from starloom.jobs.warehouse_jobs import published_star
from starloom.operators.numbering import freeze
from starloom.plans.star import build_dimensions, build_fact, decode_fact
from starloom.sources import versions
from starloom.sources.tables import publish_table, publish_together, read_upserted, upsert_latest
from tests.test_star_edges import _row, _rows


class Stopped(Exception):
    """Stands for a driver that dies."""


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _failing(spark):
    return spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("bigint").alias("v"))


def test_a_failed_write_leaves_the_table_readable(spark, scratch_dir):
    location = f"{scratch_dir}/it's here"
    publish_table(spark.range(3).withColumnRenamed("id", "v"), "safe_db", "t", location)
    with pytest.raises(Exception, match="broken row"):
        publish_table(_failing(spark), "safe_db", "t", location)
    for table in (spark.table("safe_db.t"), spark.read.parquet(f"{location}/t")):
        assert _sorted(table) == [(0,), (1,), (2,)]
    publish_table(spark.range(2).withColumnRenamed("id", "w"), "safe_db", "t", location)
    assert spark.table("safe_db.t").columns == ["w"] and spark.read.parquet(f"{location}/t").count() == 2


@pytest.mark.parametrize("moves", [1, 2, 4])
def test_a_stopped_switch_is_completed_by_the_next(spark, scratch_dir, monkeypatch, moves):
    old, new = spark.range(3), spark.range(3, 9)
    paths = [f"{scratch_dir}/a", f"{scratch_dir}/b"]
    versions.replace_tables({p: old for p in paths}, scratch_dir)
    done, real = [], versions.move

    def stop_later(spark, source, target):
        if len(done) == moves:
            raise Stopped
        done.append(source)
        real(spark, source, target)

    monkeypatch.setattr(versions, "move", stop_later)
    with pytest.raises(Stopped):
        versions.replace_tables({p: new for p in paths}, scratch_dir)
    monkeypatch.undo()
    versions.finish_switches(spark, scratch_dir)
    assert [spark.read.parquet(p).count() for p in paths] == [6, 6]


def test_an_upserted_table_keeps_its_number_of_buckets(spark, scratch_dir):
    table, rows = f"{scratch_dir}/latest", spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("t"))
    upsert_latest(rows, table, ["k"], F.col("t"), buckets=16)
    with pytest.raises(ValueError):
        upsert_latest(rows, table, ["k"], F.col("t"), buckets=32)
    upsert_latest(rows, table, ["k"], F.col("t"))
    assert read_upserted(spark, table).count() == 100


def _publish(spark, rows, root):
    """A star with its record of files, as the refresh publishes it."""
    staged = _rows(spark, rows)
    dims, sizes, _ = build_dimensions(staged)
    fact = freeze(build_fact(staged, dims, sizes, keep=["source_file"]), "fact")
    dim_db, fact_db = publish(dims, fact.drop("source_file"), root, None, None)
    publish_together([(fact_db, f"{root}/fact", {"fact_source": fact.select("fact_id", F.col("source_file").alias("file"))})], root)
    return dim_db, fact_db


OLD = [_row(1, name="B"), _row(2, name="D", city="Goa"), _row(3, name=None, stars=None)]
#: A new city, names between and before the old ones, and missing values that the old rows lack.
NEW = [("n1", *_row(i, **c)[1:]) for i, c in enumerate([{"name": "C", "city": None}, {"name": "A", "city": "Agra"}, {"name": "B", "locality": None}, {"name": None}], 2)]


def _feed(spark, rows=NEW):
    return _rows(spark, rows).withColumnRenamed("source_file", "file_name")


def test_appending_keeps_old_rows_and_numbers_new_ones_after_them(spark, scratch_dir):
    names = _publish(spark, OLD, scratch_dir)
    before = published_star(spark, *names)
    old_fact, old_cities = _sorted(before.fact), _sorted(before.dimensions["city"])
    star_loads.append_to_star(spark, _feed(spark), scratch_dir)
    after = published_star(spark, *names)
    fact = _sorted(after.fact.orderBy("fact_id"))
    assert [r for r in fact if r[0] <= 3] == old_fact and [r[0] for r in fact] == list(range(1, 8))
    assert _sorted(after.dimensions["city"]) == sorted([*old_cities, (3, None), (4, "Agra")], key=repr)
    assert dict(map(tuple, after.dimensions["restaurant_name"].collect())) == {1: None, 2: "B", 3: "D", 4: "A", 5: "C"}
    # New rows by name key, the missing name first.
    assert [r[1] for r in fact[3:]] == [None, 2, 4, 5]
    star_loads.append_to_star(spark, _feed(spark), scratch_dir)
    assert _sorted(published_star(spark, *names).fact) == fact


@pytest.mark.parametrize("stop_at", ["journal", 1, 9])
def test_a_stopped_load_ends_like_a_clean_one(spark, scratch_dir, monkeypatch, stop_at):
    names = _publish(spark, OLD, f"{scratch_dir}/stopped")
    clean = _publish(spark, OLD, f"{scratch_dir}/clean")
    star_loads.append_to_star(spark, _feed(spark), f"{scratch_dir}/clean")
    done, real = [], star_loads.move

    def stop_later(spark, *where):
        if len(done) == stop_at:
            raise Stopped
        done.append(where)
        real(spark, *where)

    def no_journal(*_):
        raise Stopped

    monkeypatch.setattr(star_loads, "move", stop_later)
    if stop_at == "journal":
        monkeypatch.setattr(star_loads, "write_text", no_journal)
    with pytest.raises(Stopped):
        star_loads.append_to_star(spark, _feed(spark), f"{scratch_dir}/stopped")
    monkeypatch.undo()
    star_loads.append_to_star(spark, _feed(spark), f"{scratch_dir}/stopped")
    one, other = published_star(spark, *names), published_star(spark, *clean)
    assert _sorted(one.fact) == _sorted(other.fact)
    assert all(_sorted(one.dimensions[a]) == _sorted(other.dimensions[a]) for a in one.dimensions)


def _files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "file string")


def test_withdrawn_files_leave_the_rest_as_it_was(spark, scratch_dir, monkeypatch):
    names = _publish(spark, [*OLD, *NEW], scratch_dir)
    before = published_star(spark, *names)
    fact, sources = _sorted(before.fact), {r["fact_id"]: r["file"] for r in spark.table(f"`{names[1]}`.`fact_source`").collect()}
    cities = _sorted(before.dimensions["city"])

    monkeypatch.setattr(star_loads, "used_dimension_rows", lambda star: {"city": _failing(spark)})
    with pytest.raises(Exception, match="broken row"):
        star_loads.withdraw_files(spark, _files(spark, "n1"), scratch_dir)
    monkeypatch.undo()
    assert _sorted(published_star(spark, *names).fact) == fact
    assert _sorted(spark.read.parquet(f"{scratch_dir}/dimension/city")) == cities

    for files in (_files(spark, "n1", "never loaded"), _files(spark, "n1"), _files(spark)):
        star_loads.withdraw_files(spark, files, scratch_dir)
        after = published_star(spark, *names)
        assert _sorted(after.fact) == [r for r in fact if sources[r[0]] != "n1"]
        assert _sorted(after.dimensions["city"]) == [r for r in cities if r[1] in ("C", "Goa")]
        # The missing stars of an old row keep their value; the missing locality was only in a new one.
        assert {r["rating_stars_out_of_5"] for r in after.dimensions["rating_stars_out_of_5"].collect()} == {None, 4.0}
        assert {r["locality"] for r in after.dimensions["locality"].collect()} == {"L"}
    old = _publish(spark, OLD, f"{scratch_dir}/old")
    assert _sorted(decode_fact(after)) == _sorted(decode_fact(published_star(spark, *old)))


def test_names_are_looked_up_without_a_shuffle(spark, scratch_dir):
    rows = [_row(i, name=f"N{i % 300}") for i in range(1000)]
    staged = _rows(spark, rows)
    dims, sizes, _ = build_dimensions(staged)
    names = publish(dims, build_fact(staged, dims, sizes), scratch_dir, None, None, name_buckets=6)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for expected in (1000, 1003):  # one appended row has no name
            star = published_star(spark, *names)
            looked_up = star.fact.join(star.dimensions["restaurant_name"], "restaurant_name_id")
            plan = looked_up._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert looked_up.count() == expected
            star_loads.append_to_star(spark, _feed(spark), scratch_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
