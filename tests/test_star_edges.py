"""Star semantics on small rows built by the tests, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.functions.columns import normalize_columns
from starloom.operators.numbering import dense_number
from starloom.plans import city_reports
from starloom.plans.star import Star, build_dimension, build_dimensions, build_star, clustered_by_city, decode_fact, of_city
from starloom.plans.star_maintenance import extend_dimension, null_key_audit
from starloom.schema import ATTRIBUTES, LISTING_SCHEMA

COLUMNS = ["source_file", "line_no"] + ATTRIBUTES


def _rows(spark, rows):
    schema = "source_file string, line_no bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields
    )
    return spark.createDataFrame(rows, schema)


def _row(i, name="R", city="C", locality="L", cuisines="K", cost=500, booking="No", delivery="Yes",
         stars=4.0, text="Very Good", price=2, votes=10):
    return ("f.csv", i, name, city, locality, cuisines, cost, booking, delivery, stars, text, price, votes)


def test_dimension_key_order_is_binary_and_null_first(spark):
    names = ["ab", "Ab", "AB", "9", "10", "Ab ", None]
    df = _rows(spark, [_row(i, name=n) for i, n in enumerate(names)])
    dims, sizes, _ = build_dimensions(df, ["restaurant_name"])
    got = [tuple(r) for r in dims["restaurant_name"].orderBy("restaurant_name_id").collect()]
    assert got == [(1, None), (2, "10"), (3, "9"), (4, "AB"), (5, "Ab"), (6, "Ab "), (7, "ab")]
    assert sizes["restaurant_name"] == 7


def test_null_attribute_has_null_key_and_leaves_reports(spark):
    df = _rows(spark, [_row(1, city=None), _row(2), _row(3, city="D")])
    star = build_star(df)
    fact = {r["fact_id"]: r for r in star.fact.collect()}
    assert sum(1 for r in fact.values() if r["city_id"] is None) == 1
    city = {r["city"]: r["city_id"] for r in star.dimensions["city"].collect()}
    assert city[None] == 1 and city["C"] == 2 and city["D"] == 3
    counts = {r["city"]: r["count"] for r in city_reports.restaurant_count_by_city(star).collect()}
    assert counts == {"C": 1, "D": 1}
    audit = {r["key_column"]: r for r in null_key_audit(star).collect()}
    assert audit["city_id"]["null_keys"] == 1 and audit["city_id"]["orphan_keys"] == 0
    assert audit["city_id"]["fact_rows"] == 3


def test_minimum_rating_and_missing_flag_pairs(spark):
    df = _rows(spark, [_row(1, stars=3.0), _row(2, stars=5.0), _row(3, city="Goa", delivery="No", stars=2.5)])
    got = [tuple(r) for r in city_reports.min_rating_by_city_delivery(build_star(df)).collect()]
    assert got == [("C", "Yes", 3.0), ("Goa", "No", 2.5)]


def test_chain_rows_all_count_and_repeat_in_top_k(spark):
    df = _rows(spark, [_row(1), _row(2)])
    star = build_star(df)
    assert star.dimension_rows["restaurant_name"] == 1
    assert [tuple(r) for r in city_reports.restaurant_count_by_city(star).collect()] == [("C", 2)]
    assert len(city_reports.top_rated_by_city(star).collect()) == 2


@pytest.mark.parametrize("same_name,expected", [(True, 11), (False, 10)])
def test_ties_at_the_cut(spark, same_name, expected):
    rows = [_row(i, name=f"N{i:02d}", cost=2000 - i) for i in range(9)]
    rows += [_row(20, name="Tie", cost=500), _row(21, name="Tie" if same_name else "Tiz", cost=500)]
    star = build_star(_rows(spark, rows))
    assert len(city_reports.top_cost_by_city(star).collect()) == expected
    assert len(city_reports.top_voted_by_city(star).collect()) == 10


def test_small_group_and_null_measure(spark):
    rows = [_row(1, cost=None), _row(2, cost=100), _row(3, cost=101)]
    star = build_star(_rows(spark, rows))
    assert len(city_reports.top_cost_by_city(star).collect()) == 3
    last = city_reports.top_cost_by_city(star).where(F.col("average_cost_for_two").isNull()).count()
    assert last == 1
    avg = city_reports.avg_cost_by_city_cuisine(star).collect()[0]
    assert avg["average_cost_of_2_based_on_cuisines"] == 101.0  # 100.5 rounds half away from zero


def test_double_key_four_equals_four_point_zero(spark):
    df = _rows(spark, [_row(1, stars=4.0), _row(2, stars=float("4")), _row(3, stars=None)])
    dims, sizes, _ = build_dimensions(df, ["rating_stars_out_of_5"])
    assert sizes["rating_stars_out_of_5"] == 2
    single = build_dimension(df, "rating_stars_out_of_5")
    assert sorted(map(tuple, single.collect()), key=repr) == [(1, None), (2, 4.0)]


def test_decode_round_trip_keeps_duplicates(spark):
    rows = [_row(1), _row(2), _row(3, name="X", stars=None), _row(4, city="Z", votes=None)]
    df = _rows(spark, rows)
    decoded = sorted(tuple(r) for r in decode_fact(build_star(df)).collect())
    flat = sorted(tuple(r[2:]) for r in rows if all(r[i] is not None for i in (2, 3, 4, 5, 7, 8, 9, 10)))
    assert decoded == flat


def test_name_clash_is_rejected_before_any_write(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, a_b int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_extend_dimension_keeps_old_keys(spark):
    old = _rows(spark, [_row(1, locality="b"), _row(2, locality="d")])
    dims, _, _ = build_dimensions(old, ["locality"])
    new_values = _rows(spark, [_row(3, locality="a"), _row(4, locality="d"), _row(5, locality=None)])
    added = extend_dimension(dims["locality"], new_values.select("locality"), "locality")
    got = sorted(tuple(r) for r in dims["locality"].unionByName(added).collect())
    assert got == [(1, "b"), (2, "d"), (3, None), (4, "a")]


def test_dense_number_equals_row_number_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("u"), F.when(F.col("id") % 13 == 0, None).otherwise(
            F.col("id") % 5).alias("n")
    ).repartition(5)
    order = [F.col("n").asc_nulls_first(), F.col("k").desc(), F.col("u").asc()]
    got = dense_number(df, order, "rid").select("u", "rid")
    from pyspark.sql import Window

    expected = df.select("u", F.row_number().over(Window.orderBy(*order)).alias("rid"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_dense_number_plan_has_no_single_partition_exchange(spark, small_dir):
    from starloom.sources.listings import listing_rows

    out = dense_number(listing_rows(spark, small_dir, ["restaurant_name"]), [F.col("restaurant_name")], "id")
    out.collect()
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-partition size table (one row per sort partition) may meet in
    # one task; no row of the input may.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "__part" in lines[i + 1] and "HashAggregate" in lines[i + 1], line


def test_staged_ids_are_dense(spark, small_dir):
    from starloom.jobs.star_jobs import stage_listings

    staged = stage_listings(spark, small_dir)
    stats = staged.agg(F.min("id"), F.max("id"), F.count("id"), F.countDistinct("id")).collect()[0]
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_large_dimension_path_gives_the_same_star(spark, small_dir):
    """With no dimension small enough to broadcast, lookups are shuffle joins."""
    from starloom.sources.listings import listing_rows

    rows = listing_rows(spark, small_dir)
    small = build_star(rows)
    expected_fact = sorted(map(tuple, small.fact.collect()))
    expected_report = sorted(map(tuple, city_reports.top_cost_by_city(small).collect()))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = build_star(rows, broadcast_rows=0)
        assert sorted(map(tuple, large.fact.collect())) == expected_fact
        report = city_reports.top_cost_by_city(large)
        assert sorted(map(tuple, report.collect())) == expected_report
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_scans_are_pruned_and_plans_stay_in_the_jvm(spark, small_dir):
    import re

    from starloom.jobs import listing_jobs, star_jobs

    summary = listing_jobs.city_summary(spark, small_dir)
    summary.collect()
    plan = summary._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert scans, plan
    for columns in scans:
        read = {c.strip().split("#")[0] for c in columns.split(",")}
        assert read <= {"source_file", "line_no", "city", "restaurant_name", "average_cost_for_two",
                        "rating_stars_out_of_5", "has_online_delivery"}, read
    for df in (summary, star_jobs.top_rated_by_city(spark, small_dir)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_a_city_lies_in_few_files_of_a_fact_laid_out_by_city(spark, scratch_dir):
    rows = [_row(i, city=f"C{i % 40:02d}" if i % 3 else "Large", name=f"N{i}") for i in range(4000)]
    star = build_star(_rows(spark, rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered_by_city(star.fact).write.parquet(scratch_dir + "/fact")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = Star(star.dimensions, spark.read.parquet(scratch_dir + "/fact"), star.dimension_rows)
    files = lambda fact: fact.select(F.input_file_name()).distinct().count()
    assert files(stored.fact) == 8 and 1 < files(of_city(stored, "Large").fact) < 6 and files(of_city(stored, "C07").fact) <= 2
    one = of_city(stored, "C07")
    assert "PushedFilters: [IsNotNull(city_id), EqualTo(city_id," in one.fact._jdf.queryExecution().toString()
    assert [tuple(r) for r in city_reports.restaurant_count_by_city(one).collect()] == [("C07", sum(r[3] == "C07" for r in rows))]
    assert of_city(stored, "Nowhere").fact.count() == 0
