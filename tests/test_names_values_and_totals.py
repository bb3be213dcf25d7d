"""Damaged and misspelt names, unbeaten outlets, and totals that grow file by file, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from starloom.jobs.warehouse_jobs import reports_from_csv_files, stored_star
from starloom.operators.skyline import unbeaten
from starloom.plans import city_reports
from starloom.plans.landed_totals import add_landed_files, reports_by_landing_day
from starloom.plans.outlet_names import one_typo_apart, repair_outlet_names
from starloom.sources.csv_files import EXACT_READ, write_listing_csv
from starloom.sources.files import names_in
from starloom.sources.listings import raw_listings
from tests.helpers import assert_same_rows

PLACED = "restaurant_name string, city string, locality string"


def test_unbeaten_rows_of_a_large_group_and_of_small_ones(spark):
    draw = random.Random(1)
    # Nearly all rows lie in one group, and low costs come with few votes, so that many rows stay.
    rows = [("big" if draw.random() < 0.9 else draw.choice(["x", None]), c := draw.randrange(60), float(draw.randrange(8)), c + draw.randrange(9)) for _ in range(3000)]
    rows += [("big", None, 9.0, 99), ("big", 0, float("nan"), 99), ("big", 0, 9.0, None), ("lone", 5, 1.0, 1)] + rows[:40]
    found = unbeaten(spark.createDataFrame(rows, "g string, c int, s double, v int").repartition(6), "g", "c", ("s", "v"))
    whole = [r for r in rows if None not in r[1:] and r[2] == r[2]]
    beats = lambda b, a: b[0] == a[0] and b[1] <= a[1] and b[2] >= a[2] and b[3] >= a[3] and b != a
    expected = [r for r in whole if not any(beats(b, r) for b in set(whole))]
    assert len(expected) > 60
    assert_same_rows(found.collect(), expected)
    assert unbeaten(found.limit(0), "g", "c", ("s", "v")).count() == 0


def test_names_with_several_damaged_characters(spark):
    intact = ["Café Noir", "Cafe Noir", "Café Nair", "100% Taste", "100x Taste", "A_b\\c", "漢字 Bar", "漢字 Car", "ab"]
    damaged = {
        "Caf� Noir": 2, "Caf� N�ir": 3, "C�fé�Noir": 1, "100% T�ste": 1, "�_b\\c": 1, "A_b\\�": 1,
        "�字 B�r": 1, "���������": 3, "�": 0, "Café Noi": None, "��": 1,
    }
    rows = [(n, "Pune", "Baner") for n in [*intact, *damaged]] + [("Caf� Noir", "Pune", "Aundh"), ("Café Noir", "Goa", "Aundh"), ("C�", None, "Baner")]
    found = {(r[0], r[2]): (r[3], r[4]) for r in repair_outlet_names(spark.createDataFrame(rows * 2, PLACED)).collect()}
    fits = lambda name: [n for n in intact if len(n) == len(name) and all(a in (b, "�") for a, b in zip(name, n))]
    expected = {(n, "Baner"): (len(fits(n)), fits(n)[0] if len(fits(n)) == 1 else None) for n, k in damaged.items() if k is not None}
    assert found == {**expected, ("Caf� Noir", "Aundh"): (0, None)}
    assert {n: k for n, k in damaged.items() if k is not None} == {n: c for (n, place), (c, _) in found.items() if place == "Baner"}


def test_names_one_typo_apart_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    names = list({"".join(draw.choice("aé�") for _ in range(draw.randrange(0, 6))) for _ in range(150)}) + ["x" * 400, "x" * 399, "y" + "x" * 399]
    rows = [(n, draw.choice(["P", "Q", None]), draw.choice("LM")) for n in names for _ in range(draw.randrange(1, 4))] + [(None, "P", "L")]

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    places = {n: {r[1:] for r in rows if r[0] == n and r[1]} for n in names}
    count = {n: sum(r[0] == n for r in rows) for n in names}
    expected = [(a, b, count[a], count[b], len(places[a] & places[b])) for a, b in combinations(sorted(names), 2) if apart(a, b)]
    assert len(expected) > 100
    assert_same_rows(one_typo_apart(spark.createDataFrame(rows, PLACED)).collect(), expected)


def test_totals_of_new_files_are_added_to_stored_ones(spark, small_dir, scratch_dir):
    listings = raw_listings(spark, small_dir)
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0  # files that turn up after newer ones
    step, whole = f"{scratch_dir}/step", f"{scratch_dir}/whole"
    first, second = add_landed_files(listings.where(~late), step), add_landed_files(listings, step)
    assert first > 0 and second > 0 and first + second == add_landed_files(listings, whole)
    assert_same_rows(reports_by_landing_day(spark, step).collect(), reports_by_landing_day(spark, whole).collect())
    runs = names_in(spark, step)
    assert add_landed_files(listings, step) == 0 and names_in(spark, step) == runs
    assert reports_by_landing_day(spark, f"{scratch_dir}/none").count() == 0


def test_reports_from_csv_files_need_no_table_names(spark, small_dir, scratch_dir):
    rows = raw_listings(spark, small_dir).where("city LIKE 'M%' OR city LIKE 'N%'").distinct()
    write_listing_csv(rows, f"{scratch_dir}/landed")
    known = {d.name for d in spark.catalog.listDatabases()}
    once = reports_from_csv_files(spark, f"{scratch_dir}/landed", f"{scratch_dir}/out", **EXACT_READ).collect()
    again = reports_from_csv_files(spark, f"{scratch_dir}/landed", f"{scratch_dir}/out", **EXACT_READ).collect()
    assert_same_rows(once, again)
    assert {d.name for d in spark.catalog.listDatabases()} == known
    star = stored_star(spark.newSession(), f"{scratch_dir}/out")
    counts = {r["city"]: r["count"] for r in city_reports.restaurant_count_by_city(star).collect()}
    assert counts == {r["city"]: r["count"] for r in rows.groupBy("city").count().collect()}
