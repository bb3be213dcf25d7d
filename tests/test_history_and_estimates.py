"""Identity grouping, merges and estimates against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.jobs import listing_jobs as L
from starloom.jobs import star_jobs as S
from starloom.sources.tables import read_upserted
from tests.helpers import duckdb_rows


def _fold(s):
    return None if s is None else " ".join(s.strip(" ").split(" ")).lower() if s.strip(" ") else ""


def _fold_exact(s):
    import re

    return None if s is None else re.sub(" +", " ", s.strip(" ")).lower()


def _reference_groups(rows):
    """Union-find over the link relation, pair by pair within each (name, city) block."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    blocks = defaultdict(list)
    for r in rows:
        parent[(r[0], r[1])] = (r[0], r[1])
        if r[2] is not None and r[3] is not None:
            blocks[(_fold_exact(r[2]), r[3])].append(r)
    for members in blocks.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                la, lb = a[4], b[4]
                linked = (la is not None and lb is not None and _fold_exact(la) == _fold_exact(lb)) or (
                    (la is None) != (lb is None)
                    and a[5] is not None and a[5] == b[5] and a[6] is not None and a[6] == b[6]
                )
                if linked:
                    union((a[0], a[1]), (b[0], b[1]))
    return {k: find(k) for k in parent}


def test_identity_groups_match_union_find(spark, small_dir):
    rows = duckdb_rows(
        small_dir,
        "SELECT DISTINCT source_file, line_no, restaurant_name, city, locality, cuisines, average_cost_for_two "
        "FROM outlet_listings",
    )
    expected = _reference_groups(rows)
    got = {(r[0], r[1]): (r[2], r[3]) for r in L.resolve_outlet_identities(spark, small_dir).collect()}
    assert got == expected


def test_merge_is_idempotent_and_prefers_newer(spark, small_dir, scratch_dir):
    merged = L.merge_feed_into_current_outlets(spark, small_dir, output_root=scratch_dir)
    before = sorted(map(tuple, merged.collect()))
    from starloom.sources.feed import parse_lines
    from starloom.sources.listings import feed_lines

    L.upsert_feed(spark, f"{scratch_dir}/current_outlets", parse_lines(feed_lines(spark, small_dir)))
    after = sorted(map(tuple, read_upserted(spark, f"{scratch_dir}/current_outlets").collect()))
    assert before == after
    keys = [r[:3] for r in after]
    assert len(keys) == len(set(keys))


def test_dimension_key_changes_against_two_builds(spark, small_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in S.dimension_key_changes_job(spark, small_dir).collect()}
    cutoff = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
    for attribute in ("city", "locality", "rating_stars_out_of_5"):
        sql = (
            "WITH l AS (SELECT DISTINCT * FROM outlet_listings), "
            f"o AS (SELECT CAST({attribute} AS VARCHAR) v, ROW_NUMBER() OVER (ORDER BY {attribute} NULLS FIRST) i "
            f"FROM (SELECT DISTINCT {attribute} FROM l WHERE landed_at < {cutoff})), "
            f"n AS (SELECT CAST({attribute} AS VARCHAR) v, ROW_NUMBER() OVER (ORDER BY {attribute} NULLS FIRST) i "
            f"FROM (SELECT DISTINCT {attribute} FROM l)) "
            "SELECT n.v, o.i, n.i FROM n LEFT JOIN o ON n.v IS NOT DISTINCT FROM o.v "
            "WHERE o.i IS DISTINCT FROM n.i"
        )
        expected = {(attribute, v): (old, new) for v, old, new in duckdb_rows(small_dir, sql)}
        mine = {k: v for k, v in got.items() if k[0] == attribute}
        assert mine == expected


def test_extend_locality_dimension_laws(spark, small_dir):
    from starloom.plans.star_sql import EXTEND_LOCALITY_DIMENSION_SQL
    from tests.helpers import assert_same_rows

    rows = S.extend_locality_dimension(spark, small_dir).collect()
    assert_same_rows(rows, duckdb_rows(small_dir, EXTEND_LOCALITY_DIMENSION_SQL))
    assert any(r["is_new"] for r in rows)
    ids = sorted(r["locality_id"] for r in rows)
    assert ids == list(range(1, len(ids) + 1))
    values = [r["locality"] for r in rows]
    assert len(values) == len(set(values))
    old = [r for r in rows if not r["is_new"]]
    new = sorted((r for r in rows if r["is_new"]), key=lambda r: r["locality_id"])
    assert max((r["locality_id"] for r in old), default=0) < min((r["locality_id"] for r in new), default=10**9)
    assert [r["locality"] for r in new if r["locality"] is not None] == sorted(
        r["locality"] for r in new if r["locality"] is not None
    )


def test_tags_are_unique(spark, small_dir):
    tags = S.tag_rows_uniquely(spark, small_dir)
    stats = tags.agg(F.count("tag"), F.countDistinct("tag"), F.count(F.lit(1))).collect()[0]
    assert stats[0] == stats[1] == stats[2]


def test_estimates_within_their_bounds(spark, medium_dir):
    exact = {r[0]: r[1] for r in duckdb_rows(
        medium_dir,
        "SELECT city, COUNT(DISTINCT restaurant_name) FROM (SELECT DISTINCT * FROM outlet_listings) "
        "WHERE city IS NOT NULL GROUP BY city",
    )}
    for r in L.approx_distinct_chains_by_city(spark, medium_dir).collect():
        assert abs(r["distinct_names"] - exact[r["city"]]) <= 0.05 * exact[r["city"]]
    costs = defaultdict(list)
    for city, cost in duckdb_rows(
        medium_dir, "SELECT city, average_cost_for_two FROM (SELECT DISTINCT * FROM outlet_listings) "
        "WHERE city IS NOT NULL AND average_cost_for_two IS NOT NULL",
    ):
        costs[city].append(cost)
    for r in L.approx_cost_quantiles_by_city(spark, medium_dir).collect():
        values = costs[r["city"]]
        n = len(values)
        for q, v in ((0.5, r["median_cost"]), (0.9, r["p90_cost"])):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
    shares = {r[0]: r[1] for r in duckdb_rows(
        medium_dir,
        "SELECT restaurant_name, COUNT(*) / SUM(COUNT(*)) OVER () FROM (SELECT DISTINCT * FROM outlet_listings) "
        "GROUP BY restaurant_name",
    ) if r[0] is not None}
    got = {r[0]: r[1] for r in L.approx_top_chains(spark, medium_dir).collect()}
    assert {n for n, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[n] >= 0.005 and abs(got[n] - shares[n]) <= 0.002 for n in got)


def test_sample_size_per_city(spark, medium_dir):
    sizes = {r[0]: r[1] for r in duckdb_rows(
        medium_dir, "SELECT city, COUNT(*) FROM (SELECT DISTINCT * FROM outlet_listings) WHERE city IS NOT NULL "
        "GROUP BY city",
    )}
    sample = L.sample_listings_by_city(spark, medium_dir, seed=11)
    got = {r[0]: r[1] for r in sample.groupBy("city").count().collect()}
    for city, n in sizes.items():
        assert abs(got.get(city, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.count() == sample.select("source_file", "line_no").distinct().count()
