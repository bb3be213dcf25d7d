"""DuckDB statements of what the star-schema jobs return, over a view ``outlet_listings``.

They state the results from the flat table: a dimension key is the dense rank of
its value with NULL first, and a NULL value has a NULL fact key.
"""

from __future__ import annotations

from starloom.schema import ATTRIBUTES, DIMENSIONS, FACT_KEY_ORDER, MEASURES

_LISTING = "listing AS (SELECT DISTINCT * FROM outlet_listings)"
_ATTRS = ", ".join(ATTRIBUTES)

STAGE_LISTINGS_SQL = f"""
WITH {_LISTING}
SELECT ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS id, {_ATTRS} FROM listing
"""

LOCALITY_DIMENSION_SQL = f"""
WITH {_LISTING}
SELECT ROW_NUMBER() OVER (ORDER BY locality NULLS FIRST) AS locality_id, locality
FROM (SELECT DISTINCT locality FROM listing)
"""

RATING_STARS_DIMENSION_SQL = f"""
WITH {_LISTING}
SELECT ROW_NUMBER() OVER (ORDER BY rating_stars_out_of_5 NULLS FIRST) AS rating_stars_out_of_5_id,
       rating_stars_out_of_5
FROM (SELECT DISTINCT rating_stars_out_of_5 FROM listing)
"""

ALL_DIMENSIONS_SQL = f"WITH {_LISTING}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS dimension, ROW_NUMBER() OVER (ORDER BY {a} NULLS FIRST) AS id, CAST({a} AS VARCHAR) AS value "
    f"FROM (SELECT DISTINCT {a} FROM listing)"
    for a in DIMENSIONS
)


def _key(a: str) -> str:
    return f"CASE WHEN {a} IS NULL THEN NULL ELSE DENSE_RANK() OVER (ORDER BY {a} NULLS FIRST) END AS {a}_id"


FACT_SQL = f"""
WITH {_LISTING}
SELECT ROW_NUMBER() OVER (ORDER BY restaurant_name NULLS FIRST, source_file, line_no) AS fact_id,
       {", ".join(_key(a) for a in FACT_KEY_ORDER)},
       {", ".join(MEASURES)}
FROM listing
"""

DECODE_FACT_SQL = f"""
WITH {_LISTING}
SELECT {_ATTRS} FROM listing WHERE {" AND ".join(f"{a} IS NOT NULL" for a in DIMENSIONS)}
"""

NULL_KEY_AUDIT_SQL = f"WITH {_LISTING}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}_id' AS key_column, COUNT(*) FILTER (WHERE {a} IS NULL) AS null_keys, 0 AS orphan_keys, "
    f"COUNT(*) AS fact_rows FROM listing"
    for a in FACT_KEY_ORDER
)

LOOKUP_AGAINST_EARLIER_SQL = f"""
WITH {_LISTING},
early AS (SELECT * FROM listing WHERE landed_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'),
city_dim AS (
  SELECT ROW_NUMBER() OVER (ORDER BY city NULLS FIRST) AS city_id, city FROM (SELECT DISTINCT city FROM early)
),
stars_dim AS (
  SELECT ROW_NUMBER() OVER (ORDER BY rating_stars_out_of_5 NULLS FIRST) AS rating_stars_out_of_5_id,
         rating_stars_out_of_5
  FROM (SELECT DISTINCT rating_stars_out_of_5 FROM early)
)
SELECT l.source_file, l.line_no, l.city, c.city_id, l.rating_stars_out_of_5, s.rating_stars_out_of_5_id
FROM listing l
LEFT JOIN city_dim c ON l.city = c.city
LEFT JOIN stars_dim s ON l.rating_stars_out_of_5 = s.rating_stars_out_of_5
"""

NUMBER_LISTINGS_GLOBALLY_SQL = f"""
WITH {_LISTING}
SELECT source_file, line_no, restaurant_name,
       ROW_NUMBER() OVER (ORDER BY restaurant_name NULLS FIRST, source_file, line_no) AS row_no
FROM listing
"""

SORT_LISTINGS_SQL = f"""
WITH {_LISTING}
SELECT source_file, line_no, city, votes FROM listing
ORDER BY city NULLS FIRST, votes DESC NULLS LAST, source_file, line_no
"""

PUBLISH_STAR_SQL = f"WITH {_LISTING}\n" + "\nUNION ALL\n".join(
    [f"SELECT '{a}' AS table_name, COUNT(*) AS row_count FROM (SELECT DISTINCT {a} FROM listing)" for a in DIMENSIONS]
    + ["SELECT 'fact_table', COUNT(*) FROM listing"]
)

_MARCH_FIRST = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"

EXTEND_LOCALITY_DIMENSION_SQL = f"""
WITH {_LISTING},
old AS (
  SELECT ROW_NUMBER() OVER (ORDER BY locality NULLS FIRST) AS locality_id, locality
  FROM (SELECT DISTINCT locality FROM listing WHERE landed_at < {_MARCH_FIRST})
),
k AS (SELECT COUNT(*) AS k FROM old),
added AS (
  SELECT DISTINCT locality FROM listing l
  WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.locality IS NOT DISTINCT FROM l.locality)
)
SELECT locality_id, locality, false AS is_new FROM old
UNION ALL
SELECT k.k + ROW_NUMBER() OVER (ORDER BY locality NULLS FIRST), locality, true FROM added, k
"""


def _keyed_values(a: str, where: str) -> str:
    return (
        f"SELECT '{a}' AS dimension, CAST({a} AS VARCHAR) AS value, "
        f"ROW_NUMBER() OVER (ORDER BY {a} NULLS FIRST) AS id FROM (SELECT DISTINCT {a} FROM listing {where})"
    )


DIMENSION_KEY_CHANGES_SQL = f"""
WITH {_LISTING},
old AS ({" UNION ALL ".join(_keyed_values(a, f"WHERE landed_at < {_MARCH_FIRST}") for a in DIMENSIONS)}),
new AS ({" UNION ALL ".join(_keyed_values(a, "") for a in DIMENSIONS)})
SELECT COALESCE(o.dimension, n.dimension) AS dimension,
       CASE WHEN o.dimension IS NOT NULL THEN o.value ELSE n.value END AS value,
       o.id AS old_id, n.id AS new_id
FROM old o FULL OUTER JOIN new n ON o.dimension = n.dimension AND o.value IS NOT DISTINCT FROM n.value
WHERE o.id IS DISTINCT FROM n.id
"""
