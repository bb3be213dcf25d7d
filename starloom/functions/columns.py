"""Column-name helpers: normalised names and schema-driven projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.schema import normalize_name


def normalize_columns(df: DataFrame, reserved: Sequence[str] = ()) -> DataFrame:
    """Rename every column to lower case with underscores for spaces.

    Values are untouched.  Names that collide after normalising, with each other
    or with ``reserved`` (such as generated id columns), are rejected before any
    write could happen: after a join they would be ambiguous.
    """
    mapping = {c: normalize_name(c) for c in df.columns}
    seen: dict[str, str] = {}
    for source, target in mapping.items():
        if target in seen:
            raise ValueError(f"columns {seen[target]!r} and {source!r} both normalise to {target!r}")
        seen[target] = source
    clash = sorted(set(seen) & set(reserved))
    if clash:
        raise ValueError(f"normalised columns clash with generated names: {clash}")
    return df.withColumnsRenamed({s: t for s, t in mapping.items() if s != t})


def select_attributes(
    df: DataFrame, start: int, stop: int | None, exclude: Sequence[str] = ()
) -> list[str]:
    """Columns ``df.columns[start:stop]`` minus ``exclude``, in schema order."""
    excluded = set(exclude)
    return [c for c in df.columns[start:stop] if c not in excluded]
