"""Small file operations on any file system that Spark reaches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The file system of ``path`` and its full name there, scheme and host included."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(place)


def full_name(spark: SparkSession, path: str) -> str:
    return located(spark, path)[1].toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    system, place = located(spark, path)
    return system.exists(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names directly in ``folder``, sorted; none if it does not exist."""
    system, place = located(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist, its parent folder is created."""
    system, old = located(spark, source)
    new = located(spark, target)[1]
    system.mkdirs(new.getParent())
    if system.exists(new) or not system.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; it appears under its name only when complete."""
    system, place = located(spark, f"{path}.part")
    out = system.create(place, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    move(spark, f"{path}.part", path)


def read_text(spark: SparkSession, path: str) -> str:
    system, place = located(spark, path)
    stream = system.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _listed(spark: SparkSession, files: Iterable[str]) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """By folder: name, size and time of each of ``files``, encoded URIs as Spark lists its input."""
    wanted = {unquote(f) for f in files}
    out = []
    for folder in sorted({f.rpartition("/")[0] for f in wanted}):
        system, place = located(spark, folder)
        found = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in system.listStatus(place)]
        out.append((folder, sorted(f for f in found if f"{folder}/{f[0]}" in wanted)))
    return out


def stored_bytes(spark: SparkSession, files: Iterable[str]) -> int:
    """The size of ``files`` in all."""
    return sum(size for _, found in _listed(spark, files) for _, size, _ in found)


def stamp_of_files(spark: SparkSession, files: Iterable[str]) -> str:
    """A digest of the files' names, sizes and times, which changes when a file does."""
    digest = hashlib.sha256()
    for found in _listed(spark, files):
        digest.update(repr(found).encode())
    return digest.hexdigest()
