"""Builds of several steps that go on where a stopped one ended.

A build has a token, and every finished step leaves a mark named after it.  A run that finds
an unfinished build of the same root over the same input files takes over its token, so
finished steps are skipped.  If the input changed, or the last build was completed, all
steps are run anew under a new token.  Steps replace their output as a whole, so a step that
was stopped halfway can simply be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import path_exists, read_text, stamp_of_files, write_text
from starloom.sources.tables import mark_build, unfinished_build


class Build:
    """The build of ``root`` from the files that ``inputs`` reads."""

    def __init__(self, spark: SparkSession, root: str, inputs: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        stamp = stamp_of_files(spark, inputs.inputFiles())
        self.token = unfinished_build(spark, self.root)
        if self.token is None or self._recorded_stamp() != stamp:
            self.token = uuid.uuid4().hex
            write_text(spark, self._mark("inputs"), stamp)
            mark_build(spark, self.root, self.token, "building")

    def _mark(self, name: str) -> str:
        return f"{self.root}/_steps/{self.token}/{name}"

    def _recorded_stamp(self) -> str | None:
        return read_text(self.spark, self._mark("inputs")) if path_exists(self.spark, self._mark("inputs")) else None

    def step(self, name: str, work: Callable[[], object]) -> None:
        """Run ``work`` unless this build has finished the step ``name`` before."""
        if not path_exists(self.spark, self._mark(name)):
            work()
            write_text(self.spark, self._mark(name), "finished")

    def complete(self) -> str:
        mark_build(self.spark, self.root, self.token, "complete")
        return self.token
