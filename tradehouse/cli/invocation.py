"""Resolve CLI options to sources, topics and warehouses."""

from argparse import Namespace
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradehouse.operators.ranges import DEFAULT_RANGES, ReportPeriod
from tradehouse.plans.acceptance import (
    OFFLINE_FOLDER,
    REALTIME_FOLDER,
    DualPathWarehouse,
)
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.sources import json_lines
from tradehouse.sources.database import BusinessDatabase, ServingDatabase
from tradehouse.sources.inputs import BusinessSource, InputFolder
from tradehouse.sources.topic import FolderTopic, KafkaTopic, Topic


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments of a single CLI invocation."""

    spark: SparkSession
    arguments: Namespace

    def optional(self, name: str) -> Any:
        """Return an option's value, or None if it is unset or not defined for the subcommand."""
        return getattr(self.arguments, name, None)

    def required(self, name: str) -> Any:
        """Return an option's value, raising ValueError if it is missing."""
        if (value := self.optional(name)) is None:
            raise ValueError(f"This command needs --{name}")
        return value

    def ranges(self) -> tuple[int, ...]:
        """Return the report's range lengths in days."""
        return tuple(self.optional("ranges") or DEFAULT_RANGES)

    def period(self) -> ReportPeriod:
        """Return the report period for the anchor date and ranges."""
        return ReportPeriod(self.required("anchor"), self.ranges())

    def inputs(self) -> InputFolder:
        """Return the directory of input tables."""
        return InputFolder(self.spark, self.required("source"))

    def business(self) -> BusinessSource:
        """Return the business database for a JDBC source, otherwise the input directory."""
        source = self.required("source")
        if source.startswith("jdbc:"):
            return BusinessDatabase(
                self.spark, source, self.optional("connection") or {}
            )
        return self.inputs()

    def delivery(self) -> tuple[DataFrame, DataFrame]:
        """Return the lines of the event files and their delivery manifest."""
        if path := self.optional("files"):
            manifest = json_lines.delivery_notes(
                self.spark, path, self.optional("expected_lines")
            )
            return json_lines.read_lines(self.spark, path), manifest
        return self.inputs().file_lines(), self.inputs().delivery_notes()

    def topic(self) -> Topic:
        """Return the event log topic, defaulting to the one in the input directory."""
        location = (
            self.optional("topic") or self.optional("source") or self.required("topic")
        )
        if not location.startswith("kafka://"):
            return FolderTopic(self.spark, location)
        servers, _, name = location.removeprefix("kafka://").partition("/")
        return KafkaTopic(
            self.spark, servers, name, options=self.optional("connection") or {}
        )

    def offline(self) -> BatchWarehouse:
        """Return the batch warehouse."""
        root = f"{self.required('warehouse')}/{OFFLINE_FOLDER}"
        return BatchWarehouse(self.spark, root, self.ranges())

    def realtime_root(self) -> str:
        """Return the root directory of the streaming tables."""
        return f"{self.required('warehouse')}/{REALTIME_FOLDER}"

    def both_paths(self) -> DualPathWarehouse:
        """Return the combined batch and streaming warehouse."""
        root = self.required("warehouse")
        return DualPathWarehouse(self.spark, root, self.period(), **self.serving())

    def serving(self) -> dict[str, Any]:
        """Return the warehouse keyword arguments that configure the serving report's sink."""
        target = self.optional("serving") or ""
        if target.startswith("jdbc:"):
            options = self.optional("connection") or {}
            return {"database": ServingDatabase(self.spark, target, options=options)}
        return {"serving_root": target or None}
