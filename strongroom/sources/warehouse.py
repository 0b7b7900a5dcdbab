"""Warehouse storage layout: one directory per layer, with one subdirectory per table."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources import files
from strongroom.sources.scratch import scratch_path
from strongroom.sources.table import BatchTable, Table, TableSpec
from strongroom.sources.versions import GRACE, Versions


class Warehouse:
    """Resolves table specs under a root path. `grace` is the maximum supported read duration."""

    def __init__(self, spark: SparkSession, root: str, grace: timedelta = GRACE):
        self.spark = spark
        self.root = root
        self.grace = grace

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the Spark application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, layer: str, name: str) -> str:
        """Return the storage path of a table, model or streaming checkpoint."""
        return f"{self.root}/{layer}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec."""
        return Table(self.spark, self.path(spec.layer, spec.name), spec, self.grace)

    def batch_table(self, spec: TableSpec) -> BatchTable:
        """Return the table for a spec that is loaded one batch at a time."""
        return BatchTable(
            self.spark, self.path(spec.layer, spec.name), spec, self.grace
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> Table:
        """Overwrite a table with `df` and return the table."""
        table = self.table(spec)
        table.replace(df)
        return table

    def tidy(self, grace: timedelta | None = None) -> list[str]:
        """Clean up old versions of every table and return other applications' obsolete paths."""
        paths = [
            self.path(layer, name)
            for layer in sorted(files.list_names(self.spark, self.root))
            for name in sorted(files.list_names(self.spark, f"{self.root}/{layer}"))
        ]
        table_versions = (Versions(self.spark, path, self.grace) for path in paths)
        return [
            obsolete_path
            for versions in table_versions
            for obsolete_path in versions.tidy(grace)
        ]

    def expose(self, tables: Mapping[TableSpec, Table], prefix: str = "") -> None:
        """Register each table as a SQL view named `<prefix><layer>.<name>` after its mapped spec.

        The views reflect later loads without a refresh.
        """
        root = files.qualify_path(self.spark, self.root)
        for spec, table in tables.items():
            namespace = f"`{prefix}{spec.layer}`"
            location = f"{root}/{spec.layer}"
            table.create()
            self.spark.sql(
                f"create database if not exists {namespace} location '{location}'"
            )
            self.spark.sql(
                f"create or replace view {namespace}.{spec.name} as {table.view_text()}"
            )
