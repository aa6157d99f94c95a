"""Atomically publish multiple Parquet tables as a single version.

A version is a numbered directory of tables with a manifest that is written last. Readers only see directories with
a manifest, so a failed job leaves the previous version in use, and a rerun overwrites the partial output.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearkin.session import run_concurrently
from nearkin.sources.files import resolve_path, read_file, write_file
from nearkin.sources.sinks import read_stored, write_table

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed set of tables and their metadata (`facts`), such as the parameters used to build them."""

    spark: SparkSession
    number: int
    path: str
    schemas: Mapping[str, StructType]
    facts: Mapping[str, Any]

    def table(self, name: str, partition_value: str | None = None) -> DataFrame:
        """Read a table, or a single partition of it if `partition_value` is given."""
        return read_stored(
            self.spark, f"{self.path}/{name}", self.schemas[name], only=partition_value
        )

    def require(self, **parameters: Any) -> Version:
        """Return this version, or raise if a recorded parameter differs, since reuse would give stale results."""
        for name, value in parameters.items():
            if self.facts.get(name, value) != value:
                raise ValueError(
                    f"{self.path} was made with {name}={self.facts[name]!r}, not {value!r}"
                )
        return self


class VersionStore:
    """Versioned table storage under one directory, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        fs, pattern = resolve_path(self.spark, f"{self.path}/v*/{MANIFEST}")
        return sorted(
            int(manifest.getPath().getParent().getName()[1:])
            for manifest in fs.globStatus(pattern) or []
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        version_numbers = self.numbers()
        return self.open(version_numbers[-1]) if version_numbers else None

    def open(self, number: int) -> Version:
        manifest = json.loads(
            read_file(self.spark, f"{self.folder(number)}/{MANIFEST}")
        )
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in manifest["schemas"].items()
        }
        return Version(
            self.spark, number, self.folder(number), schemas, manifest["facts"]
        )

    def read_all(
        self, name: str, schema: StructType, versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read an incrementally written table across the given versions (by default, all committed versions)."""
        paths = [
            f"{self.folder(number)}/{name}"
            for number in (self.numbers() if versions is None else versions)
        ]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        facts: Mapping[str, Any] | None = None,
        *,
        number: int | None = None,
        split_by: str | None = None,
    ) -> Version:
        """Write tables as a new version, partitioning by `split_by` those that have that column."""
        if number is None:
            number = max(self.numbers(), default=0) + 1
        version_dir = self.folder(number)

        def write(name: str) -> None:
            df = tables[name]
            write_table(
                df,
                f"{version_dir}/{name}",
                split_by=split_by if split_by in df.columns else None,
            )

        run_concurrently(self.spark, write, tables)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._write_manifest(
            version_dir, json.dumps({"schemas": schemas, "facts": facts or {}})
        )
        return self.open(number)

    def _write_manifest(self, version_dir: str, content: str) -> None:
        fs, temp_path = resolve_path(
            self.spark,
            write_file(self.spark, f"{version_dir}/_{MANIFEST}", content.encode()),
        )
        if not fs.rename(
            temp_path, resolve_path(self.spark, f"{version_dir}/{MANIFEST}")[1]
        ):
            raise OSError(f"could not publish {version_dir}")
