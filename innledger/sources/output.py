"""Atomic publishing of result tables, so an interrupted job never exposes partial output."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from innledger.distributed.concurrency import run_together
from innledger.sources.folders import Folder
from innledger.sources.scratch import ScratchFolder, write_table


class OutputFolder:
    """A versioned set of Parquet tables. Concurrent writers are not supported.

    A version's tables are written to ``<path>/<version>-<attempt>/<table>`` and become visible only once
    an empty commit marker named ``<version>-<attempt>`` exists in ``<path>/_committed``. This makes commits
    atomic across tables without renames, and nothing is ever overwritten or deleted. If no path is given,
    the tables are written to a scratch directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path) if path else ScratchFolder(spark)
        self._schemas: dict[str, StructType] = {}
        self.path = self._folder.path

    def versions(self) -> list[int]:
        return list(self._committed())

    def versions_with(self, table_name: str) -> list[int]:
        """Return the committed versions that contain the given table."""
        attempts = set(
            self._folder.names(f"[0-9]*-*/{table_name}", up=table_name.count("/") + 1)
        )
        return [
            version
            for version, attempt in self._committed().items()
            if attempt in attempts
        ]

    def has(self, version: int) -> bool:
        return bool(self._committed([version]))

    def paths(self, versions: Iterable[int] | None = None) -> list[str]:
        """Return the directories of committed versions, optionally restricted to ``versions``."""
        return [
            f"{self.path}/{attempt}" for attempt in self._committed(versions).values()
        ]

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None = None,
        partitions: Mapping[str, str] | None = None,
    ) -> "OutputFolder":
        """Write ``tables`` as ``version`` (the next version by default), skipping it if already committed.

        ``partitions`` maps table names to their partition column.
        """
        if version is not None and self.has(version):
            return self
        with self.new_version(version) as path:
            run_together(
                partial(write_table, df, f"{path}/{name}", (partitions or {}).get(name))
                for name, df in tables.items()
            )
        self._schemas.update({name: df.schema for name, df in tables.items()})
        return self

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        attempt = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{attempt}"
        self._folder.touch(f"_committed/{attempt}")

    def latest(self, table_name: str) -> DataFrame:
        """Read a snapshot table from the latest committed version that contains it."""
        return self.appended(table_name, self.versions_with(table_name)[-1:])

    def appended(
        self, table_name: str, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read an append-only table across committed versions, optionally restricted to ``versions``."""
        paths = [f"{path}/{table_name}" for path in self.paths(versions)]
        if not paths:
            raise FileNotFoundError(
                f"no version of {table_name} has been published in {self.path}"
            )
        reader = self.spark.read
        return (
            reader.schema(self._schemas[table_name])
            if table_name in self._schemas
            else reader
        ).parquet(*paths)

    def _committed(self, versions: Iterable[int] | None = None) -> dict[int, str]:
        version_glob = (
            "*"
            if versions is None
            else "{" + ",".join(f"{version:08d}" for version in versions) + "}"
        )
        return {
            int(marker.partition("-")[0]): marker
            for marker in self._folder.names(f"_committed/{version_glob}-*")
        }
