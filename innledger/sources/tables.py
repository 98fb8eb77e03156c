"""Read raw tables and upstream job outputs using their declared schemas."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.distributed.concurrency import run_together
from innledger.distributed.groups import first_per_key
from innledger.functions.rules import is_valid
from innledger.schema import TABLES, TABLES_AND_FEEDS, Table
from innledger.sources.folders import Folder
from innledger.sources.output import OutputFolder


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def load_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def verify_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Check a Parquet footer against the declared schema, since a scan reads missing columns as nulls."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in table.types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name} at {path}: " + "; ".join(mismatches))


def validate_and_deduplicate(df: DataFrame, table: Table) -> DataFrame:
    """Drop invalid rows and, for request tables, keep only the first valid row per key."""
    valid_df = df.where(is_valid(table))
    return first_per_key(valid_df, table.key) if table.is_request else valid_df


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


class InputFolder(Mapping[str, DataFrame]):
    """A job's input tables. ``folder[name]`` returns the unfiltered table with its declared schema.

    ``path`` is a folder with a ``<table>.parquet`` file or directory per table, another job's output folder,
    or a comma-separated list of either. Each table is read from the first folder that contains it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._located: dict[str, tuple[str, Table]] = {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        # List each table's files only once, so every step of a job sees the same files.
        if name not in self._opened:
            self._opened[name] = load_table(self.spark, *self.locate(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES_AND_FEEDS)

    def __len__(self) -> int:
        return len(TABLES_AND_FEEDS)

    def valid(self, name: str) -> DataFrame:
        return self[name].where(is_valid(TABLES[name]))

    def kept(self, name: str) -> DataFrame:
        return validate_and_deduplicate(self[name], TABLES[name])

    def has_posted(self, name: str) -> bool:
        """Return whether a job has stored the table with its totals or salaries populated."""
        return self.locate(name)[1] != TABLES[name]

    def verify(self, *names: str) -> "InputFolder":
        """Fail fast if any of the named tables does not match its declared schema."""
        run_together(
            partial(verify_schema, self.spark, *self.locate(name)) for name in names
        )
        return self

    def locate(self, name: str) -> tuple[str, Table]:
        """Return a table's path and the table definition that applies at that path."""
        if name not in self._located:
            self._located[name] = self._search(TABLES_AND_FEEDS[name])
        return self._located[name]

    def _search(self, table: Table) -> tuple[str, Table]:
        for folder in self.path.split(","):
            if Folder(self.spark, folder).names(f"{table.name}.parquet"):
                return f"{folder}/{table.name}.parquet", table
            output = OutputFolder(self.spark, folder)
            if versions := output.versions_with(table.name):
                path = f"{output.paths(versions[-1:])[0]}/{table.name}"
                is_posted = set(self.spark.read.parquet(path).dtypes) >= set(
                    table.stored.types.items()
                )
                return path, table.stored if is_posted else table
        raise FileNotFoundError(f"there is no table {table.name} in {self.path}")
