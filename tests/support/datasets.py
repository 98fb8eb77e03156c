"""Helpers for writing small test datasets and comparing results row by row."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innledger.plans.inputs_sql import (
    INTAKE_ROWS_CTE,
    CLEAN_ROWS_CTE,
    VALIDITY_PREDICATES,
)
from innledger.schema import TABLES_AND_FEEDS
from innledger.sources.tables import InputFolder


class Dataset:
    """A directory of Parquet input tables, queryable from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, path: Path | str):
        self.spark = spark
        self.path = str(path)
        self.source = InputFolder(spark, self.path)

    @classmethod
    def write(
        cls, spark: SparkSession, folder: Path, tables: Mapping[str, list[dict]]
    ) -> "Dataset":
        """Write ``tables`` as a Parquet dataset. Omitted tables are empty and missing columns are null."""
        for name, table in TABLES_AND_FEEDS.items():
            schema = to_arrow_schema(StructType.fromDDL(table.ddl))
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                folder / f"{name}.parquet",
            )
        return cls(spark, folder)

    def run(self, job: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
        return job(self.spark, self.path, *args, **kwargs)

    def collect_all(
        self, jobs: Mapping[str, Callable[..., DataFrame]]
    ) -> dict[str, Future]:
        """Collect each job's dtypes and rows concurrently, since query planning dominates the runtime of small jobs."""

        def collect(job: Callable[..., DataFrame]) -> tuple[list, list[tuple]]:
            result_df = self.run(job)
            return result_df.dtypes, tuples(result_df)

        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(collect, job) for name, job in jobs.items()}

    def query(self, sql: str) -> list[SimpleNamespace]:
        result = self.duck.execute(sql)
        column_names = [column[0] for column in result.description]
        return [
            SimpleNamespace(**dict(zip(column_names, row))) for row in result.fetchall()
        ]

    def rows(self, table_name: str) -> list[SimpleNamespace]:
        """Return all rows of a table with a ``valid`` flag. Request tables are sorted in arrival order."""
        return self.query(
            f"SELECT *, ({VALIDITY_PREDICATES[table_name]}) IS TRUE AS valid FROM {table_name} ORDER BY 1"
        )

    def kept(self, table_name: str) -> list[SimpleNamespace]:
        return self.query(
            f"WITH {CLEAN_ROWS_CTE} SELECT * FROM kept_{table_name} ORDER BY seq"
        )

    def text_rows(self, table_name: str) -> list[SimpleNamespace]:
        """Return the parsed intake rows for one table in arrival order."""
        flags = (
            "outcome = 'staged' AS valid, outcome IN ('staged', 'invalid') AS readable"
        )
        return self.query(
            f"WITH {INTAKE_ROWS_CTE} SELECT *, {flags} FROM typed WHERE table_name = '{table_name}' ORDER BY seq"
        )

    def typed_intake(self) -> list[SimpleNamespace]:
        """Return all parsed intake rows in arrival order."""
        return self.query(f"WITH {INTAKE_ROWS_CTE} SELECT * FROM typed ORDER BY seq")

    def amendments(self, table_name: str, op: str) -> list[SimpleNamespace]:
        return self.query(
            f"SELECT DISTINCT * FROM amendment WHERE table_name = '{table_name}' AND op = '{op}' ORDER BY seq"
        )

    @cached_property
    def duck(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in TABLES_AND_FEEDS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{self.path}/{name}.parquet'"
            )
        return connection


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(tuples(actual) if isinstance(actual, DataFrame) else actual)
    expected_counts = Counter(map(tuple, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:4]}\n{len(extra)} surplus: {extra[:4]}"


def on(*dataset_names: str) -> pytest.MarkDecorator:
    """Parametrize a test over the named datasets through the ``data`` fixture."""
    return pytest.mark.parametrize("data", dataset_names, indirect=True)
