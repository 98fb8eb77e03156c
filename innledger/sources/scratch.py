"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from innledger.distributed.concurrency import run_together
from innledger.session import is_local
from innledger.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

_scratch_folders: "WeakKeyDictionary[DataFrame, ScratchFolder]" = WeakKeyDictionary()


class ScratchFolder(Folder):
    """A temporary folder under the checkpoint directory, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_checkpoint_root(spark)}/innledger-{uuid.uuid4().hex}"
        )
        self.create()
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)


def write_table(
    rows: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> None:
    """Write Parquet using the session's compression codec, defaulting to Zstandard for smaller files."""
    rows.write.parquet(
        path,
        partitionBy=partition_by,
        compression=rows.sparkSession.conf.get(_PARQUET_CODEC_KEY, "zstd"),
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage. Unlike ``checkpoint()``, it also allows downstream column pruning and
    gives the optimizer accurate size statistics.
    """
    folder = ScratchFolder(rows.sparkSession)
    materialized_df = _write_and_read_back(
        rows.sparkSession, rows, folder, partition_by
    )
    _scratch_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            folder.discard()


def replace_materialized(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and release the previous ``table``, so loop iterations do not accumulate copies."""
    materialized_df = materialize(rows)
    release(table)
    return materialized_df


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several tables concurrently."""
    return dict(
        zip(tables, run_together(partial(materialize, df) for df in tables.values()))
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy read through ``spark`` and delete it on exit. For long-running streams."""
    folder = ScratchFolder(spark)
    try:
        yield _write_and_read_back(spark, rows, folder, ())
    finally:
        folder.discard()


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: Folder, partition_by: Sequence[str]
) -> DataFrame:
    path = f"{folder.path}/rows"
    write_table(rows, path, list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    # In local mode the driver and executors share a filesystem, so any directory works.
    return Path(tempfile.gettempdir()).as_uri()
