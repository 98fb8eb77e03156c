"""Run streaming queries over folders of incoming Parquet files, and replay stored tables through them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innledger.distributed.concurrency import run_together
from innledger.schema import TABLES_AND_FEEDS, Table
from innledger.session import SHUFFLE_PARTITIONS_KEY, is_local
from innledger.sources.folders import Folder
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialized

_UNSUPPORTED_OPERATION_CHECK_KEY = "spark.sql.streaming.unsupportedOperationCheck"


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame with callbacks to ``write`` each micro-batch and read the ``result``.

    Each batch is published to ``output`` under its batch ID, so reprocessing it after a restart is idempotent.
    """

    rows: DataFrame
    output: OutputFolder
    write: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "update"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime``, resuming from any checkpoint in ``output``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        return writer.start(checkpointLocation=f"{self.output.path}/_checkpoint")

    def catch_up(self) -> "Flow":
        """Process all files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the state is updated exactly once, however often ``write`` reads it. This also
        # moves the data to a session with adaptive query execution, which stateful streams disable.
        with materialized(self.output.spark, batch_df) as materialized_df:
            if not self.output.has(batch_id):
                self.write(materialized_df, batch_id)


class Inbox:
    """A landing folder for Parquet files, with one subfolder per table. ``inbox[name]`` returns a table's stream.

    ``max_files`` limits the files per micro-batch, oldest first. Where arrival order matters, use it only
    if the files are written in ``seq`` order. The streams run in a separate Spark session.
    """

    def __init__(self, spark: SparkSession, path: str, max_files: int | None = None):
        self.spark = spark
        self.path = path
        self._session = _create_stream_session(spark)
        self._options = {"maxFilesPerTrigger": max_files} if max_files else {}

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._session.readStream.schema(TABLES_AND_FEEDS[name].ddl).options(
            **self._options
        )
        return reader.parquet(f"{self.path}/{name}", recursiveFileLookup=True)


def read_table_as_stream(stream: DataFrame, path: str, table: Table) -> DataFrame:
    """Stream a stored table in the same session as ``stream``. Each file is read once, when first discovered."""
    # The file stream source can only read a single file through a glob pattern.
    return stream.sparkSession.readStream.schema(table.ddl).parquet(
        f"{path[:-1]}[{path[-1]}]"
    )


def replay(
    tables: Mapping[str, DataFrame],
    make_flow: Callable[..., Flow],
    output: OutputFolder,
    num_chunks: int = 3,
) -> Flow:
    """Backfill ``output`` by replaying stored tables through a flow in chunks of consecutive ``seq`` ranges.

    ``make_flow`` receives one stream per table, plus ``output``, as keyword arguments. The flow stops after
    each chunk and restarts from its checkpoint, and an interrupted replay resumes where it left off.
    Resuming with different input raises ``ValueError``; use an ``Inbox`` to ingest new rows.
    """
    spark = output.spark
    staging = OutputFolder(spark, f"{output.path}/_deliveries")
    checksums, table_chunks = zip(
        *run_together(
            partial(_split_by_arrival, *table, num_chunks) for table in tables.items()
        )
    )
    marker = f"_rows_{num_chunks}_{'_'.join(checksums)}"
    if not staging.has(0):
        with staging.new_version() as path:
            run_together(
                partial(df.write.parquet, f"{path}/{name}")
                for chunks in table_chunks
                for name, df in chunks.items()
            )
            Folder(spark, path).touch(marker)
    (pending_folder,) = (Folder(spark, path) for path in staging.paths())
    if not pending_folder.names(marker):
        raise ValueError(
            f"{output.path} holds a replay of other rows; use a new folder, or an inbox for new rows"
        )

    inbox = Inbox(spark, f"{output.path}/_inbox")
    for name in tables:
        Folder(spark, f"{inbox.path}/{name}").create()
    flow = make_flow(**{name: inbox[name] for name in tables}, output=output)
    for chunk_index in range(num_chunks):
        pending_paths = [
            f"{name}/{chunk_index}"
            for name in tables
            if pending_folder.names(f"{name}/{chunk_index}")
        ]
        for chunk_path in pending_paths:
            pending_folder.move(chunk_path, f"{inbox.path}/{chunk_path}")
        if pending_paths or chunk_index == num_chunks - 1:
            flow.catch_up()
    return flow


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session and apply streaming settings, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    # Spark rejects a stateful operator after an aggregation in update mode, as updated rows could be double counted.
    # The only upstream aggregation in these flows is ``deduplicate_by_first_arrival``, which never updates a row.
    session.conf.set(_UNSUPPORTED_OPERATION_CHECK_KEY, "false")
    if is_local(spark):
        # Every partition is committed in every batch, so cap shuffle partitions at the core count in local mode.
        num_cores = spark.sparkContext.defaultParallelism
        session.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            min(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), num_cores),
        )
    return session


def _split_by_arrival(
    name: str, rows: DataFrame, parts: int
) -> tuple[str, dict[str, DataFrame]]:
    """Return a checksum of ``rows``, and the rows split into ``parts`` consecutive ``seq`` ranges."""
    quantiles = F.percentile_approx(
        "seq", [index / parts for index in range(parts)], 100
    )
    lower_bounds, checksum = rows.agg(
        quantiles, F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))
    ).first()
    bound_filters = [F.col("seq") >= bound for bound in lower_bounds or [0] * parts]
    filter_pairs = pairwise([F.lit(True), *bound_filters[1:], F.lit(False)])
    return str(checksum), {
        f"{name}/{index}": rows.where(gte_lower & ~gte_upper)
        for index, (gte_lower, gte_upper) in enumerate(filter_pairs)
    }
