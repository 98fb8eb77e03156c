"""A table with one current row per key, maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.sources.output import OutputFolder


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as per-batch deltas, with a full snapshot every ``snapshot_every`` batches.

    Delta writes scale with the batch size, and reads only go back to the most recent snapshot.
    ``initial`` provides the starting rows. Do not change ``snapshot_every`` for an existing table.
    """

    output: OutputFolder
    name: str
    key: Sequence[str]
    initial: DataFrame | None = None
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Return the table as of the latest published batch."""
        return self._after(max(self.output.versions(), default=0))

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the table as it was before batch ``batch_id``, or None if it did not exist yet."""
        return self._after(batch_id - 1) if batch_id else self.initial

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows in ``df``, which must have unique keys."""
        if (
            batch_id % self.snapshot_every == 0
            and (existing_df := self.before(batch_id)) is not None
        ):
            df = self._newest(
                _with_batch_id(existing_df, batch_id - 1).unionByName(
                    _with_batch_id(df, batch_id)
                )
            )
        self.output.publish({self.name: _with_batch_id(df, batch_id)}, batch_id)

    def _after(self, batch_id: int) -> DataFrame:
        df = self.output.appended(
            self.name, range(batch_id - batch_id % self.snapshot_every, batch_id + 1)
        )
        return self._newest(df)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.key, "batch_id")
        ]
        return df.groupBy(*self.key).agg(
            *(F.expr(f"max_by({name}, batch_id) AS {name}") for name in value_cols)
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.expr(f"{batch_id}L"))
