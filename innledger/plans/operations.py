"""Incremental jobs that apply new rows and amendments to a stored database and report on its balances.

The database is read from ``out_dir``, as published by ``load_database`` or an earlier run. If none exists, it is
first loaded from ``data_dir``, which also holds the feeds. Each stage publishes one version containing the changed
tables, ``decisions/<stage>`` and the rejected feed rows as ``quarantine/<stage>``. A stage processes only feed
rows with no recorded decision, so a job can safely be interrupted or rerun, or its feed appended to, at any point.
"""

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.sieve import bloom_prefilter
from innledger.functions.dates import Period
from innledger.functions.money import money
from innledger.functions.rules import key_text
from innledger.operators import backlog, reports
from innledger.operators.database import Database
from innledger.plans import ingestion
from innledger.plans.inputs import (
    SEPTEMBER_2018,
    SHIFT_TABLE_NAMES,
    YEAR_2018,
    load_properties,
)
from innledger.policy import HIGH_SPEND_THRESHOLD
from innledger.schema import BOOKING, STAFF, TABLES, with_ancestors
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialize, release
from innledger.sources.tables import InputFolder


def operate_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    revenue_period: Period = YEAR_2018,
    guest_period: Period = SEPTEMBER_2018,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Process both feeds, publish the owner reports under ``reports/``, and return the final bills and salaries."""
    database = _StoredDatabase(spark, data_dir, out_dir)
    database.admit_intake()
    for stage in backlog.AMENDMENT_STAGES:
        database.amend(stage)

    tables = database.tables
    bills = reports.with_service_counts(
        tables["booking"], tables["parking"], tables["dining"]
    )
    report_tables = reports.owner_reports(
        load_properties(tables),
        bills,
        tables["client"],
        tables["staff"],
        revenue_period,
        guest_period,
        threshold,
    )
    database.output.publish(
        {f"reports/{name}": df for name, df in report_tables.items()}
    )

    output_columns = {
        BOOKING: ("total", "client_id", "room_no", "start_date", "end_date"),
        STAFF: ("salary",),
    }
    return union_all(
        tables[table.name].select(
            F.lit(table.name).alias("table_name"),
            key_text(table.key).alias("row_ref"),
            *extra_columns,
            money(balance_column).alias("balance"),
        )
        for table, (balance_column, *extra_columns) in output_columns.items()
    )


def admit_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load intake text rows into the ten tables, enforcing all constraints and updating stored bills and salaries."""
    return _StoredDatabase(spark, data_dir, out_dir).admit_intake()


def amend_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply reassignments, rate changes and cancellations to stored shifts, and update salaries to match.

    Foreign keys and daily limits are enforced.
    """
    return _StoredDatabase(spark, data_dir, out_dir, SHIFT_TABLE_NAMES).amend(
        "amend_shifts"
    )


def amend_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored clients, rejecting amendments that assign an unknown offer or one held by another client."""
    return _StoredDatabase(spark, data_dir, out_dir, ["client"]).amend("amend_clients")


def amend_database(
    spark: SparkSession, data_dir: str, stage: str, out_dir: str | None = None
) -> DataFrame:
    """Run one stage of ``operate_database``, such as ``amend_bookings``, and return its decisions."""
    if stage not in backlog.AMENDMENT_STAGES:
        raise ValueError(f"stage must be one of {', '.join(backlog.AMENDMENT_STAGES)}")
    return _StoredDatabase(spark, data_dir, out_dir).amend(stage)


class _StoredDatabase:
    """A database stored in an output folder.

    Without ``out_dir`` the database is temporary, so only the ``needed`` tables and their ancestors are loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        needed: Iterable[str] = TABLES,
    ):
        self.source = InputFolder(spark, data_dir)
        self.output = OutputFolder(spark, out_dir)
        if not self.output.versions():
            table_names = with_ancestors(*(TABLES if out_dir else needed))
            self.output.publish(
                Database.load(
                    self.source.verify(*table_names), table_names
                ).stored_and_refused(table_names)
            )
        self.tables = ChainMap({}, InputFolder(spark, self.output.path))

    def admit_intake(self) -> DataFrame:
        stage = "admit_intake"
        staging = OutputFolder(self.output.spark, f"{self.output.path}/_staged")
        ingest_outcomes = ingestion.ingest_intake(
            staging.spark, self.source.path, staging.path
        )
        staged = {
            name: self._undecided(stage, staging.appended(f"staging/{name}"))
            for name in TABLES
        }
        tables, decisions = backlog.admit_staged(self.tables, staged)
        ingest_rejections = self._undecided(
            stage, ingest_outcomes.where("outcome != 'staged'").drop("bad_column")
        )
        return self._publish(
            stage,
            tables,
            union_all([decisions, ingest_rejections]),
            self.source["intake"],
        )

    def amend(self, stage: str) -> DataFrame:
        feed = self._undecided(stage, self.source.verify("amendment")["amendment"])
        return self._publish(
            stage, *backlog.AMENDMENT_STAGES[stage](self.tables, feed), feed
        )

    def _undecided(self, stage: str, feed: DataFrame) -> DataFrame:
        prior_versions = self.output.versions_with(f"decisions/{stage}")
        return (
            feed.join(self._decisions(stage), "seq", "left_anti")
            if prior_versions
            else feed
        )

    def _decisions(self, stage: str) -> DataFrame:
        return self.output.appended(
            f"decisions/{stage}", self.output.versions_with(f"decisions/{stage}")
        )

    def _publish(
        self, stage: str, tables: backlog.Tables, decisions: DataFrame, feed: DataFrame
    ) -> DataFrame:
        decisions = materialize(decisions)
        rejections = decisions.where(backlog.IS_REJECTED).select("seq", "outcome")
        rejected_rows = lookup(
            bloom_prefilter(feed, rejections.select("seq")),
            rejections,
            ["seq"],
            "inner",
        ).distinct()
        self.output.publish(
            {
                **tables,
                f"decisions/{stage}": decisions,
                f"quarantine/{stage}": rejected_rows,
            }
        )
        release(decisions)
        self.tables.update({name: self.output.latest(name) for name in tables})
        return self._decisions(stage)
