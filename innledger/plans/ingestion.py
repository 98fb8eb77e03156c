"""Jobs that ingest raw text rows from the intake feed.

Jobs that write rows are incremental: each run appends one version to ``out_dir`` with the feed rows
that no earlier run has processed. Use ``OutputFolder.appended`` to read a table across versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.distributed.groups import union_all
from innledger.operators import intake
from innledger.operators.admission import accepted, admit_batch, is_accepted
from innledger.operators.changes import renumber_after
from innledger.operators.database import Database
from innledger.operators.master_data import validate_new_clients
from innledger.schema import (
    BOOKING,
    CLIENT,
    DINING,
    INTAKE,
    TABLES,
    Table,
    get_ancestors,
    with_ancestors,
)
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialize
from innledger.sources.tables import InputFolder

_DECISIONS = "decisions"
_IS_READABLE = "outcome IN ('staged', 'invalid')"


def coerce_dining_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw reservation text to dates, times and numbers. Unparseable values become null."""
    parsed = intake.coerce_columns(
        intake.deduplicate_intake(InputFolder(spark, data_dir)["intake"], DINING),
        [DINING],
    )
    return parsed.select(*DINING.columns).drop("entered_at")


def ingest_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each text row and append it to ``staging/<table>``, or to ``quarantine`` with its raw fields."""
    source = InputFolder(spark, data_dir).verify("intake")
    output = OutputFolder(spark, out_dir)
    new_rows = _filter_unprocessed(
        intake.deduplicate_intake(source["intake"]), output, output.versions()
    )
    outcomes = materialize(intake.validate_rows(new_rows))
    tables = {
        f"staging/{name}": intake.get_staged_rows(outcomes, table)
        for name, table in TABLES.items()
    }
    tables["quarantine"] = intake.get_quarantined_rows(outcomes)
    tables[_DECISIONS] = outcomes.select("seq", "table_name", "outcome", "bad_column")
    return output.publish(tables).appended(_DECISIONS)


def append_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new clients to the stored ``client`` table, rejecting client IDs and offer codes already in use."""
    source = InputFolder(spark, data_dir).verify("client", "discount", "intake")
    output = OutputFolder(spark, out_dir)
    output.publish(
        {"client": source["client"].selectExpr("*", "bigint(NULL) AS source_seq")},
        version=0,
    )
    existing = output.appended("client")

    parsed, malformed = _parse_new_rows(source, CLIENT, output)
    outcomes = materialize(
        union_all(
            [
                validate_new_clients(parsed, existing, source.valid("discount")),
                malformed,
            ]
        )
    )
    new_clients = accepted(outcomes).selectExpr(*CLIENT.columns, "seq AS source_seq")
    output.publish(
        {
            "client": new_clients,
            "quarantine": _get_quarantined_rows(outcomes),
            _DECISIONS: outcomes.select("seq", "outcome"),
        }
    )
    return output.appended("client")


def admit_booking_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate new bookings against the stored, append-only ``booking`` table, and price the accepted ones.

    The first run initializes that table from the raw bookings. Appended rows are numbered after its highest
    ``seq`` and retain their feed sequence number as ``source_seq``.
    """
    source = InputFolder(spark, data_dir).verify(*with_ancestors("booking"), "intake")
    output = OutputFolder(spark, out_dir)
    if output.has(0):
        database = Database.load(source, get_ancestors("booking"))
    else:
        database = Database.load(source, ["booking"])
        output.publish(
            {
                "booking": database.stored("booking").selectExpr(
                    "*", "bigint(NULL) AS source_seq"
                )
            }
        )
    parents = {name: database.admitted(name) for name in get_ancestors("booking")}

    parsed, malformed = _parse_new_rows(source, BOOKING, output)
    existing = output.appended("booking")
    outcomes = materialize(
        union_all([admit_batch(parsed, BOOKING, parents, existing), malformed])
    )
    new_bookings = accepted(outcomes).withColumn("total", F.col("room_charge"))
    tables = {
        "booking": renumber_after(existing, new_bookings.select(*BOOKING.columns)),
        "quarantine": _get_quarantined_rows(outcomes),
        _DECISIONS: outcomes.select("seq", "property_id", "outcome", "room_charge"),
    }
    return output.publish(tables).appended(
        _DECISIONS, _list_incremental_versions(output)
    )


def _list_incremental_versions(output: OutputFolder) -> list[int]:
    """Return the versions appended after version 0, the initial snapshot taken before ingesting the feed."""
    return output.versions()[1:]


def _filter_unprocessed(
    df: DataFrame, output: OutputFolder, versions: list[int]
) -> DataFrame:
    return (
        df.join(output.appended(_DECISIONS, versions), "seq", "left_anti")
        if versions
        else df
    )


def _parse_new_rows(
    source: InputFolder, table: Table, output: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Split a table's unprocessed feed rows into parsed rows and malformed rows with the outcome ``unreadable``."""
    new_rows = _filter_unprocessed(
        intake.deduplicate_intake(source["intake"], table),
        output,
        _list_incremental_versions(output),
    )
    outcomes = materialize(intake.validate_rows(new_rows, [table]).drop("bad_column"))
    malformed = outcomes.where(f"NOT {_IS_READABLE}").withColumn(
        "outcome", F.lit("unreadable")
    )
    return outcomes.where(_IS_READABLE).drop("outcome"), malformed


def _get_quarantined_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~is_accepted()).select(*INTAKE.columns, "outcome")
