"""Jobs that apply the amendment feed.

Each job publishes the changed tables as one new version of ``out_dir`` without modifying its inputs.
Each version is computed from the inputs and the full feed, so reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.functions.money import money
from innledger.functions.rules import is_valid
from innledger.operators import (
    billing,
    changes,
    keys,
    moves,
    payroll,
    postings,
    renames,
)
from innledger.operators.database import Database
from innledger.plans.inputs import SHIFT_TABLE_NAMES, load_clean_tables
from innledger.schema import (
    BOOKING,
    CLIENT,
    DINING,
    IS_SALARIED,
    PARENT_TABLES,
    ROOM,
    STAFF,
    TABLES,
    get_foreign_keys_to,
    with_ancestors,
)
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialize, materialize_all
from innledger.sources.tables import InputFolder

_NOT_APPLIED = f"outcome != '{changes.APPLIED}'"


def update_room_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each room's nightly rate from its latest valid change, by arrival order."""
    source = InputFolder(spark, data_dir).verify("room", "amendment")
    new_rates = changes.rate_changes(source["amendment"])
    room = changes.update_by_key(
        source["room"], new_rates, ROOM.key, "nightly_rate", "set"
    ).drop("changes")
    return OutputFolder(spark, out_dir).publish({"room": room}).latest("room")


def adjust_salaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each bonus and deduction exactly once to the salaries of valid staff."""
    source = InputFolder(spark, data_dir).verify("staff", "amendment")
    is_adjustable = F.expr(IS_SALARIED) & (
        source.has_posted("staff") or is_valid(STAFF)
    )
    adjustments = changes.salary_adjustments(source["amendment"])
    adjusted = changes.update_by_key(
        source["staff"].where(is_adjustable), adjustments, STAFF.key, "salary", "add"
    )
    adjusted = adjusted.withColumnRenamed("changes", "adjustments").drop("last_seq")
    staff = changes.append_rows(adjusted, source["staff"].where(~is_adjustable))
    stored = OutputFolder(spark, out_dir).publish({"staff": staff}).latest("staff")
    return stored.where("adjustments IS NOT NULL").select(
        *STAFF.key, "adjustments", "salary"
    )


def upsert_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert client corrections. Changes to unknown clients missing a first or last name are quarantined."""
    source = InputFolder(spark, data_dir).verify("client", "amendment")
    corrections = changes.get_table_changes(
        source["amendment"], CLIENT, "set", changes.CLIENT_DETAIL_COLUMNS
    )
    client = changes.upsert_clients(source["client"], corrections)
    unmatched = lookup(
        corrections.distinct(), client.select(*CLIENT.key), CLIENT.key, "left_anti"
    )
    return (
        OutputFolder(spark, out_dir)
        .publish({"client": client, "quarantine": unmatched})
        .latest("client")
    )


def merge_dining_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge updates and cancellations into the clean reservations and return the current reservation table."""
    source = InputFolder(spark, data_dir).verify("dining", "amendment")
    dining = materialize(source.kept("dining"))
    outcomes = changes.classify_changes(
        dining, source["amendment"], DINING, changes.MEAL_DETAIL_COLUMNS
    ).drop("row")
    tables = {
        "dining": changes.merge_changes(
            dining, outcomes, DINING, changes.MEAL_DETAIL_COLUMNS
        ),
        "quarantine": outcomes.where(_NOT_APPLIED),
    }
    return (
        OutputFolder(spark, out_dir)
        .publish(tables)
        .latest("dining")
        .drop("seq", "entered_at")
    )


def amend_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move admitted bookings to other dates or rooms, rejecting any move that would double-book a room."""
    source = InputFolder(spark, data_dir).verify(
        *with_ancestors("booking"), "amendment"
    )
    database = Database.load(source, ["booking"])
    booking, outcomes = moves.amend_bookings(
        database.stored("booking"), database.stored("room"), source["amendment"]
    )
    OutputFolder(spark, out_dir).publish(
        {"booking": booking, "quarantine": outcomes.where(_NOT_APPLIED)}
    )
    return outcomes.select("seq", "outcome", "start_date", "end_date", "room_no")


def audit_moved_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate moved bookings against the rules that a move skips: beds, parking spots and pricing."""
    source = InputFolder(spark, data_dir)
    database = Database.load(source, ["parking", "dining"])
    tables = {name: database.admitted(name) for name in billing.BILLING_TABLES}
    amended, _ = moves.amend_bookings(
        tables["booking"], tables["room"], source["amendment"]
    )
    return moves.audit_moved_stays(database.bills(), amended, tables)


def post_bill_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Post parking and dining updates and cancellations to each booking's stored ``extras``, and return the deltas."""
    source = InputFolder(spark, data_dir).verify(
        "booking", "parking", "dining", "amendment"
    )
    tables = materialize_all(load_clean_tables(source, "booking", "parking", "dining"))
    deltas = materialize(
        postings.compute_bill_deltas(**tables, amendment=source["amendment"])
    )
    opening_balances = billing.add_extras(**tables).withColumn(
        "extras", money("parking_charge + dining_charge")
    )
    extras = postings.apply_balance_deltas(
        opening_balances, deltas, BOOKING.key, "extras", compat
    )
    OutputFolder(spark, out_dir).publish({"extras": extras})
    return deltas


def post_pay_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Post re-rated, reassigned and cancelled shifts to each employee's stored ``pay``, and return the deltas."""
    source = InputFolder(spark, data_dir).verify(*SHIFT_TABLE_NAMES, "amendment")
    shifts = materialize_all(load_clean_tables(source, *SHIFT_TABLE_NAMES))
    deltas = materialize(postings.compute_pay_deltas(shifts, source["amendment"]))
    pay = postings.apply_balance_deltas(
        payroll.union_shifts_with_pay(shifts), deltas, STAFF.key, "pay", compat
    )
    OutputFolder(spark, out_dir).publish({"pay": pay})
    return deltas


def cascade_rekey_staff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade employee ID changes to staff records, roles, manager references and all shifts in one version."""
    return _cascade_rekey(spark, data_dir, out_dir, "staff")


def cascade_rekey_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update room, booking, offer and promotion keys, and cascade the changes to all referencing rows."""
    return _cascade_rekey(
        spark, data_dir, out_dir, "room", "booking", "discount", "promotion"
    )


def delete_unreferenced(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply delete requests to parent tables, blocking deletes of rows that are still referenced."""
    source = InputFolder(spark, data_dir).verify(*TABLES, "amendment")
    outcomes_by_table = {}
    for parent in PARENT_TABLES:
        requests = changes.get_table_changes(
            source["amendment"], parent, "delete"
        ).distinct()
        outcomes_by_table[parent.name] = keys.delete_unreferenced(
            source, parent, requests
        )
    outcomes_by_table = materialize_all(outcomes_by_table)
    remaining = {
        name: keys.apply_deletes(source[name], TABLES[name], df)
        for name, df in outcomes_by_table.items()
    }
    outcomes = union_all(
        df.withColumn("table_name", F.lit(name))
        for name, df in outcomes_by_table.items()
    )
    OutputFolder(spark, out_dir).publish(
        {**remaining, "blocked": outcomes.where("outcome = 'blocked'")}
    )
    return outcomes.select("seq", "table_name", "outcome", "children")


def resolve_client_rekeys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve chained and swapped client IDs to each client's final ID, and cascade it to their bookings."""
    source = InputFolder(spark, data_dir).verify("client", "booking", "amendment")
    final_ids = materialize(
        renames.resolve_client_rekeys(source["client"], source["amendment"])[0]
    )
    mapping = final_ids.selectExpr("client_id AS old_code", "final_id AS new_code")
    rekeyed, _ = keys.cascade_rekey(source, {"client": mapping})
    OutputFolder(spark, out_dir).publish(rekeyed)

    booking_counts = (
        source["booking"].groupBy("client_id").agg(F.count("*").alias("bookings"))
    )
    clients = (
        source["client"]
        .join(final_ids, "client_id", "left")
        .join(booking_counts, "client_id", "left")
    )
    return clients.selectExpr(
        "client_id", "coalesce(final_id, client_id) AS final_id", "renames", "bookings"
    ).fillna(0)


def _cascade_rekey(
    spark: SparkSession, data_dir: str, out_dir: str | None, *parents: str
) -> DataFrame:
    child_tables = {
        child.name for name in parents for child in get_foreign_keys_to(TABLES[name])
    }
    source = InputFolder(spark, data_dir).verify(
        *child_tables.union(parents), "amendment"
    )
    mappings = {
        name: keys.build_rekey_mapping(source[name], source["amendment"], TABLES[name])
        for name in parents
    }
    rekeyed, change_log = keys.cascade_rekey(source, materialize_all(mappings))
    OutputFolder(spark, out_dir).publish(rekeyed)
    return change_log
