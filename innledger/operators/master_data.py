"""Validate master data to determine which staff, offers, clients, rooms and promotions are stored."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.first_come import AdmissionConstraints, admit_first_come
from innledger.distributed.groups import lookup, union_all
from innledger.functions.rules import is_valid
from innledger.operators.integrity import (
    STORED_SINCE_COLUMN,
    select_parent_columns,
    follow_links,
)
from innledger.schema import CLIENT, DISCOUNT, STAFF, TABLES, IS_SHIFT_WORKER, Table
from innledger.sources.scratch import materialize

STORED = "stored"

_NEW_CLIENT_CONSTRAINTS = AdmissionConstraints(
    scope=("rivals",), quotas={"client_id": 1, "offer_claim": 1}
)


def validate_master_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Add an ``outcome`` to each row of a master table: invalid, orphan, offer_taken or stored.

    Rejections cascade, so a row whose parent was rejected is an orphan.
    """
    if name == STAFF.name:
        return _validate_staff(tables[name])
    if name == CLIENT.name:
        return _validate_clients(tables[name], tables[DISCOUNT.name])
    return tables[name].withColumn(
        "outcome", F.when(is_valid(TABLES[name]), STORED).otherwise("invalid")
    )


def validate_new_clients(
    incoming: DataFrame, client: DataFrame, discount: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to new client rows, processed in ``seq`` order: invalid, orphan, in_use or stored.

    A code or an offer is in use if it appears in ``client`` or an earlier stored row. ``discount`` holds
    the offers that may be referenced.
    """
    joined = follow_links(
        incoming, CLIENT, {DISCOUNT.name: discount.select(*DISCOUNT.key)}
    )
    validated = joined.select(
        *incoming.columns, _rejection_reason(CLIENT).alias("refusal")
    )
    accepted = _resolve_client_conflicts(validated.where("refusal IS NULL"), client)
    outcomes = validated.join(
        accepted.selectExpr("seq", f"'{STORED}' AS success"), "seq", "left"
    )
    return outcomes.selectExpr(
        *incoming.columns, "coalesce(refusal, success, 'in_use') AS outcome"
    )


def admit_master_rows(
    incoming: DataFrame, table: Table, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Classify valid new rows of a master table in ``seq`` order as duplicate, orphan, offer_taken or admitted.

    ``tables`` holds the table's stored rows and its parents, in the format ``follow_links`` expects.
    """
    if table is not STAFF:
        return _admit_in_order(incoming, table, tables[table.name], tables)
    # The staff table is self-referencing, so process employee records first, then managers, then shift workers.
    outcomes, parent_staff = [], tables[STAFF.name]
    for role_filter in ("role = 'employee'", "role = 'manager'", IS_SHIFT_WORKER):
        outcomes.append(
            materialize(
                _admit_in_order(
                    incoming.where(role_filter),
                    STAFF,
                    tables["staff"],
                    {"staff": parent_staff},
                )
            )
        )
        parent_staff = append_admitted_rows(parent_staff, outcomes[-1])
    return union_all(outcomes)


def append_admitted_rows(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union stored and admitted rows into a ``follow_links`` parent. Admitted rows are visible after their ``seq``."""
    return union_all(
        [
            stored,
            outcomes.where("outcome = 'admitted'").withColumn(
                STORED_SINCE_COLUMN, F.col("seq")
            ),
        ]
    )


def _admit_in_order(
    incoming: DataFrame,
    table: Table,
    stored: DataFrame,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    parents = {
        fk.parent: select_parent_columns(tables[fk.parent], *TABLES[fk.parent].key)
        for fk in table.links
    }
    rows = lookup(
        follow_links(incoming, table, parents),
        stored.selectExpr(*table.key, "true AS known"),
        table.key,
    )
    candidates = rows.where("known IS NULL AND NOT orphan")
    eligible = (
        _resolve_client_conflicts(candidates, stored) if table is CLIENT else candidates
    )
    first_seq_by_key = eligible.groupBy(*table.key).agg(F.min("seq").alias("holder"))
    outcome = """CASE WHEN known OR holder < seq THEN 'duplicate' WHEN orphan THEN 'orphan'
                      WHEN holder = seq THEN 'admitted' ELSE 'offer_taken' END"""
    return lookup(rows, first_seq_by_key, table.key).selectExpr(
        *incoming.columns, f"{outcome} AS outcome"
    )


def _resolve_client_conflicts(incoming: DataFrame, client: DataFrame) -> DataFrame:
    """Return ``seq`` and ``client_id`` of new clients whose code and offer no stored or earlier admitted client has."""
    candidates = lookup(
        incoming, client.select("client_id"), ["client_id"], "left_anti"
    )
    candidates = lookup(
        candidates,
        client.select("offer_code").dropna().distinct(),
        ["offer_code"],
        "left_anti",
    )
    # Group rows transitively by shared codes and offers. A null offer never conflicts with another client's.
    offer_claim = (
        "coalesce('offer ' || offer_code, 'no offer ' || client_id) AS offer_claim"
    )
    claims = materialize(candidates.selectExpr("seq", "client_id", offer_claim))
    scoped = lookup(
        claims, group_conflicting_clients(claims, "offer_claim"), ["client_id"]
    )
    scoped = materialize(scoped.withColumn("rivals", F.coalesce("rivals", "client_id")))
    return admit_first_come(scoped, _NEW_CLIENT_CONSTRAINTS).select("seq", "client_id")


def group_conflicting_clients(claims: DataFrame, offer_column: str) -> DataFrame:
    """Map each ``client_id`` that shares an offer with another client to its connected component, ``rivals``."""
    min_client_by_offer = claims.groupBy(offer_column).agg(
        F.min("client_id").alias("b")
    )
    edges = lookup(claims, min_client_by_offer, [offer_column], "inner").selectExpr(
        "client_id AS a", "b"
    )
    return connected_components(edges).selectExpr(
        "node AS client_id", "component AS rivals"
    )


def _rejection_reason(table: Table) -> Column:
    return F.when(~is_valid(table), "invalid").when(F.col("orphan"), "orphan")


def _validate_staff(staff: DataFrame) -> DataFrame:
    valid_keys = staff.where(is_valid(STAFF)).select(*STAFF.key)
    employees = valid_keys.where("role = 'employee'")
    managers = valid_keys.where("role = 'manager'").join(
        employees, "employee_id", "left_semi"
    )
    joined = follow_links(staff, STAFF, {STAFF.name: employees.unionByName(managers)})
    return joined.select(
        *staff.columns, _rejection_reason(STAFF).otherwise(STORED).alias("outcome")
    )


def _validate_clients(client: DataFrame, discount: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each client. A shared offer is assigned only to the valid client with the lowest code."""
    offers = discount.where(is_valid(DISCOUNT)).select(*DISCOUNT.key)
    offer_holders = (
        client.where(is_valid(CLIENT))
        .groupBy("offer_code")
        .agg(F.min("client_id").alias("holder"))
    )
    joined = follow_links(
        client, CLIENT, {DISCOUNT.name: offer_holders.join(offers, "offer_code")}
    )
    outcome = (
        _rejection_reason(CLIENT)
        .when(F.expr("holder != client_id"), "offer_taken")
        .otherwise(STORED)
    )
    return joined.select(*client.columns, outcome.alias("outcome"))
