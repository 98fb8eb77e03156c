"""Apply changes to stored shifts and clients in arrival order, enforcing the admission rules.

A rejected change has no effect. Quota or offers released by one change are available to later changes.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.running import OrderedGroups, previous_non_null
from innledger.distributed.waves import apply_in_order
from innledger.operators.changes import (
    APPLIED,
    CLIENT_DETAIL_COLUMNS,
    get_table_changes,
    merge_changes,
    split_amendment_candidates,
    update_by_key,
)
from innledger.operators.master_data import group_conflicting_clients
from innledger.operators.postings import with_running_balance
from innledger.policy import SHIFT_HOURS, SHIFT_ROLE, MAX_SHIFTS_PER_DAY
from innledger.schema import CLIENT, SHIFT_TABLES, STAFF, Table
from innledger.sources.scratch import materialize

DELETED = "deleted"

_DAY_KEY = ["table_name", "property_id", "shift_date"]
_SHIFT_KEY = [*_DAY_KEY, "post"]
_SHIFT_VALUE_COLUMNS = ("rate", "employee_id")


def amend_shifts(
    tables: Mapping[str, DataFrame], amendment: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply shift reassignments, rate changes and cancellations, and adjust the affected salaries.

    Returns the updated shift and staff tables, and each set or delete with its ``outcome`` (no_target, deleted,
    invalid, orphan, over_quota or applied), the resulting assignee, and that employee's ``salary`` after the change.
    """
    staff = tables[STAFF.name]
    # Quotas are daily, so only days referenced by a change need processing.
    candidates, unaffected = split_amendment_candidates(
        tables, amendment, dict.fromkeys(SHIFT_TABLES, _DAY_KEY[1:])
    )
    shifts = union_all(
        _normalize_shifts(candidates[table.name], table) for table in SHIFT_TABLES
    )
    changes = union_all(
        _normalize_shifts(
            get_table_changes(amendment, table, columns=_SHIFT_VALUE_COLUMNS),
            table,
            "seq",
            "op",
        )
        for table in SHIFT_TABLES
    )
    changes = changes.where("op IN ('set', 'delete')").distinct()
    changes = lookup(
        changes, staff.selectExpr(*STAFF.key, "true AS is_staff"), STAFF.key
    )
    changes = materialize(
        lookup(
            changes, shifts.selectExpr(*_SHIFT_KEY, "true AS has_target"), _SHIFT_KEY
        )
    )
    null_columns = (
        "string(NULL) AS outcome",
        "string(NULL) AS old_employee_id",
        "CAST(NULL AS decimal(4,2)) AS old_rate",
    )
    matched_changes = changes.where("has_target").selectExpr("*", *null_columns)
    shifts, outcomes = apply_in_order(
        shifts,
        matched_changes,
        _DAY_KEY,
        lambda rows: rows.select(*_SHIFT_KEY),
        _apply_daily_amendments,
        _with_shift_counts,
    )

    # Each change reverses the old pay and credits the new pay. For a rejected change, the two net to zero.
    postings_expr = f"""stack(2, 0, old_employee_id, -old_rate * hours,
                         1, employee_id, IF(outcome = '{DELETED}', 0, rate * hours)) AS (side, employee_id, amount)"""
    postings = outcomes.where("outcome != 'no_target'").selectExpr(
        "seq", "outcome", "role", postings_expr
    )
    accounts = staff.selectExpr(*STAFF.key, "salary AS opening")
    results = with_running_balance(
        postings, accounts, STAFF.key, ["seq", "side"]
    ).where("side = 1")
    results = changes.select("seq", "table_name").join(results, "seq", "left")

    salaries = update_by_key(
        staff,
        postings.withColumnRenamed("amount", "salary"),
        STAFF.key,
        "salary",
        "add",
    )
    amended = {
        table.name: _with_current_assignees(
            candidates[table.name], table, shifts
        ).unionByName(unaffected[table.name])
        for table in SHIFT_TABLES
    }
    return amended | {STAFF.name: salaries.select(*staff.columns)}, results.selectExpr(
        "seq",
        "table_name",
        "nvl(outcome, 'no_target') AS outcome",
        "employee_id",
        "balance AS salary",
    )


def amend_clients(
    client: DataFrame, discount: DataFrame, amendment: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update client names and offers, rejecting offer codes that are unknown or assigned to another client.

    Returns the updated clients, and each change with its ``outcome`` (no_target, orphan, offer_taken or applied)
    and the client's details immediately after it. Only offer changes depend on each other, and only within
    a connected component of clients linked by offer codes.
    """
    changes = get_table_changes(
        amendment, CLIENT, "set", CLIENT_DETAIL_COLUMNS
    ).distinct()
    changes = lookup(
        changes,
        client.select("client_id", F.struct(*CLIENT_DETAIL_COLUMNS).alias("first")),
        CLIENT.key,
    )
    changes = lookup(
        changes, discount.selectExpr("offer_code", "true AS is_offer"), ["offer_code"]
    )
    outcome_expr = f"""CASE WHEN first IS NULL THEN 'no_target' WHEN offer_code IS NULL THEN '{APPLIED}'
                       WHEN is_offer IS NULL THEN 'orphan' END"""
    changes = materialize(changes.withColumn("outcome", F.expr(outcome_expr)))

    offer_changes = changes.where("outcome IS NULL").select(
        "seq", "client_id", "offer_code"
    )
    affected_clients = lookup(
        client, offer_changes.select("client_id").distinct(), CLIENT.key, "left_semi"
    ).select(*offer_changes.columns[1:])
    unchanged_offers = client.join(affected_clients, "client_id", "left_anti").select(
        "offer_code"
    )
    conflict_groups = group_conflicting_clients(
        union_all([offer_changes, affected_clients]), "offer_code"
    )
    affected_clients, offer_changes = (
        lookup(df, conflict_groups, CLIENT.key).withColumn(
            "rivals", F.coalesce("rivals", "client_id")
        )
        for df in (affected_clients, offer_changes)
    )

    def with_offer_held_flag(rows: DataFrame, resting: DataFrame) -> DataFrame:
        held_offers = union_all([unchanged_offers, resting]).selectExpr(
            "offer_code", "true AS is_held"
        )
        return lookup(rows, held_offers, ["offer_code"])

    _, applied_changes = apply_in_order(
        affected_clients,
        materialize(offer_changes),
        ["rivals"],
        lambda rows: rows.select("client_id"),
        _reassign_offers,
        with_offer_held_flag,
    )
    outcomes = changes.join(
        applied_changes.selectExpr("seq", f"'{APPLIED}' AS success"), "seq", "left"
    )
    outcomes = outcomes.withColumn(
        "outcome", F.expr("coalesce(outcome, success, 'offer_taken')")
    )
    outcomes = outcomes.withColumns(
        {
            name: F.when(F.col("outcome") == APPLIED, F.col(name))
            for name in CLIENT_DETAIL_COLUMNS
        }
    )
    history = OrderedGroups.of(outcomes.where("first IS NOT NULL"), CLIENT.key, ["seq"])
    with_previous = history.with_columns(
        **{f"last_{name}": previous_non_null(name) for name in CLIENT_DETAIL_COLUMNS}
    ).rows
    filled_columns = (
        F.coalesce(name, f"last_{name}", f"first.{name}").alias(name)
        for name in CLIENT_DETAIL_COLUMNS
    )
    base_columns = ["seq", "client_id", "outcome"]
    results = union_all(
        [
            with_previous.select(*base_columns, *filled_columns),
            changes.where("first IS NULL").select(*base_columns),
        ]
    )
    return (
        merge_changes(client, history.rows, CLIENT, CLIENT_DETAIL_COLUMNS).drop(
            "updates"
        ),
        results,
    )


def _normalize_shifts(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Project shifts or their changes onto a schema common to both tables, with the slot or room as ``post``."""
    name = table.name
    literals = (
        f"'{name}' AS table_name",
        f"'{SHIFT_ROLE[name]}' AS role",
        f"{SHIFT_HOURS[name]} AS hours",
    )
    return rows.selectExpr(
        *literals,
        *table.key[:2],
        f"string({table.key[2]}) AS post",
        *_SHIFT_VALUE_COLUMNS,
        *extra_columns,
    )


def _with_current_assignees(
    rows: DataFrame, table: Table, shifts: DataFrame
) -> DataFrame:
    keyed_rows = rows.drop(*_SHIFT_VALUE_COLUMNS).selectExpr(
        "*", f"string({table.key[2]}) AS post"
    )
    return keyed_rows.join(
        shifts.where(F.col("table_name") == table.name), _SHIFT_KEY[1:]
    ).select(*rows.columns)


def _with_shift_counts(rows: DataFrame, resting: DataFrame) -> DataFrame:
    """Add ``load``, the number of unchanged shifts (``resting``) that each row's employee has on that day."""
    join_key = [*_DAY_KEY, "employee_id"]
    return lookup(
        rows, resting.groupBy(*join_key).agg(F.count("*").alias("load")), join_key
    ).fillna(0, ["load"])


def _apply_daily_amendments(rows: Iterator) -> Iterator:
    shifts, shift_counts = {}, Counter()
    for row in rows:
        if row.seq is None:
            shifts[row.post] = row
            shift_counts[row.employee_id] += 1
            continue
        if row.post not in shifts:
            yield row._replace(outcome="no_target")
            continue
        old = new = shifts.pop(row.post)
        shift_counts[old.employee_id] -= 1
        if (outcome := _get_shift_outcome(row, shift_counts)) == APPLIED:
            new = old._replace(
                **{
                    name: getattr(row, name)
                    for name in _SHIFT_VALUE_COLUMNS
                    if getattr(row, name) is not None
                }
            )
        if outcome != DELETED:
            shifts[row.post] = new
            shift_counts[new.employee_id] += 1
        old_values = {"old_employee_id": old.employee_id, "old_rate": old.rate}
        yield row._replace(
            outcome=outcome, employee_id=new.employee_id, rate=new.rate, **old_values
        )
    yield from shifts.values()


def _get_shift_outcome(change, shift_counts: Counter) -> str:
    if change.op == "delete":
        return DELETED
    if (change.rate or 0) < 0:
        return "invalid"
    if change.employee_id is None:
        return APPLIED
    if not change.is_staff:
        return "orphan"
    return (
        "over_quota"
        if change.load + shift_counts[change.employee_id]
        >= MAX_SHIFTS_PER_DAY[change.table_name]
        else APPLIED
    )


def _reassign_offers(rows: Iterator) -> Iterator:
    """Yield only the offer changes that succeed, followed by the final state of each client."""
    clients, client_by_offer = {}, {}
    for row in rows:
        if row.seq is None:
            clients[row.client_id], client_by_offer[row.offer_code] = row, row.client_id
        elif (
            not row.is_held
            and client_by_offer.get(row.offer_code, row.client_id) == row.client_id
        ):
            client_by_offer.pop(clients[row.client_id].offer_code, None)
            clients[row.client_id] = clients[row.client_id]._replace(
                offer_code=row.offer_code
            )
            client_by_offer[row.offer_code] = row.client_id
            yield row
    yield from clients.values()
