"""Pipeline stages that apply the intake and amendment feeds to a stored database.

Each stage takes the ten stored tables, which satisfy all constraints, and a batch of feed rows. It
returns the updated tables, which still satisfy them, and the ``seq`` and ``outcome`` of each processed
feed row. Totals and salaries are unbounded, and stays are never repriced.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.concurrency import run_in_order, run_together
from innledger.distributed.groups import lookup, union_all
from innledger.distributed.sieve import bloom_prefilter, bloom_split
from innledger.functions.rules import key_text, range_rules
from innledger.operators import changes, keys, moves, postings, renames, updates
from innledger.operators.admission import ADMITTED, AMOUNTS, accepted, admit_batch
from innledger.operators.changes import APPLIED
from innledger.operators.master_data import admit_master_rows, append_admitted_rows
from innledger.policy import SHIFT_ROLE
from innledger.schema import (
    BOOKING,
    DINING,
    IS_SALARIED,
    PARENT_TABLES,
    PARKING,
    ROOM,
    STAFF,
    TABLES,
    Table,
    get_ancestors,
)
from innledger.sources.scratch import materialize, materialize_all

Tables = Mapping[str, DataFrame]
Result = tuple[dict[str, DataFrame], DataFrame]

IS_REJECTED = f"outcome NOT IN ('{ADMITTED}', '{APPLIED}', '{updates.DELETED}')"

_BALANCE_COLUMNS = {BOOKING: "total", STAFF: "salary"}


def admit_staged(tables: Tables, staged: Tables) -> Result:
    """Admit validated rows into all ten tables in global ``seq`` order and post their amounts.

    A row can only reference a parent that precedes it. Admitted requests are appended with a ``seq`` above the
    stored maximum. Their outcomes include the ``amount`` and the running ``balance`` of the bill or salary.
    """

    def validate_table(name: str, validated: Tables) -> DataFrame:
        parents = {
            parent: append_admitted_rows(tables[parent], validated[parent])
            for parent in get_ancestors(name)
        }
        if TABLES[name].is_request:
            return materialize(
                admit_batch(staged[name], TABLES[name], parents, tables[name])
            )
        return materialize(
            admit_master_rows(
                staged[name], TABLES[name], {**parents, name: tables[name]}
            )
        )

    validated = run_in_order(
        {name: get_ancestors(name) for name in TABLES}, validate_table
    )

    def append_new_rows(name: str) -> DataFrame:
        # A new booking starts with a zero total; its room charge is posted like any other amount.
        new_rows = (
            accepted(validated[name])
            .withColumn("total", F.expr("0BD"))
            .select(*TABLES[name].columns)
        )
        return changes.append_rows(
            tables[name],
            (
                changes.renumber_after(tables[name], new_rows)
                if name in AMOUNTS
                else new_rows
            ),
        )

    updated = dict(
        zip(TABLES, run_together(partial(append_new_rows, name) for name in TABLES))
    )
    amounts = {
        name: accepted(validated[name]).withColumnRenamed(column, "amount")
        for name, column in AMOUNTS.items()
    }
    line_items = {
        BOOKING: union_all(
            df for name, df in amounts.items() if name not in SHIFT_ROLE
        ),
        STAFF: union_all(
            amounts[name].withColumn("role", F.lit(role))
            for name, role in SHIFT_ROLE.items()
        ),
    }
    entries, accounts = [], []
    for table, column in _BALANCE_COLUMNS.items():
        account = key_text([repr(table.name), *table.key]).alias("account")
        entries.append(line_items[table].select("seq", account, "amount"))
        candidates = bloom_prefilter(
            updated[table.name], line_items[table].select(*table.key)
        )
        accounts.append(candidates.select(account, F.col(column).alias("opening")))
        updated[table.name] = _post(updated[table.name], table, line_items[table])
    balances = postings.with_running_balance(
        union_all(entries), union_all(accounts), ["account"], ["seq"]
    )
    outcomes = union_all(
        df.selectExpr("seq", f"'{name}' AS table_name", "outcome")
        for name, df in validated.items()
    )
    return updated, outcomes.join(balances.drop("account"), "seq", "left")


def update_room_rates(tables: Tables, amendment: DataFrame) -> Result:
    """Update each room to its latest valid nightly rate."""
    room = tables[ROOM.name]
    requests = changes.get_table_changes(
        amendment, ROOM, "set", ["nightly_rate"]
    ).distinct()
    outcomes = _resolve_outcomes_by_key(
        requests, room, ROOM, range_rules(ROOM)["nightly_rate"]
    )
    updated = changes.update_by_key(
        room, changes.rate_changes(amendment), ROOM.key, "nightly_rate", "set"
    )
    return {ROOM.name: updated.select(*room.columns)}, outcomes


def amend_clients(tables: Tables, amendment: DataFrame) -> Result:
    """Update client names and offers."""
    client, outcomes = updates.amend_clients(
        tables["client"], tables["discount"], amendment
    )
    return {"client": client}, outcomes


def adjust_salaries(tables: Tables, amendment: DataFrame) -> Result:
    """Apply bonuses and deductions to the salaries of managers, cleaners and receptionists."""
    staff = tables[STAFF.name]
    requests = changes.salary_adjustments(amendment)
    outcomes = _resolve_outcomes_by_key(
        requests, staff.where(IS_SALARIED), STAFF, "salary IS NOT NULL"
    )
    return {
        STAFF.name: _post(
            staff,
            STAFF,
            requests.where(IS_SALARIED).withColumnRenamed("salary", "amount"),
        )
    }, outcomes


def post_bill_changes(tables: Tables, amendment: DataFrame) -> Result:
    """Apply parking and dining updates and cancellations, and post the deltas to the affected bills."""
    update_columns = {PARKING: ["daily_rate"], DINING: changes.MEAL_DETAIL_COLUMNS}
    candidates, unaffected = changes.split_amendment_candidates(
        tables, amendment, {table: table.key for table in update_columns}
    )
    classified = materialize_all(
        {
            table.name: changes.classify_changes(
                candidates[table.name], amendment, table, update_columns[table]
            )
            for table in update_columns
        }
    )
    merged = {
        table.name: changes.merge_changes(
            candidates[table.name], classified[table.name], table, columns
        ).drop("updates")
        for table, columns in update_columns.items()
    }
    merged = {name: df.unionByName(unaffected[name]) for name, df in merged.items()}
    candidate_bookings = bloom_prefilter(
        tables["booking"],
        union_all(df.select(*BOOKING.key) for df in candidates.values()),
    )
    deltas = materialize(
        postings.compute_bill_deltas(
            candidate_bookings, candidates["parking"], candidates["dining"], amendment
        )
    )
    merged[BOOKING.name] = _post(
        tables["booking"],
        BOOKING,
        deltas.selectExpr("*", "delta AS amount", "0 AS seq"),
    )
    return merged, union_all(df.select("seq", "outcome") for df in classified.values())


def amend_bookings(tables: Tables, amendment: DataFrame) -> Result:
    """Move bookings to other dates or rooms."""
    booking, outcomes = moves.amend_bookings(
        tables["booking"], tables["room"], amendment
    )
    return {"booking": booking}, outcomes


def delete_unreferenced(tables: Tables, amendment: DataFrame) -> Result:
    """Apply delete requests to parent rows that no foreign key references."""
    requests = {
        parent: changes.get_table_changes(amendment, parent, "delete").distinct()
        for parent in PARENT_TABLES
    }
    outcomes = materialize_all(
        {
            parent.name: keys.delete_unreferenced(tables, parent, requests[parent])
            for parent in requests
        }
    )
    remaining = {
        name: keys.apply_deletes(tables[name], TABLES[name], df)
        for name, df in outcomes.items()
    }
    return remaining, union_all(
        df.select("seq", "outcome", "children") for df in outcomes.values()
    )


def cascade_rekey(
    parents: tuple[str, ...], tables: Tables, amendment: DataFrame
) -> Result:
    """Apply key changes to ``parents`` and cascade them to all referencing rows."""
    mappings = materialize_all(
        {
            name: keys.build_rekey_mapping(tables[name], amendment, TABLES[name])
            for name in parents
        }
    )
    applied = union_all(mapping.select("seq") for mapping in mappings.values())
    return keys.cascade_rekey(tables, mappings)[0], _resolve_rekey_outcomes(
        amendment, parents, applied
    )


def resolve_client_rekeys(tables: Tables, amendment: DataFrame) -> Result:
    """Resolve chained and swapped client ID changes, and cascade each client's final ID to their bookings."""
    rekeyed, applied = renames.resolve_client_rekeys(tables["client"], amendment)
    mapping = materialize(
        rekeyed.selectExpr("client_id AS old_code", "final_id AS new_code")
    )
    return keys.cascade_rekey(tables, {"client": mapping})[0], _resolve_rekey_outcomes(
        amendment, ("client",), applied
    )


# Listed in execution order. Key changes run last so that all other amendments refer to the original keys.
AMENDMENT_STAGES: dict[str, Callable[[Tables, DataFrame], Result]] = {
    "update_room_rates": update_room_rates,
    "amend_clients": amend_clients,
    "amend_shifts": updates.amend_shifts,
    "adjust_salaries": adjust_salaries,
    "post_bill_changes": post_bill_changes,
    "amend_bookings": amend_bookings,
    "delete_unreferenced": delete_unreferenced,
    "cascade_rekey_staff": partial(cascade_rekey, ("staff",)),
    "cascade_rekey_parents": partial(
        cascade_rekey, ("room", "booking", "discount", "promotion")
    ),
    "resolve_client_rekeys": resolve_client_rekeys,
}


def _post(df: DataFrame, table: Table, line_items: DataFrame) -> DataFrame:
    """Add each line item's ``amount`` to the total or salary of the row with the matching key."""
    amounts = line_items.select(
        "seq", *table.key, F.col("amount").alias(_BALANCE_COLUMNS[table])
    )
    candidates, unaffected = bloom_split(df, amounts.select(*table.key))
    updated = changes.update_by_key(
        candidates, amounts, table.key, _BALANCE_COLUMNS[table], "add"
    )
    return updated.select(*df.columns).unionByName(unaffected)


def _resolve_outcomes_by_key(
    requests: DataFrame, target_df: DataFrame, table: Table, valid_condition: str
) -> DataFrame:
    outcome = f"CASE WHEN found IS NULL THEN 'no_target' WHEN {valid_condition} THEN '{APPLIED}' ELSE 'invalid' END"
    joined = lookup(
        requests, target_df.selectExpr(*table.key, "true AS found"), table.key
    )
    return joined.selectExpr("seq", f"{outcome} AS outcome")


def _resolve_rekey_outcomes(
    amendment: DataFrame, parents: tuple[str, ...], applied: DataFrame
) -> DataFrame:
    requests = (
        amendment.where("op = 'rekey'")
        .where(F.col("table_name").isin(*parents))
        .select("seq")
        .distinct()
    )
    return requests.join(
        applied.withColumn("outcome", F.lit(APPLIED)), "seq", "left"
    ).fillna("skipped")
