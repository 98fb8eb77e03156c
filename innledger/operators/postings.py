"""Incremental bill and pay updates for inserted, updated or cancelled parking, dining and shift records.

Each change is posted as a ``delta``: the row's new amount minus its old amount. ``compat_delta``
follows the legacy rule instead, which posts the full new amount on every update and nothing on a
cancellation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.running import OrderedGroups, previous_non_null, running_sum
from innledger.functions.dates import nights
from innledger.functions.money import money, sum_money
from innledger.operators.billing import with_stay_dates
from innledger.operators.changes import APPLIED, classify_changes
from innledger.policy import SHIFT_HOURS, SHIFT_ROLE
from innledger.schema import BOOKING, DINING, PARKING, STAFF, TABLES, Table


def compute_bill_deltas(
    booking: DataFrame, parking: DataFrame, dining: DataFrame, amendment: DataFrame
) -> DataFrame:
    """Return the change count and both deltas for each booking with applied parking or dining amendments."""
    parking_changes = _get_applied_amendments(
        parking,
        amendment,
        PARKING,
        {"daily_rate": "price"},
        "property_id",
        "booking_id",
    )
    dining_aliases = {"seats": "quantity", "price_per_seat": "price"}
    dining_changes = _get_applied_amendments(
        dining, amendment, DINING, dining_aliases, "property_id", "row.booking_id"
    )
    # For parking rows, the quantity is the number of nights in the stay.
    applied = with_stay_dates(union_all([parking_changes, dining_changes]), booking)
    applied = applied.withColumn(
        "first_quantity", F.coalesce("first_quantity", nights())
    )
    change_history = _with_old_and_new_values(applied, ["quantity", "price"])
    new_amount_expr = "IF(op = 'set', quantity * price, 0)"
    return change_history.groupBy(*BOOKING.key).agg(
        F.count("*").alias("changes"),
        sum_money(f"{new_amount_expr} - old_quantity * old_price").alias("delta"),
        sum_money(new_amount_expr).alias("compat_delta"),
    )


def compute_pay_deltas(
    shift_tables: Mapping[str, DataFrame], amendment: DataFrame
) -> DataFrame:
    """Return both deltas for each employee assigned to a shift immediately before or after an applied amendment."""
    column_aliases = {"rate": "rate", "employee_id": "employee_id"}
    applied = union_all(
        _get_applied_amendments(
            df, amendment, TABLES[name], column_aliases
        ).withColumns(
            {"role": F.lit(SHIFT_ROLE[name]), "hours": F.lit(SHIFT_HOURS[name])}
        )
        for name, df in shift_tables.items()
    )
    unpivot_expr = """stack(2, old_employee_id, -old_rate * hours, false,
                             employee_id, rate * hours, true) AS (employee_id, amount, is_new)"""
    return (
        _with_old_and_new_values(applied, list(column_aliases))
        .selectExpr("role", "op", unpivot_expr)
        .where("op = 'set' OR NOT is_new")
        .groupBy(*STAFF.key)
        .agg(
            sum_money("amount").alias("delta"),
            sum_money("IF(is_new, amount, 0)").alias("compat_delta"),
        )
    )


def apply_balance_deltas(
    balances: DataFrame,
    deltas: DataFrame,
    account_key: Sequence[str],
    balance_col: str,
    compat: bool = False,
) -> DataFrame:
    """Add each account's deltas to its balance in ``balance_col``. Missing balances default to 0.

    Under both the current and legacy rules, the delta for an inserted row is its full amount.
    """
    postings = deltas.select(
        *account_key, F.col("compat_delta" if compat else "delta").alias(balance_col)
    )
    return (
        balances.select(*account_key, balance_col)
        .unionByName(postings)
        .groupBy(*account_key)
        .agg(sum_money(balance_col).alias(balance_col))
    )


def with_running_balance(
    postings: DataFrame,
    accounts: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a running ``balance``: the account's ``opening`` plus the cumulative ``amount`` through each posting."""
    running_totals = (
        OrderedGroups.of(postings, key, order_by)
        .with_columns(posted=running_sum("amount"))
        .rows
    )
    return lookup(running_totals, accounts, key, "inner").select(
        *postings.columns, money("opening + posted").alias("balance")
    )


def _get_applied_amendments(
    df: DataFrame,
    amendment: DataFrame,
    table: Table,
    column_aliases: Mapping[str, str],
    *extra_cols: str,
) -> DataFrame:
    """Return the applied amendments, with an ``item`` key that identifies the target row across tables.

    ``column_aliases`` maps updatable columns to output names; ``first_<name>`` holds the original value.
    """
    applied = classify_changes(df, amendment, table, list(column_aliases)).where(
        F.col("outcome") == APPLIED
    )
    new_values = (f"{column} AS {name}" for column, name in column_aliases.items())
    original_values = (
        f"row.{column} AS first_{name}" for column, name in column_aliases.items()
    )
    return applied.selectExpr(
        f"'{table.name} ' || row.seq AS item",
        "seq",
        "op",
        *new_values,
        *original_values,
        *extra_cols,
    )


def _with_old_and_new_values(applied: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill partial updates so ``old_<column>`` and ``<column>`` hold the values before and after each change."""
    history = OrderedGroups.of(applied, ["item"], ["seq"])
    filled = history.with_columns(
        **{f"patched_{name}": previous_non_null(name) for name in columns}
    ).rows
    with_old_values = filled.withColumns(
        {
            f"old_{name}": F.coalesce(f"patched_{name}", f"first_{name}")
            for name in columns
        }
    )
    return with_old_values.withColumns(
        {name: F.coalesce(name, f"old_{name}") for name in columns}
    )
