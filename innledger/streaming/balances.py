"""Running balances for bills and salaries. Requests must arrive in ``seq`` order across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import union_all
from innledger.functions.dates import nights
from innledger.functions.money import money
from innledger.functions.rules import is_valid, key_text
from innledger.operators.billing import meal_charge
from innledger.operators.payroll import union_shifts_with_pay
from innledger.schema import BOOKING, DINING, PARKING, SHIFT_TABLES, STAFF, Table
from innledger.sources.output import OutputFolder
from innledger.streaming.arrivals import deduplicate_by_first_arrival
from innledger.streaming.keyed_table import KeyedTable
from innledger.streaming.runner import Flow


def stream_balances(
    postings: DataFrame, accounts: DataFrame, table: KeyedTable, balance_col: str
) -> Flow:
    """Maintain each account's ``postings`` count and balance, deduplicating postings by ``item``.

    A posting adds its ``amount`` plus its ``rate`` times the account's ``units``. ``accounts`` is also a stream,
    in which the row with the lowest ``seq`` sets the units and the ``opening`` balance. These aggregates live
    in per-account state, so a batch reads no table and writes only the accounts that changed.
    """
    # Postings have their seq dropped, so min_by ignores them. A FILTER would be optimized away in a batch without accounts.
    account_aggs = (F.min_by(name, "seq").alias(name) for name in ("opening", "units"))
    posting_aggs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("amount", "rate")
    )
    updated_balances = (
        union_all(
            [deduplicate_by_first_arrival(postings, ["item"]).drop("seq"), accounts]
        )
        .groupBy(*table.key)
        .agg(F.count("item").alias("postings"), *account_aggs, *posting_aggs)
        .where("postings > 0 AND units IS NOT NULL")
        .select(
            *table.key,
            "postings",
            money("opening + amount + rate * units").alias(balance_col),
        )
    )
    return Flow(updated_balances, table.output, table.upsert, table.read)


def bill_balances(
    parking: DataFrame, dining: DataFrame, booking: DataFrame, output: OutputFolder
) -> Flow:
    """Maintain each booking's parking and dining ``balance``. Nights come from the first valid booking per key."""
    account_key = list(BOOKING.key)
    stays = booking.where(is_valid(BOOKING)).select(
        "seq", *account_key, F.lit(0).alias("opening"), nights().alias("units")
    )
    parking_postings = _get_valid_items(parking, PARKING).selectExpr(
        "item", "seq", *account_key, "daily_rate AS rate"
    )
    dining_postings = _get_valid_items(dining, DINING).select(
        "item", "seq", *account_key, meal_charge().alias("amount")
    )
    return stream_balances(
        union_all([parking_postings, dining_postings]),
        stays,
        KeyedTable(output, "balances", account_key),
        "balance",
    )


def pay_balances(
    reception_shift: DataFrame,
    cleaning_shift: DataFrame,
    staff: DataFrame,
    output: OutputFolder,
) -> Flow:
    """Maintain the ``salary`` of each employee with a shift. Opening balances come from valid ``staff`` rows."""
    account_key = list(STAFF.key)
    streams = zip(SHIFT_TABLES, (reception_shift, cleaning_shift))
    shifts = union_shifts_with_pay(
        {table.name: _get_valid_items(stream, table) for table, stream in streams}
    )
    postings = shifts.selectExpr(
        "item", "seq", *account_key, "pay AS amount", "0 AS rate"
    )
    employees = staff.where(is_valid(STAFF)).selectExpr(
        "0L AS seq", *account_key, "salary AS opening", "0 AS units"
    )
    return stream_balances(
        postings, employees, KeyedTable(output, "salaries", account_key), "salary"
    )


def _get_valid_items(stream: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows with an ``item`` column holding the row's key qualified by its table name."""
    return stream.where(is_valid(table)).withColumn(
        "item", key_text([*table.key, repr(table.name)])
    )
