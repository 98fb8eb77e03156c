"""Billing jobs over a snapshot of the clean rows. Overlaps and capacity are not validated here."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.money import discounted_single_precision, money
from innledger.operators import billing, rates
from innledger.operators.changes import rate_changes
from innledger.plans.inputs import (
    load_discounted_bookings,
    load_clean_folio,
    load_clean_tables,
)
from innledger.schema import BOOKING
from innledger.sources.output import OutputFolder
from innledger.sources.tables import InputFolder

CHARGES = ("room_charge", "parking_charge", "dining_charge", "total")


def best_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's best discount and whether it comes from a promotion or the client's offer."""
    return load_discounted_bookings(InputFolder(spark, data_dir)).select(
        *BOOKING.key, "pct", "source"
    )


def room_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's room charge before and after its discount."""
    source = InputFolder(spark, data_dir)
    charges = billing.room_charges(
        load_discounted_bookings(source), source.kept("room")
    )
    return charges.select(*BOOKING.key, "nights", "gross", "pct", "room_charge")


def room_charges_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy single-precision room charges and their differences from the exact charges."""
    charges = room_charges(spark, data_dir).withColumn(
        "compat_charge", discounted_single_precision("gross", "pct")
    )
    return charges.select(
        *BOOKING.key,
        "compat_charge",
        money("compat_charge - room_charge").alias("difference")
    )


def parking_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's total parking charge across all its spots."""
    return billing.parking_charges(
        **load_clean_tables(InputFolder(spark, data_dir), "parking", "booking")
    )


def dining_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total dining charge for each booking ID."""
    return billing.dining_charges(InputFolder(spark, data_dir).kept("dining"))


def booking_folio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's full bill: the discounted room charge, parking and dining."""
    return load_clean_folio(InputFolder(spark, data_dir)).select(
        *BOOKING.key, "client_id", *CHARGES
    )


def booking_folio_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's full bill using the legacy single-precision discount, to match bills already issued."""
    return load_clean_folio(InputFolder(spark, data_dir), compat=True).select(
        *BOOKING.key, "client_id", *CHARGES
    )


def folio_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's line items with a running balance."""
    return billing.folio_ledger(
        load_clean_tables(InputFolder(spark, data_dir), *billing.BILLING_TABLES)
    )


def room_rate_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each room's rates with validity intervals (SCD Type 2) for point-in-time lookups."""
    source = InputFolder(spark, data_dir).verify("room", "amendment")
    history = rates.room_rate_history(
        source.kept("room"), rate_changes(source["amendment"])
    )
    return (
        OutputFolder(spark, out_dir)
        .publish({"room_rate_history": history})
        .latest("room_rate_history")
    )


def price_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rate as of each booking's entry time, and the price difference at the current rate."""
    source = InputFolder(spark, data_dir)
    return rates.price_at_entry(
        source.kept("booking"), source.kept("room"), rate_changes(source["amendment"])
    )
