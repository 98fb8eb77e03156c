"""Front desk and owner reports, built from validated, deduplicated raw tables or from stored database totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.dates import Period
from innledger.operators import billing, occupancy, reports, trends
from innledger.operators.database import Database
from innledger.plans.inputs import (
    SEPTEMBER_2018,
    YEAR_2018,
    load_billed_bookings,
    load_discounted_bookings,
    load_clean_shifts,
    load_clean_tables,
    load_properties,
)
from innledger.policy import HIGH_SPEND_THRESHOLD
from innledger.sources.tables import InputFolder

LATE_SEPTEMBER_2018 = Period(date(2018, 9, 20), date(2018, 9, 25))


def checkout_totals(
    spark: SparkSession, data_dir: str, period: Period = LATE_SEPTEMBER_2018
) -> DataFrame:
    """Return the amount due for each checkout in the period."""
    return reports.checkout_totals(
        load_billed_bookings(InputFolder(spark, data_dir)), period
    )


def checkout_total(
    spark: SparkSession,
    data_dir: str,
    property_id: int,
    room_no: int,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Look up the amount due for one booking by property, room, start date and end date."""
    bills = load_billed_bookings(InputFolder(spark, data_dir))
    return reports.checkout_total(bills, property_id, room_no, start_date, end_date)


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client's stays and bills, numbered in chronological order."""
    return reports.build_client_histories(
        load_billed_bookings(InputFolder(spark, data_dir))
    )


def client_stays(spark: SparkSession, data_dir: str, client_id: str) -> DataFrame:
    """Return one client's stays and bills in chronological order."""
    return reports.client_history(
        load_billed_bookings(InputFolder(spark, data_dir)), client_id
    )


def period_revenue(
    spark: SparkSession, data_dir: str, period: Period = YEAR_2018
) -> DataFrame:
    """Return revenue per property from stays entirely within the period, or null for a property with none."""
    source = InputFolder(spark, data_dir)
    return load_properties(source).join(
        reports.period_revenue(load_billed_bookings(source), period),
        "property_id",
        "left",
    )


def period_guests(
    spark: SparkSession, data_dir: str, period: Period = SEPTEMBER_2018
) -> DataFrame:
    """Count guests and bookings per property for stays entirely within the period."""
    return reports.period_guests(InputFolder(spark, data_dir).kept("booking"), period)


def high_spenders(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return the names of clients who spent more than ``threshold`` on a single booking."""
    source = InputFolder(spark, data_dir)
    return reports.high_spenders(
        source.kept("client"), load_billed_bookings(source), threshold
    )


def both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bookings that used both parking and dining, by client last name."""
    return reports.both_services(
        **load_clean_tables(
            InputFolder(spark, data_dir), "client", "booking", "parking", "dining"
        )
    )


def top_clients(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each property's top clients by total spend."""
    return reports.top_clients(
        load_billed_bookings(InputFolder(spark, data_dir)), places
    )


def loyalty_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients who qualify for a higher loyalty discount than their current offer."""
    return reports.loyalty_offers(
        **load_clean_tables(
            InputFolder(spark, data_dir), "booking", "client", "discount"
        )
    )


def promotion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage count and forgone revenue for each promotion."""
    source = InputFolder(spark, data_dir)
    priced_bookings = billing.room_charges(
        load_discounted_bookings(source), source.kept("room")
    )
    return reports.promotion_cost(priced_bookings, source.kept("promotion"))


def monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue minus shift pay per property and month, with property subtotals and a grand total."""
    source = InputFolder(spark, data_dir)
    return reports.monthly_margin(
        load_billed_bookings(source), load_clean_shifts(source)
    )


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied rooms, guests and deposits per property and night."""
    return occupancy.nightly_occupancy(
        **load_clean_tables(InputFolder(spark, data_dir), "booking", "room")
    )


def client_peak_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with multiple bookings on the same night, and return each one's peak night."""
    return occupancy.client_peak_rooms(InputFolder(spark, data_dir).kept("booking"))


def uncleaned_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find check-ins to rooms that were not cleaned after the previous checkout."""
    return occupancy.uncleaned_turnovers(
        **load_clean_tables(InputFolder(spark, data_dir), "booking", "cleaning_shift")
    )


def earned_room_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate room charges by night, and return revenue, average rate and yield per property and month."""
    database = Database.load(InputFolder(spark, data_dir), ["booking"])
    return trends.earned_room_revenue(
        database.admitted("booking"), database.admitted("room")
    )


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide retention over time for each monthly cohort of new clients."""
    return trends.client_retention(
        Database.load(InputFolder(spark, data_dir), ["booking"]).admitted("booking")
    )
