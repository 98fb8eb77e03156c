"""Shared input loaders and default reporting periods for jobs."""

from datetime import date

from pyspark.sql import DataFrame

from innledger.functions.dates import Period
from innledger.operators import billing, payroll
from innledger.schema import SHIFT_TABLES
from innledger.sources.tables import InputFolder

YEAR_2018 = Period(date(2018, 1, 1), date(2018, 12, 31))
SEPTEMBER_2018 = Period(date(2018, 9, 1), date(2018, 9, 30))

SHIFT_TABLE_NAMES = tuple(table.name for table in SHIFT_TABLES)


def load_clean_tables(source: InputFolder, *table_names: str) -> dict[str, DataFrame]:
    return {name: source.kept(name) for name in table_names}


def load_clean_folio(source: InputFolder, compat: bool = False) -> DataFrame:
    """Compute each booking's bill from the clean rows."""
    return billing.booking_folio(
        load_clean_tables(source, *billing.BILLING_TABLES), compat
    )


def load_billed_bookings(source: InputFolder) -> DataFrame:
    """Load bookings with their stored ``total`` if a job has posted it, otherwise compute it from the clean rows."""
    return (
        source["booking"] if source.has_posted("booking") else load_clean_folio(source)
    )


def load_discounted_bookings(source: InputFolder) -> DataFrame:
    """Load the clean bookings with their best discount."""
    return billing.add_best_discount(
        **load_clean_tables(source, "booking", "client", "discount", "promotion")
    )


def load_clean_shifts(source: InputFolder) -> DataFrame:
    """Load and union the clean rows of both shift tables, with their role and pay."""
    return payroll.union_shifts_with_pay(load_clean_tables(source, *SHIFT_TABLE_NAMES))


def load_accrued_staff(source: InputFolder) -> DataFrame:
    """Load staff with their stored salaries if a job has posted them, otherwise accrue pay from the clean shifts."""
    if source.has_posted("staff"):
        return source["staff"]
    return payroll.accrue_pay(source.kept("staff"), load_clean_shifts(source))


def load_properties(source: InputFolder) -> DataFrame:
    """Return the distinct property IDs across all room rows, including invalid ones."""
    return source["room"].select("property_id").distinct()
