"""Date and time expressions for stays, sittings and reporting periods."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from innledger.policy import SITTING_GAP_SECONDS


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period in the format ``2018-09-01..2018-09-30``."""
        return cls(*map(date.fromisoformat, text.split("..")))

    def holds(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def holds_stay(self) -> Column:
        """Check whether a stay is entirely within the period. Stays that cross a boundary are never prorated."""
        return self.holds("start_date") & self.holds("end_date")


def nights() -> Column:
    """Return the number of billed nights in a stay, excluding the checkout day."""
    return F.datediff("end_date", "start_date")


def month_start(column: str) -> Column:
    """Truncate a date, or a timestamp without time zone, to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def stay_range() -> dict[str, Column]:
    """Return a stay's ``lo`` and ``hi`` bounds in epoch days, including the checkout day."""
    return {"lo": F.unix_date("start_date"), "hi": F.unix_date("end_date")}


def sitting_range(gap_seconds: int = SITTING_GAP_SECONDS) -> dict[str, Column]:
    """Return ``lo`` and ``hi`` bounds in seconds, such that sittings at most ``gap_seconds`` apart overlap."""
    return {
        "lo": F.expr("bigint(time_s)"),
        "hi": F.expr(f"bigint(time_s) + {gap_seconds:d}"),
    }
