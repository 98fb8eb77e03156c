"""Flag bills with likely data entry errors using per-property outlier detection."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.operators.billing import with_stay_dates
from innledger.schema import BOOKING, ROOM
from innledger.sources.scratch import materialize

_BILL_KEY = list(BOOKING.key)
_PERCENTILES = [step / 200 for step in range(201)]
_PERCENTILE_ACCURACY = 2000

# Fraction trimmed from each tail to get the expected range. It exceeds the rate of data entry errors.
_TAIL_FRACTION = 0.03

# Weight of the chain-wide range, in observations, when blended with a property's range.
_CHAIN_WEIGHT = 5

# Equals 1 for a meal within the stay dates, plus 1 for each week outside them.
_MEAL_DISTANCE = "1 + greatest(datediff(start_date, dining_date), datediff(dining_date, end_date), 0) / 7"


def flag_unusual_bills(
    folio: DataFrame,
    room: DataFrame,
    parking: DataFrame,
    dining: DataFrame,
    factor: float = 2.5,
) -> DataFrame:
    """Return bills with an entered value more than ``factor`` times above or below its expected range.

    Data entry errors are multiplicative: a shifted decimal point, a repeated digit, a wrong month or year.
    The checks cover nights, the size-adjusted room rate, parking rates, and each meal's price, seats and distance
    from the stay dates. Ranges use percentiles, which are robust to these errors. Each property's range is shrunk
    toward the chain-wide range, less so as its sample size grows. Free items are never flagged.

    Each row has the bill's most anomalous ``figure``, the likely error type (``suspect``), the ``value``, the
    expected range, and a ``score`` giving the factor by which the value falls outside that range.
    """
    folio = materialize(
        folio.select(*_BILL_KEY, "room_no", "start_date", "end_date", "nights", "total")
    )
    figures = materialize(_collect_entered_values(folio, room, parking, dining))
    property_ranges = _compute_expected_range(figures, "own", "property_id")
    chain_ranges = _compute_expected_range(figures, "chain")
    ranges = lookup(property_ranges, chain_ranges, ["figure"], "inner").selectExpr(
        "property_id", "figure", *map(_blended_bound_sql, ("low", "high"))
    )
    scored = lookup(figures, ranges, ["property_id", "figure"], "inner")
    scored = scored.withColumn(
        "score", F.expr("greatest(value / usual_high, usual_low / value)")
    )
    outliers = materialize(scored.where(F.col("score") > factor))

    room_outliers = lookup(
        folio.select(*_BILL_KEY, "room_no"),
        outliers.drop("booking_id"),
        ROOM.key,
        "inner",
    )
    details = F.struct("score", "suspect", "figure", "value", "usual_low", "usual_high")
    top_outliers = (
        outliers.unionByName(room_outliers)
        .groupBy(*_BILL_KEY)
        .agg(F.max(details).alias("oddest"))
    )
    return folio.join(top_outliers, _BILL_KEY).select(*_BILL_KEY, "total", "oddest.*")


def _collect_entered_values(
    folio: DataFrame, room: DataFrame, parking: DataFrame, dining: DataFrame
) -> DataFrame:
    """Return one row per positive, manually entered value. Room rates appear once per room, not once per bill."""
    # Rates scale roughly with the square root of the bed count.
    rooms = room.selectExpr(*ROOM.key, "nightly_rate * sqrt(2 / beds) AS rate_for_two")
    meals = with_stay_dates(dining, folio).withColumn(
        "meal_distance", F.expr(_MEAL_DISTANCE)
    )
    unpivot_specs = (
        (folio, _BILL_KEY, {"nights": "date"}),
        (rooms, ROOM.key, {"rate_for_two": "price"}),
        (parking, _BILL_KEY, {"daily_rate": "price"}),
        (
            meals,
            _BILL_KEY,
            {"price_per_seat": "price", "seats": "seat_count", "meal_distance": "date"},
        ),
    )
    return union_all(starmap(_unpivot_values, unpivot_specs)).where("value > 0")


def _unpivot_values(
    lines: DataFrame, key: Sequence[str], figures: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{column}', '{error_type}', double({column})"
        for column, error_type in figures.items()
    )
    return lines.selectExpr(
        *key, f"stack({len(figures)}, {stack_args}) AS (figure, suspect, value)"
    )


def _blended_bound_sql(end: str) -> str:
    mean_log = f"(own_count * ln(own_{end}) + {_CHAIN_WEIGHT} * ln(chain_{end})) / (own_count + {_CHAIN_WEIGHT})"
    return f"round(exp({mean_log}), 6) AS usual_{end}"


def _compute_expected_range(figures: DataFrame, prefix: str, *by: str) -> DataFrame:
    """Compute the count and range per ``figure``. Trims one extra value per tail, which matters for small samples."""
    percentiles = F.percentile_approx(
        "value", _PERCENTILES, _PERCENTILE_ACCURACY
    ).alias("percentiles")
    last_index = len(_PERCENTILES) - 1
    low_index = f"int(least(ceil({last_index} * ({_TAIL_FRACTION} + 1 / n)), {last_index // 2}))"
    bounds = (
        f"percentiles[{low_index}] AS {prefix}_low",
        f"percentiles[{last_index} - {low_index}] AS {prefix}_high",
    )
    summary = figures.groupBy(*by, "figure").agg(F.count("*").alias("n"), percentiles)
    return summary.selectExpr(*by, "figure", f"n AS {prefix}_count", *bounds)
