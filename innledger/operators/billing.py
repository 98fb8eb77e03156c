"""Compute the discounted room charge, parking charge and dining charge for each stay.

Inputs must be valid rows with unique keys, either deduplicated or admitted. The deposit and any total
supplied with a booking are never billed. With ``compat``, discounts use single-precision
arithmetic to match legacy bills.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.running import OrderedGroups, running_sum
from innledger.functions.dates import nights
from innledger.functions.money import (
    discounted,
    discounted_single_precision,
    money,
    sum_money,
)
from innledger.schema import BOOKING, ROOM

BILLING_TABLES = (
    "booking",
    "room",
    "client",
    "discount",
    "promotion",
    "parking",
    "dining",
)

_BILL_KEY = list(BOOKING.key)


def spot_charge() -> Column:
    """Return the charge for a parking row already joined to its stay dates."""
    return money("daily_rate * datediff(end_date, start_date)")


def meal_charge() -> Column:
    """Return the charge for a dining reservation."""
    return money("seats * price_per_seat")


def with_stay_dates(df: DataFrame, booking: DataFrame) -> DataFrame:
    """Add the booking's ``start_date`` and ``end_date``, dropping rows with no matching booking."""
    return lookup(
        df, booking.select(*_BILL_KEY, "start_date", "end_date"), _BILL_KEY, "inner"
    )


def client_offers(
    client: DataFrame, discount: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return ``client_id`` and ``offer_pct`` for clients with an offer, or for all clients if ``how="left"``."""
    offers = discount.selectExpr("offer_code", "pct AS offer_pct")
    return lookup(client, offers, ["offer_code"], how).select("client_id", "offer_pct")


def promotion_rates(promotion: DataFrame) -> DataFrame:
    return promotion.selectExpr("promo_date", "pct AS promotion_pct")


def best_discount_pct() -> Column:
    """Return the greater of ``promotion_pct`` and ``offer_pct``, or 0 if both are null. Discounts do not stack."""
    return F.expr("greatest(promotion_pct, offer_pct, 0S)")


def add_best_discount(
    booking: DataFrame, client: DataFrame, discount: DataFrame, promotion: DataFrame
) -> DataFrame:
    """Add each booking's best discount ``pct`` and its ``source``.

    A promotion applies whenever the booking references it, regardless of the stay dates.
    """
    with_promotion = lookup(booking, promotion_rates(promotion), ["promo_date"])
    source = """CASE WHEN offer_pct > coalesce(promotion_pct, 0) THEN 'offer'
                     WHEN promotion_pct IS NOT NULL THEN 'promotion' ELSE 'none' END"""
    with_offer = lookup(with_promotion, client_offers(client, discount), ["client_id"])
    return with_offer.withColumns(
        {"pct": best_discount_pct(), "source": F.expr(source)}
    )


def price_stays(stays: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``nights``, ``gross`` and ``room_charge``. Requires the ``nightly_rate`` and ``pct`` columns."""
    apply_discount = discounted_single_precision if compat else discounted
    return (
        stays.withColumn("nights", nights())
        .withColumn("gross", money("nightly_rate * nights"))
        .withColumn("room_charge", apply_discount("gross", "pct"))
    )


def room_charges(
    booking: DataFrame, room: DataFrame, compat: bool = False
) -> DataFrame:
    """Price bookings that have a matching room. ``booking`` must be the output of ``add_best_discount``."""
    return price_stays(
        lookup(booking, room.select(*ROOM.key, "nightly_rate"), ROOM.key, "inner"),
        compat,
    )


def parking_charges(parking: DataFrame, booking: DataFrame) -> DataFrame:
    """Return the ``spots`` count and undiscounted ``parking_charge`` for each booking with parking."""
    return (
        _aggregate_parking(parking)
        .join(booking, _BILL_KEY)
        .select(*_BILL_KEY, "spots", spot_charge().alias("parking_charge"))
    )


def dining_charges(dining: DataFrame) -> DataFrame:
    """Aggregate reservations by booking key into a ``meals`` count and an undiscounted ``dining_charge``."""
    with_charge = dining.withColumn("charge", meal_charge())
    return with_charge.groupBy(*_BILL_KEY).agg(
        F.count("*").alias("meals"), sum_money("charge").alias("dining_charge")
    )


def add_extras(booking: DataFrame, parking: DataFrame, dining: DataFrame) -> DataFrame:
    """Add ``spots``, ``meals`` and their charges, aggregating before each join to avoid fan-out."""
    return (
        booking.join(_aggregate_parking(parking), _BILL_KEY, "left")
        .join(dining_charges(dining), _BILL_KEY, "left")
        .fillna(0, ["spots", "daily_rate", "meals", "dining_charge"])
        .withColumn("parking_charge", spot_charge())
        .drop("daily_rate")
    )


def add_total(bills: DataFrame) -> DataFrame:
    return bills.withColumn(
        "total", money("room_charge + parking_charge + dining_charge")
    )


def booking_folio(tables: Mapping[str, DataFrame], compat: bool = False) -> DataFrame:
    """Return each booking that has a matching room, with its room, parking and dining charges and ``total``."""
    # Join extras first, while the bookings are still partitioned by their key.
    booking = add_extras(tables["booking"], tables["parking"], tables["dining"])
    return add_total(_with_room_charge(booking, tables, compat))


def folio_ledger(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each bill's line items with a running ``balance``: room, parking, then dining, each in ``seq`` order.

    Only the room line has ``nights``. It sorts first, so a running sum forward-fills the value
    without a join. Lines that receive no value are orphans and are dropped.
    """
    sections = {
        "room": _with_room_charge(
            tables["booking"], tables, compat=False
        ).withColumnRenamed("room_charge", "charge"),
        "parking": tables["parking"].select(*_BILL_KEY, "seq", "daily_rate"),
        "dining": tables["dining"].select(
            *_BILL_KEY, "seq", meal_charge().alias("charge")
        ),
    }
    line_items = union_all(
        df.withColumn("section", F.lit(section))
        for section, df in enumerate(sections.values())
    )
    line_items = line_items.select(
        *_BILL_KEY, "section", "seq", "nights", "charge", "daily_rate"
    )
    ledger = OrderedGroups.of(line_items, _BILL_KEY, ["section", "seq"]).with_columns(
        line_no=running_sum("1"),
        stay=running_sum("nights"),
        charges=running_sum("charge"),
        daily_rates=running_sum("daily_rate"),
    )
    return ledger.rows.where("stay > 0").select(
        *_BILL_KEY,
        F.col("line_no").cast("int"),
        F.get(F.lit(list(sections)), "section").alias("kind"),
        F.col("seq").alias("source_seq"),
        money("coalesce(charge, daily_rate * stay)").alias("amount"),
        money("charges + daily_rates * stay").alias("balance"),
    )


def _with_room_charge(
    booking: DataFrame, tables: Mapping[str, DataFrame], compat: bool
) -> DataFrame:
    with_discount = add_best_discount(
        booking, tables["client"], tables["discount"], tables["promotion"]
    )
    return room_charges(with_discount, tables["room"], compat)


def _aggregate_parking(parking: DataFrame) -> DataFrame:
    return parking.groupBy(*_BILL_KEY).agg(
        F.count("*").alias("spots"), F.sum("daily_rate").alias("daily_rate")
    )
