"""Check reports on admitted bookings against brute-force reference calculations."""

from calendar import monthrange
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from innledger.plans import amendments, reports
from tests.support.clerk import admitted, clerk_for, group_rows, meet, nights
from tests.support.datasets import assert_same_rows, on

on_all_datasets = on("sample", "tangled", "empty")


def cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def get_month_starts(start_date, end_date):
    return sorted(
        {
            (start_date + timedelta(days)).replace(day=1)
            for days in range((end_date - start_date).days + 1)
        }
    )


@on_all_datasets
def test_earned_room_revenue_matches_nightly_accrual(data):
    clerk, expected = clerk_for(data), []
    for (property_id,), stays in group_rows(
        clerk.stays.values(), "property_id"
    ).items():
        nights_sold = Counter()
        revenue = Counter()
        room_count = sum(key[0] == property_id for key in clerk.rooms)
        for stay in stays:
            for night in range(num_nights := nights(stay)):
                month = (stay.start_date + timedelta(night)).replace(day=1)
                nights_sold[month] += 1
                revenue[month] += cents(stay.amount * (night + 1) / num_nights) - cents(
                    stay.amount * night / num_nights
                )
        for month in get_month_starts(min(nights_sold), max(nights_sold)):
            nights_available = room_count * monthrange(month.year, month.month)[1]
            expected.append(
                (
                    property_id,
                    month,
                    nights_sold[month],
                    nights_available,
                    revenue[month],
                )
            )
    assert_same_rows(
        data.run(reports.earned_room_revenue).drop("average_rate", "revenue_per_room"),
        expected,
    )


@on_all_datasets
def test_client_retention_matches_reference(data):
    stays_by_client = group_rows(clerk_for(data).stays.values(), "client_id").values()
    visit_months = [
        [day.replace(day=1) for day in sorted({stay.start_date for stay in stays})]
        for stays in stays_by_client
    ]
    expected = []
    for cohort in {months[0] for months in visit_months}:
        members = [months for months in visit_months if months[0] == cohort]
        for month_offset, month in enumerate(
            get_month_starts(cohort, max(map(max, visit_months)))
        ):
            repeat_clients = sum(
                len(months) > 1 and months[1] <= month for months in members
            )
            expected.append(
                (
                    cohort,
                    month_offset,
                    len(members),
                    sum(month in months for months in members),
                    repeat_clients,
                )
            )
    assert_same_rows(data.run(reports.client_retention), expected)


@on_all_datasets
def test_audit_moved_stays_matches_reference(data):
    clerk, expected = clerk_for(data), []
    final_stays = {
        (stay.property_id, stay.booking_id): stay for stay in clerk.move_bookings()[0]
    }
    by_spot = group_rows(admitted(clerk.parking), "property_id", "spot_no")
    for bill in clerk.bills:
        stay = final_stays[key := (bill.property_id, bill.booking_id)]
        if (stay.room_no, stay.start_date, stay.end_date) == (
            bill.room_no,
            bill.start_date,
            bill.end_date,
        ):
            continue
        room = clerk.rooms[stay.property_id, stay.room_no]
        offer = clerk.clients[(stay.client_id,)].offer_code
        same_spot_keys = {
            (key[0], other.booking_id)
            for spot in bill.spots
            for other in by_spot[key[0], spot.spot_no]
        }
        parking_conflicts = sum(
            meet(stay, final_stays[other_key]) for other_key in same_spot_keys - {key}
        )
        discounts = clerk.offers.get((offer,)), clerk.promotions.get((stay.promo_date,))
        room_charge = cents(
            room.nightly_rate
            * nights(stay)
            * (100 - max(d.pct if d else 0 for d in discounts))
            / 100
        )
        extras = sum(spot.daily_rate * nights(stay) for spot in bill.spots) + sum(
            meal.amount for meal in bill.meals
        )
        expected.append(
            (
                *key,
                max(stay.guests - room.beds, 0),
                parking_conflicts,
                bill.total,
                room_charge + extras,
            )
        )
    assert_same_rows(data.run(amendments.audit_moved_stays), expected)
