"""DuckDB reference queries for the final results of the streaming jobs, excluding the admission jobs."""

from innledger.plans.amendments_sql import UPDATE_ROOM_RATES
from innledger.plans.inputs_sql import (
    BILLS_CTE,
    INTAKE_ROWS_CTE,
    CLEAN_ROWS_CTE,
    SHIFTS_CTE,
)

STREAM_BILL_BALANCES = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, count(*) AS postings, sum(charge)::DECIMAL(18, 2) AS balance FROM (
    SELECT property_id, booking_id, charge FROM parked
    UNION ALL
    SELECT property_id, booking_id, seats * price_per_seat
    FROM kept_dining SEMI JOIN kept_booking USING (property_id, booking_id)
) GROUP BY ALL
"""

STREAM_PAY_BALANCES = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE}
SELECT employee_id, role, shifts AS postings, salary FROM accrued WHERE shifts > 0
"""

STREAM_INTAKE_BOOKINGS = f"""
WITH {INTAKE_ROWS_CTE}
SELECT seq, property_id, booking_id, start_date, end_date, room_no, guests, total::DECIMAL(7, 2) AS total,
       promo_date, client_id
FROM typed WHERE table_name = 'booking' AND outcome = 'staged'
"""

STREAM_ROOM_RATES = (
    f"SELECT property_id, room_no, nightly_rate, last_seq FROM ({UPDATE_ROOM_RATES})"
)

STREAM_PARKING_PRICING = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT seq, property_id, spot_no, booking_id, charge FROM parked
"""

STREAM_BOOKING_PACE = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, window_start, count(*) AS requests, sum(end_date - start_date)::BIGINT AS room_nights,
       sum(guests)::BIGINT AS guests
FROM (SELECT *, entered_at::DATE - unnest(range(7))::INTEGER AS window_start FROM valid_booking)
GROUP BY property_id, window_start
"""
