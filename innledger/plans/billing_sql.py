"""DuckDB reference queries for the billing jobs."""

from innledger.plans.inputs_sql import AMENDMENTS_CTE, BILLS_CTE, CLEAN_ROWS_CTE

_LEGACY_CHARGE_EXPR = "round((gross::DOUBLE * ((100 - pct) / 100)::FLOAT::DOUBLE)::DECIMAL(30, 10), 2)::DECIMAL(18, 2)"

BEST_DISCOUNT = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, pct,
       CASE WHEN pct = 0 THEN 'none' WHEN offer_pct > promotion_pct THEN 'offer' ELSE 'promotion' END AS source
FROM discounted
"""

ROOM_CHARGES = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, nights, gross, pct, room_charge FROM priced
"""

ROOM_CHARGES_COMPAT = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id,
       {_LEGACY_CHARGE_EXPR} AS compat_charge,
       (compat_charge - room_charge)::DECIMAL(18, 2) AS difference
FROM priced
"""

PARKING_CHARGES = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, count(*) AS spots, sum(charge)::DECIMAL(18, 2) AS parking_charge
FROM parked GROUP BY ALL
"""

DINING_CHARGES = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, booking_id, count(*) AS meals, sum(seats * price_per_seat)::DECIMAL(18, 2) AS dining_charge
FROM kept_dining GROUP BY ALL
"""

BOOKING_FOLIO = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, client_id, room_charge, parking_charge, dining_charge, total FROM bills
"""

BOOKING_FOLIO_COMPAT = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, client_id, {_LEGACY_CHARGE_EXPR} AS room_charge, parking_charge, dining_charge,
       ({_LEGACY_CHARGE_EXPR} + parking_charge + dining_charge)::DECIMAL(18, 2) AS total
FROM bills
"""

FOLIO_LEDGER = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE},
lines AS (
    SELECT property_id, booking_id, 1 AS section, 'room' AS kind, seq AS source_seq, room_charge AS amount FROM priced
    UNION ALL SELECT property_id, booking_id, 2, 'parking', seq, charge FROM parked
    UNION ALL SELECT property_id, booking_id, 3, 'dining', seq, seats * price_per_seat FROM kept_dining
)
SELECT property_id, booking_id, (row_number() OVER bill)::INTEGER AS line_no, kind, source_seq,
       amount::DECIMAL(18, 2) AS amount, (sum(amount) OVER bill)::DECIMAL(18, 2) AS balance
FROM lines SEMI JOIN priced USING (property_id, booking_id)
WINDOW bill AS (PARTITION BY property_id, booking_id ORDER BY section, source_seq)
"""

ROOM_RATE_HISTORY = f"""
WITH {CLEAN_ROWS_CTE}, {AMENDMENTS_CTE},
prices AS (
    SELECT property_id, room_no, nightly_rate, NULL::TIMESTAMP AS valid_from FROM valid_room
    UNION ALL
    SELECT property_id, room_no, arg_max(new_rate, seq), entered_at
    FROM rate_changes SEMI JOIN valid_room USING (property_id, room_no) GROUP BY ALL
),
versions AS (
    SELECT * FROM prices QUALIFY nightly_rate IS DISTINCT FROM
        lag(nightly_rate) OVER (PARTITION BY property_id, room_no ORDER BY valid_from NULLS FIRST)
)
SELECT property_id, room_no, (row_number() OVER life)::INTEGER AS version, nightly_rate, valid_from,
       lead(valid_from) OVER life AS valid_to
FROM versions WINDOW life AS (PARTITION BY property_id, room_no ORDER BY valid_from NULLS FIRST)
"""

PRICE_AT_ENTRY = f"""
WITH {CLEAN_ROWS_CTE}, {AMENDMENTS_CTE},
rates AS (
    SELECT property_id, booking_id, end_date - start_date AS nights,
           coalesce(last(new_rate ORDER BY c.entered_at, c.seq) FILTER (c.entered_at <= b.entered_at),
                    any_value(nightly_rate)) AS entry_rate,
           coalesce(last(new_rate ORDER BY c.entered_at, c.seq), any_value(nightly_rate)) AS current_rate
    FROM kept_booking b
    JOIN valid_room USING (property_id, room_no)
    LEFT JOIN rate_changes c USING (property_id, room_no)
    GROUP BY ALL
)
SELECT property_id, booking_id, entry_rate, current_rate,
       (nights * (current_rate - entry_rate))::DECIMAL(18, 2) AS drift
FROM rates
"""
