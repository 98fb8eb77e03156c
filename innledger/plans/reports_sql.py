"""DuckDB reference queries for the reporting jobs."""

from innledger.plans.inputs_sql import BILLS_CTE, CLEAN_ROWS_CTE, SHIFTS_CTE

CHECKOUT_TOTALS = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, booking_id, room_no, start_date, end_date, total FROM bills
WHERE end_date BETWEEN '2018-09-20' AND '2018-09-25'
"""

CLIENT_HISTORY = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY start_date, seq) AS stay_no,
       property_id, start_date, end_date, room_no, total
FROM bills
"""

PERIOD_REVENUE = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, (sum(total) FILTER (year(start_date) = 2018 AND year(end_date) = 2018))::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT property_id FROM room) LEFT JOIN bills USING (property_id) GROUP BY ALL
"""

PERIOD_GUESTS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, (sum(guests) FILTER (inside))::BIGINT AS guests, count(*) FILTER (inside) AS bookings
FROM (SELECT *, start_date >= '2018-09-01' AND end_date <= '2018-09-30' AS inside FROM kept_booking)
GROUP BY property_id
"""

HIGH_SPENDERS = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT first_name, last_name FROM bills JOIN valid_client USING (client_id) GROUP BY ALL HAVING max(total) > 1000
"""

BOTH_SERVICES = f"""
WITH {CLEAN_ROWS_CTE}
SELECT first_name, last_name, property_id, booking_id
FROM kept_booking
JOIN valid_client USING (client_id)
SEMI JOIN kept_parking USING (property_id, booking_id)
SEMI JOIN kept_dining USING (property_id, booking_id)
ORDER BY last_name, first_name, property_id, booking_id
"""

TOP_CLIENTS = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id,
       (row_number() OVER (PARTITION BY property_id ORDER BY sum(total) DESC, client_id))::INTEGER AS place,
       client_id, count(*) AS stays, sum(total)::DECIMAL(18, 2) AS spend
FROM bills GROUP BY property_id, client_id QUALIFY place <= 10
"""

LOYALTY_OFFERS = f"""
WITH {CLEAN_ROWS_CTE},
visits AS (
    SELECT client_id, sum(n)::BIGINT AS bookings, max(n) AS best_year_visits
    FROM (SELECT client_id, year(start_date), count(*) AS n FROM kept_booking GROUP BY ALL) GROUP BY ALL
)
SELECT visits.*, (CASE WHEN best_year_visits > 3 THEN 10 WHEN bookings > 5 THEN 5 ELSE 0 END)::SMALLINT AS earned_pct,
       coalesce(pct, 0)::SMALLINT AS current_pct
FROM visits JOIN valid_client USING (client_id) LEFT JOIN valid_discount USING (offer_code)
WHERE earned_pct > current_pct
"""

PROMOTION_COST = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT promo_date, count(seq) AS bookings, coalesce(sum(gross), 0)::DECIMAL(18, 2) AS gross,
       count(*) FILTER (promotion_pct > offer_pct) AS decisive,
       coalesce(sum(round(priced.gross::DECIMAL(20, 2) * (100 - offer_pct) * 0.01, 2) - room_charge)
                FILTER (promotion_pct > offer_pct), 0)::DECIMAL(18, 2) AS cost
FROM valid_promotion LEFT JOIN priced USING (promo_date) GROUP BY promo_date
"""

MONTHLY_MARGIN = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}, {SHIFTS_CTE},
flows AS (
    SELECT property_id, date_trunc('month', end_date)::DATE AS month, total AS taken, 0 AS spent FROM bills
    UNION ALL SELECT property_id, date_trunc('month', shift_date)::DATE, 0, pay FROM shifts
),
levels AS (
    SELECT 'month' AS level, property_id, month, sum(taken) AS taken, sum(spent) AS spent FROM flows GROUP BY 2, 3
    UNION ALL SELECT 'property', property_id, NULL, sum(taken), sum(spent) FROM flows GROUP BY 2
    UNION ALL SELECT 'chain', NULL, NULL, coalesce(sum(taken), 0), coalesce(sum(spent), 0) FROM flows
)
SELECT level, property_id, month, taken::DECIMAL(18, 2) AS revenue, spent::DECIMAL(18, 2) AS labour,
       (taken - spent)::DECIMAL(18, 2) AS margin
FROM levels
"""

_STAY_NIGHTS_CTE = """
stay_nights AS (
    SELECT *, start_date + unnest(range(end_date - start_date))::INTEGER AS night FROM kept_booking
)"""

NIGHTLY_OCCUPANCY = f"""
WITH {CLEAN_ROWS_CTE}, {_STAY_NIGHTS_CTE}
SELECT property_id, night, count(DISTINCT room_no) AS rooms_occupied, sum(guests)::BIGINT AS guests,
       sum(deposit)::BIGINT AS deposits_held, count(DISTINCT room_no) / any_value(rooms) AS occupancy
FROM stay_nights
JOIN (SELECT *, count(*) OVER (PARTITION BY property_id) AS rooms FROM valid_room) USING (property_id, room_no)
GROUP BY property_id, night
"""

CLIENT_PEAK_ROOMS = f"""
WITH {CLEAN_ROWS_CTE}, {_STAY_NIGHTS_CTE}
SELECT client_id, count(*) AS peak_bookings, night AS peak_night FROM stay_nights
GROUP BY client_id, night HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, night) = 1
"""

UNCLEANED_TURNOVERS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT * FROM (
    SELECT property_id, booking_id, room_no, start_date,
        (SELECT max(o.end_date) FROM kept_booking o
         WHERE o.property_id = b.property_id AND o.room_no = b.room_no AND o.end_date <= b.start_date) AS last_checkout,
        (SELECT max(shift_date) FROM kept_cleaning_shift c
         WHERE c.property_id = b.property_id AND c.room_no = b.room_no AND shift_date <= b.start_date) AS last_cleaned
    FROM kept_booking b
)
WHERE last_checkout IS NOT NULL AND (last_cleaned IS NULL OR last_cleaned < last_checkout)
"""
