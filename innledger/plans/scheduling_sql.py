"""DuckDB reference queries for the scheduling jobs, using brute-force pairwise comparison."""

from innledger.plans.inputs_sql import BILLS_CTE, CLEAN_ROWS_CTE

_OVERLAP_CONDITION = "a.start_date <= b.end_date AND b.start_date <= a.end_date"

_CONFLICTING_BOOKINGS_CTE = f"""
clashing AS (
    SELECT * FROM kept_booking b SEMI JOIN kept_booking a
    ON a.property_id = b.property_id AND a.room_no = b.room_no AND a.seq < b.seq AND {_OVERLAP_CONDITION}
)"""

ROOM_CONFLICTS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, room_no, a.booking_id AS booking_a, b.booking_id AS booking_b,
       (least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1)::INTEGER AS shared_days
FROM kept_booking a JOIN kept_booking b USING (property_id, room_no) WHERE a.seq < b.seq AND {_OVERLAP_CONDITION}
"""

PARKING_CONFLICTS = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}
SELECT property_id, spot_no, a.booking_id AS booking_a, b.booking_id AS booking_b,
       b.start_date > a.start_date AND b.end_date < a.end_date AS compat_missed
FROM parked a JOIN parked b USING (property_id, spot_no) WHERE a.seq < b.seq AND {_OVERLAP_CONDITION}
"""

TABLE_CONFLICTS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, dining_date, table_no, a.time_s AS time_a, b.time_s AS time_b,
       a.booking_id AS booking_a, b.booking_id AS booking_b
FROM kept_dining a JOIN kept_dining b USING (property_id, dining_date, table_no)
WHERE b.time_s::BIGINT - a.time_s BETWEEN 1 AND 10800
"""

OVER_CAPACITY = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, booking_id, room_no, guests, beds
FROM kept_booking JOIN valid_room USING (property_id, room_no) WHERE guests > beds
"""

DOUBLE_SHIFTS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, employee_id, shift_date, count(*) AS n_slots FROM kept_reception_shift
GROUP BY ALL HAVING n_slots > 1
"""

CLEANING_OVERLOAD = f"""
WITH {CLEAN_ROWS_CTE}
SELECT property_id, employee_id, shift_date, count(*) AS n_rooms FROM kept_cleaning_shift
GROUP BY ALL HAVING n_rooms > 6
"""

CONFLICT_CLUSTERS = f"""
WITH RECURSIVE {CLEAN_ROWS_CTE},
places AS (
    SELECT seq, property_id, 'room ' || room_no AS place, start_date, end_date FROM kept_booking
    UNION ALL
    SELECT b.seq, property_id, 'spot ' || spot_no, start_date, end_date
    FROM kept_parking JOIN kept_booking b USING (property_id, booking_id)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.seq AS one, b.seq AS another FROM places a JOIN places b USING (property_id, place)
    WHERE a.seq != b.seq AND {_OVERLAP_CONDITION}
),
roots AS (SELECT one FROM links GROUP BY one HAVING one < min(another)),
reached(root, seq) AS (
    SELECT one, one FROM roots UNION SELECT root, another FROM reached JOIN links ON one = seq WHERE another > root
)
SELECT property_id, booking_id, min(root) AS cluster_seq, count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reached JOIN kept_booking USING (seq) GROUP BY property_id, booking_id
"""

ROOM_AVAILABILITY = f"""
WITH {CLEAN_ROWS_CTE},
days AS (SELECT property_id, room_no, DATE '2018-01-01' + unnest(range(365))::INTEGER AS day FROM valid_room),
free_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY property_id, room_no ORDER BY day))::INTEGER AS run
    FROM days d ANTI JOIN kept_booking b
    ON b.property_id = d.property_id AND b.room_no = d.room_no AND day BETWEEN start_date AND end_date
)
SELECT property_id, room_no, min(day) AS free_from, max(day) AS free_to, (count(*) - 1)::INTEGER AS max_nights
FROM free_days GROUP BY property_id, room_no, run HAVING count(*) > 1
"""

SUGGEST_OTHER_ROOM = f"""
WITH {CLEAN_ROWS_CTE}, {_CONFLICTING_BOOKINGS_CTE},
best AS (
    SELECT b.seq, r.room_no AS other_room_no, nightly_rate AS other_rate
    FROM clashing b JOIN valid_room r ON r.property_id = b.property_id AND beds >= guests
    ANTI JOIN kept_booking a ON a.property_id = r.property_id AND a.room_no = r.room_no AND {_OVERLAP_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY nightly_rate, r.room_no) = 1
)
SELECT property_id, booking_id, other_room_no, other_rate FROM clashing LEFT JOIN best USING (seq)
"""

SUGGEST_OTHER_DATES = f"""
WITH {CLEAN_ROWS_CTE}, {_CONFLICTING_BOOKINGS_CTE},
tries AS (
    SELECT DISTINCT b.seq, property_id, b.booking_id, room_no,
           unnest([1, greatest(a.end_date - b.start_date + 1, 1)])::INTEGER AS delay, b.start_date, b.end_date
    FROM clashing b JOIN kept_booking a USING (property_id, room_no)
),
shifted AS (SELECT * REPLACE (start_date + delay AS start_date, end_date + delay AS end_date) FROM tries)
SELECT property_id, booking_id, min(start_date) AS new_start, min(end_date) AS new_end
FROM shifted b ANTI JOIN kept_booking a
ON a.property_id = b.property_id AND a.room_no = b.room_no AND a.seq != b.seq AND {_OVERLAP_CONDITION}
GROUP BY ALL
"""
