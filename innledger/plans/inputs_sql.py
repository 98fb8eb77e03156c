"""Common table expressions shared by the DuckDB reference queries for the jobs.

The rules are defined independently of ``innledger.schema``, so that a bug there shows up as a mismatch.
"""

VALIDITY_PREDICATES = {
    "staff": """employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND CASE role
        WHEN 'employee' THEN true
        WHEN 'manager' THEN salary BETWEEN 0 AND 999999
        WHEN 'cleaner' THEN salary BETWEEN 0 AND 999999 AND manager_id IS NOT NULL
        WHEN 'receptionist' THEN salary IS NOT NULL AND manager_id IS NOT NULL END""",
    "discount": "offer_code IS NOT NULL AND pct BETWEEN 1 AND 99",
    "client": "client_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL",
    "room": "room_no > 0 AND beds > 0 AND nightly_rate >= 0 AND deposit BETWEEN 0 AND 1000",
    "promotion": "promo_date IS NOT NULL AND title IS NOT NULL AND pct BETWEEN 1 AND 99",
    "booking": """booking_id IS NOT NULL AND room_no IS NOT NULL AND client_id IS NOT NULL
        AND end_date > start_date AND guests > 0 AND total >= 0""",
    "parking": "booking_id IS NOT NULL AND spot_no > 0 AND daily_rate >= 0",
    "dining": """dining_date IS NOT NULL AND time_s IS NOT NULL AND table_no IS NOT NULL
        AND booking_id IS NOT NULL AND seats > 0 AND price_per_seat >= 0""",
    "reception_shift": """shift_date IS NOT NULL AND employee_id IS NOT NULL AND rate >= 0
        AND slot IN ('Notte', 'Mattino', 'Pomeriggio', 'Sera')""",
    "cleaning_shift": "shift_date IS NOT NULL AND room_no IS NOT NULL AND employee_id IS NOT NULL AND rate >= 0",
}

KEYS = {
    "booking": "property_id, booking_id",
    "parking": "property_id, spot_no, booking_id",
    "dining": "property_id, dining_date, time_s, table_no",
    "reception_shift": "property_id, shift_date, slot",
    "cleaning_shift": "property_id, shift_date, room_no",
}

ROW_REFS = {
    "staff": "employee_id || '/' || role",
    "discount": "offer_code",
    "client": "client_id",
    "room": "property_id || '/' || room_no",
    "promotion": "promo_date::VARCHAR",
    **dict.fromkeys(KEYS, "seq::VARCHAR"),
}

# Defines valid_<table> for all ten tables and the deduplicated kept_<table> for the five request tables.
CLEAN_ROWS_CTE = ",\n".join(
    [
        f"valid_{name} AS (SELECT * FROM {name} WHERE {condition})"
        for name, condition in VALIDITY_PREDICATES.items()
    ]
    + [
        f"kept_{name} AS (SELECT * FROM valid_{name} QUALIFY seq = min(seq) OVER (PARTITION BY {key}))"
        for name, key in KEYS.items()
    ]
)

SHIFTS_CTE = """
shifts AS (
    SELECT property_id, shift_date, entered_at, employee_id, substitute_id, 'receptionist' AS role, 6 * rate AS pay
    FROM kept_reception_shift
    UNION ALL
    SELECT property_id, shift_date, entered_at, employee_id, substitute_id, 'cleaner', rate FROM kept_cleaning_shift
),
accrued AS (
    SELECT employee_id, role, first_name, last_name, manager_id, count(pay) AS shifts,
           (salary + coalesce(sum(pay), 0))::DECIMAL(18, 2) AS salary
    FROM valid_staff LEFT JOIN shifts USING (employee_id, role)
    WHERE role IN ('cleaner', 'receptionist')
    GROUP BY employee_id, role, first_name, last_name, manager_id, valid_staff.salary
)"""

BILLS_CTE = """
discounted AS (
    SELECT b.* EXCLUDE (total), (end_date - start_date)::INTEGER AS nights,
           coalesce(p.pct, 0) AS promotion_pct, coalesce(d.pct, 0) AS offer_pct,
           greatest(promotion_pct, offer_pct)::SMALLINT AS pct
    FROM kept_booking b
    LEFT JOIN valid_promotion p USING (promo_date)
    LEFT JOIN valid_client c USING (client_id)
    LEFT JOIN valid_discount d USING (offer_code)
),
priced AS (
    SELECT discounted.*, (nightly_rate::DECIMAL(20, 2) * nights)::DECIMAL(18, 2) AS gross,
           round(gross::DECIMAL(20, 2) * (100 - pct) * 0.01, 2)::DECIMAL(18, 2) AS room_charge
    FROM discounted JOIN valid_room USING (property_id, room_no)
),
parked AS (
    SELECT p.*, start_date, end_date, (daily_rate * (end_date - start_date))::DECIMAL(18, 2) AS charge
    FROM kept_parking p JOIN kept_booking USING (property_id, booking_id)
),
bills AS (
    SELECT *, (room_charge + parking_charge + dining_charge)::DECIMAL(18, 2) AS total
    FROM (
        SELECT *,
            (SELECT coalesce(sum(charge), 0) FROM parked p
             WHERE p.property_id = b.property_id AND p.booking_id = b.booking_id)::DECIMAL(18, 2) AS parking_charge,
            (SELECT coalesce(sum(seats * price_per_seat), 0) FROM kept_dining d
             WHERE d.property_id = b.property_id AND d.booking_id = b.booking_id)::DECIMAL(18, 2) AS dining_charge
        FROM priced b
    )
)"""

AMENDMENTS_CTE = """
feed AS (SELECT DISTINCT ON (seq) * FROM amendment),
rate_changes AS (
    SELECT seq, entered_at, property_id, target.room_no, patch.nightly_rate AS new_rate FROM feed
    WHERE table_name = 'room' AND op = 'set' AND patch.nightly_rate >= 0
)"""

# Text row layout per table, as name:type:size. Size is the maximum length, or the digits before the decimal point.
LAYOUTS = {
    "staff": "employee_id:text:16 role:text:12 first_name:text:30 last_name:text:30 salary:money:6 manager_id:text:16",
    "discount": "offer_code:text:5 description:text:100 pct:small",
    "client": "client_id:text:16 first_name:text:30 last_name:text:30 offer_code:text:5",
    "room": "room_no:small beds:small nightly_rate:money:4 deposit:small",
    "promotion": "promo_date:date pct:small title:text:50",
    "booking": "booking_id:text:8 start_date:date end_date:date room_no:small guests:small total:money:5 "
    "promo_date:date client_id:text:16",
    "parking": "spot_no:small booking_id:text:8 daily_rate:money:2",
    "dining": "dining_date:date time_s:time table_no:small seats:small price_per_seat:money:3 booking_id:text:8",
    "reception_shift": "shift_date:date slot:text:10 rate:money:2 employee_id:text:16 substitute_id:text:16",
    "cleaning_shift": "shift_date:date room_no:small rate:money:2 employee_id:text:16 substitute_id:text:16",
}

_COLUMN_TYPES = {
    field.split(":")[0]: field.split(":")[1]
    for layout in LAYOUTS.values()
    for field in layout.split()
}
_LAYOUT_ROWS = ", ".join(f"('{name}', '{layout}')" for name, layout in LAYOUTS.items())
_TYPED_COLUMNS = ", ".join(
    f"max(as_{dtype}) FILTER (column_name = '{name}') AS {name}"
    for name, dtype in _COLUMN_TYPES.items()
)
_VALIDITY_CASES = " ".join(
    f"WHEN '{name}' THEN {condition}" for name, condition in VALIDITY_PREDICATES.items()
)

# The `cells` CTE has one row per intake field; `typed` has one row per intake record.
INTAKE_ROWS_CTE = rf"""
layouts AS (SELECT table_name, string_split(layout, ' ') AS specs FROM (VALUES {_LAYOUT_ROWS}) t(table_name, layout)),
text_rows AS (SELECT DISTINCT ON (seq) * FROM intake),
raw_cells AS (
    SELECT seq, table_name, place, fields[place] AS raw_value, trim(raw_value, ' ') AS bare,
           split_part(specs[place], ':', 1) AS column_name, split_part(specs[place], ':', 2) AS kind,
           try_cast(split_part(specs[place], ':', 3) AS INTEGER) AS size
    FROM (SELECT *, generate_subscripts(specs, 1) AS place FROM text_rows JOIN layouts USING (table_name))
),
cells AS (
    SELECT *,
        CASE kind WHEN 'small' THEN regexp_full_match(bare, '[+-]?[0-9]+')
                  WHEN 'money' THEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') END AS is_number,
        CASE WHEN is_number
             THEN round(try_cast(regexp_replace(bare, '(\.[0-9]{{3}})[0-9]+', '\1') AS DECIMAL(38, 3)), 2)
        END AS number,
        CASE WHEN kind = 'small' AND number BETWEEN -32768 AND 32767 THEN try_cast(number AS SMALLINT) END AS as_small,
        CASE WHEN kind = 'money' AND abs(number) < 10 ** size THEN number END AS as_money,
        CASE WHEN kind = 'text' AND length(rtrim(raw_value, ' ')) <= size THEN rtrim(raw_value, ' ') END AS as_text,
        CASE WHEN kind = 'date' AND regexp_full_match(bare, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}')
                  AND bare NOT LIKE '%-0000' THEN try_strptime(bare, '%d-%b-%Y')::DATE END AS as_date,
        CASE WHEN kind = 'time' AND regexp_full_match(bare, '[0-9]{{1,2}}:[0-9]{{2}}') AND bare != '24:00'
             THEN epoch(try_cast(bare || ':00' AS TIME))::INTEGER END AS as_time,
        CASE WHEN raw_value IS NULL OR as_small IS NOT NULL OR as_money IS NOT NULL OR as_text IS NOT NULL
                  OR as_date IS NOT NULL OR as_time IS NOT NULL THEN NULL
             WHEN kind = 'text' THEN 'too_long' WHEN is_number THEN 'out_of_range' ELSE 'malformed' END AS problem
    FROM raw_cells
),
typed AS (
    SELECT *, CASE WHEN specs IS NULL THEN 'unknown_table'
                   WHEN fields IS NULL OR len(fields) > len(specs) THEN 'bad_shape'
                   WHEN first_problem IS NOT NULL THEN 'unreadable'
                   WHEN CASE table_name {_VALIDITY_CASES} END THEN 'staged' ELSE 'invalid' END AS outcome
    FROM text_rows
    LEFT JOIN layouts USING (table_name)
    LEFT JOIN (
        SELECT seq, arg_min(column_name, place) FILTER (problem IS NOT NULL) AS first_problem, {_TYPED_COLUMNS}
        FROM cells GROUP BY seq
    ) USING (seq)
)"""
