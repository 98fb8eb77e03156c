"""DuckDB reference queries for the integrity jobs."""

from innledger.plans.inputs_sql import (
    BILLS_CTE,
    INTAKE_ROWS_CTE,
    CLEAN_ROWS_CTE,
    KEYS,
    LAYOUTS,
    ROW_REFS,
    SHIFTS_CTE,
    VALIDITY_PREDICATES,
)

_ENVELOPE_COLUMNS = {
    "room": ["property_id"],
    **dict.fromkeys(KEYS, ["seq", "entered_at", "property_id"]),
}
_COLUMNS = [
    (table, column)
    for table, layout in LAYOUTS.items()
    for column in _ENVELOPE_COLUMNS.get(table, [])
    + [field.split(":")[0] for field in layout.split()]
]

_REQUIRED_PREDICATES = {
    ("discount", "description"): "false",
    ("client", "offer_code"): "false",
    ("booking", "promo_date"): "false",
    ("reception_shift", "substitute_id"): "false",
    ("cleaning_shift", "substitute_id"): "false",
    ("staff", "salary"): "role IN ('manager', 'cleaner', 'receptionist')",
    ("staff", "manager_id"): "role IN ('cleaner', 'receptionist')",
}

_OUT_OF_RANGE_PREDICATES = [
    ("discount", "pct", "NOT BETWEEN 1 AND 99"),
    ("promotion", "pct", "NOT BETWEEN 1 AND 99"),
    ("staff", "salary", "NOT BETWEEN 0 AND 999999 AND role IN ('manager', 'cleaner')"),
    ("reception_shift", "rate", "< 0"),
    ("cleaning_shift", "rate", "< 0"),
    ("room", "room_no", "<= 0"),
    ("room", "beds", "<= 0"),
    ("room", "nightly_rate", "< 0"),
    ("room", "deposit", "NOT BETWEEN 0 AND 1000"),
    ("booking", "end_date", "<= start_date"),
    ("booking", "guests", "<= 0"),
    ("booking", "total", "< 0"),
    ("parking", "spot_no", "<= 0"),
    ("parking", "daily_rate", "< 0"),
    ("dining", "seats", "<= 0"),
    ("dining", "price_per_seat", "< 0"),
]

# Each entry is (child table, column, parent table, parent key as text). The key is null if the row has no reference.
_FOREIGN_KEYS = [
    (
        "staff",
        "employee_id",
        "staff",
        "CASE WHEN role != 'employee' THEN employee_id || '/employee' END",
    ),
    (
        "staff",
        "manager_id",
        "staff",
        "CASE WHEN role IN ('cleaner', 'receptionist') THEN manager_id || '/manager' END",
    ),
    ("client", "offer_code", "discount", "offer_code"),
    ("booking", "room_no", "room", "property_id || '/' || room_no"),
    ("booking", "promo_date", "promotion", "promo_date::VARCHAR"),
    ("booking", "client_id", "client", "client_id"),
    ("parking", "booking_id", "booking", "property_id || '/' || booking_id"),
    ("dining", "booking_id", "booking", "property_id || '/' || booking_id"),
    ("reception_shift", "employee_id", "staff", "employee_id || '/receptionist'"),
    ("reception_shift", "substitute_id", "staff", "substitute_id || '/receptionist'"),
    ("cleaning_shift", "room_no", "room", "property_id || '/' || room_no"),
    ("cleaning_shift", "employee_id", "staff", "employee_id || '/cleaner'"),
    ("cleaning_shift", "substitute_id", "staff", "substitute_id || '/cleaner'"),
]

_FOREIGN_KEY_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {ROW_REFS[table]} AS row_ref, '{column}' AS column_name,
        {column}::VARCHAR AS link_value, '{parent}' AS parent, {key} AS parent_key FROM {table}"""
    for table, column, parent, key in _FOREIGN_KEYS
)

FOREIGN_KEYS_CTE = f"""
links AS (SELECT * FROM ({_FOREIGN_KEY_ROWS}) WHERE parent_key IS NOT NULL),
parents AS (
    SELECT 'staff' AS parent, employee_id || '/' || role AS parent_key FROM staff
    UNION SELECT 'discount', offer_code FROM discount
    UNION SELECT 'client', client_id FROM client
    UNION SELECT 'room', property_id || '/' || room_no FROM room
    UNION SELECT 'promotion', promo_date::VARCHAR FROM promotion
    UNION SELECT 'booking', property_id || '/' || booking_id FROM booking
)"""

LOAD_TABLE_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({column} IS NULL) AS n_nulls, count(DISTINCT {column}) AS n_distinct FROM {table}"""
    for table, column in _COLUMNS
)

CHECK_DOMAIN = """
SELECT 'reception_shift' AS table_name, seq::VARCHAR AS row_ref, slot AS bad_value FROM reception_shift
WHERE slot NOT IN ('Notte', 'Mattino', 'Pomeriggio', 'Sera')
UNION ALL
SELECT 'staff', employee_id || '/' || role, role FROM staff
WHERE role NOT IN ('employee', 'manager', 'cleaner', 'receptionist')
"""

CHECK_NOT_NULL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {ROW_REFS[table]} AS row_ref, '{column}' AS column_name FROM {table}
        WHERE {column} IS NULL AND {_REQUIRED_PREDICATES.get((table, column), "true")}"""
    for table, column in _COLUMNS
)

CHECK_PREDICATES = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {ROW_REFS[table]} AS row_ref, '{column}' AS column_name FROM {table}
        WHERE {column} {predicate}"""
    for table, column, predicate in _OUT_OF_RANGE_PREDICATES
)

CHECK_TYPES = f"""
WITH {INTAKE_ROWS_CTE}
SELECT seq, table_name, column_name, raw_value, problem FROM cells WHERE problem IS NOT NULL
"""

CHECK_PRIMARY_KEY = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key.replace(", ", " || '/' || ")} AS key_text, count(*) AS n_rows,
        min(seq) AS first_seq FROM {table} WHERE key_text IS NOT NULL GROUP BY key_text HAVING n_rows > 1"""
    for table, key in {
        **KEYS,
        "booking": "property_id, start_date, end_date, room_no",
    }.items()
)

CHECK_UNIQUE = """
SELECT table_name, key_text, count(*) AS n_rows FROM (
    SELECT 'client' AS table_name, offer_code AS key_text FROM client
    UNION ALL SELECT 'booking', property_id || '/' || booking_id FROM booking
)
WHERE key_text IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

CHECK_FOREIGN_KEYS = f"""
WITH {FOREIGN_KEYS_CTE}
SELECT table_name, row_ref, column_name, link_value AS missing_value
FROM links ANTI JOIN parents USING (parent, parent_key)
"""

CHECK_BALANCE_LIMITS = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}, {SHIFTS_CTE},
accounts AS (
    SELECT kind, account, balance, (most - balance)::DECIMAL(18, 2) AS headroom FROM (
        SELECT 'bill' AS kind, property_id || '/' || booking_id AS account, total AS balance, 99999.99 AS most
        FROM bills
        UNION ALL
        SELECT role, employee_id, salary, CASE role WHEN 'cleaner' THEN 999999.00 ELSE 999999.99 END FROM accrued
    )
)
SELECT * FROM accounts WHERE headroom < 0
UNION ALL (SELECT DISTINCT ON (kind) * FROM accounts WHERE headroom >= 0 ORDER BY balance DESC, account)
"""

_CATEGORIZED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, property_id, CASE
            WHEN ({VALIDITY_PREDICATES[table]}) IS NOT TRUE THEN 'invalid'
            WHEN seq NOT IN (SELECT seq FROM kept_{table}) THEN 'repeated'
            WHEN seq::VARCHAR IN (SELECT row_ref FROM orphans WHERE orphans.table_name = '{table}') THEN 'orphaned'
            ELSE 'clean' END AS category
        FROM {table}""" for table in KEYS
)

INTEGRITY_SCORECARD = f"""
WITH {CLEAN_ROWS_CTE}, {FOREIGN_KEYS_CTE}, orphans AS (SELECT * FROM links ANTI JOIN parents USING (parent, parent_key))
SELECT table_name, property_id, count(*) AS n_rows,
       count(*) FILTER (category = 'invalid') AS invalid, count(*) FILTER (category = 'repeated') AS repeated,
       count(*) FILTER (category = 'orphaned') AS orphaned, count(*) FILTER (category = 'clean') AS clean
FROM ({_CATEGORIZED_ROWS}) GROUP BY ALL
"""
