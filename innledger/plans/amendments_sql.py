"""DuckDB reference queries for the amendment jobs."""

from innledger.plans.inputs_sql import (
    AMENDMENTS_CTE,
    BILLS_CTE,
    CLEAN_ROWS_CTE,
    ROW_REFS,
)
from innledger.plans.integrity_sql import FOREIGN_KEYS_CTE

UPDATE_ROOM_RATES = f"""
WITH {AMENDMENTS_CTE}
SELECT property_id, room_no, beds, coalesce(arg_max(new_rate, seq), room.nightly_rate) AS nightly_rate, deposit,
       max(seq) AS last_seq
FROM room LEFT JOIN rate_changes USING (property_id, room_no)
GROUP BY property_id, room_no, beds, room.nightly_rate, deposit
"""

ADJUST_SALARIES = f"""
WITH {CLEAN_ROWS_CTE}, {AMENDMENTS_CTE}
SELECT employee_id, role, count(amount) AS adjustments, (s.salary + coalesce(sum(amount), 0))::DECIMAL(18, 2) AS salary
FROM valid_staff s LEFT JOIN (
    SELECT target.employee_id, target.role, patch.salary AS amount FROM feed WHERE table_name = 'staff' AND op = 'add'
) USING (employee_id, role)
WHERE role != 'employee' GROUP BY employee_id, role, s.salary
"""

UPSERT_CLIENTS = f"""
WITH {AMENDMENTS_CTE},
merged AS (
    SELECT client_id, any_value(first_name ORDER BY seq DESC NULLS LAST) AS first_name,
           any_value(last_name ORDER BY seq DESC NULLS LAST) AS last_name,
           any_value(offer_code ORDER BY seq DESC NULLS LAST) AS offer_code
    FROM (
        SELECT NULL::BIGINT AS seq, client_id, first_name, last_name, offer_code FROM client
        UNION ALL
        SELECT seq, target.client_id, patch.first_name, patch.last_name, patch.offer_code FROM feed
        WHERE table_name = 'client' AND op = 'set' AND target.client_id IS NOT NULL
    ) GROUP BY client_id
)
SELECT m.*, CASE WHEN c.client_id IS NULL THEN 'inserted'
                 WHEN m.first_name != c.first_name OR m.last_name != c.last_name
                      OR m.offer_code IS DISTINCT FROM c.offer_code THEN 'updated' ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN client c ON c.client_id = m.client_id
WHERE m.first_name IS NOT NULL AND m.last_name IS NOT NULL
"""

# Line items whose amount is quantity times price, and each applied amendment with its resulting values.
_AMENDMENT_STEPS_CTE = """
items AS (
    SELECT 'parking' AS table_name, concat_ws('/', property_id, spot_no, booking_id) AS item, property_id,
           booking_id AS account, end_date - start_date AS quantity, daily_rate::DECIMAL(5, 2) AS price FROM parked
    UNION ALL
    SELECT 'dining', concat_ws('/', property_id, dining_date, time_s, table_no), property_id, booking_id, seats,
           price_per_seat FROM kept_dining
    UNION ALL
    SELECT 'reception_shift', concat_ws('/', property_id, shift_date, slot), property_id, employee_id, 6, rate
    FROM kept_reception_shift
    UNION ALL
    SELECT 'cleaning_shift', concat_ws('/', property_id, shift_date, room_no), property_id, employee_id, 1, rate
    FROM kept_cleaning_shift
),
patches AS (
    SELECT seq, op, table_name, property_id || '/' || CASE table_name
               WHEN 'parking' THEN target.spot_no || '/' || target.booking_id
               WHEN 'dining' THEN target.dining_date || '/' || target.time_s || '/' || target.table_no
               WHEN 'reception_shift' THEN target.shift_date || '/' || target.slot
               WHEN 'cleaning_shift' THEN target.shift_date || '/' || target.room_no END AS item,
           CASE WHEN table_name LIKE '%shift' AND op = 'set' THEN patch.employee_id END AS account,
           CASE WHEN table_name = 'dining' THEN patch.seats END AS quantity,
           CASE table_name WHEN 'parking' THEN patch.daily_rate WHEN 'dining' THEN patch.price_per_seat
                           ELSE patch.rate END AS price
    FROM feed
),
steps AS (
    SELECT table_name, item, property_id, seq, op, i.account AS first_account, i.quantity * i.price AS first_amount,
           coalesce(last_value(p.account IGNORE NULLS) OVER history, i.account) AS new_account,
           coalesce(last_value(p.quantity IGNORE NULLS) OVER history, i.quantity) AS new_quantity,
           coalesce(last_value(p.price IGNORE NULLS) OVER history, i.price) AS new_price,
           CASE WHEN op = 'set' THEN new_quantity * new_price ELSE 0 END AS new_amount
    FROM patches p JOIN items i USING (table_name, item)
    WHERE op = 'delete' OR op = 'set' AND coalesce(p.quantity, 1) > 0 AND coalesce(p.price, 0) >= 0
    WINDOW history AS (PARTITION BY table_name, item ORDER BY seq)
    QUALIFY count(*) FILTER (op = 'delete') OVER history = (op = 'delete')::INTEGER
),
outcomes AS (
    SELECT table_name, item, property_id, first_account, first_amount, count(*) AS changes,
           bool_or(op = 'delete') AS deleted, sum(new_amount) AS reposted,
           arg_max(new_account, seq) AS last_account, arg_max(new_amount, seq) AS last_amount,
           arg_max(new_quantity, seq) AS last_quantity, arg_max(new_price, seq) AS last_price
    FROM steps GROUP BY ALL
)"""

MERGE_DINING_CHANGES = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}, {AMENDMENTS_CTE}, {_AMENDMENT_STEPS_CTE}
SELECT d.property_id, dining_date, time_s, table_no, coalesce(last_quantity, seats)::SMALLINT AS seats,
       coalesce(last_price, price_per_seat) AS price_per_seat, booking_id, coalesce(changes, 0) AS updates
FROM kept_dining d
LEFT JOIN outcomes ON table_name = 'dining' AND item = concat_ws('/', d.property_id, dining_date, time_s, table_no)
WHERE deleted IS NOT TRUE
"""

POST_BILL_CHANGES = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}, {AMENDMENTS_CTE}, {_AMENDMENT_STEPS_CTE}
SELECT b.property_id, booking_id, sum(changes)::BIGINT AS changes,
       sum(last_amount - first_amount)::DECIMAL(18, 2) AS delta, sum(reposted)::DECIMAL(18, 2) AS compat_delta
FROM outcomes o JOIN kept_booking b ON b.property_id = o.property_id AND booking_id = first_account
WHERE table_name IN ('parking', 'dining') GROUP BY 1, 2
"""

POST_PAY_CHANGES = f"""
WITH {CLEAN_ROWS_CTE}, {BILLS_CTE}, {AMENDMENTS_CTE}, {_AMENDMENT_STEPS_CTE},
entries AS (
    SELECT table_name, first_account AS employee_id, -first_amount AS exact, 0 AS legacy FROM outcomes
    UNION ALL SELECT table_name, last_account, last_amount, 0 FROM outcomes
    UNION ALL SELECT table_name, new_account, 0, new_amount FROM steps
)
SELECT employee_id, CASE table_name WHEN 'cleaning_shift' THEN 'cleaner' ELSE 'receptionist' END AS role,
       sum(exact)::DECIMAL(18, 2) AS delta, sum(legacy)::DECIMAL(18, 2) AS compat_delta
FROM entries WHERE table_name LIKE '%shift' GROUP BY ALL
"""


def _rekeyed_values_sql(
    parent: str, key_col: str, scope: str, foreign_keys: list[tuple[str, str]]
) -> str:
    """Build a subquery listing the values that rekey requests change in ``parent`` and its ``foreign_keys``."""
    key_values_sql = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {ROW_REFS[table]} AS row_ref, '{column}' AS column_name,
            {scope} AS scope, {column} AS old_code FROM {table}"""
        for table, column in [(parent, key_col), *foreign_keys]
    )
    return f"""(
        WITH codes AS (SELECT {scope} AS scope, {key_col} AS code FROM {parent}),
        requests AS (
            SELECT DISTINCT seq, {scope} AS scope, target.{key_col} AS old_code, patch.{key_col} AS new_code
            FROM amendment WHERE table_name = '{parent}' AND op = 'rekey' AND patch.{key_col} IS NOT NULL
        ),
        possible AS (
            SELECT * FROM requests r
            SEMI JOIN codes held ON held.scope = r.scope AND held.code = old_code
            ANTI JOIN codes taken ON taken.scope = r.scope AND taken.code = new_code
            QUALIFY seq = min(seq) OVER (PARTITION BY r.scope, old_code)
        ),
        granted AS (SELECT * FROM possible QUALIFY seq = min(seq) OVER (PARTITION BY scope, new_code))
        SELECT table_name, row_ref, column_name, old_code::VARCHAR AS old_value, new_code::VARCHAR AS new_value
        FROM ({key_values_sql}) JOIN granted USING (scope, old_code)
    )"""


CASCADE_REKEY_STAFF = "SELECT * FROM " + _rekeyed_values_sql(
    "staff",
    "employee_id",
    "0",
    [
        ("staff", "manager_id"),
        ("reception_shift", "employee_id"),
        ("reception_shift", "substitute_id"),
        ("cleaning_shift", "employee_id"),
        ("cleaning_shift", "substitute_id"),
    ],
)

CASCADE_REKEY_PARENTS = " UNION ALL ".join(
    "SELECT * FROM "
    + _rekeyed_values_sql(
        parent, key_col, scope, [(child, key_col) for child in children]
    )
    for parent, key_col, scope, children in [
        ("room", "room_no", "property_id", ["booking", "cleaning_shift"]),
        ("booking", "booking_id", "property_id", ["parking", "dining"]),
        ("discount", "offer_code", "0", ["client"]),
        ("promotion", "promo_date", "0", ["booking"]),
    ]
)

DELETE_UNREFERENCED = f"""
WITH {AMENDMENTS_CTE}, {FOREIGN_KEYS_CTE},
requests AS (
    SELECT seq, table_name AS parent, CASE table_name
        WHEN 'staff' THEN target.employee_id || '/' || target.role
        WHEN 'discount' THEN target.offer_code
        WHEN 'client' THEN target.client_id
        WHEN 'room' THEN property_id || '/' || target.room_no
        WHEN 'promotion' THEN target.promo_date::VARCHAR
        ELSE property_id || '/' || target.booking_id END AS parent_key
    FROM feed WHERE op = 'delete' AND table_name IN ('staff', 'discount', 'client', 'room', 'promotion', 'booking')
),
targets AS (
    SELECT parent, parent_key, count(DISTINCT table_name || ' ' || row_ref) AS n
    FROM parents LEFT JOIN links USING (parent, parent_key) GROUP BY ALL
)
SELECT seq, parent AS table_name,
       CASE WHEN n IS NULL THEN 'no_target' WHEN n > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       coalesce(n, 0) AS children
FROM requests LEFT JOIN targets USING (parent, parent_key)
"""
