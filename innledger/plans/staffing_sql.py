"""DuckDB reference queries for the payroll and rota jobs."""

from innledger.plans.inputs_sql import CLEAN_ROWS_CTE, SHIFTS_CTE

RECEPTION_PAY = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE}
SELECT employee_id, shifts, salary FROM accrued WHERE role = 'receptionist'
"""

CLEANING_PAY = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE}
SELECT employee_id, shifts AS rooms, salary FROM accrued WHERE role = 'cleaner'
"""

SALARY_ROSTER = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE}
SELECT DISTINCT first_name, last_name, salary FROM accrued ORDER BY last_name, first_name, salary
"""

TEAM_PAYROLL = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE}
SELECT m.employee_id AS manager_id, m.salary::DECIMAL(18, 2) AS manager_salary,
       count(*) FILTER (a.role = 'cleaner') AS cleaners, count(*) FILTER (a.role = 'receptionist') AS receptionists,
       coalesce(sum(a.salary), 0)::DECIMAL(18, 2) AS team_salary
FROM valid_staff m LEFT JOIN accrued a ON a.manager_id = m.employee_id
WHERE m.role = 'manager' GROUP BY m.employee_id, m.salary
"""

PAYROLL_RESET = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE}
SELECT employee_id, role,
       (s.salary + coalesce(sum(pay) FILTER (entered_at < '2018-10-01'), 0))::DECIMAL(18, 2) AS paid_out,
       coalesce(sum(pay) FILTER (entered_at >= '2018-10-01'), 0)::DECIMAL(18, 2) AS salary
FROM valid_staff s LEFT JOIN shifts USING (employee_id, role)
WHERE role IN ('cleaner', 'receptionist') GROUP BY employee_id, role, s.salary
UNION ALL
SELECT employee_id, role, 0::DECIMAL(18, 2), salary FROM valid_staff WHERE role = 'manager'
"""

SUBSTITUTE_BALANCE = f"""
WITH {CLEAN_ROWS_CTE}, {SHIFTS_CTE},
handovers AS (SELECT * FROM shifts WHERE substitute_id != employee_id),
given AS (SELECT employee_id, role, count(*) AS n, sum(pay) AS worth FROM handovers GROUP BY ALL),
taken AS (SELECT substitute_id AS employee_id, role, count(*) AS n, sum(pay) AS worth FROM handovers GROUP BY 1, 2)
SELECT employee_id, role, coalesce(given.n, 0) AS handed_over, coalesce(taken.n, 0) AS covered,
       (coalesce(taken.worth, 0) - coalesce(given.worth, 0))::DECIMAL(18, 2) AS net_unpaid
FROM given FULL JOIN taken USING (employee_id, role)
"""

COVER_POOLS = f"""
WITH RECURSIVE {CLEAN_ROWS_CTE}, {SHIFTS_CTE},
covers AS (
    SELECT s.employee_id AS a, s.substitute_id AS b FROM shifts s
    JOIN valid_staff x ON x.employee_id = s.employee_id AND x.role = s.role
    JOIN valid_staff y ON y.employee_id = s.substitute_id AND y.role = s.role
    WHERE s.employee_id != s.substitute_id
),
links AS MATERIALIZED (SELECT a, b FROM covers UNION SELECT b, a FROM covers),
reached(person, other) AS (SELECT a, a FROM links UNION SELECT person, b FROM reached JOIN links ON a = other)
SELECT person AS employee_id, min(other) AS pool_id, count(*) AS pool_size FROM reached GROUP BY person
"""

RECEPTION_ROTA = f"""
WITH {CLEAN_ROWS_CTE}
SELECT employee_id, property_id, shift_date, slot FROM kept_reception_shift
WHERE shift_date BETWEEN '2018-09-01' AND '2018-09-30'
"""

CLEANING_WORKLOAD = f"""
WITH {CLEAN_ROWS_CTE}
SELECT employee_id, shift_date, count(*) AS rooms_cleaned FROM kept_cleaning_shift
WHERE shift_date BETWEEN '2018-09-01' AND '2018-09-30' GROUP BY ALL
"""

RECEPTION_GAPS = f"""
WITH {CLEAN_ROWS_CTE},
days AS (
    SELECT property_id, unnest(generate_series(min(shift_date), max(shift_date), INTERVAL 1 DAY))::DATE AS shift_date
    FROM kept_reception_shift GROUP BY property_id
),
grid AS (SELECT *, unnest(['Notte', 'Mattino', 'Pomeriggio', 'Sera']) AS slot, unnest([1, 2, 3, 4]) AS turn FROM days),
runs AS (
    SELECT grid.*, seq, count(seq) OVER (PARTITION BY property_id ORDER BY shift_date, turn) AS run
    FROM grid LEFT JOIN kept_reception_shift USING (property_id, shift_date, slot)
)
SELECT property_id, min(shift_date) AS first_date, first(slot ORDER BY shift_date, turn) AS first_slot,
       6 * count(*) AS hours
FROM runs WHERE seq IS NULL GROUP BY property_id, run
"""
