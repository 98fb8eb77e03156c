"""DuckDB reference query for master data outcomes. Request outcomes depend on arrival order and are not covered."""

from innledger.plans.inputs_sql import CLEAN_ROWS_CTE, ROW_REFS, VALIDITY_PREDICATES

_REJECTION_CASES = {
    "staff": """
        WHEN employee_id NOT IN (SELECT * FROM people) THEN 'orphan'
        WHEN role IN ('cleaner', 'receptionist') AND manager_id NOT IN (SELECT * FROM managers) THEN 'orphan'""",
    "discount": "",
    "client": """
        WHEN offer_code IS NULL THEN 'stored'
        WHEN offer_code NOT IN (SELECT offer_code FROM valid_discount) THEN 'orphan'
        WHEN client_id > min(client_id) OVER (PARTITION BY offer_code) THEN 'offer_taken'""",
    "room": "",
    "promotion": "",
}

LOAD_MASTER_DATA = f"""
WITH {CLEAN_ROWS_CTE},
people AS (SELECT employee_id FROM valid_staff WHERE role = 'employee'),
managers AS (SELECT employee_id FROM valid_staff WHERE role = 'manager' INTERSECT SELECT * FROM people)
""" + "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {ROW_REFS[table]} AS row_ref,
        CASE WHEN ({VALIDITY_PREDICATES[table]}) IS NOT TRUE THEN 'invalid' {when_clauses} ELSE 'stored' END AS outcome FROM {table}"""
    for table, when_clauses in _REJECTION_CASES.items()
)
