"""DuckDB reference queries for the ingestion jobs that do not depend on arrival order."""

from innledger.plans.inputs_sql import INTAKE_ROWS_CTE

COERCE_DINING_TEXT = f"""
WITH {INTAKE_ROWS_CTE}
SELECT seq, property_id, dining_date, time_s, table_no, seats,
       price_per_seat::DECIMAL(5, 2) AS price_per_seat, booking_id
FROM typed WHERE table_name = 'dining'
"""

INGEST_INTAKE = f"""
WITH {INTAKE_ROWS_CTE}
SELECT seq, table_name, outcome, CASE WHEN outcome = 'unreadable' THEN first_problem END AS bad_column FROM typed
"""
