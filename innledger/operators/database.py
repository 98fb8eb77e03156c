"""Load raw tables in dependency order, enforcing all schema constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.concurrency import run_in_order
from innledger.distributed.groups import union_all
from innledger.functions.money import sum_money
from innledger.operators import billing, payroll
from innledger.operators.admission import (
    AMOUNTS,
    accepted,
    admit_batch,
    is_accepted,
    get_rejected_rows,
)
from innledger.operators.changes import update_by_key
from innledger.operators.master_data import validate_master_table
from innledger.schema import (
    BOOKING,
    SHIFT_TABLES,
    STAFF,
    TABLES,
    get_ancestors,
    with_ancestors,
)
from innledger.sources.scratch import materialize


@dataclass(frozen=True)
class Database:
    """The result of loading raw tables into an empty database. ``judged`` holds every row with its outcome."""

    judged: Mapping[str, DataFrame]

    @classmethod
    def load(
        cls,
        raw: Mapping[str, DataFrame],
        names: Iterable[str] = TABLES,
        compat: bool = False,
    ) -> "Database":
        """Validate the named tables and their ancestors, processing independent tables concurrently.

        ``compat`` applies the legacy rules, as in ``admit_batch``.
        """
        # Request tables depend on their stored ancestors. Master tables are validated from raw rows alone.
        dependencies = {
            name: get_ancestors(name) if TABLES[name].is_request else []
            for name in with_ancestors(*names)
        }

        def validate_table(name: str, validated: Mapping[str, DataFrame]) -> DataFrame:
            table = TABLES[name]
            if table.is_request:
                parents = {parent: accepted(df) for parent, df in validated.items()}
                df = admit_batch(raw[name], table, parents, compat=compat)
            else:
                df = validate_master_table(raw, name)
            # Without foreign keys, the outcome is a simple expression over the input and not worth materializing.
            return materialize(df) if table.links else df

        return cls(run_in_order(dependencies, validate_table))

    def admitted(self, name: str) -> DataFrame:
        """Return the accepted rows with their input values, plus the charge or pay for requests."""
        return accepted(self.judged[name])

    def quarantine(self, name: str) -> DataFrame:
        return get_rejected_rows(self.judged[name])

    def stored(self, name: str) -> DataFrame:
        """Return a table in its declared schema, with totals and salaries computed from the loaded tables."""
        df = self.admitted(name)
        if name == BOOKING.name:
            df = df.withColumn("total", F.col("room_charge"))
            if extras := self._loaded("parking", "dining"):
                charges = union_all(extras.values()).withColumnRenamed(
                    "charge", "total"
                )
                df = update_by_key(df, charges, BOOKING.key, "total", "add")
        elif name == STAFF.name and (
            shifts := self._loaded(*(table.name for table in SHIFT_TABLES))
        ):
            df = payroll.accrue_pay(df, payroll.union_shifts_with_pay(shifts))
        return df.select(*TABLES[name].columns)

    def stored_and_refused(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the tables to publish: each ``stored`` table, and its rejected rows as ``quarantine/<table>``."""
        stored = {name: self.stored(name) for name in names}
        return stored | {f"quarantine/{name}": self.quarantine(name) for name in stored}

    def bills(self) -> DataFrame:
        """Return the admitted bookings with their three charges and total. Parking and dining must be loaded."""
        return billing.add_total(
            billing.add_extras(**self._loaded("booking", "parking", "dining"))
        )

    def summary(self, stored: Mapping[str, DataFrame]) -> DataFrame:
        """Return the ``offered``, ``stored`` and ``refused`` row counts and total monetary ``amount`` per table."""
        amounts = {
            name: self.judged[name].selectExpr(f"{column} AS amount")
            for name, column in AMOUNTS.items()
        }
        amounts[BOOKING.name] = stored[BOOKING.name].selectExpr("total AS amount")
        amounts[STAFF.name] = stored[STAFF.name].selectExpr("salary AS amount")
        accepted_flags = {
            name: df.select(is_accepted().alias("accepted"))
            for name, df in self.judged.items()
        }
        metric_dfs = [
            df.withColumn("table_name", F.lit(name))
            for name, df in [*accepted_flags.items(), *amounts.items()]
        ]
        # One placeholder row per table keeps empty tables in the summary.
        placeholders = (
            metric_dfs[0]
            .sparkSession.range(1)
            .select(F.explode(F.lit(list(accepted_flags))).alias("table_name"))
        )
        return (
            union_all([*metric_dfs, placeholders])
            .groupBy("table_name")
            .agg(
                F.count("accepted").alias("offered"),
                F.count_if("accepted").alias("stored"),
                F.expr("count_if(NOT accepted) AS refused"),
                F.when(F.col("table_name").isin(*amounts), sum_money("amount")).alias(
                    "amount"
                ),
            )
        )

    def _loaded(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.admitted(name) for name in names if name in self.judged}
