"""Schemas for the lodging tables: columns, keys, check constraints and foreign keys.

Parquet does not enforce constraints. Each is declared once here, and the operators use the declarations
to detect, reject or repair invalid rows. Conditions are Spark SQL expressions over the table's columns.
"""

from dataclasses import dataclass, replace

from innledger.functions.money import MONEY
from innledger.policy import RECEPTION_SLOTS, STAFF_ROLES


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark type, or ``time`` for seconds since midnight."""

    name: str
    type: str
    max_length: int | None = None
    required: bool | str = True
    check: str | None = None
    values: tuple[str, ...] = ()

    @property
    def spark_type(self) -> str:
        return "int" if self.type == "time" else self.type


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: when ``applies`` is true, a non-null ``column`` must reference a row in ``parent``."""

    column: str
    parent: str
    role: str | None = None
    applies: str = "true"

    @property
    def is_set(self) -> str:
        """The SQL predicate for rows that require a matching parent row."""
        return f"({self.column} IS NOT NULL AND {self.applies})"

    @property
    def parent_key(self) -> dict[str, str]:
        """A mapping from each parent key column to the corresponding SQL expression on the child row."""
        parent = TABLES[self.parent]
        child_exprs = {parent.code: self.column, "role": f"'{self.role}'"}
        return {name: child_exprs.get(name, name) for name in parent.key}


@dataclass(frozen=True)
class Table:
    """A table definition. ``envelope`` holds the metadata columns recording where and when a row was ingested.

    ``code`` is the key column that foreign keys reference, and ``also_unique`` lists the columns
    of an additional unique constraint.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    envelope: tuple[Field, ...] = ()
    code: str | None = None
    also_unique: tuple[str, ...] = ()
    links: tuple[ForeignKey, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.spark_type for field in self.envelope + self.fields}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def is_request(self) -> bool:
        """Whether rows arrive individually with a ``seq`` and may have duplicate keys. Master keys are unique."""
        return "seq" in self.types

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.types.items()
        )

    @property
    def stored(self) -> "Table":
        """The output schema after charges or pay are posted, with balance columns widened to ``MONEY``."""
        widened = (
            replace(field, type=MONEY) if field.name in _BALANCE_COLUMNS else field
            for field in self.fields
        )
        return replace(self, fields=tuple(widened))


_BALANCE_COLUMNS = ("total", "salary")
_PROPERTY_ID_FIELD = Field("property_id", "bigint")
_ENVELOPE_FIELDS = (
    Field("seq", "bigint"),
    Field("entered_at", "timestamp_ntz"),
    _PROPERTY_ID_FIELD,
)
_NAME_FIELDS = (Field("first_name", "string", 30), Field("last_name", "string", 30))
_PCT_FIELD = Field("pct", "smallint", check="pct > 0 AND pct < 100")
_BOOKING_ID_FIELD = Field("booking_id", "string", 8)
_SHIFT_ASSIGNMENT_FIELDS = (
    Field("rate", "decimal(4,2)", check="rate >= 0"),
    Field("employee_id", "string", 16),
    Field("substitute_id", "string", 16, required=False),
)

IS_SALARIED = "role IN ('manager', 'cleaner', 'receptionist')"
IS_SHIFT_WORKER = "role IN ('cleaner', 'receptionist')"

STAFF = Table(
    "staff",
    fields=(
        Field("employee_id", "string", 16),
        Field("role", "string", 12, values=STAFF_ROLES),
        *_NAME_FIELDS,
        Field(
            "salary",
            "decimal(8,2)",
            required=IS_SALARIED,
            check="role NOT IN ('manager', 'cleaner') OR salary BETWEEN 0 AND 999999",
        ),
        Field("manager_id", "string", 16, required=IS_SHIFT_WORKER),
    ),
    key=("employee_id", "role"),
    code="employee_id",
    links=(
        ForeignKey("employee_id", "staff", "employee", applies="role != 'employee'"),
        ForeignKey("manager_id", "staff", "manager", applies=IS_SHIFT_WORKER),
    ),
)

DISCOUNT = Table(
    "discount",
    fields=(
        Field("offer_code", "string", 5),
        Field("description", "string", 100, required=False),
        _PCT_FIELD,
    ),
    key=("offer_code",),
    code="offer_code",
)

CLIENT = Table(
    "client",
    fields=(
        Field("client_id", "string", 16),
        *_NAME_FIELDS,
        Field("offer_code", "string", 5, required=False),
    ),
    key=("client_id",),
    code="client_id",
    also_unique=("offer_code",),
    links=(ForeignKey("offer_code", "discount"),),
)

ROOM = Table(
    "room",
    envelope=(_PROPERTY_ID_FIELD,),
    fields=(
        Field("room_no", "smallint", check="room_no > 0"),
        Field("beds", "smallint", check="beds > 0"),
        Field("nightly_rate", "decimal(6,2)", check="nightly_rate >= 0"),
        Field("deposit", "smallint", check="deposit BETWEEN 0 AND 1000"),
    ),
    key=("property_id", "room_no"),
    code="room_no",
)

PROMOTION = Table(
    "promotion",
    fields=(Field("promo_date", "date"), _PCT_FIELD, Field("title", "string", 50)),
    key=("promo_date",),
    code="promo_date",
)

BOOKING = Table(
    "booking",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        _BOOKING_ID_FIELD,
        Field("start_date", "date"),
        Field("end_date", "date", check="end_date > start_date"),
        Field("room_no", "smallint"),
        Field("guests", "smallint", check="guests > 0"),
        Field("total", "decimal(7,2)", check="total >= 0"),
        Field("promo_date", "date", required=False),
        Field("client_id", "string", 16),
    ),
    key=("property_id", "booking_id"),
    code="booking_id",
    also_unique=("property_id", "start_date", "end_date", "room_no"),
    links=(
        ForeignKey("room_no", "room"),
        ForeignKey("promo_date", "promotion"),
        ForeignKey("client_id", "client"),
    ),
)

PARKING = Table(
    "parking",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        Field("spot_no", "smallint", check="spot_no > 0"),
        _BOOKING_ID_FIELD,
        Field("daily_rate", "decimal(4,2)", check="daily_rate >= 0"),
    ),
    key=("property_id", "spot_no", "booking_id"),
    links=(ForeignKey("booking_id", "booking"),),
)

DINING = Table(
    "dining",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        Field("dining_date", "date"),
        Field("time_s", "time"),
        Field("table_no", "smallint"),
        Field("seats", "smallint", check="seats > 0"),
        Field("price_per_seat", "decimal(5,2)", check="price_per_seat >= 0"),
        _BOOKING_ID_FIELD,
    ),
    key=("property_id", "dining_date", "time_s", "table_no"),
    links=(ForeignKey("booking_id", "booking"),),
)

RECEPTION_SHIFT = Table(
    "reception_shift",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        Field("shift_date", "date"),
        Field("slot", "string", 10, values=RECEPTION_SLOTS),
        *_SHIFT_ASSIGNMENT_FIELDS,
    ),
    key=("property_id", "shift_date", "slot"),
    links=(
        ForeignKey("employee_id", "staff", "receptionist"),
        ForeignKey("substitute_id", "staff", "receptionist"),
    ),
)

CLEANING_SHIFT = Table(
    "cleaning_shift",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        Field("shift_date", "date"),
        Field("room_no", "smallint"),
        *_SHIFT_ASSIGNMENT_FIELDS,
    ),
    key=("property_id", "shift_date", "room_no"),
    links=(
        ForeignKey("room_no", "room"),
        ForeignKey("employee_id", "staff", "cleaner"),
        ForeignKey("substitute_id", "staff", "cleaner"),
    ),
)

MASTER_TABLES = (STAFF, DISCOUNT, CLIENT, ROOM, PROMOTION)
SHIFT_TABLES = (RECEPTION_SHIFT, CLEANING_SHIFT)
REQUEST_TABLES = (BOOKING, PARKING, DINING, *SHIFT_TABLES)
PARENT_TABLES = (*MASTER_TABLES, BOOKING)

# Topological order: parent tables come before their children.
TABLES = {table.name: table for table in MASTER_TABLES + REQUEST_TABLES}

# A column name has the same type in every table that uses it.
FIELDS = {field.name: field for table in TABLES.values() for field in table.fields}


def _build_struct_type(field_names: str) -> str:
    return (
        "struct<"
        + ",".join(f"{name}:{FIELDS[name].spark_type}" for name in field_names.split())
        + ">"
    )


INTAKE = Table(
    "intake",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        Field("table_name", "string", required=False),
        Field("fields", "array<string>", required=False),
    ),
    key=("seq",),
)

_TARGET_TYPE = _build_struct_type(
    "employee_id role client_id offer_code promo_date room_no booking_id spot_no dining_date time_s "
    "table_no shift_date slot"
)
_PATCH_TYPE = _build_struct_type(
    "employee_id client_id offer_code promo_date room_no booking_id first_name last_name salary "
    "nightly_rate start_date end_date daily_rate seats price_per_seat rate"
)

AMENDMENT = Table(
    "amendment",
    envelope=_ENVELOPE_FIELDS,
    fields=(
        Field("table_name", "string"),
        Field("op", "string"),
        Field("target", _TARGET_TYPE),
        Field("patch", _PATCH_TYPE, required=False),
    ),
    key=("seq",),
)

TABLES_AND_FEEDS = TABLES | {feed.name: feed for feed in (INTAKE, AMENDMENT)}


def get_foreign_keys_to(parent: Table) -> dict[Table, list[ForeignKey]]:
    """Return the foreign keys that reference ``parent``, grouped by child table."""
    fks_by_table = {
        table: [fk for fk in table.links if fk.parent == parent.name]
        for table in TABLES.values()
    }
    return {table: fks for table, fks in fks_by_table.items() if fks}


def with_ancestors(*table_names: str) -> list[str]:
    """Return the names of the given tables and all tables they transitively reference, parents first."""
    required_names = set(table_names)
    for table in reversed(TABLES.values()):
        if table.name in required_names:
            required_names |= {fk.parent for fk in table.links}
    return [name for name in TABLES if name in required_names]


def get_ancestors(table_name: str) -> list[str]:
    """Return the names of all tables that ``table_name`` transitively references, excluding itself."""
    return [name for name in with_ancestors(table_name) if name != table_name]
