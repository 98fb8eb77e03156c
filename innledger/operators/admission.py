"""Admit batches of requests, with the same result as processing them sequentially in arrival order.

Each request's ``outcome`` is the first that applies: a row-level validation error (``capacity`` or
``invalid``), ``duplicate`` (an earlier admitted row has the same key), ``orphan`` (a foreign key has no
stored parent), the table's conflict outcome (such as ``room_taken``), or ``admitted``. A rejected request
reserves neither a resource nor its key. Admitted rows also get their charge or pay.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.first_come import (
    ResourceAllocator,
    AdmissionConstraints,
    admit_first_come,
    has_competing_requests,
)
from innledger.distributed.groups import (
    has_oversized_group,
    lookup,
    lookup_gathered,
    split_oversized_groups,
    union_all,
)
from innledger.distributed.scan import label_rows
from innledger.distributed.sieve import bloom_prefilter, bloom_split
from innledger.functions.dates import sitting_range, stay_range
from innledger.functions.rules import is_valid
from innledger.operators import billing
from innledger.operators.integrity import (
    select_parent_columns,
    follow_links,
    follow_notable_links,
)
from innledger.operators.master_data import STORED
from innledger.operators.payroll import shift_pay
from innledger.policy import MAX_SHIFTS_PER_DAY, SITTING_GAP_SECONDS
from innledger.schema import (
    BOOKING,
    CLEANING_SHIFT,
    CLIENT,
    DINING,
    PARKING,
    RECEPTION_SHIFT,
    ROOM,
    TABLES,
    Table,
)
from innledger.sources.scratch import materialize

ADMITTED = "admitted"


@dataclass(frozen=True)
class _AdmissionRule:
    """A table's admission constraints (``contest``), conflict outcome (``lost``) and amount column name."""

    table: Table
    contest: AdmissionConstraints
    lost: str
    amount: str

    @property
    def keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.table.key, self.table.also_unique) if key]

    @property
    def key_columns(self) -> list[str]:
        return list(dict.fromkeys(self.table.key + self.table.also_unique))


def _shift_rule(
    table: Table, resource_column: str, conflict_outcome: str
) -> _AdmissionRule:
    quotas = {resource_column: 1, "employee_id": MAX_SHIFTS_PER_DAY[table.name]}
    return _AdmissionRule(
        table,
        AdmissionConstraints(("property_id", "shift_date"), quotas),
        conflict_outcome,
        "pay",
    )


_ROOMS = AdmissionConstraints(
    ("property_id",), quotas={"booking_id": 1}, lane="room_no"
)
_SPOTS = AdmissionConstraints(("property_id", "spot_no"), lane="spot_no")
_TABLES = AdmissionConstraints(
    ("property_id", "dining_date"), lane="table_no", bucket=SITTING_GAP_SECONDS
)

_RULES = {
    "booking": _AdmissionRule(BOOKING, _ROOMS, "room_taken", "room_charge"),
    "parking": _AdmissionRule(PARKING, _SPOTS, "spot_taken", "charge"),
    "dining": _AdmissionRule(DINING, _TABLES, "table_taken", "charge"),
    "reception_shift": _shift_rule(RECEPTION_SHIFT, "slot", "second_shift"),
    "cleaning_shift": _shift_rule(CLEANING_SHIFT, "room_no", "overload"),
}

_LEGACY_RULES = _RULES | {
    "parking": replace(_RULES["parking"], contest=replace(_SPOTS, ends_only=True))
}

AMOUNTS = {name: rule.amount for name, rule in _RULES.items()}


def admit_batch(
    incoming: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
    compat: bool = False,
) -> DataFrame:
    """Assign an outcome to each ``incoming`` request. All of them are ordered after the table's ``stored`` rows.

    ``parents`` holds the stored tables referenced by foreign keys, plus ``discount`` for bookings.
    ``compat`` applies the legacy rules: single-precision discounts, and a parking overlap check that
    admits a stay strictly contained in an existing reservation for the spot.

    For scopes that fit in one task and have no stored history, only competing requests are processed
    sequentially. Other scopes use joins, which distribute skewed groups and keep history out of Python workers.
    """
    rule = (_LEGACY_RULES if compat else _RULES)[table.name]
    scope = rule.contest.scope
    validate = partial(
        _validate_and_enrich, table=table, parents=parents, compat=compat
    )
    if stored is not None:
        validated = validate(
            incoming, parents=_prefilter_parents(incoming, table, parents)
        )
        results = [
            _admit_with_joins(
                validated, rule, stored, _with_range(stored, table, parents)
            )
        ]
    elif has_oversized_group(incoming, scope):
        small, oversized = split_oversized_groups(incoming, scope)
        results = [
            _admit_in_one_pass(validate(small, small_scopes=True), rule),
            _admit_with_joins(validate(oversized), rule),
        ]
    else:
        results = [_admit_in_one_pass(validate(incoming, small_scopes=True), rule)]
    amount = f"IF(outcome = '{ADMITTED}', amount, NULL) AS {rule.amount}"
    return union_all(
        df.selectExpr(*incoming.columns, "outcome", amount) for df in results
    )


def is_accepted() -> Column:
    return F.expr(f"outcome IN ('{ADMITTED}', '{STORED}')")


def accepted(df: DataFrame) -> DataFrame:
    """Return the admitted requests or stored master data rows."""
    return df.where(is_accepted()).drop("outcome")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their ``outcome``."""
    return df.where(~is_accepted()).drop(*AMOUNTS.values())


def _prefilter_parents(
    incoming: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Bloom-filter the parents to drop most clients and bookings that no incoming row references."""
    large_parents = (
        parent
        for parent in (CLIENT, BOOKING)
        if any(link.parent == parent.name for link in table.links)
    )
    return {
        **parents,
        **{
            parent.name: bloom_prefilter(
                parents[parent.name], incoming.select(*parent.key)
            )
            for parent in large_parents
        },
    }


def _validate_and_enrich(
    incoming: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    compat: bool,
    small_scopes: bool = False,
) -> DataFrame:
    """Add the columns that are independent of other requests: ``fault``, ``orphan``, ``amount`` and the range.

    With ``small_scopes``, rows are repartitioned by scope next, so other shuffles are avoided where possible.
    """
    join_fn = follow_notable_links if small_scopes else follow_links
    fault = F.when(~is_valid(table), "invalid")
    if table is BOOKING:
        joined = billing.price_stays(
            _join_booking_parents(incoming, parents, small_scopes), compat
        )
        fault = F.when(F.expr("guests > beds"), "capacity").otherwise(fault)
        derived = {"amount": F.col("room_charge"), **stay_range()}
    elif table is PARKING:
        stays = select_parent_columns(
            parents["booking"], *BOOKING.key, "start_date", "end_date"
        )
        joined = follow_links(incoming, table, {"booking": stays})
        derived = {"amount": billing.spot_charge(), **stay_range()}
    elif table is DINING:
        joined = _join_parent_keys(incoming, table, parents, join_fn)
        derived = {"amount": billing.meal_charge(), **sitting_range()}
    else:
        joined = _join_parent_keys(incoming, table, parents, join_fn)
        derived = {"amount": shift_pay(table.name)}
    return joined.withColumns({"fault": fault, **derived}).select(
        *incoming.columns, "fault", "orphan", *derived
    )


def _join_parent_keys(
    incoming: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    join_fn: Callable,
) -> DataFrame:
    keys = {
        link.parent: select_parent_columns(
            parents[link.parent], *TABLES[link.parent].key
        )
        for link in table.links
    }
    return join_fn(incoming, table, keys)


def _join_booking_parents(
    incoming: DataFrame, parents: Mapping[str, DataFrame], small_scopes: bool
) -> DataFrame:
    """Check each booking's foreign keys and fetch its rate and discount in the same joins."""
    offers = parents["discount"].selectExpr("offer_code", "pct AS offer_pct")
    priced_parents = {
        "room": select_parent_columns(
            parents["room"], *ROOM.key, "beds", "nightly_rate"
        ),
        "promotion": select_parent_columns(
            parents["promotion"], "promo_date", "pct AS promotion_pct"
        ),
        "client": select_parent_columns(
            lookup(parents["client"], offers, ["offer_code"]), "client_id", "offer_pct"
        ),
    }
    if not small_scopes:
        return follow_links(incoming, BOOKING, priced_parents).withColumn(
            "pct", billing.best_discount_pct()
        )

    # Join rooms last so that the room lookup and the admission step share one shuffle by property.
    by_property = partial(follow_links, join=partial(lookup_gathered, by=_ROOMS.scope))
    join_fns = {
        "client": follow_notable_links,
        "promotion": follow_links,
        "room": by_property,
    }
    joined = incoming
    for parent, join_fn in join_fns.items():
        table = replace(
            BOOKING,
            links=tuple(link for link in BOOKING.links if link.parent == parent),
        )
        joined = join_fn(joined, table, priced_parents).withColumnRenamed(
            "orphan", f"no_{parent}"
        )
    is_orphan = F.expr(" OR ".join(f"no_{parent}" for parent in join_fns))
    return joined.withColumns({"orphan": is_orphan, "pct": billing.best_discount_pct()})


def _with_range(
    stored: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    if table is PARKING:
        stored = billing.with_stay_dates(
            stored, bloom_prefilter(parents["booking"], stored.select(*BOOKING.key))
        )
    if table in (BOOKING, PARKING):
        return stored.withColumns(stay_range())
    return stored.withColumns(sitting_range()) if table is DINING else stored


def _admit_in_one_pass(validated: DataFrame, rule: _AdmissionRule) -> DataFrame:
    key_getters = [attrgetter(*key) for key in rule.keys]

    def generate_outcomes(requests: Iterator) -> Iterator[str]:
        allocator = ResourceAllocator(rule.contest)
        admitted_keys = set()
        for request in requests:
            keys = [get_key(request) for get_key in key_getters]
            if not admitted_keys.isdisjoint(keys):
                yield "duplicate"
            elif request.orphan:
                yield "orphan"
            elif allocator.grant(request):
                admitted_keys.update(keys)
                yield ADMITTED
            else:
                yield rule.lost

    # Invalid rows do not compete for resources. Salt them to keep them out of the valid rows' window partitions.
    salted = validated.withColumn("scatter", F.expr("IF(fault IS NULL, 0, hash(seq))"))
    salted = salted.repartition(*rule.contest.scope)
    # Requests that share a key also compete for a resource, so an uncontested request cannot be a duplicate.
    flagged = salted.withColumn(
        "contested", F.isnull("fault") & has_competing_requests(rule.contest, "scatter")
    )
    default_outcome = f"nvl(fault, IF(orphan, 'orphan', '{ADMITTED}'))"
    input_columns = list(
        dict.fromkeys(["orphan", *rule.key_columns, *rule.contest.columns])
    )

    def resolve_conflicts(contested: DataFrame) -> DataFrame:
        return label_rows(
            contested,
            rule.contest.scope,
            ["seq"],
            generate_outcomes,
            input_columns,
            "outcome",
        )

    if rule.table in (BOOKING, PARKING):
        uncontested = flagged.where("NOT contested").selectExpr(
            "*", f"{default_outcome} AS outcome"
        )
        return uncontested.unionByName(resolve_conflicts(flagged.where("contested")))
    # Other tables are priced without a shuffle, so shuffle only the admission columns and join back the few rejections.
    rejections = resolve_conflicts(
        flagged.where("contested").select("seq", *input_columns)
    ).where(~is_accepted())
    rejections = materialize(rejections.select("seq", "outcome"))
    candidates, unmatched = bloom_split(validated, rejections.select("seq"))
    return union_all([lookup(candidates, rejections, ["seq"]), unmatched]).withColumn(
        "outcome", F.expr(f"nvl(outcome, {default_outcome})")
    )


def _admit_with_joins(
    validated: DataFrame,
    rule: _AdmissionRule,
    stored: DataFrame | None = None,
    stored_ranges: DataFrame | None = None,
) -> DataFrame:
    """Assign outcomes using joins. ``stored_ranges`` contains the ``stored`` rows with their reserved ranges."""
    result = materialize(validated)
    admitted = admit_first_come(
        result.where("fault IS NULL AND NOT orphan"),
        rule.contest,
        stored_ranges,
        rule.key_columns,
    )
    admitted = materialize(
        admitted.selectExpr(*rule.key_columns, "seq", "false AS is_stored")
    )

    requests, duplicate_checks = result, []
    for index, key in enumerate(rule.keys):
        key_holders = admitted
        if stored is not None:
            key_holders = union_all(
                [
                    admitted,
                    bloom_prefilter(stored, requests.select(*key)).selectExpr(
                        *key, "true AS is_stored"
                    ),
                ]
            )
        result = lookup(
            result,
            key_holders.selectExpr(*key, f"struct(seq, is_stored) AS holder{index}"),
            key,
        )
        duplicate_checks.append(f"holder{index}.is_stored OR holder{index}.seq < seq")
    outcome = f"""CASE WHEN fault IS NOT NULL THEN fault WHEN {" OR ".join(duplicate_checks)} THEN 'duplicate'
                       WHEN orphan THEN 'orphan' WHEN holder0.seq = seq THEN '{ADMITTED}' ELSE '{rule.lost}' END"""
    return result.withColumn("outcome", F.expr(outcome))
