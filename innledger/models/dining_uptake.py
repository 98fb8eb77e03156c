"""Predict which bookings will use the restaurant."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup
from innledger.functions.dates import nights
from innledger.schema import BOOKING, ROOM
from innledger.sources.scratch import materialize

# Prior weights (pseudo-counts, in bookings) for smoothing the per-property and per-client dining rates.
_PROPERTY_PRIOR = 20
_CLIENT_PRIOR = 4

_FEATURES = (
    "ln(nights)",
    "ln(guests)",
    "log1p(coalesce(nightly_rate, 0))",
    "double(nightly_rate IS NULL)",
    "ln(property_rate / (1 - property_rate))",
    "ln(client_rate / (1 - client_rate))",
)


def build_uptake_examples(
    booking: DataFrame, dining: DataFrame, room: DataFrame, cutoff: date
) -> DataFrame:
    """Return each booking's ``features``, its ``dined`` label and a ``past`` flag marking training rows.

    To avoid target leakage, client and property dining rates use only bookings that start before
    ``cutoff`` and exclude the booking itself (leave-one-out target encoding).
    """
    diners = dining.select(*BOOKING.key).distinct().withColumn("dined", F.lit(True))
    labelled = booking.join(diners, list(BOOKING.key), "left").fillna(False, ["dined"])
    labelled = lookup(labelled, room.select(*ROOM.key, "nightly_rate"), ROOM.key)
    labelled = labelled.withColumns(
        {"nights": nights(), "past": F.col("start_date") < cutoff}
    )
    columns = ("client_id", "guests", "nights", "nightly_rate", "past", "dined")
    examples = labelled = materialize(labelled.select(*BOOKING.key, *columns))

    for entity, prior, weight in (
        ("property", "0.5D", _PROPERTY_PRIOR),
        ("client", "property_rate", _CLIENT_PRIOR),
    ):
        history = labelled.where("past").groupBy(f"{entity}_id")
        history = history.agg(
            F.count("*").alias("stays"), F.count_if("dined").alias("meals")
        )
        meals = "coalesce(meals, 0) - int(past AND dined)"
        stays = "coalesce(stays, 0) - int(past)"
        rate = F.expr(f"({meals} + {weight} * {prior}) / ({stays} + {weight})")
        examples = (
            lookup(examples, history, [f"{entity}_id"])
            .withColumn(f"{entity}_rate", rate)
            .drop("stays", "meals")
        )
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    return examples.select(*BOOKING.key, "past", "dined", features.alias("features"))


def train_uptake_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on past bookings and save it to ``path``, which must not already exist."""
    training = examples.where("past").selectExpr("features", "double(dined) AS label")
    # One all-zero example per class keeps the fit well defined when the training set is empty or single-class.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURES))).alias(
        "features"
    )
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, F.expr("double(id) AS label")
    )
    LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        training.unionByName(dummy_rows)
    ).save(path)


def predict_dining_uptake(examples: DataFrame, path: str) -> DataFrame:
    """Predict the dining ``probability`` for bookings on or after the cutoff, using the model at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(examples.where("NOT past"))
    return scored.select(
        *BOOKING.key,
        "dined",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
