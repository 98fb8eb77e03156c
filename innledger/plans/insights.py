"""Approximate aggregations, forecasts and ML models for booking data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.dates import Period
from innledger.models import (
    client_segments,
    dining_uptake,
    occupancy_forecast,
    unusual_bills,
)
from innledger.operators import sketches
from innledger.plans.inputs import load_clean_folio, load_clean_tables
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialize
from innledger.sources.tables import InputFolder

DEMAND_HISTORY = Period(date(2017, 10, 1), date(2018, 11, 30))
DEMAND_HORIZON = Period(date(2018, 12, 1), date(2019, 1, 31))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client counts by property, by month, by both and overall."""
    return sketches.approx_distinct_clients(
        InputFolder(spark, data_dir).valid("booking")
    )


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each month's bills, for setting spending thresholds."""
    return sketches.approx_bill_quantiles(
        load_clean_folio(InputFolder(spark, data_dir))
    )


def approx_frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which clients, such as agencies, account for a large share of all booking requests."""
    return sketches.approx_frequent_clients(
        InputFolder(spark, data_dir).valid("booking")
    )


def forecast_occupancy(
    spark: SparkSession,
    data_dir: str,
    history: Period = DEMAND_HISTORY,
    horizon: Period = DEMAND_HORIZON,
) -> DataFrame:
    """Forecast each property's occupied rooms per night from its history, and include the actual counts."""
    source = InputFolder(spark, data_dir)
    return occupancy_forecast.forecast_occupancy(
        source.kept("booking"), source.kept("room"), history, horizon
    )


def predict_dining_uptake(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2018, 10, 1),
) -> DataFrame:
    """Train a restaurant usage model on earlier bookings and score later ones, splitting at ``cutoff``.

    Each run saves its model as a new version of ``model_dir``, and scores with that saved copy.
    """
    source = InputFolder(spark, data_dir)
    tables = load_clean_tables(source, "booking", "dining", "room")
    examples = materialize(dining_uptake.build_uptake_examples(**tables, cutoff=cutoff))
    with OutputFolder(spark, model_dir).new_version() as version_dir:
        dining_uptake.train_uptake_model(examples, f"{version_dir}/model")
    return dining_uptake.predict_dining_uptake(examples, f"{version_dir}/model")


def segment_clients(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Segment clients by stay frequency, length of stay and service usage."""
    tables = load_clean_tables(
        InputFolder(spark, data_dir), "booking", "client", "parking", "dining"
    )
    return client_segments.segment_clients(
        client_segments.build_client_features(**tables), segments
    )


def flag_unusual_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: bills whose price, seat count or dates are outliers for their property."""
    source = InputFolder(spark, data_dir)
    return unusual_bills.flag_unusual_bills(
        load_clean_folio(source),
        **load_clean_tables(source, "room", "parking", "dining"),
    )
