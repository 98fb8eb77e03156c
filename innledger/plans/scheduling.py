"""Jobs that detect and resolve scheduling conflicts in the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.dates import Period
from innledger.operators import alternatives, conflicts, occupancy, packing, replanning
from innledger.plans.inputs import YEAR_2018, load_clean_tables
from innledger.sources.tables import InputFolder


def room_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bookings for the same room with overlapping dates."""
    return conflicts.room_conflicts(InputFolder(spark, data_dir).kept("booking"))


def parking_conflicts(
    spark: SparkSession, data_dir: str, compat: bool = False
) -> DataFrame:
    """Find pairs of bookings for the same parking spot with overlapping dates."""
    source = InputFolder(spark, data_dir)
    return conflicts.parking_conflicts(
        source.kept("parking"), source.kept("booking"), compat
    )


def table_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reservations for the same restaurant table that are at most three hours apart."""
    return conflicts.table_conflicts(InputFolder(spark, data_dir).kept("dining"))


def over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings with more guests than beds."""
    return conflicts.over_capacity(
        **load_clean_tables(InputFolder(spark, data_dir), "booking", "room")
    )


def double_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receptionists with more than one shift on the same day."""
    return conflicts.double_shifts(InputFolder(spark, data_dir).kept("reception_shift"))


def cleaning_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaners assigned more than six rooms on the same day."""
    return conflicts.cleaning_overload(
        InputFolder(spark, data_dir).kept("cleaning_shift")
    )


def conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bookings into connected components of room and parking conflicts, so each can be resolved as one case."""
    return conflicts.conflict_clusters(
        **load_clean_tables(InputFolder(spark, data_dir), "booking", "parking")
    )


def room_availability(
    spark: SparkSession, data_dir: str, period: Period = YEAR_2018
) -> DataFrame:
    """Return each room's available date ranges within ``period``."""
    source = InputFolder(spark, data_dir)
    return occupancy.room_availability(
        source.kept("booking"), source.kept("room"), period
    )


def suggest_other_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the cheapest available room with enough beds for each booking that conflicts with an earlier one."""
    return alternatives.suggest_other_room(
        **load_clean_tables(InputFolder(spark, data_dir), "booking", "room")
    )


def suggest_other_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the next available dates in the same room for each booking that conflicts with an earlier one."""
    return alternatives.suggest_other_dates(
        InputFolder(spark, data_dir).kept("booking")
    )


def repack_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign all parking reservations to as few spots as possible without conflicts."""
    return packing.repack_parking(
        **load_clean_tables(InputFolder(spark, data_dir), "parking", "booking")
    )


def best_room_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's nights sold on a first-come, first-served basis with the maximum possible."""
    return packing.best_room_yield(InputFolder(spark, data_dir).kept("booking"))


def replan_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign rooms to accommodate rejected bookings where possible, retaining every accepted booking."""
    return replanning.replan_rooms(
        **load_clean_tables(InputFolder(spark, data_dir), "booking", "room")
    )
