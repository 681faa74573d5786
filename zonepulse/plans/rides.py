"""Jobs about rides and drivers over the landed stream and the archive of earlier events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import drivers, history, quotes, rides
from zonepulse.operators.counting import surge_results
from zonepulse.session import job_dir
from zonepulse.sources.tables import ride_archive, ride_messages

#: First day of the week that is compared with the four before it.
WATCHED_FROM = dt.date(2025, 3, 3)
#: First day of the archive, and of the weeks that it and the stream cover together.
HISTORY_FROM = dt.date(2025, 2, 3)


def ride_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ride request with the surge multiplier in force when it was made."""
    return rides.ride_quotes(ride_messages(spark, base_dir))


def trip_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride requests per day from each pickup zone to each drop-off zone."""
    return rides.trip_flows(ride_messages(spark, base_dir))


def unusual_demand(spark: SparkSession, base_dir: str, first_day: dt.date = WATCHED_FROM) -> DataFrame:
    """Hours of a week in which a zone's demand was far from the same hour of the four weeks before."""
    return rides.unusual_demand(ride_messages(spark, base_dir), ride_archive(spark, base_dir), first_day)


def driver_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spare drivers to send from neighbouring zones into each hotspot, per 5-minute window."""
    return rides.driver_moves(surge_results(ride_messages(spark, base_dir)))


def live_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each rider was quoted with the data received by then, beside the price on complete data."""
    return quotes.live_quotes(ride_messages(spark, base_dir))


def driver_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's shifts with start, end, zones visited and rides completed."""
    return drivers.driver_shifts(ride_messages(spark, base_dir))


def active_last_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate riders and drivers active per zone in the 24 hours before each full hour.

    The answer comes from sketches per zone and hour, which are stored first.
    """
    path = job_dir(spark, "activity")
    drivers.store_activity(ride_messages(spark, base_dir), path)
    return drivers.active_people(spark, path)


def surge_response(spark: SparkSession, base_dir: str, first_day: dt.date = HISTORY_FROM) -> DataFrame:
    """How demand and supply move around the start of a hotspot, compared with other weeks."""
    return history.surge_response(ride_messages(spark, base_dir), ride_archive(spark, base_dir), first_day)


def demand_shifts(spark: SparkSession, base_dir: str, first_day: dt.date = HISTORY_FROM) -> DataFrame:
    """Days on which a zone's ride demand changed for good."""
    return history.demand_shifts(ride_messages(spark, base_dir), ride_archive(spark, base_dir), first_day)
