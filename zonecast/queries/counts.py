"""Count series and the feature tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import features, series
from zonecast.operators.forecasting import HISTORY_DAYS
from zonecast.plans.city import City
from zonecast.sources import datasets


def weekly_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts per complete week, zone, weekday and band."""
    return datasets.SLOT_COUNTS.stage(City(spark, data_dir).slot_counts)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the citywide daily counts."""
    return datasets.DAILY_TOTALS.stage(
        series.daily_totals(City(spark, data_dir).usable_reports)
    )


def zone_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per zone and complete week."""
    return series.zone_weekly_totals(City(spark, data_dir).weekly_counts())


def densify_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full panel of weeks and slots, filling missing counts with zero."""
    city = City(spark, data_dir)
    return series.densify_slots(city.slot_counts, city.span.first_week, city.span.weeks)


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily series for the city, every district and every zone."""
    return City(spark, data_dir).daily_series()


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sixty days of every daily series, used as the history in forecast charts."""
    city = City(spark, data_dir)
    return series.last_days(city.daily_series(), city.span, HISTORY_DAYS)


def slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the slot model's feature table with a time-based split."""
    city = City(spark, data_dir)
    return features.slot_features(
        city.slot_counts, features.encode_zones(city.slot_counts), city.span
    )


def next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's feature row for every slot."""
    city = City(spark, data_dir)
    return features.next_week_features(
        city.slot_counts, features.encode_zones(city.slot_counts), city.span
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily models' feature table for every series, with a time-based split."""
    city = City(spark, data_dir)
    return features.daily_features(city.daily_series(), city.holidays, city.span)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of holidays and holiday eves on each series' daily count."""
    city = City(spark, data_dir)
    return features.holiday_effect(city.daily_series(), city.holidays)
