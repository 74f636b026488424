"""Profiles of zones and districts over the last twelve months."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import boundaries, profiles
from zonecast.plans.city import City
from zonecast.sources import datasets


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each zone's total, category shares, weapon and motorbike rates, time band counts and district."""
    return datasets.ZONE_PROFILES.stage(City(spark, data_dir).zone_profiles)


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each district's total, category shares, weapon and motorbike rates and time band counts."""
    return datasets.DISTRICT_PROFILES.stage(
        profiles.district_profile(City(spark, data_dir).tallies)
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked category shares for each zone and district."""
    return profiles.category_shares(City(spark, data_dir).tallies).drop("total_12m")


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of weapon and motorbike use per zone and category."""
    return profiles.flag_rates(City(spark, data_dir).tallies)


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of incidents across time bands for each zone and district."""
    return profiles.band_distribution(City(spark, data_dir).tallies)


def modal_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each zone's district from its incidents and validate it against the zone layer."""
    city = City(spark, data_dir)
    return boundaries.check_districts(
        profiles.modal_district(city.tallies), city.zone_layer
    )


def category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories by citywide volume."""
    return profiles.category_volume(
        profiles.category_shares(City(spark, data_dir).tallies)
    )
