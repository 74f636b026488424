"""Zone change alerts, alert backtesting and weekly anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.models import anomalies
from zonecast.operators import alerts, series
from zonecast.plans.city import City
from zonecast.plans.publish import publish_alerts
from zonecast.sources.store import Store
from zonecast.sources.workspace import new_scratch_path


def alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week ranges that the change alerts compare."""
    return alerts.alert_windows(spark, City(spark, data_dir).span)


def zone_week_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's last sixteen weekly counts, with values normalized to 0-1 for sparklines."""
    city = City(spark, data_dir)
    return alerts.zone_week_series(city.weekly_counts(), city.span)


def poisson_change_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each zone's last four weeks deviate from its previous twelve."""
    city = City(spark, data_dir)
    return alerts.poisson_change_scores(city.weekly_counts(), city.span)


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zones with the most significant increases and decreases, up to six per direction."""
    city = City(spark, data_dir)
    with Store(spark, new_scratch_path(spark, "alerts")).update() as txn:
        return publish_alerts(txn, city.weekly_counts(), city.span)


def silent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume zones that stopped reporting, which the regular alerts never flag."""
    city = City(spark, data_dir)
    return alerts.find_silent_zones(city.weekly_counts(), city.span)


def category_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes per zone and category."""
    city = City(spark, data_dir)
    return alerts.category_change_alerts(city.weekly_counts("category"), city.span)


def _compute_historical_scores(city: City) -> DataFrame:
    return alerts.replay_scores(
        series.zone_weekly_totals(city.weekly_counts()), city.span
    )


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alerts for every past week."""
    return alerts.alert_history(_compute_historical_scores(City(spark, data_dir)))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the alerts' precision and recall against the four weeks that followed them."""
    return alerts.alert_backtest(_compute_historical_scores(City(spark, data_dir)))


def zone_week_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for every zone-week from volume, category mix and time of day."""
    city = City(spark, data_dir)
    return anomalies.score_zone_week_anomalies(
        city.weekly_counts("category", "band"), city.span
    )


def outskirt_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone-week anomaly scores for the outskirt zones, which no map or forecast covers."""
    outskirts = City(spark, data_dir, "outskirt_reports")
    return anomalies.score_zone_week_anomalies(
        outskirts.weekly_counts("category", "band"), outskirts.span
    )
