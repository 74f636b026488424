"""Output dataset definitions, each with a single declared schema used for both reads and writes."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast.functions.calendar import date_literal
from zonecast.sources.tables import REPORT_SCHEMA
from zonecast.sources.workspace import materialize, new_scratch_path
from zonecast.sources.writing import write_partitioned

PARTITION_COLUMN = "part"
QUARTER_COLUMN = "quarter"

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": True},
    "json": {"ignoreNullFields": False},
}


@dataclass(frozen=True)
class Dataset:
    """A named table. ``part`` is a SQL expression defining partitions that can be overwritten independently.

    ``compact`` rebalances rows by partition to reduce the number of output files. ``dated_by`` names a date
    column used to partition by quarter, which enables partition pruning on date range reads. Reports
    arrive roughly in date order, so partitioning by quarter needs no shuffle.
    """

    name: str
    schema: str
    format: str = "parquet"
    part: str | None = None
    compact: bool = True
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def parts_of(self, table: DataFrame) -> set[str]:
        """Return a table's distinct partition values. These are years or months, so they are safe to collect."""
        return {
            partition
            for (partition,) in table.selectExpr(f"string({self.part})")
            .distinct()
            .collect()
        }

    def write(self, table: DataFrame, path: str) -> None:
        """Write the declared columns of a table to a path that must not exist yet."""
        partition_exprs = {
            PARTITION_COLUMN: self.part,
            QUARTER_COLUMN: self.dated_by and f"trunc({self.dated_by}, 'quarter')",
        }
        partition_cols = {
            name: F.expr(expr) for name, expr in partition_exprs.items() if expr
        }
        df = table.select(*self.columns).withColumns(partition_cols)
        df = (
            df.hint("rebalance", PARTITION_COLUMN) if self.part and self.compact else df
        )
        if partition_cols:
            write_partitioned(
                df,
                path,
                list(partition_cols),
                self.format,
                **_FORMAT_OPTIONS[self.format],
            )
        else:
            df.write.save(path, self.format, **_FORMAT_OPTIONS[self.format])

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read the dataset from ``paths``, or return an empty DataFrame if none are given."""
        return self._load(spark, paths).drop(PARTITION_COLUMN, QUARTER_COLUMN)

    def read_dates(
        self,
        spark: SparkSession,
        start_date: date | None,
        end_date: date | None,
        *paths: str,
    ) -> DataFrame:
        """Read rows whose ``dated_by`` value is in the inclusive range. Return no rows if either bound is None."""
        start_literal = date_literal(start_date)
        end_literal = date_literal(end_date)
        quarter_filter = f"{QUARTER_COLUMN} >= trunc({start_literal}, 'quarter') AND {QUARTER_COLUMN} <= {end_literal}"
        date_filter = (
            f"{self.dated_by} >= {start_literal} AND {self.dated_by} <= {end_literal}"
        )
        return (
            self._load(spark, paths)
            .filter(f"{quarter_filter} AND {date_filter}")
            .drop(PARTITION_COLUMN, QUARTER_COLUMN)
        )

    def _load(self, spark: SparkSession, paths: tuple[str, ...]) -> DataFrame:
        schema = (
            f"{self.schema}, {QUARTER_COLUMN} date" if self.dated_by else self.schema
        )
        return spark.read.load(
            list(paths),
            self.format,
            schema,
            mode="FAILFAST",
            **_FORMAT_OPTIONS[self.format],
        )

    def stage(self, table: DataFrame) -> DataFrame:
        """Write a table to a new scratch directory in shared storage and read it back."""
        path = new_scratch_path(table.sparkSession, self.name)
        self.write(table, path)
        return self.read(table.sparkSession, path)


@dataclass(frozen=True)
class FeatureLayer(Dataset):
    """A map layer stored as sharded GeoJSON. Each file is one FeatureCollection of about ``sheet_bytes``.

    The last column is ``geometry``, as GeoJSON text. ``properties`` lists the other columns' GeoJSON property names.
    """

    properties: tuple[str, ...] = ()
    sheet_bytes: int = 16 * 2**20

    def write(self, table: DataFrame, path: str) -> None:
        """Write at least one GeoJSON shard. The geometry is passed through as text, so it is preserved exactly."""
        struct_args = ", ".join(
            f"'{name}', {column}" for name, column in zip(self.properties, self.columns)
        )
        properties = (
            f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
        )
        template = '{"type":"Feature","properties":%s,"geometry":%s}'
        features = materialize(
            table.select(
                F.format_string(template, F.expr(properties), "geometry").alias("text")
            )
        )
        total_bytes = features.selectExpr(
            "coalesce(sum(octet_length(text)), 0)"
        ).first()[0]
        shard_keys = (
            [
                F.pmod(
                    F.hash("text"), F.lit(1 + total_bytes // self.sheet_bytes)
                ).alias("sheet")
            ]
            if total_bytes
            else []
        )
        features_json = F.array_join(F.sort_array(F.collect_list("text")), ",")
        shards = features.groupBy(*shard_keys).agg(
            F.format_string(
                '{"type":"FeatureCollection","features":[%s]}', features_json
            )
        )
        shards.drop("sheet").write.option("maxRecordsPerFile", 1).text(path)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read the GeoJSON files into one row per feature."""
        fields = dict(zip(self.properties, StructType.fromDDL(self.schema)))
        properties = ", ".join(
            f"{name} {field.dataType.simpleString()}" for name, field in fields.items()
        )
        schema = (
            f"features array<struct<properties struct<{properties}>, geometry string>>"
        )
        features = spark.read.json(list(paths), schema, mode="FAILFAST").select(
            F.inline("features")
        )
        columns = (
            f"properties.{name} AS {field.name}" for name, field in fields.items()
        )
        return features.selectExpr(*columns, "geometry")


_SLOT_FIELDS = "zone_name string, dow int, band int"
_PROFILE_FIELDS = (
    "total_12m bigint, top_categories array<struct<category:string,pct:double>>,"
    " category_share array<struct<category:string,share:double>>,"
    " weapon_pct double, motorbike_pct double, band_counts array<bigint>"
)
_UNIT_SUMMARY_FIELDS = f"area_km2 double, {_PROFILE_FIELDS}, expected array<array<double>>, risk array<array<double>>"
_QUALITY_FIELDS = (
    "total_rows bigint, no_date bigint, no_zone bigint, bad_hour bigint, kept_rows bigint,"
    " dropped_pct double"
)
_CHANGE_SCORE_FIELDS = "observed bigint, expected double, change_pct double, z double"
_PREDICTION_INTERVAL_FIELDS = "pred double, p10 double, p90 double"

# Prepared data.
INCIDENTS = Dataset(
    "incidents",
    "event_date date, event_hour double, band int, dow int, week_start date, category string,"
    " subcategory string, weapon string, motorbike string, zone_name string, district int,"
    " lat double, lon double, qty bigint",
    dated_by="event_date",
)
UNUSABLE_REPORTS = replace(INCIDENTS, name="unusable_reports", dated_by=None)
REJECTED_REPORTS = Dataset(
    "rejected_reports", f"{REPORT_SCHEMA}, reasons array<string>"
)
SLOT_COUNTS = Dataset("slot_counts", f"week_start date, {_SLOT_FIELDS}, n bigint")
DAILY_TOTALS = Dataset("daily_totals", "event_date date, n bigint", "csv")
ZONE_PROFILES = Dataset(
    "zone_profiles", f"zone_name string, district int, {_PROFILE_FIELDS}", "json"
)
DISTRICT_PROFILES = Dataset(
    "district_profiles", f"district int, {_PROFILE_FIELDS}", "json"
)
ZONE_LAYER = FeatureLayer(
    "zone_layer",
    "zone_name string, district int, area_km2 double, geometry string",
    properties=("name", "comuna", "area_km2"),
)
DISTRICT_LAYER = FeatureLayer(
    "district_layer",
    "district int, zone_list string, area_km2 double, geometry string",
    properties=("comuna", "barrios", "area_km2"),
)
BOUNDARY_PROBLEMS = Dataset(
    "boundary_problems",
    "layer string, file_id bigint, file_name string, feature_no int, problem string",
    "json",
)
UNMATCHED_NAMES = Dataset(
    "unmatched_names", "zone_name string, side string, incident_rows bigint", "json"
)
METADATA = Dataset(
    "metadata",
    f"date_min date, date_max date, last_complete_week date, zones bigint, {_QUALITY_FIELDS},"
    " only_in_incidents array<string>, only_in_geometry array<string>",
    "json",
)

# Published forecasts.
ZONES = Dataset(
    "zones", f"zone_name string, district int, {_UNIT_SUMMARY_FIELDS}", "json"
)
DISTRICTS = Dataset(
    "districts", f"district int, zones array<string>, {_UNIT_SUMMARY_FIELDS}", "json"
)
SLOT_FORECAST = Dataset(
    "slot_forecast",
    f"{_SLOT_FIELDS}, week_start date, pred double, expected double, risk_index double",
)
ALERTS = Dataset(
    "alerts",
    f"direction string, alert_rank int, zone_name string, {_CHANGE_SCORE_FIELDS}, series array<bigint>",
    "json",
)
ALERT_WINDOWS = Dataset(
    "alert_windows", "period string, first_week date, last_week date, weeks int", "json"
)
HISTORY = Dataset("history", "event_date date, n bigint", "json")
FORECAST = Dataset(
    "forecast",
    f"horizon int, event_date date, is_holiday int, is_holiday_eve int, {_PREDICTION_INTERVAL_FIELDS}",
    "json",
)
UNIT_FORECASTS = Dataset(
    "unit_forecasts",
    f"level string, unit string, horizon int, event_date date, {_PREDICTION_INTERVAL_FIELDS}",
)
METRICS = Dataset(
    "metrics",
    "model string, train_periods bigint, test_periods bigint, test_from date, n_slots bigint,"
    " baseline_mae double, baseline_rmse double, model_mae double, model_rmse double,"
    " mae_gain_pct double, rmse_gain_pct double, conformal_offset double,"
    " raw_coverage_pct double, coverage_pct double, rising_alerts bigint, falling_alerts bigint,"
    f" data struct<date_min date, date_max date, {_QUALITY_FIELDS}>",
    "json",
)
RUN = Dataset(
    "run",
    "generated_on date, data_from date, data_to date, forecast_week date,"
    " day_names array<string>, band_names array<string>, version string",
    "json",
)
PEAK_RANKING = Dataset(
    "peak_ranking",
    "level string, category string, peak_rank int, unit string, zone_label string, day_label string,"
    " band_label string, expected double, expected_per_km2 double, risk int, forecast_week date",
    "json",
)
MAP_VIEWS = Dataset(
    "map_views",
    "level string, unit string, category string, dow int, band int, has_forecast boolean, on_map boolean,"
    " expected double, density double, count_cap double, density_cap double, count_shade double,"
    " density_shade double, heat double, forecast_week date",
)
FOOTPRINTS = Dataset(
    "footprints",
    "level string, unit string, dow int, band int, expected double, heat double, forecast_week date",
)
TIMELINE = Dataset(
    "timeline",
    "event_date date, kind string, observed bigint, forecast double, p10 double, p90 double",
    "json",
)
SCORED_FORECASTS = Dataset(
    "scored_forecasts",
    "level string, unit string, event_date date, band_label string, actual bigint, baseline double,"
    " forecast double, residual double, p10 double, p90 double, covered boolean, forecast_week date",
)
FORECAST_ERRORS = Dataset(
    "forecast_errors",
    "level string, forecast_week date, baseline_mae double, baseline_rmse double, model_mae double,"
    " model_rmse double, mae_gain_pct double, rmse_gain_pct double, coverage_pct double",
    "json",
)
HOTSPOT_LAYER = FeatureLayer(
    "hotspot_layer",
    "zone_name string, cluster_no int, locations bigint, incident_rows bigint, n bigint,"
    " centre_lat double, centre_lon double, zone_share double, top_category string, geometry string",
    properties=(
        "zone_name",
        "cluster_no",
        "locations",
        "incident_rows",
        "n",
        "centre_lat",
        "centre_lon",
        "zone_share",
        "top_category",
    ),
)

# Persisted models and their forecasts on newer data. See ``models.tree_table`` for the tree format.
TREE_SCHEMA = (
    "tree int, page int, log_link boolean,"
    " nodes array<struct<feature:string,cut:double,first_child:int,value:double>>,"
    " sets array<struct<node:int,codes:array<int>>>"
)
_TRAINING_DATE_FIELDS = "trained_from date, trained_to date"
SLOT_MODEL = Dataset("slot_model", TREE_SCHEMA)
DAILY_MODELS = Dataset("daily_models", f"pool int, output string, {TREE_SCHEMA}")
ZONE_CODES = Dataset("zone_codes", "zone_name string, zone_code int")
OFFSETS = Dataset("offsets", "level string, unit string, conformal_offset double")
TRAINING = Dataset(
    "training", f"{_TRAINING_DATE_FIELDS}, week_origin date, day_origin date", "json"
)
ROLLED_FORECASTS = Dataset(
    "rolled_forecasts",
    "level string, unit string, event_date date, band_label string, recent_mean double, pred double,"
    f" risk_index double, p10 double, p90 double, data_from date, data_to date, {_TRAINING_DATE_FIELDS}",
)

# Incrementally updated tables. Partitioning by time limits how much data each update rewrites.
INCIDENTS_BY_YEAR = Dataset(
    "incidents",
    f"source_year int, origin string, {INCIDENTS.schema}",
    part="source_year",
    compact=False,
)
STREAMED_INCIDENTS = Dataset(
    "incidents", f"report_id bigint, source_year int, {INCIDENTS.schema}"
)
RUNNING_SLOT_COUNTS = replace(SLOT_COUNTS, part="trunc(week_start, 'month')")
DELIVERED_SLOT_COUNTS = replace(
    RUNNING_SLOT_COUNTS,
    schema=f"{SLOT_COUNTS.schema}, first_delivery int, last_delivery int",
)
RUNNING_ZONE_WEEKS = Dataset(
    "zone_weeks",
    "zone_name string, week_start date, n bigint",
    part="trunc(week_start, 'month')",
)
RUNNING_DAILY_TOTALS = Dataset(
    "unit_daily_totals",
    "level string, unit string, event_date date, n bigint",
    part="trunc(event_date, 'month')",
)
CHANGE_SCORES = Dataset(
    "change_scores",
    f"zone_name string, as_of_week date, {_CHANGE_SCORE_FIELDS}, direction string",
)
YEARLY_QUALITY = Dataset(
    "yearly_quality", f"source_year int, files bigint, {_QUALITY_FIELDS}"
)
