"""Schemas and readers for the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.sources.workspace import repartition_if_small

# Raw string fields of a report, using the source's column names.
REPORT_FIELDS = (
    "fecha",
    "franja",
    "tipo",
    "subtipo",
    "uso_arma",
    "uso_moto",
    "barrio",
    "comuna",
    "latitud",
    "longitud",
    "cantidad",
)

REPORT_TEXT_SCHEMA = ", ".join(f"{field} string" for field in REPORT_FIELDS)
REPORT_SCHEMA = f"report_id bigint, source_year int, received_at timestamp_ntz, {REPORT_TEXT_SCHEMA}"
REPORT_FILE_SCHEMA = "file_id bigint, file_name string, source_year int, content string"
BOUNDARY_FILE_SCHEMA = "file_id bigint, file_name string, content string"
ALIAS_SCHEMA = "alias_name string, zone_name string"
HOLIDAY_SCHEMA = "holiday date"

INPUT_SCHEMAS = {
    "incident_reports": REPORT_SCHEMA,
    "incident_reissues": REPORT_SCHEMA,
    "outskirt_reports": REPORT_SCHEMA,
    "incident_csv_files": REPORT_FILE_SCHEMA,
    "zone_boundary_files": BOUNDARY_FILE_SCHEMA,
    "district_boundary_files": BOUNDARY_FILE_SCHEMA,
    "zone_aliases": ALIAS_SCHEMA,
    "holidays": HOLIDAY_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    return repartition_if_small(df, "file_id") if "content" in df.columns else df


def read_lookup(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read a manually maintained lookup table from Parquet or a ``.csv`` with a header; empty if no path is given."""
    if path and path.endswith(".csv"):
        raw_df = spark.read.csv(path, header=True, escape='"')
        return raw_df.select(
            *(
                raw_df[field.name].cast(field.dataType)
                for field in StructType.fromDDL(schema)
            )
        )
    return spark.read.schema(schema).parquet(*([path] if path else []))


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame with the given constant columns."""
    return spark.range(1, numPartitions=1).select(
        *(column.alias(name) for name, column in columns.items())
    )
