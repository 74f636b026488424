"""Export slot forecasts as spreadsheet-compatible CSV: UTF-8 with a byte order mark (BOM),
semicolon delimiters and CRLF line endings.

Each export is a folder named by level, category and forecast week. A large export contains several
files, each with its own BOM and header. Categories are free text, so folder names use a sanitized
form of the category, and an index stored alongside the exports records the original value.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import date_literal, slot_labels
from zonecast.functions.rounding import round_half_up, format_ratio
from zonecast.functions.units import unit_label
from zonecast.sources.datasets import Dataset
from zonecast.sources.workspace import materialize

# Maps each exported column to its CSV header.
HEADERS = {
    "zone_label": "zona",
    "day_label": "dia",
    "band_label": "franja",
    "expected": "esperado_semanal",
    "expected_per_km2": "esperado_por_km2",
    "risk_index": "indice_riesgo",
}

_EXPORT_INDEX = Dataset(
    "index", "export string, level string, category string, week_start date", "json"
)
_BYTE_ORDER_MARK = chr(0xFEFF)
_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _export_name(by_category: bool) -> Column:
    """Build the export name. A hash disambiguates categories that differ only in case, spacing or punctuation."""
    slug_sql = "left(regexp_replace(category, '[^A-Za-z0-9]+', '-'), 40)"
    category_sql = (
        f"concat({slug_sql}, '-', left(sha2(category, 256), 16))"
        if by_category
        else "NULL"
    )
    return F.expr(f"concat_ws('_', level, {category_sql}, string(week_start))")


def _export_keys(by_category: bool) -> list[str]:
    return ["level", "category"] if by_category else ["level"]


def _export_columns(by_category: bool) -> list[str]:
    """Return the columns to export. Per-category exports omit the risk index, which ranks across all incidents."""
    return [
        column for column in HEADERS if not (by_category and column == "risk_index")
    ]


def write_slot_csv(
    slots: DataFrame, week_start: date | None, folder: str, by_category: bool = False
) -> None:
    """Export unit slots partitioned by level, or category-scaled slots partitioned by level and category."""
    export_rows = slots.withColumn("week_start", F.expr(date_literal(week_start)))
    export_rows = materialize(
        export_rows.withColumn("export", _export_name(by_category))
    )
    export_rows.select(
        "export", *_export_keys(by_category), "week_start"
    ).distinct().write.json(f"{folder}/index")
    expected_millionths = "rint(expected * 1e6)"
    formatted = export_rows.withColumns(
        {
            "zone_label": unit_label(),
            **slot_labels(),
            "expected": format_ratio(expected_millionths, "1e6", 2),
            "expected_per_km2": format_ratio(
                expected_millionths, "rint(area_km2 * 1e2) * 1e4", 3
            ),
        }
    )
    if not by_category:
        formatted = formatted.withColumn("risk_index", round_half_up("risk_index"))
    first_header, *other_headers = (
        HEADERS[column] for column in _export_columns(by_category)
    )
    (
        formatted.hint("rebalance", "export")
        .sortWithinPartitions("export", "unit", "dow", "band")
        .select("export", *_export_columns(by_category))
        .toDF("export", _BYTE_ORDER_MARK + first_header, *other_headers)
        .write.partitionBy("export")
        .csv(f"{folder}/exports", lineSep="\r\n", **_CSV_OPTIONS)
    )


def read_slot_csv(
    spark: SparkSession, folder: str, by_category: bool = False
) -> DataFrame:
    """Read the exports, joining the index to restore each row's level and original category, if any."""
    columns = _export_columns(by_category)
    schema = ", ".join(
        f"{name} {'int' if name == 'risk_index' else 'string'}" for name in columns
    )
    rows = spark.read.csv(
        f"{folder}/exports", f"{schema}, export string", multiLine=True, **_CSV_OPTIONS
    )
    return (
        rows.join(_EXPORT_INDEX.read(spark, f"{folder}/index"), "export")
        .fillna("", ["zone_label"])
        .select(*_export_keys(by_category), *columns)
    )
