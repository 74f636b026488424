"""Builders for small test inputs. All reports, names and geometries are synthetic."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.operators.cleaning import clean_incidents
from zonecast.operators.span import DateSpan
from zonecast.sources import tables

MONDAY = date(2024, 1, 1)

_VALID_REPORT = {
    "report_id": 1,
    "source_year": 2024,
    "received_at": datetime(2024, 6, 1),
    "fecha": "2024-01-01",
    "franja": "0",
    "barrio": "A",
}


def _arrow_table(schema: str, records) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(
        _arrow_table(schema, records), StructType.fromDDL(schema)
    )


def rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = (table.select(*columns) if columns else table).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_report(**fields) -> dict:
    """Build a report from valid defaults and field overrides. Text fields may be given as dates or numbers."""
    return {
        name: (
            str(value) if name in tables.REPORT_FIELDS and value is not None else value
        )
        for name, value in (_VALID_REPORT | fields).items()
    }


def reports(spark: SparkSession, records) -> DataFrame:
    return make_df(spark, tables.REPORT_SCHEMA, records)


def aliases(spark: SparkSession, *pairs) -> DataFrame:
    return make_df(spark, tables.ALIAS_SCHEMA, pairs)


def holidays(spark: SparkSession, *dates) -> DataFrame:
    return make_df(spark, tables.HOLIDAY_SCHEMA, [(holiday,) for holiday in dates])


def incidents(spark: SparkSession, records) -> DataFrame:
    return clean_incidents(reports(spark, records), aliases(spark))


def day(offset: int) -> date:
    return MONDAY + timedelta(days=int(offset))


def nth_week_start(week_index: int) -> date:
    return day(7 * week_index)


def make_date_span(num_days: int) -> DateSpan:
    """Build the date span of a dataset with incidents on each of the first ``num_days`` days."""
    return DateSpan(
        MONDAY,
        day(num_days - 1),
        tuple(day(offset) for offset in range(0, num_days, 7)),
    )


def daily_series(spark: SparkSession, **counts_by_zone) -> DataFrame:
    """Build a gap-free daily count series for each zone passed as a keyword argument."""
    records = [
        ("zone", unit, day(offset), int(n))
        for unit, counts in counts_by_zone.items()
        for offset, n in enumerate(counts)
    ]
    return make_df(
        spark, "level string, unit string, event_date date, n bigint", records
    )


def slot_counts(spark: SparkSession, records) -> DataFrame:
    return make_df(
        spark, "week_start date, zone_name string, dow int, band int, n bigint", records
    )


def make_square_ring(
    side: float = 0.01, west: float = -58.4, south: float = -34.6
) -> list:
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(
    properties: dict | None,
    coordinates: list | None = None,
    geometry_type: str = "Polygon",
) -> dict:
    geometry = {
        "type": geometry_type,
        "coordinates": [make_square_ring()] if coordinates is None else coordinates,
    }
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_boundary_files_df(spark: SparkSession, *contents: str) -> DataFrame:
    records = [
        (file_id, f"sheet{file_id}.geojson", text)
        for file_id, text in enumerate(contents, 1)
    ]
    return make_df(spark, tables.BOUNDARY_FILE_SCHEMA, records)


def generate_dirty_reports(count: int, num_days: int, seed: int = 0) -> list[dict]:
    """Generate random reports over the first ``num_days`` days, with malformed values, duplicates and late arrivals."""
    rng = np.random.default_rng(seed)

    def sample_value(clean_values: list, dirty_values: list):
        choices = dirty_values if rng.random() < 0.08 else clean_values
        return choices[rng.integers(len(choices))]

    records = []
    for i in range(count):
        event_date = day(rng.integers(num_days))
        delay = timedelta(
            hours=int(rng.integers(-5, 40 if rng.random() < 0.9 else 4000))
        )
        received_at = (
            datetime(event_date.year, event_date.month, event_date.day) + delay
        )
        zone = sample_value(
            ["NORTE", "NORTE", "Ñandú", "sur  alto", "ex sur"],
            [None, "SD", "s/d", " ", "a;b ★", "None "],
        )
        records.append(
            make_report(
                report_id=i // 2,
                source_year=2023 + (received_at.date() > day(num_days // 2)),
                received_at=received_at,
                fecha=sample_value(
                    [event_date],
                    [
                        None,
                        "2024-02-30",
                        "2024",
                        f"{event_date.year}-{event_date.month}-{event_date.day}",
                    ],
                ),
                franja=sample_value(list(range(24)), [None, "24", "3.9", " 18 ", "7d"]),
                tipo=sample_value(
                    ["Robo", "Hurto", "Daños"],
                    [None, "robo", "Robo ", "s/d", "Todos", "NA"],
                ),
                subtipo=sample_value(["Calle"], ['dice "no", y\r\nsigue', ""]),
                uso_arma=sample_value(["SI", "NO", "NO"], [None, "si"]),
                uso_moto=sample_value(["SI", "NO"], ["SI "]),
                barrio=zone,
                comuna=sample_value(
                    [{"NORTE": 1, "Ñandú": 10, "sur  alto": 2}.get(zone)],
                    ["02", "2.0", "IV"],
                ),
                latitud=sample_value(
                    [f"{-34.6 + rng.normal() / 900:.5f}"],
                    ["0", "inf", "-34601200", None],
                ),
                longitud=sample_value(
                    [f"{-58.4 + rng.normal() / 900:.5f}"], ["0", "-58,4"]
                ),
                cantidad=sample_value([1, 1, 2], [None, "0", "-3", "2.7", "dos"]),
            )
        )
    return records + records[:20]


def make_report_csv(records: list[dict], fields=tables.REPORT_FIELDS) -> str:
    """Serialize reports to a CSV string."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, fields, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


ZONES_GEOJSON = make_feature_collection(
    feature({"barrio": "Norte", "COMUNA": 1}),
    feature({"barrio": "Ñandú", "comuna": "3", "area": 1500}),
    feature({"barrio": "Sur Alto", "area": "4e6"}),
    feature({"barrio": "Parque"}),
)
DISTRICTS_GEOJSON = make_feature_collection(
    feature({"comuna": 1, "barrios": "Norte"}), feature({"comuna": 99})
)


def write_input_tables(
    data_dir: Path, records: list[dict], reissues: list[dict]
) -> str:
    """Write a complete set of Parquet input tables for the given reports and return the directory path."""
    csv_contents = [
        make_report_csv(records[::2]),
        make_report_csv(records[1::2], tables.REPORT_FIELDS[::-2]),
        "",
        "fecha",
    ]
    records_by_table = {
        "incident_reports": records,
        "incident_reissues": reissues,
        "outskirt_reports": records[::3],
        "incident_csv_files": [
            (file_id, "same.csv", 2022 + file_id % 3, text)
            for file_id, text in enumerate(csv_contents)
        ],
        "zone_boundary_files": [
            (1, "zones.geojson", ZONES_GEOJSON),
            (2, "cut.geojson", ZONES_GEOJSON[:200]),
        ],
        "district_boundary_files": [(1, "districts.geojson", DISTRICTS_GEOJSON)],
        "zone_aliases": [("EX SUR", "SUR ALTO"), ("NONE", "None")],
        "holidays": [(day(offset),) for offset in (40, 40, 41, 200)],
    }
    for name, schema in tables.INPUT_SCHEMAS.items():
        table = _arrow_table(schema, records_by_table[name] if records else [])
        pq.write_table(table, tables.table_path(str(data_dir), name))
    return str(data_dir)
