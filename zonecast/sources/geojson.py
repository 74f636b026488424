"""Parse boundary files: GeoJSON feature collections whose property names and types vary by file.

The input is a DataFrame of ``file_id``, ``file_name`` and ``content``. A large file read from a folder spans
several rows, one per split (``piece``), each a feature collection in its own right (see ``geojson_splits``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.names import fold_name
from zonecast.functions.parsing import number, whole_number
from zonecast.sources.deliveries import read_files
from zonecast.sources.geojson_splits import cut_boundary_files
from zonecast.sources.workspace import broadcast_if_small, materialize

# Files above this size are split and read in parallel instead of by a single task.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

# Accepted keys for the zone name property (case-insensitive).
NAME_PROPERTIES = ("barrio", "nombre", "name")

# A map preserves property order, and a variant distinguishes the number 0 from the string "0".
_FEATURE_SCHEMA = "properties map<string, variant>, geometry string"


def read_boundary_files(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the boundary files under a folder, splitting those larger than ``whole_file_bytes``."""
    return read_files(spark, folder, cut_boundary_files, whole_file_bytes)


def _first_matching_key_sql(properties: str, *names: str) -> str:
    return rf"get(filter(map_keys({properties}), key -> key RLIKE r'(?i)^(?:{'|'.join(names)})\z'), 0)"


def _property_as_text_sql(key: str) -> str:
    """Return SQL that casts a property of any JSON type to a string."""
    return f"try_cast(properties[{key}] AS STRING)"


def _string_property_sql(key: str) -> str:
    """Return SQL that extracts a property if it is a JSON string, and yields null otherwise."""
    return f"CASE WHEN schema_of_variant(properties[{key}]) = 'STRING' THEN {_property_as_text_sql(key)} END"


def _explode_features(files: DataFrame, needs_name: bool) -> DataFrame:
    """Return one row per feature, or a single row with ``file_problem`` set for a rejected file."""
    # The trailing sentinel field is parsed only if the content is exactly one complete JSON value.
    wrapped_sql = """concat('{"document":', content, ',"complete":true}')"""
    schema = "document struct<features: array<string>>, complete boolean"
    name_key = _first_matching_key_sql(
        f"from_json(get(features, 0), '{_FEATURE_SCHEMA}').properties", *NAME_PROPERTIES
    )
    problem_sql = (
        "CASE WHEN features IS NULL THEN 'unreadable_file' WHEN size(features) = 0 THEN 'no_features'"
        f" WHEN {needs_name} AND name_key IS NULL THEN 'no_name_property' END"
    )
    features_sql = f"transform(if(file_problem IS NULL, features, NULL), text -> from_json(text, '{_FEATURE_SCHEMA}'))"
    parsed = (
        files.withColumn(
            "json",
            F.expr(
                f"from_json({wrapped_sql}, '{schema}', map('allowSingleQuotes', 'false'))"
            ),
        )
        .withColumn(
            "features",
            F.expr("CASE WHEN json.complete THEN json.document.features END"),
        )
        .drop("content", "json")
        .withColumns({"name_key": F.expr(name_key), "features_before": F.lit(0)})
    )
    validated = parsed.withColumn("file_problem", F.expr(problem_sql))
    if "piece" in files.columns:
        splits = _add_file_context(parsed.filter("piece IS NOT NULL")).withColumn(
            "file_problem", F.expr(problem_sql)
        )
        validated = validated.filter("piece IS NULL").unionByName(
            splits.filter("file_problem IS NULL OR piece = 0")
        )
    file_cols = ["file_id", "file_name", "name_key", "file_problem"]
    return (
        validated.selectExpr(
            *file_cols,
            "features_before",
            f"posexplode_outer({features_sql}) AS (index, feature)",
        )
        .selectExpr(
            *file_cols, "features_before + index + 1 AS feature_no", "feature.*"
        )
        .withColumn("geometry_type", F.expr("get_json_object(geometry, '$.type')"))
    )


def _add_file_context(splits: DataFrame) -> DataFrame:
    """Add the file's ``name_key`` and a ``features_before`` offset to each split, without shuffling features.

    Split boundaries fall between two features, so an empty split in a multi-split file marks the whole file unreadable.
    """
    file_window = "OVER (PARTITION BY file_name)"
    ordered_window = "OVER (PARTITION BY file_name ORDER BY piece)"
    splits = materialize(splits)
    feature_counts = splits.selectExpr(
        "file_name", "piece", "name_key", "coalesce(array_size(features), 0) AS own"
    )
    split_metadata = feature_counts.selectExpr(
        "file_name",
        "piece",
        f"first(name_key) {ordered_window} AS name_key",
        f"int(sum(own) {ordered_window} - own) AS features_before",
        f"min(own) {file_window} > 0 OR count(*) {file_window} = 1 AS readable",
    )
    return (
        splits.drop("name_key", "features_before")
        .join(broadcast_if_small(split_metadata), ["file_name", "piece"])
        .withColumn("features", F.expr("if(readable, features, NULL)"))
        .drop("readable")
    )


def _select_feature_columns(
    features: DataFrame, layer: str, missing_unit_code: str, **extra_cols: Column
) -> DataFrame:
    problem_sql = (
        "CASE WHEN file_problem IS NOT NULL THEN file_problem"
        " WHEN (geometry_type IN ('Polygon', 'MultiPolygon')) IS NOT TRUE THEN 'no_polygon'"
        f" WHEN unit IS NULL THEN '{missing_unit_code}' END"
    )
    return features.withColumns(extra_cols).selectExpr(
        f"'{layer}' AS layer",
        "file_id",
        "file_name",
        "feature_no",
        *extra_cols,
        "geometry_type",
        "geometry",
        f"{problem_sql} AS problem",
    )


def zone_features(files: DataFrame) -> DataFrame:
    """Parse all features in the zone files, using the normalized zone name as ``unit``.

    ``problem`` holds the rejection reason for an invalid file or feature, and is null for valid ones.
    Each file's name property is inferred from its first feature.
    """
    upper_key, lower_key = "'COMUNA'", "'comuna'"
    is_blank = (
        f"coalesce({_property_as_text_sql(upper_key)}, '') = ''"
        f" OR {_string_property_sql(upper_key)} IS NULL AND try_cast({_property_as_text_sql(upper_key)} AS DOUBLE) = 0"
    )
    features = _explode_features(files, needs_name=True).selectExpr(
        "*",
        f"{_string_property_sql('name_key')} AS name_text",
        f"{_property_as_text_sql(_first_matching_key_sql('properties', 'area'))} AS area_text",
        f"if({is_blank}, {_property_as_text_sql(lower_key)}, {_property_as_text_sql(upper_key)}) AS district_text",
    )
    return _select_feature_columns(
        features,
        "zone",
        "no_name",
        unit=fold_name("name_text"),
        declared_area=number("area_text"),
        district=whole_number("district_text"),
    )


def district_features(files: DataFrame) -> DataFrame:
    """Parse all district features, with the district number as ``unit`` and any rejection reason as ``problem``."""
    district = whole_number(_property_as_text_sql("'comuna'"))
    return _select_feature_columns(
        _explode_features(files, needs_name=False),
        "district",
        "no_district_number",
        unit=district.cast("string"),
        declared_area=number(_property_as_text_sql("'area'")),
        district=district,
        zone_list=F.coalesce(F.expr(_string_property_sql("'barrios'")), F.lit("")),
    )


def parse_all_features(zone_files: DataFrame, district_files: DataFrame) -> DataFrame:
    """Parse zone and district features and union them into one DataFrame."""
    return zone_features(zone_files).unionByName(
        district_features(district_files), True
    )
