"""Check each query's plans, schema, key uniqueness and any reference SQL on sample or edge-case data."""

import re
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.builders import generate_dirty_reports, make_report, write_input_tables
from tests.comparison import assert_matches_reference_sql
from tests.plans import assert_scalable, checking_every_step, get_physical_plan
from zonecast.cli import available_queries
from zonecast.queries import sql

QUERIES = available_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.names())
EXPECTED_RESULTS = tomllib.loads(
    Path(__file__).with_name("results.toml").read_text(encoding="utf-8")
)


@pytest.fixture(scope="module")
def odd_city(spark, tmp_path_factory):
    """Synthetic data with nulls, duplicates, corrupted text, a missing month and a year emptied by a reissue."""
    august_prefixes = ("2024-08", "2024-8")
    records = [
        row
        for row in generate_dirty_reports(4000, 300)
        if not str(row["fecha"]).startswith(august_prefixes)
    ]
    reissues = [
        make_report(source_year=2023, fecha=None),
        make_report(source_year=2025, fecha="2025-01-01"),
    ]
    return write_input_tables(tmp_path_factory.mktemp("odd_city"), records, reissues)


@pytest.fixture(scope="module")
def odd_session(spark):
    """A session with a large UTC offset and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, odd_session, odd_city):
    """A row count future for each selected case. Small queries are latency-bound, so they run concurrently."""
    inputs_by_city = {
        "sample": (spark, f"{data_root}/sf0.01"),
        "odd": (odd_session, odd_city),
    }

    def validate_query(city: str, name: str) -> int:
        session, data_dir = inputs_by_city[city]
        result_df = QUERIES[name](session, data_dir)
        assert_scalable(result_df)
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(EXPECTED_RESULTS[name]["columns"]).simpleString()
        )
        arrow_table = result_df.toArrow()
        if key_columns := EXPECTED_RESULTS[name].get("key"):
            assert (
                arrow_table.group_by(key_columns).aggregate([]).num_rows
                == arrow_table.num_rows
            )
        return (
            assert_matches_reference_sql(arrow_table, name, data_dir)
            if name in QUERIES_WITH_SQL
            else arrow_table.num_rows
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with checking_every_step(), ThreadPoolExecutor(4) as pool:
        return {
            (case["city"], case["name"]): pool.submit(validate_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("city", ["sample", "odd"])
def test_exact_queries_match_reference_sql(outcomes, city, name):
    row_count = outcomes[city, name].result()
    assert row_count > 0 or city == "odd"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - sql.names()))
@pytest.mark.parametrize("city", ["odd"])
def test_queries_without_reference_sql_return_rows_with_declared_schema(
    outcomes, city, name
):
    assert outcomes[city, name].result() > 0


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    numbers_df = spark.range(10)
    for df in (
        numbers_df.join(numbers_df),
        numbers_df.selectExpr("row_number() OVER (ORDER BY id)"),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(df)


def test_scan_prunes_unused_columns(spark, odd_city):
    plan = get_physical_plan(QUERIES["quality_report"](spark, odd_city))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<fecha:string,franja:string,barrio:string>"
    ]
