"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.plans import assert_scalable, get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test and assert it is scalable."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    return plans
