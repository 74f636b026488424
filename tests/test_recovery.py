"""Check that results stay correct when shuffle outputs and cached blocks are lost mid-job, as on executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.comparison import assert_matches_reference_sql
from zonecast.queries import changes, planning


@contextmanager
def losing_executors(spark, every_seconds: float = 1.0):
    """Drop all shuffle outputs and cached blocks up to three times; Spark aborts a stage on its fourth failure."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def simulate_executor_loss():
        for _ in range(3):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for cached_rdd in sc._jsc.getPersistentRDDs().values():
                spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("query", [planning.export_slot_csv, changes.alert_history])
def test_queries_recover_from_executor_loss(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    with losing_executors(spark):
        result_df = query(spark, data_dir)
    assert_matches_reference_sql(result_df, query.__name__, data_dir)
