"""Test that results are unchanged after simulated executor loss (shuffle output and cached blocks dropped mid-run)."""

import threading
from contextlib import contextmanager

import pytest

from gridloom.queries import files, layers, places, streams
from tests.support.frames import assert_same_table

_EXECUTOR_KILL_INTERVAL_SECONDS = 0.35
_NUM_EXECUTOR_KILLS = 3


@contextmanager
def losing_local_data(spark):
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = jsc.sc().env()

    def simulate_executor_loss():
        for _ in range(_NUM_EXECUTOR_KILLS):
            if stop_event.wait(_EXECUTOR_KILL_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        files.ingest_rainfall,
        layers.storm_regions,
        layers.rainfall_pyramid,
        layers.upsert_rain_updates,
        places.zonal_monthly_mean,
        streams.stream_zonal_monthly_mean,
    ],
)
def test_query_recovers_from_executor_loss(spark, given_tables, query):
    expected = query(spark, given_tables).toArrow()
    with losing_local_data(spark):
        actual = query(spark, given_tables).toArrow()
    assert_same_table(actual, expected)
