"""Check that jobs return the same rows and keys when shuffle files and cached blocks are repeatedly lost."""

import threading
from contextlib import contextmanager

import pytest

from tallyworks.cases import queries as cases
from tallyworks.fleet import queries as fleet
from tallyworks.forecast import queries as forecast
from tallyworks.inventory import queries as inventory
from tests.support import values


@contextmanager
def losing_the_executor_during_every_job(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_faults():
        while not stop_event.wait(0.005):
            if (
                new_job_ids := set(
                    spark.sparkContext.statusTracker().getActiveJobsIds()
                )
                - affected_job_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                affected_job_ids.update(new_job_ids)

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert affected_job_ids


@pytest.mark.parametrize(
    "query",
    [
        inventory.fact_surrogate_keys,
        cases.register_cases,
        fleet.fleet_gold_update_intervals,
        forecast.demand_forecast,
    ],
)
def test_results_are_deterministic_after_executor_loss(spark, tiny_data, query):
    with losing_the_executor_during_every_job(spark):
        recomputed_rows = values(query(spark, tiny_data))
    assert recomputed_rows == values(query(spark, tiny_data))
