"""Tests for consistent results after recomputation and for isolation between concurrent jobs."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event, Thread

import pytest

from newsweir.parallel import run_concurrently
from newsweir.reports import all_reports
from newsweir.scratch import materialize, tidy
from newsweir.sources import files
from tests.comparing import Result, assert_matches_sql


@pytest.fixture
def shuffles_get_lost(spark):
    """Simulate executor loss by unregistering all shuffle output every second."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


# One report per execution pattern: counting rows on write, range partitioning, salted join and iteration.
@pytest.mark.parametrize(
    "name",
    ["daily_catch_up", "outlet_adjusted_tone", "name_variants", "frequent_theme_sets"],
)
def test_lost_shuffle_output_does_not_change_results(
    spark, awkward_dir, as_if_huge, shuffles_get_lost, name
):
    assert_matches_sql(
        Result.of(all_reports()[name](spark, awkward_dir)), name, awkward_dir
    )


def test_failing_job_does_not_cancel_concurrent_job(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_scratch_cleanup_covers_child_jobs_but_not_unrelated_threads(spark):
    def write_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    with tidy(), ThreadPoolExecutor() as unrelated_pool:
        (child_file,) = run_concurrently(spark, write_scratch_file)
        unrelated_file = unrelated_pool.submit(write_scratch_file).result()
    assert not files.exists(spark, child_file) and files.exists(spark, unrelated_file)
