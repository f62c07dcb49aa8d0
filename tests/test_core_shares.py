"""Tests for core allocation across concurrent jobs."""

import math
import time
from threading import Barrier

from millrace.frames import get_available_cores, run_concurrently


def test_cores_are_reallocated_when_other_jobs_finish(spark):
    total_cores = spark.sparkContext.defaultParallelism
    start_barrier = Barrier(4, timeout=30)

    def run_job(job_index):
        initial_cores = get_available_cores(spark)
        deadline = time.monotonic() + 30
        start_barrier.wait()
        while (
            job_index == 0
            and get_available_cores(spark) < total_cores
            and time.monotonic() < deadline
        ):
            time.sleep(0.01)
        return initial_cores, get_available_cores(spark)

    allocations = run_concurrently(spark, run_job, range(4))
    assert [initial_cores for initial_cores, _ in allocations] == [
        math.ceil(total_cores / 4)
    ] * 4
    assert allocations[0][1] == get_available_cores(spark) == total_cores
