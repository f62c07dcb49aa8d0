"""Check that a worker reuses memory for temporary arrays after warm-up."""

import platform
import subprocess
import sys
from pathlib import Path

PAGE_FAULT_SCRIPT = """
import gc, resource
import numpy as np
from millrace.functions.workers import warm_up

def step():
    return len([np.ones(50_000) for _ in range(20)])

warm_up()
step()
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
for _ in range(20):
    step()
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before, gc.get_freeze_count())
"""


def test_warm_up_limits_page_faults():
    output = subprocess.check_output(
        [sys.executable, "-c", PAGE_FAULT_SCRIPT], cwd=Path(__file__).parents[1]
    )
    n_faults, n_frozen = map(int, output.split())
    assert n_frozen > 0
    assert n_faults < 2000 or platform.libc_ver()[0] != "glibc"
