"""Python worker tuning for workloads with many short NumPy tasks."""

import gc
from functools import cache

import numpy as np

# Just under glibc's maximum mmap threshold, the largest allocation it will serve from the heap.
_HEAP_BLOCK_BYTES = 31 * 2**20


@cache
def warm_up() -> None:
    """Reduce allocation and GC overhead. Call inside a task; it runs once per process and does not affect results.

    glibc returns large arrays to the OS, causing page faults on each new allocation, until a larger block has been
    freed. Workers also run garbage collection after every task; freezing avoids rescanning loaded modules each time.
    """
    np.empty(_HEAP_BLOCK_BYTES, np.uint8)
    gc.collect()
    gc.freeze()
