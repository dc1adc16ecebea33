"""Release unused Python worker memory to the operating system.

Spark reuses Python workers, and their allocators retain the peak memory of earlier tasks. That memory is outside
the executor heap and would otherwise stay allocated through every later stage of the job.
"""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc, and only glibc provides malloc_trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
