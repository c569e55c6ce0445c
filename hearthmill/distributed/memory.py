"""Memory management for Python workers, whose usage adds to the executor's JVM heap."""

import pyarrow as pa


def release_unused_memory() -> None:
    """Release memory from freed arrays back to the operating system.

    Spark keeps several idle workers per core for reuse. Without this, each would stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the same heap as Arrow's system pool.
    pa.system_memory_pool().release_unused()
