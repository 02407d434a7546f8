"""Making this package importable in Spark's Python workers.

Arrow-batched Python steps (recognizers, the re-poll rule) run code from this
package inside executors. A cluster usually has the package installed; when
it does not, the package is zipped once per application and shipped with
``addPyFile``, the same mechanism as ``--py-files``.
"""

from __future__ import annotations

import ctypes
import gc
import os
import tempfile
import time
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's Python files to the executors, once per Spark application."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-pyfiles-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def returning_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over Arrow batches give freed memory back to the system after each batch.

    Python workers outlive their tasks, and both Arrow and the C library keep
    what a batch has freed. Over a job of several stages every idle worker would
    hold the most that any of them needed.
    """

    def run(batches: Iterator) -> Iterator:
        for result in task(batches):
            yield result
            del result
            _release_memory()
        _release_memory()

    return run


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # Other C libraries than glibc have no such call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def drop_old_shuffles(spark: SparkSession) -> None:
    """Free the disk that the shuffles of finished steps take.

    Spark deletes shuffle files when the driver's garbage collection finds their
    plan unused, which may be long after. Call it between the large steps of a
    job, once the results of a step are checkpointed or written.
    """
    gc.collect()
    # Python tells the JVM in the background which plans it has let go of.
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()
