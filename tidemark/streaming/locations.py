"""Where jobs put checkpoints and written tables: the cluster's shared folder.

The folder comes from the session (``spark.checkpoint.dir`` or the Spark
context's checkpoint directory). Only a local-mode session without one gets
a fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Locations that this run has given out.
_MADE: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder, for one run's output."""
    place = os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")
    _MADE.add(place)
    return place


def remove_written(spark: SparkSession, place: str) -> None:
    """Delete a table that this run wrote to a fresh location, once nothing reads it any more."""
    if place not in _MADE:
        raise ValueError(f"not a fresh location of this run: {place}")
    path = spark._jvm.org.apache.hadoop.fs.Path(place)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.discard(place)
