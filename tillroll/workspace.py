"""Materialise intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet falls back to plain encoding, which Snappy compresses poorly, once a column's dictionary exceeds 1 MB (about
# 30,000 descriptions). These options keep the storage per line for a large catalog close to that of a small one.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 * 2**20),
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster without it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or _get_local_temp_folder(sc.master)
        )
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillroll-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame for reuse, preserving its partitioning and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, **options: str) -> DataFrame:
    """Materialise a large or wide DataFrame like ``checkpoint``, using Parquet for compression and column pruning.

    ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = generate_unique_path(spark)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
