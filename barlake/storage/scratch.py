"""Scratch storage shared by all executors, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_PLAUSIBLE_BYTES = 2**128


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="barlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/barlake/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint folder."""
    spark = rows.sparkSession
    get_checkpoint_folder(spark)
    checkpointed_df = rows.checkpoint()
    execution = checkpointed_df._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() < _MAX_PLAUSIBLE_BYTES:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the
    # digit count doubles each iteration until planning takes hours, so drop the estimate early.
    session = spark._jsparkSession
    schema = checkpointed_df._jdf.schema()
    is_stream = False
    return DataFrame(
        session.internalCreateDataFrame(execution.toRdd(), schema, is_stream), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
