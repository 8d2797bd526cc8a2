"""Store intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder, which goes when the process ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(checkpoint_dir or _get_local_temp_folder())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_application_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that reads of wide tables benefit from column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
