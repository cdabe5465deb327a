"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinscore.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staging_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "staging_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which MLlib then also uses for its checkpoints.

    Only a session that runs on a single machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="kinscore-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit, whether or not it succeeds."""
    staging_dir = ScratchFolder(spark, shared_folder(spark))
    token = _staging_folder.set(staging_dir)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        staging_dir.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet, and return the data read back.

    This truncates the lineage, enables column pruning in later passes, and gives Spark accurate size statistics for
    join planning. The files last until the enclosing :func:`staging` block exits or, without one, the application.
    """
    spark = df.sparkSession
    staging_dir = _staging_folder.get()
    if staging_dir is None:
        staging_dir = ScratchFolder(spark, shared_folder(spark))
        staging_dir.remove_at_exit()
    path = f"{staging_dir.path}/{uuid4().hex}"
    write_parquet(df, path, partition_by)
    return read_parquet(spark, df.schema, path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Write a DataFrame as Parquet. Fails if the path exists, unless ``append`` is set."""
    mode = "append" if append else "errorifexists"
    df.write.parquet(
        path, mode=mode, partitionBy=list(partition_by) or None, compression="zstd"
    )


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema, preserving its column order even for partitioned data."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.to(schema.toNullable())
