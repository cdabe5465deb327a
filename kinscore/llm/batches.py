"""Run NumPy and Arrow code on size-limited batches inside Spark tasks.

A task holds several off-heap copies of each Arrow batch that Spark sends to Python. To limit memory use, this module
lowers ``ARROW_BATCH_BYTES_SETTING`` to just under twice ``MAX_BATCH_BYTES`` on first use, unless the session sets it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinscore.sources.files import ScratchFolder
from kinscore.sources.scratch import shared_folder

MAX_BATCH_BYTES = 4 * 2**20
ROW_BYTES = 256

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 7 * 2**20

Columns = Mapping[str, Any]

_ship_package_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch and return its output columns as a DataFrame."""
    return map_partitions(df, partial(map, func), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` takes a partition's batch iterator and can keep state across batches."""
    build_batch = _make_batch_builder(df, schema)

    def process_partition(batches):
        return map(
            build_batch,
            func(chunk for batch in batches for chunk in split_batch(batch)),
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single record batch. The caller is responsible for limiting group sizes."""
    build_batch = _make_batch_builder(df, schema)

    def process_group(group):
        return pa.Table.from_batches(
            [build_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column and return a struct column. All other columns stay in the JVM."""
    build_batch = _make_batch_builder(docs, schema)

    def process_texts(texts):
        chunks = split_batch(pa.record_batch({"text": texts}), max_bytes)
        return pa.concat_batches(
            [build_batch(func(chunk["text"])) for chunk in chunks]
        ).to_struct_array()

    return arrow_udf(process_texts, StructType.fromDDL(schema))("text")


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries, so that no chunk exceeds ``max_bytes`` by more than its last row."""
    row_sizes = np.full(batch.num_rows, ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // max_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    spark = df.sparkSession
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)
    with _ship_package_lock:
        _ship_package(spark.sparkContext)
    return partial(_to_batch, schema=to_arrow_schema(StructType.fromDDL(schema)))


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling missing schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(num_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship this package's source files to the executors, so that it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    spark = SparkSession.active()
    folder = ScratchFolder(spark, shared_folder(spark))
    folder.remove_at_exit()
    folder.create_file("kinscore-sources.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/kinscore-sources.zip")
