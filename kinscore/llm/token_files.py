"""Store a corpus as blocks of entropy-coded token ids that are written and read in parallel.

``<folder>/blocks`` stores :mod:`kinscore.llm.rans` blocks as rows of uncompressed Parquet files, so writes use Spark's
commit protocol on any file system. Each block contains complete, consecutive documents and records its ``start``
offset in the corpus. ``<folder>/manifest.json`` contains the frequency table shared by all blocks. It is written
last, so a missing manifest indicates an incomplete write.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from kinscore.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    find_run_offsets,
    to_binary_array,
)
from kinscore.llm.batches import Columns, map_partitions
from kinscore.llm.frames import stored, text_hash
from kinscore.llm.rans import FrequencyTable
from kinscore.llm.tokens import Encoder
from kinscore.sources.files import Folder
from kinscore.sources.scratch import staging

FORMAT = "kinscore-rans-1"
MANIFEST_FILENAME = "manifest.json"
BLOCK_SCHEMA = """
    start long, stop long, doc_ids array<long>, lengths array<long>, stream binary,
    checkpoints array<struct<first: long, count: long, offset: long, states: binary, crc32: long>>
"""

# Blocks are large rows, so check the buffer size after every row and keep row groups small enough to read in full.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    Null text is treated as empty. Null ids sort last, and rows with duplicate ids are all written, ordered by text
    hash. Texts are shuffled once and tokenized once. Only one count per token id and one per range partition are
    collected to the driver.

    Texts are never truncated, other columns are ignored, and empty input produces a folder with no tokens.
    """
    spark = docs_df.sparkSession
    encoder = Encoder(tokenizer_path, end_id)
    broadcast = spark.sparkContext.broadcast
    id_type = np.min_scalar_type(encoder.id_count)
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        docs_df.select("doc_id", "text", text_hash())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with staging(spark):
        tokenized_df = stored(
            map_partitions(
                sorted_df.select(spark_partition_id().alias("part"), "doc_id", "text"),
                partial(_tokenize, encoder=broadcast(encoder), id_type=id_type),
                "part int, offset long, doc_id long, length long, ids binary",
            )
        )
        token_counts_df = map_partitions(
            tokenized_df.select("ids"),
            partial(_count_tokens, id_type=id_type, id_count=encoder.id_count),
            "id long, n long",
        )
        table = FrequencyTable.from_counts(_totals(token_counts_df, "id", "n"))
        part_starts = lengths_to_offsets(_totals(tokenized_df, "part", "length"))
        compress = partial(
            _compress_blocks,
            table=broadcast(table),
            part_starts=broadcast(part_starts),
            id_type=id_type,
        )
        map_partitions(tokenized_df, compress, BLOCK_SCHEMA).write.options(
            **_WRITER_OPTIONS
        ).parquet(f"{folder}/blocks")
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "n_tokens": int(part_starts[-1]),
        "slots": table.slots.tolist(),
    }
    Folder(spark, folder).create_json(MANIFEST_FILENAME, manifest)
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a token folder. ``ids`` are returned as little-endian uint32 values; corrupt data fails the read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        manifest = Folder(spark, folder).read_json(MANIFEST_FILENAME)
        if manifest["format"] != FORMAT:
            raise ValueError(f"{folder} has the unknown format {manifest['format']}")
        self.n_tokens = manifest["n_tokens"]
        self.blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
        self._table = spark.sparkContext.broadcast(
            FrequencyTable(np.array(manifest["slots"], np.uint64))
        )

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(
            self.blocks, partial(_decode_documents, table=self._table), schema
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return tokens in ``[start, stop)`` as chunks with ``start`` and ``ids``, decoding only overlapping segments."""
        overlapping_df = self.blocks.filter(
            (col("start") < stop) & (col("stop") > start)
        )
        decode_range = partial(_pieces, table=self._table, start=start, stop=stop)
        return map_partitions(
            overlapping_df.select("start", "stream", "checkpoints"),
            decode_range,
            "start long, ids binary",
        )


def _totals(df: DataFrame, index_col: str, value_col: str) -> np.ndarray:
    """Sum ``value_col`` by ``index_col`` into a dense array covering 0 through the maximum index."""
    indices, totals = df.groupBy(index_col).agg(F.sum(value_col)).toArrow().columns
    result = np.zeros(indices.to_numpy().max(initial=0) + 1, np.int64)
    result[indices.to_numpy()] = totals.to_numpy()
    return result


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[Encoder], id_type: np.dtype
) -> Iterator[Columns]:
    tokens_written = 0
    for batch in batches:
        ids, offsets = encoder.value.encode(batch["text"])
        yield {
            "part": batch["part"],
            "offset": tokens_written + offsets[:-1],
            "doc_id": batch["doc_id"],
            "length": np.diff(offsets),
            "ids": to_binary_array(ids.astype(id_type), offsets),
        }
        tokens_written += len(ids)


def _count_tokens(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, id_count: int
) -> Iterator[Columns]:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        counts += np.bincount(
            from_binary_array(batch["ids"], id_type)[0], minlength=id_count
        )
    yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}


def _compress_blocks(
    batches: Iterator[pa.RecordBatch],
    table: Broadcast[FrequencyTable],
    part_starts: Broadcast[np.ndarray],
    id_type: np.dtype,
) -> Iterator[Columns]:
    """Yield one compressed block for each run of documents in a batch that is contiguous in the corpus."""
    for batch in batches:
        ids, offsets = from_binary_array(batch["ids"], id_type)
        doc_starts = (
            part_starts.value[batch["part"].to_numpy()] + batch["offset"].to_numpy()
        )
        for run_start, run_stop in pairwise(
            find_run_offsets(doc_starts - offsets[:-1])
        ):
            stream, checkpoints = table.value.encode(
                ids[offsets[run_start] : offsets[run_stop]]
            )
            yield {
                "start": [doc_starts[run_start]],
                "stop": [
                    doc_starts[run_start] + offsets[run_stop] - offsets[run_start]
                ],
                "doc_ids": [batch["doc_id"][run_start:run_stop].to_pylist()],
                "lengths": [np.diff(offsets[run_start : run_stop + 1])],
                "stream": [stream],
                "checkpoints": [checkpoints],
            }


def _decode_documents(
    batches: Iterator[pa.RecordBatch], table: Broadcast[FrequencyTable]
) -> Iterator[Columns]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        ids = np.concatenate(
            [
                table.value.decode(block["stream"], checkpoint)
                for checkpoint in block["checkpoints"]
            ]
        )
        offsets = lengths_to_offsets(block["lengths"])
        yield {
            "doc_id": block["doc_ids"],
            "start": block["start"] + offsets[:-1],
            "n_tokens": block["lengths"],
            "ids": to_binary_array(ids, offsets),
        }


def _pieces(
    batches: Iterator[pa.RecordBatch],
    table: Broadcast[FrequencyTable],
    start: int,
    stop: int,
) -> Iterator[Columns]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        for checkpoint in block["checkpoints"]:
            segment_start = block["start"] + checkpoint["first"]
            if max(segment_start, start) < min(
                segment_start + checkpoint["count"], stop
            ):
                ids = table.value.decode(block["stream"], checkpoint)[
                    max(start - segment_start, 0) : stop - segment_start
                ]
                yield {"start": [max(segment_start, start)], "ids": [ids.tobytes()]}
