"""Tests for the size limit on Arrow batches sent to Python workers."""

import pytest

from kinscore.llm.batches import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_SETTING,
    map_batches,
)

TEXT_BYTES = 100_000


@pytest.fixture
def long_texts(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_SETTING)
    yield spark.range(0, 300, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    spark.conf.unset(ARROW_BATCH_BYTES_SETTING)


@pytest.mark.parametrize("own_limit", [None, 20 * 2**20])
def test_arrow_batches_use_default_size_limit_unless_session_overrides_it(
    spark, long_texts, own_limit
):
    if own_limit:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, own_limit)
    sizes = map_batches(
        long_texts,
        lambda batch: {
            "rows": [batch.num_rows],
            "held": [batch.get_total_buffer_size()],
        },
        "rows long, held long",
    ).collect()
    assert sum(size.rows for size in sizes) == 300
    assert max(size.held for size in sizes) == pytest.approx(
        own_limit or ARROW_BATCH_BYTES, abs=2 * TEXT_BYTES
    )
