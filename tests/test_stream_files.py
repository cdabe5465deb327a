from collections import Counter

import pytest

from kinscore.streaming.jobs import SalesExtract
from kinscore.streaming.landing import read_stream
from tests.warehouses import make_sale_row

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, "64k")
    yield
    spark.conf.unset(ADVISORY_PARTITION_SIZE_KEY)


def test_batch_writes_small_partition_as_one_file_and_splits_large_one(
    spark, warehouse_of, tmp_path, small_tasks
):
    receipts = [
        make_sale_row(1, "08-01" if i % 1000 == 0 else "08-02", i, i)
        for i in range(40_000)
    ]
    warehouse = warehouse_of(receipts=receipts)
    warehouse["receipts"].repartition(8).write.parquet(str(tmp_path / "landing"))
    job = SalesExtract(warehouse, str(tmp_path / "job"))
    stream = (
        job.writer(read_stream(spark, str(tmp_path / "landing"), "receipts"))
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    file_counts = Counter(
        file.parent.name for file in (tmp_path / "job").rglob("day=*/*.parquet")
    )
    assert file_counts["day=2023-08-01"] == 1 < file_counts[
        "day=2023-08-02"
    ] and job.read().count() == len(receipts)
