from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from kinscore.config import Campaign
from kinscore.operators import joins
from kinscore.queries.standard import HOT_DRINKS, LABELS, SCORING_AS_OF, SCORING_WINDOW
from kinscore.sources.keyed import KeyedTable
from kinscore.streaming import jobs
from kinscore.streaming.landing import process_available, read_stream, replay
from tests.support import collect_sorted_rows
from tests.warehouses import make_customer_id_rows, make_sale_row


@pytest.fixture
def deliver(warehouse_of, tmp_path):
    """Provide a helper that writes rows to the landing zone, processes all available data and reads the output."""

    def run(job, table, *rows):
        replay(
            [warehouse_of(**{table: rows})[table]],
            str(tmp_path / "landing"),
            table,
            job.writer,
        )
        return job.read()

    return run


def test_late_receipts_update_max_gap_and_remove_or_restore_customer(
    warehouse_of, deliver, tmp_path
):
    def process_receipts(*receipts):
        job = jobs.ReceiptRfm(
            warehouse_of(), str(tmp_path / "rfm"), SCORING_WINDOW, SCORING_AS_OF
        )
        return collect_sorted_rows(
            deliver(job, "receipts", *receipts),
            "customer_id",
            "max_gap",
            "spend",
            "receipts",
        )

    unaffected_row = (2, 0, 1, 1)
    on_time_rows = [
        make_sale_row(1, "07-01", 5, 1),
        make_sale_row(1, "07-21", 5, 2),
        make_sale_row(2, "07-01", 1, 9),
    ]
    assert process_receipts(*on_time_rows) == [(1, 20, 10, 2), unaffected_row]
    assert process_receipts(make_sale_row(1, "07-09", -3, 3)) == [unaffected_row]
    assert process_receipts(make_sale_row(1, "07-09", 4, 3)) == [
        (1, 12, 11, 3),
        unaffected_row,
    ]
    state_suffixes = {
        file.suffix for file in (tmp_path / "rfm/progress/state").rglob("*")
    }
    assert (
        ".changelog" in state_suffixes and ".delta" not in state_suffixes
    ), "the state is on the heap"


def test_batch_retry_after_write_is_idempotent(
    spark, warehouse_of, deliver, tmp_path, monkeypatch
):
    products = [
        {"product_id": 1, "cat_l2": "Coffee", "brand": "Zorvelle"},
        {"product_id": 2, "cat_l2": "Soap"},
    ]
    warehouse = warehouse_of(eligible=make_customer_id_rows(1, 1), products=products)
    job = jobs.CampaignAffinity(
        warehouse,
        str(tmp_path / "affinity"),
        [HOT_DRINKS, Campaign(7, ["Soap"])],
        LABELS,
    )
    upsert = KeyedTable.upsert

    def write_then_fail(*args):
        upsert(*args)
        raise InterruptedError

    deliver(
        job, "receipt_lines", make_sale_row(1, "07-01", 5), make_sale_row(2, "07-01", 5)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", write_then_fail)
        deliver(job, "receipt_lines", make_sale_row(1, "07-01", 5))
    totals_df = deliver(
        job, "receipt_lines", make_sale_row(1, "07-02", 1, receipt_id=2, product_id=2)
    )
    assert collect_sorted_rows(totals_df) == [
        (7, 1, 11, 3, 2, 1, 1, 1),
        (101, 1, 10, 2, 1, 10, 2, 1),
    ]


def test_extract_keeps_duplicates_and_partitions_late_rows_across_restarts(
    spark, warehouse_of, deliver, tmp_path
):
    job = jobs.SalesExtract(warehouse_of(), str(tmp_path / "sales"))
    deliver(
        job,
        "receipts",
        make_sale_row(1, "08-01", 5),
        make_sale_row(1, "08-01", 5),
        make_sale_row(0, "08-01", 5),
    )
    deliver(job, "receipts", make_sale_row(1, "05-01T23:59:59.999999", None))
    process_available(
        job.writer(read_stream(spark, str(tmp_path / "landing"), "receipts"))
    )
    assert collect_sorted_rows(job.read(), "day", "amount") == [
        (date(2023, 5, 1), None),
        *[(date(2023, 8, 1), 5)] * 2,
    ]
    partition_dirs = sorted(
        path.name for path in (tmp_path / "sales/extract").glob("day=*")
    )
    assert partition_dirs == ["day=2023-05-01", "day=2023-08-01"]


def test_receipt_spanning_two_batches_is_counted_once(warehouse_of, deliver, tmp_path):
    job = jobs.DailyActivity(warehouse_of(), str(tmp_path / "days"))
    assert collect_sorted_rows(
        deliver(job, "receipts", make_sale_row(1, "08-01", None))
    ) == [(1, date(2023, 8, 1), None, 1)]
    updated_df = deliver(
        job,
        "receipts",
        make_sale_row(1, "08-01", -2),
        make_sale_row(1, "08-01", 1, receipt_id=2),
    )
    assert collect_sorted_rows(updated_df) == [(1, date(2023, 8, 1), -1, 2)]


def test_stream_joins_dimension_too_large_to_broadcast(
    warehouse_of, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    receipts = [make_sale_row(customer, "08-01", 5) for customer in range(1, 41)]
    df = deliver(
        jobs.SalesExtract(warehouse_of(), str(tmp_path / "sales")),
        "receipts",
        *receipts
    )
    assert collect_sorted_rows(df, "customer_id", "store_format") == [
        (customer, "MD") for customer in range(1, 41)
    ]
