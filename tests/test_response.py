from datetime import date

from kinscore.config import Campaign
from kinscore.operators.response import compute_campaign_response
from kinscore.queries.standard import LABELS
from tests.support import collect_sorted_rows
from tests.warehouses import make_sale_row

JUNE, JULY = date(2023, 6, 1), date(2023, 7, 1)


def run_campaign_response(warehouse_of, scores, lines):
    rows = [
        dict(campaign_id=1, as_of=as_of, customer_id=customer, score=score)
        for as_of, customer, score in scores
    ]
    warehouse = warehouse_of(past_scores=rows, receipt_lines=lines)
    return compute_campaign_response(
        warehouse["past_scores"], warehouse, [Campaign(1, ("Coffee", "Coffee"))], LABELS
    )


def test_purchase_is_attributed_to_every_run_whose_window_contains_it(warehouse_of):
    lines = [
        make_sale_row(1, "05-31 23:59:59.999999", 1000),
        make_sale_row(1, "06-01", None, receipt_id=2),
        make_sale_row(1, "06-30", 1, receipt_id=3),
        make_sale_row(1, "07-01", 2, receipt_id=3),
        make_sale_row(1, "08-31 23:59:59.999999", 4, receipt_id=4),
        make_sale_row(1, "09-01", 8, receipt_id=5),
        make_sale_row(1, "09-30 23:59:59.999999", 16, receipt_id=6),
        make_sale_row(1, "10-01", 1000, receipt_id=7),
        make_sale_row(2, "06-05", 1000, op_type=2),
        make_sale_row(3, "06-11", -5),
    ]
    scores = [
        (JUNE, 1, 0.5),
        (JUNE, 2, 0.9),
        (JUNE, 3, 0.1),
        (JUNE, 4, float("nan")),
        (JULY, 1, 0.0),
    ]
    assert collect_sorted_rows(
        run_campaign_response(warehouse_of, scores, lines).drop("campaign_id", "score")
    ) == [
        (JUNE, 1, 7, 3, 0, 7),
        (JUNE, 2, 0, 0, None, 0),
        (JUNE, 3, -5, 1, 10, 2),
        (JULY, 1, 30, 4, 0, 30),
    ]


def test_tied_scores_share_cumulative_spend_across_partitions(
    warehouse_of, as_if_large
):
    scores = [
        (JUNE, customer, {1: 1.0, 2: 0.0}.get(customer, 0.5))
        for customer in range(1, 401)
    ]
    df = run_campaign_response(
        warehouse_of,
        scores,
        [make_sale_row(customer, "06-02", 1) for _, customer, _ in scores],
    )
    counts_df = df.groupBy("score", "spend_reached").count()
    assert collect_sorted_rows(counts_df) == [
        (0.0, 400, 1),
        (0.5, 399, 398),
        (1.0, 1, 1),
    ]
