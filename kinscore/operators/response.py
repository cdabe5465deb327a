"""Campaign response metrics for scored customers. A run is one campaign scored on one date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    sequence,
    size,
)

from kinscore.config import Campaign, LabelSpec, require
from kinscore.functions.measures import MONEY_SUM_TYPE, sum_money, coalesce_zero
from kinscore.functions.predicates import has_probability
from kinscore.operators.catalogue import map_products_to_campaigns
from kinscore.operators.extracts import valid_sales
from kinscore.operators.joins import broadcast_if_small, join_dimension
from kinscore.operators.ranking import with_running_sums
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse

RUN_KEYS = ["campaign_id", "as_of"]
KEYS = [*RUN_KEYS, "customer_id"]


def compute_campaign_response(
    scores: DataFrame,
    warehouse: Warehouse,
    campaigns: Sequence[Campaign],
    spec: LabelSpec,
    window_days: int = 92,
) -> DataFrame:
    """Aggregate target product purchases in the ``window_days`` from ``as_of`` for each valid campaign score.

    Without a purchase, ``spend`` and ``receipts`` are 0 and ``days_to_purchase`` is null. ``spend_reached`` is the
    cumulative spend of the run's rows with an equal or higher score, i.e. the spend a mailing with that cutoff
    would have reached. ``spec`` defines the catalogue levels of the campaigns' categories and brands.
    """
    require(window_days > 0, "a response is measured over at least one day")
    in_campaigns = col("campaign_id").isin(
        [campaign.campaign_id for campaign in campaigns]
    )
    valid_scores = scores.filter(in_campaigns & has_probability()).select(
        *KEYS, "score"
    )
    targets = map_products_to_campaigns(warehouse["products"], campaigns, spec).select(
        "product_id", "target_of"
    )
    runs = materialize(valid_scores.select(*RUN_KEYS).distinct())
    lines = _get_response_window_sales(
        runs,
        warehouse["receipt_lines"],
        targets.filter(size("target_of") > 0),
        window_days,
    )
    responses = valid_scores.join(_aggregate_purchases(lines), KEYS, "left").select(
        *valid_scores.columns,
        coalesce_zero("spend").alias("spend"),
        coalesce_zero("receipts").alias("receipts"),
        datediff("day", "as_of").alias("days_to_purchase"),
    )
    return _with_cumulative_spend(materialize(responses))


def _get_response_window_sales(
    runs: DataFrame, lines: DataFrame, targets: DataFrame, window_days: int
) -> DataFrame:
    """Join target product sales to each run whose response window contains them, using one date-filtered scan."""
    calendar = runs.withColumn(
        "day", explode(sequence("as_of", date_add("as_of", window_days - 1)))
    )
    min_as_of, max_as_of = (
        lit(day).cast("date")
        for day in runs.agg(F.min("as_of"), F.max("as_of")).first()
    )
    start_ts = min_as_of.cast("timestamp_ntz")
    end_ts = date_add(max_as_of, window_days).cast("timestamp_ntz")
    sales = valid_sales(lines.filter((col("ts") >= start_ts) & (col("ts") < end_ts)))
    sales = sales.filter(
        col("day").between(min_as_of, date_add(max_as_of, window_days - 1))
    )
    campaign_sales = join_dimension(sales, targets, "product_id").withColumn(
        "campaign_id", explode("target_of")
    )
    return campaign_sales.join(broadcast_if_small(calendar), ["campaign_id", "day"])


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Compute spend, receipt count and first purchase date. Pre-aggregating by receipt mitigates customer skew."""
    agg_exprs = [sum_money("spend").alias("spend"), F.min("day").alias("day")]
    receipts = (
        lines.withColumnRenamed("amount", "spend")
        .groupBy(*KEYS, "receipt_id")
        .agg(*agg_exprs)
    )
    return receipts.groupBy(*KEYS).agg(
        *agg_exprs, count("receipt_id").alias("receipts")
    )


def _with_cumulative_spend(responses: DataFrame) -> DataFrame:
    """Add ``spend_reached``, the running sum of per-score subtotal rows sorted just before their detail rows.

    Tied rows get the same total without a join on score, which can be heavily skewed within a run.
    """
    subtotals = (
        responses.filter("spend != 0")
        .groupBy(*RUN_KEYS, "score")
        .agg(sum_money("spend").alias("step"))
    )
    order_by = [desc("score"), col("step").isNull(), "customer_id"]
    combined = responses.unionByName(subtotals, allowMissingColumns=True)
    cumulative = with_running_sums(
        combined, RUN_KEYS, order_by, {"spend_reached": coalesce_zero("step")}
    )
    return cumulative.filter("step IS NULL").select(
        *responses.columns, col("spend_reached").cast(MONEY_SUM_TYPE)
    )
