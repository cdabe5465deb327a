"""Feature matrix with one row per campaign and customer, built in three fact scans for any number of campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from kinscore.config import Campaign, FeatureSpec, TrainingSpec
from kinscore.operators import blocks
from kinscore.operators.catalogue import map_campaigns_to_category_sets
from kinscore.operators.cohorts import prefilter_warehouse
from kinscore.operators.encoding import (
    fit_frequency_codes,
    frequency_encode,
    impute_segments,
    get_fallback_codes,
)
from kinscore.operators.frames import merge_feature_blocks, zero_fill
from kinscore.operators.profile import (
    customer_profile,
    segment_columns,
    segment_pivot,
    with_segments,
)
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse

PROFILE_FEATURES = ("gender_code", "region_code", "age", "tenure_days")


def get_feature_names(spec: FeatureSpec) -> list[str]:
    """Return the model's feature names in order. They depend only on ``spec``, never on the data."""
    slices = blocks.receipt_slices(spec) + blocks.line_slices(spec)
    return [
        *PROFILE_FEATURES,
        *(name for slice_ in slices for name in slice_.columns),
        *segment_columns(spec.main_formats),
    ]


def build_customer_features(warehouse: Warehouse, spec: FeatureSpec) -> DataFrame:
    """Build the unencoded, campaign-independent features for all known, active customers."""
    slices = blocks.receipt_slices(spec)
    receipt_features = blocks.filter_active_customers(
        blocks.receipt_features(warehouse, spec, slices), spec
    )
    profile = zero_fill(
        customer_profile(warehouse, spec), ["gender_code", "age", "tenure_days"]
    )
    return with_segments(
        profile.join(receipt_features, "customer_id"),
        segment_pivot(warehouse, spec.main_formats),
    )


def build_category_set_features(
    warehouse: Warehouse, campaigns: Sequence[Campaign], spec: FeatureSpec
) -> DataFrame:
    """Build features per customer and ``category_set``, shared by campaigns with the same categories."""
    category_sets = map_campaigns_to_category_sets(campaigns)
    categories = {
        category_sets[campaign.campaign_id]: campaign.category_names
        for campaign in campaigns
    }
    return blocks.line_features(warehouse, spec, blocks.line_slices(spec), categories)


def build_raw_feature_matrix(
    warehouse: Warehouse,
    cohort: DataFrame,
    campaigns: Sequence[Campaign],
    spec: FeatureSpec,
    customer_features: DataFrame | None = None,
) -> DataFrame:
    """Build all features for a cohort of ``campaign_id`` and ``customer_id``, leaving region and segments unencoded.

    Extra cohort columns are preserved. Pass ``customer_features`` to reuse :func:`build_customer_features` output.
    """
    cohort_warehouse = prefilter_warehouse(warehouse, cohort)
    category_sets = parameter_frame(
        warehouse.spark,
        map_campaigns_to_category_sets(campaigns).items(),
        "campaign_id bigint, category_set bigint",
    )
    customer_features = (
        build_customer_features(cohort_warehouse, spec)
        if customer_features is None
        else customer_features
    )
    cohort_features = customer_features.join(cohort, "customer_id").join(
        broadcast(category_sets), "campaign_id"
    )
    category_features = build_category_set_features(cohort_warehouse, campaigns, spec)
    return merge_feature_blocks(
        [cohort_features, category_features], ["customer_id", "category_set"]
    ).drop("category_set")


@dataclass(frozen=True)
class FeatureEncoding:
    """Per-campaign region code lookup and fallback codes for imputing segments."""

    regions: DataFrame
    fillers: DataFrame

    @classmethod
    def learn(cls, train_df: DataFrame, spec: TrainingSpec) -> FeatureEncoding:
        """Fit the encoding. ``train_df`` only needs ``campaign_id``, ``region`` and the segment columns."""
        return cls(
            materialize(
                fit_frequency_codes(
                    train_df,
                    "region",
                    ["campaign_id"],
                    spec.max_regions,
                    spec.region_coverage,
                )
            ),
            materialize(
                get_fallback_codes(
                    train_df,
                    segment_columns(spec.features.main_formats),
                    ["campaign_id"],
                )
            ),
        )

    def apply(
        self, raw_df: DataFrame, spec: FeatureSpec, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the encoded matrix: ids, the ``carry`` columns, then the numeric, non-null features.

        Joins copy rows column by column, so features that need no encoding are packed into one struct first.
        """
        feature_names = get_feature_names(spec)
        encoded_columns = {"region_code", *self.fillers.columns}
        passthrough = [name for name in feature_names if name not in encoded_columns]
        packed = raw_df.select(
            *(name for name in raw_df.columns if name not in passthrough),
            struct(*passthrough).alias("_plain"),
        )
        encoded = frequency_encode(packed, self.regions, "region", ["campaign_id"])
        imputed = impute_segments(encoded, self.fillers, ["campaign_id"])
        return imputed.select("*", "_plain.*").select(
            "campaign_id", "customer_id", *carry, *feature_names
        )
