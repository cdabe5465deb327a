"""Encoding joins touch every feature matrix row, so they must carry few columns. The customer data is synthetic."""

import re

from kinscore.operators.matrix import FeatureEncoding, get_feature_names
from kinscore.operators.profile import segment_columns
from kinscore.queries.standard import SCORING
from kinscore.sources.scratch import materialize
from tests.support import get_query_plan, collect_sorted_rows

NAMES = get_feature_names(SCORING.features)
SEGMENTS = segment_columns()
UNENCODED_FEATURES = [name for name in NAMES if name not in ("region_code", *SEGMENTS)]


def test_unencoded_features_pass_through_joins_as_single_column(spark):
    def make_df(num_rows, *columns):
        return materialize(
            spark.range(num_rows).selectExpr("7L AS campaign_id", *columns)
        )

    profile_exprs = [
        "id AS customer_id",
        "if(id = 0, 'North', 'South') AS region",
        "id = 0 AS segmented",
    ]
    feature_exprs = [f"id + {i} AS {name}" for i, name in enumerate(UNENCODED_FEATURES)]
    raw_df = make_df(
        2,
        *profile_exprs,
        *feature_exprs,
        *(f"int(NULL) AS {name}" for name in SEGMENTS),
    )
    encoding = FeatureEncoding(
        make_df(1, "0 AS code", "'North' AS region"),
        make_df(1, *(f"5 AS {name}" for name in SEGMENTS)),
    )

    matrix_df = encoding.apply(raw_df, SCORING.features)
    assert matrix_df.columns == ["campaign_id", "customer_id", *NAMES]
    assert collect_sorted_rows(
        matrix_df, "customer_id", *UNENCODED_FEATURES
    ) == collect_sorted_rows(raw_df, "customer_id", *UNENCODED_FEATURES)
    assert collect_sorted_rows(
        matrix_df, "customer_id", "region_code", SEGMENTS[0]
    ) == [(0, 0, 5), (1, 1, 0)]
    join_inputs = re.findall(
        r"Input \[\d+\]: .*(?:_size#|_spare_).*", get_query_plan(matrix_df)
    )
    assert join_inputs and not any("spend_3m#" in inputs for inputs in join_inputs)
    assert "spend_3m" not in get_query_plan(matrix_df.select("region_code", "age"))
