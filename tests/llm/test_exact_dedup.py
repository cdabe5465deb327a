from collections import defaultdict
from hashlib import sha256

import pytest

from kinscore.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_sorted_runs,
)
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_frame, sort_rows, tokenize
from tests.support import collect_sorted_rows

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, "a hot text") for doc_id in range(100, 400)),
    (1, "ab c"),
    (2, "a b\tc"),
    (3, "a\nb\nc"),
    (4, "ab\u00a0c"),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(tokenize(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(
                normalized_text.encode()
            ).hexdigest()


@pytest.mark.parametrize("fan_in", [2, 16])
def test_duplicate_groups_match_brute_force_for_any_fan_in(spark, fan_in):
    actual = find_exact_duplicates(make_frame(spark, ROWS), fan_in).drop("text_hash")
    assert collect_sorted_rows(actual) == sort_rows(brute_force_dedup(ROWS))


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs = make_frame(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and set(
        collect_sorted_rows(deduplicated)
    ) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(deduplicated, "doc_id") == sort_rows(
        (row[0],) for row in brute_force_dedup(ROWS) if row[3]
    )


def test_dedup_shuffles_text_once_after_map_side_reduction(spark, as_if_large):
    plan = (
        drop_exact_duplicates(materialize(make_frame(spark, ROWS)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_above_scan = plan.partition("FileScan")[0]
    assert (
        plan_above_scan.count("Exchange") == 1
        and plan_above_scan.count("WindowGroupLimit") == 2
    )


def test_digest_collisions_are_not_merged_at_any_level(spark):
    entries = [
        (node, b"made-up collision", node % 2, 5, node, node) for node in range(8)
    ]
    df = parameter_frame(
        spark,
        entries,
        "node int, digest binary, witness long, length int, doc_id long, row long",
    )
    merged = merge_sorted_runs(df, fan_in=2)
    assert collect_sorted_rows(merged, "best.doc_id", "group_size") == [(0, 4), (1, 4)]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 3
        and "HashAggregate" not in plan
        and "Python" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_exact_duplicates(make_frame(spark, []))) == []
