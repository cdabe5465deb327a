from collections import Counter

import pytest

import corpus_pipeline
from kinscore.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    replace_random_words,
    make_frame,
    generate_text,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN = [
    (seed, generate_text(seed, 150, lang), lang, f"source{seed % 4}")
    for seed, lang in enumerate([*SYLLABLES] * 20)
]
WHITESPACE_DUPLICATE = (100, CLEAN[0][1].replace(" ", "  "), None, None)
NEAR_DUPLICATE = (
    101,
    replace_random_words(CLEAN[1][1], seed=1, edits=1),
    "de",
    "source1",
)


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        *CLEAN,
        WHITESPACE_DUPLICATE,
        NEAR_DUPLICATE,
        *((*row, None, None) for row in EDGE_CASE_DOCUMENTS),
    ]
    stage_outputs = {"input": make_frame(spark, rows, SCHEMA)}
    docs = stage_outputs["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, "unused"))
    return stage_outputs


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_stages_preserve_schema_and_row_values(results):
    stage_outputs = list(results.values())[:-1]
    for before, after in zip(stage_outputs, stage_outputs[1:]):
        assert after.dtypes == before.dtypes and set(collect_sorted_rows(after)) <= set(
            collect_sorted_rows(before)
        )


def test_each_filter_drops_only_expected_documents(results):
    input_ids, after_language_filter, after_exact_dedup, after_near_dedup = (
        count_doc_ids(df) for df in list(results.values())[:4]
    )
    assert input_ids - after_language_filter == Counter([-1, -2, -3, -7, None])
    assert after_language_filter - after_exact_dedup == Counter([0, None, -9])
    assert after_exact_dedup - after_near_dedup == Counter([101, -4])


def test_mix_resamples_rows_and_all_mixed_rows_are_packed(results):
    mixed_counts = count_doc_ids(results["source_mix"])
    assert {mixed_counts[doc_id] for doc_id, *_ in CLEAN[1:]} == {3} and mixed_counts[
        2**62
    ] == 0
    assert (
        count_doc_ids(results["sequence_packing"].filter("piece = 0")) == mixed_counts
    )


def test_empty_input_returns_no_chunks(spark, tmp_path):
    make_frame(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and {"sequence_id", "offset"} <= set(packed.columns)
