"""Tests for the built-in queries on the sample corpus, using reference SQL where possible, else property checks."""

from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from kinscore.llm import queries, queries_sql
from kinscore.llm.tokens import ID_TYPE, get_tokenizer_path
from tests.support import assert_same_table


def parametrize_sample_source(query):
    return pytest.mark.parametrize(("query", "source"), [(query, "sample")])


@pytest.fixture(scope="module")
def table(folders):
    return lambda name: pd.read_parquet(f"{folders['sample']}/{name}.parquet")


@pytest.fixture(scope="module")
def token_ids(table):
    docs = table("documents").sort_values("doc_id")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILENAME))
    encodings = tokenizer.encode_batch_fast(
        docs.text.tolist(), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(docs.doc_id, encodings)}


@pytest.mark.parametrize("source", ["sample"])
@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.url_verdicts,
        queries.jaccard_groups,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(query, result, folders):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{folders['sample']}/{name}.parquet").create_view(
                name
            )
        assert_same_table(
            result,
            connection.sql(
                getattr(queries_sql, query.__name__.upper())
            ).to_arrow_table(),
        )


@parametrize_sample_source(queries.language_id)
def test_language_id_is_accurate_on_held_out_documents(result, table):
    rows = result.to_pandas().merge(
        table("documents"), validate="one_to_one", how="right"
    )
    assert rows.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() >= 0.98 and rows.score.between(0, 1).all()


@parametrize_sample_source(queries.quality_scores)
def test_quality_model_has_high_per_class_recall_on_held_out_documents(result, table):
    rows = result.to_pandas()
    assert len(rows) == len(table("documents")) and rows.score.between(0, 1).all()
    for quality, class_rows in (
        rows[rows.held_out].merge(table("labels")).groupby("quality")
    ):
        assert (class_rows.predicted == quality).mean() >= 0.9


@parametrize_sample_source(queries.source_mix)
def test_each_source_is_within_one_document_of_its_target(result, table):
    rows = result.to_pandas().merge(
        table("documents"), validate="one_to_one", how="right"
    )
    sources = rows.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest).all()


@parametrize_sample_source(queries.embedding_groups)
def test_embedding_edge_counts_match_brute_force(result, table):
    rows = result.to_pandas().merge(
        table("embeddings"), validate="one_to_one", how="right"
    )
    vectors = np.stack(rows.embedding).astype(np.float64)
    labels = rows.label.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        rows.n_links
        == ((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)).sum(axis=1) - 1
    ).all()


@parametrize_sample_source(queries.token_round_trip)
def test_token_files_contain_full_corpus_in_order(result, token_ids):
    expected, start = [], 0
    for doc_id, ids in token_ids.items():
        expected.append(
            (doc_id, start, len(ids) + 1, crc32(np.array([*ids, 2], ID_TYPE)))
        )
        start += len(ids) + 1
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == expected


@parametrize_sample_source(queries.sequence_packing)
def test_packing_preserves_full_corpus_with_high_utilization(result, token_ids):
    chunks = result.to_pandas()
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == crc32(
            np.array([*token_ids[chunk.doc_id], 1], ID_TYPE)[chunk.start :][:4096]
        )
    assert chunks.length.sum() == sum(len(ids) + 1 for ids in token_ids.values())
    assert 0.99 * 4096 <= chunks.groupby("sequence_id").length.sum().mean() <= 4096
