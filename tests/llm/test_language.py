from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from kinscore.llm.language import LanguageModel
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, make_frame, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string"
TRAINING = [
    *(
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ),
    (None, None, "en"),
    (1, "", "silent"),
    (2, "zzz zzz", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_frame(spark, TRAINING, SCHEMA))


def contexts_and_bytes(text, order):
    data = b" " * order + (text or "").encode()
    for index in range(order, len(data)):
        yield [data[index - length : index] for length in range(order, -1, -1)], data[
            index
        ]


def reference_code_length(training_texts, text, order):
    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in contexts_and_bytes(training_text, order)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0
    for contexts, byte in contexts_and_bytes(text, order):
        excluded = set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in next_byte_counts[context].items()
                if symbol not in excluded
            }
            if counts:
                bits += log2(
                    (sum(counts.values()) + len(counts)) / counts.get(byte, len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model):
    texts = [
        generate_text(50, 30, "fr"),
        None,
        "",
        "q",
        "thsch 🙂 keitly eau",
        generate_text(51, 30, "en"),
    ]
    texts_by_language = [
        [text for _, text, label in TRAINING if label == lang] for lang in model.trees
    ]
    expected = [
        [
            reference_code_length(training_texts, text, model.order)
            for training_texts in texts_by_language
        ]
        for text in texts
    ]
    assert list(model.trees) == ["de", "en", "fr"]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b" th", b"qth", b"qqh", b"qqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_pruned_model_identifies_language_of_unseen_texts(spark):
    pruned_model = LanguageModel.fit(
        make_frame(spark, TRAINING, SCHEMA), order=5, max_grams=600
    )
    held_out = [
        (seed, generate_text(seed, 8, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 150)
    ]
    predictions = collect_sorted_rows(
        pruned_model.predict(make_frame(spark, held_out, SCHEMA)),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == lang_pred and 0.9 < score <= 1 for lang, lang_pred, score in predictions
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = make_frame(spark, EDGE_CASE_DOCUMENTS)
    non_alpha_rows = [
        row
        for row in collect_sorted_rows(docs)
        if not any(character.isalpha() for character in row[1] or "")
    ]
    undetermined = model.predict(docs).filter("lang_pred = 'und' AND score = 0")
    assert collect_sorted_rows(undetermined, "doc_id", "text") == [
        row[:2] for row in non_alpha_rows
    ]
    assert collect_sorted_rows(model.keep_identified(docs, min_score=0)) == [
        row for row in collect_sorted_rows(docs) if row not in non_alpha_rows
    ]
    assert model.keep_identified(docs.filter("doc_id = -9"), languages=["de"]).isEmpty()


def test_predict_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_frame(spark, [], SCHEMA)
    assert collect_sorted_rows(model.predict(empty_df)) == []
    predictions = LanguageModel.fit(empty_df).predict(make_frame(spark, [(1, "the")]))
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("und", 0)]
