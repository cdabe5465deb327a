"""Tests for tokenization, entropy coding and token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kinscore.llm import tokens
from kinscore.llm.queries import TOKENIZER_FILENAME
from kinscore.llm.rans import CorruptBlockError, FrequencyTable
from kinscore.llm.token_files import TokenFiles, write_token_files
from kinscore.llm.tokens import ID_TYPE, Encoder, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_frame, sort_rows, generate_text
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\v\x1c\x85\xa0'sΣ1.,!EÉİe\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return Encoder(path, end_id=2), Tokenizer.from_file(path)


@settings(max_examples=300, derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer_with_cache_eviction(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "MAX_REMEMBERED_WORDS", 30)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("count", [1, 513, 1_025, 200_003])
@pytest.mark.parametrize("kinds", [1, 70_000])
def test_block_decodes_from_each_checkpoint_and_compresses_near_entropy(count, kinds):
    ids = (np.random.default_rng(count).zipf(1.3, count) % kinds).astype(ID_TYPE)
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    stream, checkpoints = table.encode(ids)
    assert sum(checkpoint["count"] for checkpoint in checkpoints) == count
    for checkpoint in reversed(checkpoints):
        assert (
            table.decode(stream, checkpoint)
            == ids[checkpoint["first"] :][: checkpoint["count"]]
        ).all()
    assert 8 * len(stream) <= 1.01 * -np.log2(counts[ids] / count).sum()


def test_rejects_corrupt_blocks_and_unknown_token_ids():
    ids = np.random.default_rng(0).integers(100, size=5_000)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=101))
    stream, checkpoints = table.encode(ids)
    # Simulate corruption with a single bit flip and a truncated stream.
    for corrupt_stream in (
        stream[:40] + bytes([stream[40] ^ 16]) + stream[41:],
        stream[:101],
    ):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_stream, checkpoints[0])
    with pytest.raises(ValueError, match="missing from the frequency table"):
        table.encode(np.array([100]))


def test_token_files_round_trip_ordered_documents_and_spans(
    spark, as_if_large, tmp_path
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((7 * seed % 101, generate_text(seed, seed)) for seed in range(101)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_frame(spark, rows),
        output_dir,
        get_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
    )
    files = TokenFiles(spark, output_dir)

    starts, doc_ids, lengths, blobs = zip(
        *collect_sorted_rows(files.documents(), "start", "doc_id", "n_tokens", "ids")
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sort_rows(
        zip(doc_ids, (np.frombuffer(blob, ID_TYPE).tolist() for blob in blobs))
    ) == sort_rows(expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [*starts, files.n_tokens] == [
        0,
        *accumulate(lengths),
    ] and files.blocks.count() > 1

    start, stop = 1_234, files.n_tokens - 5_678
    assert (
        b"".join(blob for _, blob in collect_sorted_rows(files.span(start, stop)))
        == b"".join(blobs)[4 * start : 4 * stop]
    )


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        make_frame(spark, []),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER_FILENAME),
        2,
    )
    files = write_token_files(*args)
    assert files.n_tokens == 0 and collect_sorted_rows(files.documents()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
