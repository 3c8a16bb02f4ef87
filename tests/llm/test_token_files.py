"""Tests for range coder round trips and compression, and token files against `tokenizers`."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm import queries
from duebook.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from duebook.llm.token_files import TextTokenizer, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    read_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return TextTokenizer(queries.get_tokenizer_path("byte_bpe_50k.json"))


def bits_per_id(ids, vocabulary_size):
    block = encode_block(ids, vocabulary_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, database=None, max_examples=20)
@given(
    n_ids=st.sampled_from([1, 2, 511, 513, 3000]),
    vocabulary_size=st.sampled_from([1, 2, 300, 65_536, MAX_VOCABULARY]),
    seed=st.integers(0, 99),
)
def test_block_round_trip_is_lossless(n_ids, vocabulary_size, seed):
    ids = -np.random.default_rng(seed).zipf(1.3, n_ids) % vocabulary_size
    bits_per_id(ids, vocabulary_size)


def test_each_context_order_improves_compression():
    rng, n_ids = np.random.default_rng(1), 300_000
    assert bits_per_id(rng.choice(rng.integers(50_000, size=16), n_ids), 50_000) < 4.5
    assert bits_per_id(np.resize(rng.permutation(1000), n_ids), 1000) < 1
    # Each ID has about 16 successors, but a pair of IDs almost always determines the next one.
    assert bits_per_id(np.resize(rng.integers(256, size=4001), n_ids), 256) < 2


def test_detects_truncation_or_corruption_at_any_byte():
    block = encode_block(np.arange(20), 100)
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    text_tokenizer = TextTokenizer(queries.get_tokenizer_path(name))
    for _ in range(2):
        assert [
            row.tolist() for row in text_tokenizer.encode(pa.array(texts))
        ] == reference_token_ids(name, texts)


def test_edge_case_rows_round_trip_in_order_across_blocks_and_shards(
    spark, tmp_path, tokenizer
):
    rows = with_edge_case_rows(
        ["first", generate_long_text(5000), *(f"text number {n}" for n in range(40))]
    )
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer, 7, shards=3, block_ids=30
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in rows[:-2]),
    ]
    expected = zip(
        rows, reference_token_ids("byte_bpe_50k.json", [text for _, text in rows])
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [(doc_id, [*ids, 7]) for (doc_id, _), ids in expected],
    )


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), tokenizer, 0)


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.001"
    doc_ids, texts = zip(*sorted(read_rows(data_dir, "documents", "doc_id", "text")))
    ids_with_eos = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids("byte_bpe_50k.json", texts)
    ]
    start_offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        doc_ids, start_offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos)
    )
    assert_same_rows(queries.token_file_index(spark, str(data_dir)).collect(), expected)
