"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from duebook.llm.chunks import ChunkEncoder
from duebook.llm.perfect_hash import PerfectHash
from duebook.llm.ragged import Ragged
from tests.llm.corpus import (
    documents,
    generate_long_text,
    read_rows,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

EDGE_CASE_CHARS = " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'stdl aéàß1²!.日🙂\u0301"


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=6))
def test_chunking_and_caching_preserve_token_ids(vocabulary, expected_ids, texts):
    encoder = ChunkEncoder(vocabulary.encode, capacity=8)
    for start in range(3):
        ids = encoder.encode(pa.array(texts, pa.string())[start:])
        assert [row.tolist() for row in ids] == list(map(expected_ids, texts[start:]))


@settings(deadline=None, database=None)
@given(keys=st.lists(st.binary(max_size=3), min_size=1, max_size=40, unique=True))
def test_perfect_hash_is_minimal_and_detects_unknown_keys(keys):
    perfect_hash = PerfectHash(keys, range(len(keys)))
    key_array = pa.array(keys, pa.binary())
    assert (
        sorted(perfect_hash.slots(key_array))
        == perfect_hash.find(key_array).tolist()
        == list(range(len(keys)))
    )
    assert (perfect_hash.find(pa.array([key + b"more" for key in keys])) == -1).all()


def test_rank_ties_merge_leftmost_and_exact_vocabulary_match_takes_precedence():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    ids = Vocabulary(ranks).encode(pa.array(["aaa", "xyz", "xyzx"]))
    assert [row.tolist() for row in ids] == [[256, 97], [257], [120, 121, 122, 120]]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = with_edge_case_rows(
        ["Hello, world", generate_long_text(), "ab" * 20_000, " " * 5_000 + "x"]
    )
    encoded = encode_texts(documents(spark, rows), vocabulary)
    assert_same_rows(
        encoded.collect(), [(doc_id, expected_ids(text or "")) for doc_id, text in rows]
    )
    decoded = decode_ids(encoded, vocabulary).collect()
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_handles_null_and_empty_input_and_rejects_unknown_ids(spark, vocabulary):
    null_ids = table(
        spark, {"doc_id": pa.int64(), "ids": pa.list_(pa.int32())}, [(1, None)]
    )
    assert decode_ids(null_ids, vocabulary).collect() == [(1, b"")]
    assert encode_texts(documents(spark, []), vocabulary, decode=True).collect() == []
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(Ragged.from_lists([[-1]]))


def test_round_trip_query_matches_tiktoken_on_sample_corpus(
    spark, data_root, expected_ids
):
    expected = []
    for doc_id, text in read_rows(
        data_dir := data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, str(data_dir)).collect(), expected)
