"""Test that backtracking BPE matches the merge-based reference encoder and round-trips text."""

import base64
import hashlib
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import queries
from lanewise.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from lanewise.llm.splitting import PreTokenizer
from tests.llm.support import documents, random_text
from tests.support.records import read_stored_rows


def make_reference_encoder(ranks):
    vocabulary = {"mergeable_ranks": ranks, "special_tokens": {}}
    encoding = tiktoken.Encoding("merging", pat_str=SPLIT_PATTERN, **vocabulary)
    return encoding.encode_ordinary


def load_encoders(file_name):
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return Tokenizer.load(path), make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def standard():
    return load_encoders(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def multilingual():
    return load_encoders("byte_bpe_multi_50k.tiktoken")


@settings(deadline=None, database=None)
@given(
    st.text(
        st.characters(codec="utf-8") | st.sampled_from(" \n'stheing語🙂\u2028\u3000")
    )
)
def test_encoding_matches_reference_for_any_text(standard, multilingual, text):
    for tokenizer, reference_encode in (standard, multilingual):
        ids = tokenizer.encode(pa.array([text]))

        assert ids.to_pylist() == [reference_encode(text)]
        assert tokenizer.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_reference_for_all_code_points(kind):
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    ranks = {bytes([value]): value for value in range(256)}
    reference = tiktoken.Encoding(
        "sieve", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )

    pieces = PreTokenizer(kind).pieces(all_chars)

    assert not set(pieces) ^ set(bytes(reference.encode_ordinary(all_chars)).decode())


def test_letters_newer_than_unicode_16_are_not_word_characters(standard):
    tokenizer, reference_encode = standard
    text = "a\u088f's \U000323b0'll 1\U00011de0'd"

    ids = tokenizer.encode(pa.array([text]))

    assert ids.to_pylist() == [reference_encode(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


def test_pattern_with_capture_groups_returns_full_matches():
    assert PreTokenizer(r"'(s|t)|( ?)\w+").pieces("it's so") == ["it", "'s", " so"]


@pytest.mark.parametrize("seed", range(20))
def test_supports_arbitrary_merge_rank_order(seed):
    rng = random.Random(seed)
    ngrams = [
        bytes(ngram)
        for length in (2, 3, 4, 5)
        for ngram in product(b"ab", repeat=length)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(ngrams, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100)]

    ids = Tokenizer(ranks).encode(pa.array(texts))

    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_round_trips_edge_case_and_long_texts(spark, standard):
    tokenizer, reference_encode = standard
    long_word = random_text(1, 5000).replace(" ", "")
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5000 + "x",
        long_word,
        "it's",
        "it's",
    ]
    rows = [(None if text == "it's" else 1, text) for text in texts]

    encoded_df = encode_texts(
        documents(spark, rows), tokenizer, keep=["doc_id", "token_ids"]
    )

    assert encoded_df.collect() == [
        (doc_id, reference_encode(text or "")) for doc_id, text in rows
    ]
    decoded = decode_tokens(encoded_df, tokenizer).collect()
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]


def test_sample_document_digests_match_reference(spark, sample_dir, standard):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        ids = standard[1](row["text"])
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (row["doc_id"], len(ids), digest(serialized_ids), digest(row["text"]))
        )

    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_lists_with_unknown_ids_decode_to_null(standard):
    ids = pa.array(
        [[64, 65], None, [64, None], [-1], [50256], [10**9], []], pa.list_(pa.int32())
    )

    assert standard[0].decode(ids).to_pylist() == [
        b"ab",
        None,
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_input_returns_no_rows(spark, standard):
    assert encode_texts(documents(spark, []), standard[0]).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
