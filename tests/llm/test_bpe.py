"""Tests that BPE encoding matches tiktoken and round-trips through decoding."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.llm.bpe import decode, encode, encode_texts, replay_merges
from rillwork.llm.queries import token_round_trips
from rillwork.llm.vocabulary import DEFAULT_RANK_FILE, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r  　'stremvldaA10.=-é漢🙂«—、", max_size=40)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_token_ids_match_tiktoken_for_arbitrary_texts(vocabulary, library_ids, texts):
    token_ids, offsets = encode_texts(pa.array(texts, pa.string()), vocabulary)
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_every_character(vocabulary, library_ids):
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    # An apostrophe is grouped with a preceding symbol, but not with a letter or a number.
    texts = ["'s".join(characters[i::500]) for i in range(500)]
    token_ids, offsets = encode_texts(pa.array(texts), vocabulary)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert token_ids[start:end].tolist() == library_ids(text)


@pytest.mark.parametrize("name", [DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_replay_merges_rebuilds_every_token(name):
    vocabulary = Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], name)))
    _, token_ids = replay_merges(
        vocabulary.token_bytes, vocabulary.token_offsets, vocabulary
    )
    assert token_ids.tolist() == list(range(vocabulary.size))


@pytest.mark.parametrize("packed, block_bytes", [(False, 2**23), (True, 64)])
def test_edge_case_rows_round_trip(spark, vocabulary, library_ids, packed, block_bytes):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 60_000), "=" * 50_000]),
        (None, "a b"),
        (4, "one"),
    ]
    encoded_df = encode(
        with_conflicting_columns(make_corpus(spark, rows)),
        vocabulary,
        packed,
        block_bytes,
    )
    decoded_rows = decode(encoded_df, vocabulary).collect()
    assert len(decoded_rows) == len(rows)
    for (doc_id, text), row in zip(rows, decoded_rows):
        token_ids = (
            np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        )
        assert (row.doc_id, row.n_tokens, token_ids) == (
            doc_id,
            len(token_ids),
            library_ids(text),
        )
        assert row.decoded == (text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = [
        ([64],),
        ([],),
        (None,),
        ([64, None],),
        ([-1],),
        ([vocabulary.size],),
        ([65],),
    ]
    decoded_df = decode(table(spark, rows, "token_ids array<int>"), vocabulary).select(
        "decoded"
    )
    assert_rows(decoded_df.coalesce(1), [(b"a",), (b"",), *[(None,)] * 4, (b"b",)])
    packed_df = table(
        spark, [(b"@\0\0",), (b"@\0\0\0",), (b"\xff" * 4,), (None,)], "token_ids binary"
    )
    assert_rows(
        decode(packed_df.coalesce(1), vocabulary).select("decoded"),
        [(b"a",), *[(None,)] * 3],
    )


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert (
        decode(encode(make_corpus(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        Vocabulary([b"a", b"b", b"ab"])


def test_report_digests_match_tiktoken(spark, sample_dir, sample_texts, library_ids):
    def compute_digests(text):
        token_ids = np.array(library_ids(text), "<u4")
        return (
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows(token_round_trips(spark, sample_dir), expected)
