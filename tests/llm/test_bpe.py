import random
from hashlib import sha256
from itertools import islice, repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_document_rows
from tests.support import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.bpe import BpeCodec, decode_documents, encode_documents
from tillroll.llm.corpus import resolve_tokenizer_path

FRAGMENTS = [
    *"'slre a!1é漢\n\x1c\xa0\u0558",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|end",
    "=" * 70,
    "ab" * 400,
    " " * 700,
]


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_query_matches_reference_tokenizer(spark, small_shop, library):
    expected = []
    for doc_id, text, *_ in read_document_rows(small_shop):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.round_trip_corpus(spark, small_shop), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12),
    st.sampled_from([1, 2, 3, 7, 500]),
)
def test_token_ids_are_independent_of_chunk_boundaries(
    codec, library, fragments, chunk_size
):
    text = "".join(fragments)
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    assert b"".join(codec.encode_stream(chunks)) == pack_token_ids(
        library.encode(text).ids
    )


def test_unicode_character_classes_match_reference_tokenizer(codec, library):
    text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(0, 0x34000, 3)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert codec.encode_all([text]) == [pack_token_ids(library.encode(text).ids)]


def test_very_long_word_is_encoded_with_bounded_buffering(codec):
    chunks = repeat("abracadabra" * 10, 10**9)
    emitted = codec.decode_all([b"".join(islice(codec.encode_stream(chunks), 200))])[0]
    consumed = (10**9 - chunks.__length_hint__()) * 110
    assert (
        consumed > 10 * codec.lookahead
        and consumed - len(emitted) < 2 * codec.lookahead + 20
    )


def test_lookahead_covers_merges_cascading_across_a_word():
    letters = [bytes([byte]) for byte in b"abcdefghijklmnopqrstuvwxyz"]
    merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(left + right for left, right in merges),
    ]
    chain_codec = BpeCodec({token: id_ for id_, token in enumerate(tokens)}, merges, {})
    assert chain_codec.lookahead == 25
    lengths = random.Random(0).choices(range(2, 27), k=200)
    runs = [b"".join(letters[:length]) for length in lengths]
    right_aligned_pairs = [
        run[max(end - 2, 0) : end]
        for run in runs
        for end in range(len(run), 0, -2)[::-1]
    ]
    expected = pack_token_ids(list(map(tokens.index, right_aligned_pairs)))
    assert b"".join(chain_codec.encode_stream(b"".join(runs).decode())) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50300), max_size=20))
def test_decode_stream_handles_split_and_invalid_utf8(codec, library, ids):
    assert "".join(
        codec.decode_stream(pack_token_ids([id_]) for id_ in ids)
    ) == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, codec, library):
    encoded_df = encode_documents(create_documents_df(spark, EDGE_CASE_ROWS), codec)
    expected = [(row[0], library.encode(row[1] or "").ids) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        encoded_df,
        [(doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected],
    )
    assert_same_rows(
        decode_documents(encoded_df, codec),
        [(row[0], row[1] or "") for row in EDGE_CASE_ROWS],
    )
    assert encode_documents(create_documents_df(spark, []), codec).collect() == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BpeCodec.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
