from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    read_document_rows,
)
from tests.support import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.corpus import resolve_tokenizer_path
from tillroll.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_documents,
    assign_to_sequences,
    plan_sequences,
)
from tillroll.llm.word_encoder import WordEncoder

LENGTH_COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


def reference_pieces(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def assert_contiguous(assignments: pd.DataFrame, capacity: int) -> None:
    assignments = assignments.sort_values(["sequence_id", "offset"])
    end_offsets = assignments.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - assignments.length == assignments.offset
    ).all() and end_offsets.max() <= capacity
    assert list(assignments.sequence_id.unique()) == list(
        range(assignments.sequence_id.nunique())
    )


def test_query_packs_all_tokens_with_minimal_padding(spark, medium_shop):
    assignments = queries.pack_corpus(spark, medium_shop)
    pieces = reference_pieces(
        read_document_rows(medium_shop), queries.PACKING_TOKENIZER, 2048
    )
    expected = [(*piece[:4], crc32(piece[4])) for piece in pieces]
    assert_same_rows(
        assignments.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        expected,
    )
    assignments = assignments.toPandas()
    assert_contiguous(assignments, 2048)
    assert assignments.sequence_id.nunique() <= assignments.length.sum() / 2048 + 2


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_through_sequences(spark, name):
    rows = EDGE_CASE_ROWS + make_document_rows(
        ["a few words"] * 90 + ["x<|endoftext|>y <|startoftext|>"]
    )
    assignments = assign_to_sequences(
        tokenize_and_split(
            create_documents_df(spark, rows), resolve_tokenizer_path(name), 1, 300
        ),
        300,
    )
    assert_contiguous(assignments.toPandas(), 300)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assignments, pad_id=7, capacity=300).collect()
    }
    unpacked_pieces = [
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id].ids[
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in assignments.collect()
    ]
    assert_same_rows(unpacked_pieces, reference_pieces(rows, name, 300))
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


@pytest.mark.parametrize("tokens", [228, 1100, 1800])
def test_equal_length_documents_are_split_to_reduce_padding(spark, tokens):
    rows = make_document_rows([" ".join(str(n % 7) for n in range(tokens - 1))] * 300)
    assignments = pack_documents(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        1,
    ).toPandas()
    assert_contiguous(assignments, 2048)
    assert assignments.sequence_id.nunique() <= 1.01 * 300 * tokens / 2048 + 1
    (unsplit_piece,) = reference_pieces(rows[:1], queries.PACKING_TOKENIZER, 2048)
    assert (
        assignments.sort_values("start").groupby("doc_id").ids.agg(b"".join).tolist()
        == [unsplit_piece[-1]] * 300
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[WordEncoder, Tokenizer]:
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return WordEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text("aAsßÉÿ×.,' \n\x1c\xa0\u0301İΣ1</w>", max_size=60) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS, st.integers(0, 60))
def test_subset_sum_matches_brute_force_optimum(counts, capacity):
    choices = product(*(range(count + 1) for count in counts.values()))
    sums = [
        sum(length * copies for length, copies in zip(counts, choice))
        for choice in choices
    ]
    solution = solve_subset_sum(counts, capacity)
    assert solution <= Counter(counts) and sum(solution.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS, st.sampled_from([1, 10**9 + 7]))
def test_plan_uses_every_piece_once_and_has_bounded_size(counts, scale):
    counts, used_counts = {
        length: count * scale for length, count in counts.items()
    }, Counter()
    plan = list(plan_sequences(counts, 30))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        used_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert used_counts == counts and len(plan) <= 30


def test_handles_empty_table_and_rejects_oversized_pieces(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    assert (
        assign_to_sequences(
            tokenize_and_split(create_documents_df(spark, []), path, 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        assign_to_sequences(
            tokenize_and_split(
                create_documents_df(spark, make_document_rows(["one two three"])),
                path,
                1,
            ),
            capacity=2,
        )


def test_duplicate_pieces_are_ranked_across_partitions(spark):
    duplicates_df = spark.range(900).selectExpr(
        "7L AS doc_id", "0L AS start", "4L AS length"
    )
    assignments = (
        assign_to_sequences(duplicates_df, capacity=8)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(assignments.sequence_id * 8 + assignments.offset) == list(
        range(0, 3600, 4)
    )
    assert assignments.task.value_counts().max() < 450
