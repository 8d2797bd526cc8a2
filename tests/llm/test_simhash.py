import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    make_document_rows,
    read_document_rows,
    words_in,
)
from tests.support import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.components import connected_components
from tillroll.llm.popcount_grid import (
    GridSettings,
    embed_popcounts,
    find_spanning_edges,
)
from tillroll.llm.simhash import drop_near_duplicates, near_duplicate_components
from tillroll.operators.shaping import create_local_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = words_in((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return int(np.uint64(bits).view(np.int64))


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints: dict, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_query_matches_brute_force_comparison(spark, medium_shop):
    fingerprints = {
        row[0]: reference_simhash(row[1]) for row in read_document_rows(medium_shop)
    }
    roots = reference_components(fingerprints, find_close_pairs(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    ]
    assert_same_rows(queries.find_near_duplicates(spark, medium_shop), expected)


def test_near_duplicates_are_clustered_transitively(spark):
    words = prose(3, 1500).split()
    rows = make_document_rows(
        " ".join(words[start : start + 600]) for start in range(0, 900, 4)
    )
    fingerprints = {row[0]: reference_simhash(row[1]) for row in rows}
    roots = reference_components(fingerprints, find_close_pairs(fingerprints))
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, rows)).drop("fingerprint"),
        roots.items(),
    )


@pytest.mark.parametrize("segment_bits", [1, 2, 4, 8])
def test_embedding_encodes_popcount_of_each_segment(spark, segment_bits):
    values = [
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(50)),
    ]
    df = create_local_dataframe(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    offsets = range(0, 64, segment_bits)
    mask = 2**segment_bits - 1
    expected = [
        sum(
            2 ** (value >> offset & mask).bit_count() - 1 << offset
            for offset in offsets
        )
        for value in values
    ]
    assert_same_rows(
        df.select(embed_popcounts(col("fingerprint"), segment_bits)),
        [(to_signed_int64(point),) for point in expected],
    )


@pytest.mark.parametrize(
    "settings",
    [
        GridSettings(),
        GridSettings(cell_size=60),
        GridSettings(5, segment_bits=8),
        GridSettings(1, cell_size=1),
    ],
    ids=["default", "crowded cells", "wide segments", "walls run out"],
)
def test_spanning_edges_preserve_connected_components(spark, settings):
    rng = random.Random(1)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(900):
        base_value = rng.choice([values[5], rng.choice(values)])
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {to_signed_int64(value): value for value in values}
    edges = find_spanning_edges(
        create_local_dataframe(
            spark, [(key,) for key in fingerprints], "fingerprint long"
        ),
        settings,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, settings.max_distance)
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_edge_case_rows(spark):
    expected = [
        (
            row[0],
            to_signed_int64(reference_simhash(row[1])),
            row[0] if words_in(row[1]) else 900,
        )
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, EDGE_CASE_ROWS)), expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = prose(1, 3000)
    duplicates = make_document_rows(
        [original + " edited", original, original.upper(), *[original] * 30]
    )
    expected = [
        duplicates[0],
        *{row for row in EDGE_CASE_ROWS if words_in(row[1]) or row[0] == 900},
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, duplicates + EDGE_CASE_ROWS)),
        create_documents_df(spark, expected),
    )


def test_empty_table(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).count() == 0
