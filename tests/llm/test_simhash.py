"""Tests for SimHash fingerprints, bit-sliced search and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderloom.llm.bit_slices import find_hamming_pairs
from orderloom.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_prose,
    words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(count)
    )
    return list(
        {
            to_signed_int64(rng.choice([*centres, *centres[-1:] * 10]) ^ mask)
            for mask in flip_masks
        }
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_groups(nodes) -> dict[int, frozenset]:
    return find_connected_components(
        nodes, (pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 4)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 40])
def test_bit_sliced_search_matches_brute_force_in_each_range(radius):
    fingerprints = generate_clustered_fingerprints(400)
    starts, ends = np.sort(
        np.random.RandomState(radius).randint(
            0, len(fingerprints) + 1, (2, len(fingerprints))
        ),
        axis=0,
    )
    batches = find_hamming_pairs(
        np.array(fingerprints).view(np.uint64), starts, ends, radius
    )
    candidate_pairs = (
        (i, j) for i in range(len(fingerprints)) for j in range(starts[i], ends[i])
    )
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize("tile_side", [5, 10_000])
def test_connected_components_are_independent_of_tile_size(
    spark, as_if_large, tile_side
):
    nodes = generate_clustered_fingerprints(600)
    edges = collect_rows(
        build_similarity_edges(
            spark.createDataFrame(pa.table({"node": nodes})), 4, tile_side
        )
    )
    assert find_connected_components(nodes, edges) == find_near_duplicate_groups(nodes)


def test_groups_use_min_doc_id_and_deduplicate_to_one_row(spark, as_if_large):
    base_tokens = words(generate_prose(1, 600))
    variants = [
        " ".join(base_tokens[:i] + base_tokens[i + 1 :]).upper()
        for i in range(0, 600, 30)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*variants, "one two", "ONE  two", "a b c d e"]),
        (None, variants[3]),
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = find_near_duplicate_groups(set(fingerprints))

    def get_min_doc_id(group: frozenset) -> int | None:
        return min(
            (
                row[0]
                for row, fingerprint in zip(rows, fingerprints)
                if fingerprint in group and row[0] is not None
            ),
            default=None,
        )

    docs_df = documents(spark, rows)
    expected = [
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert max(map(len, groups.values())) > 3
    assert_rows(
        near_duplicate_groups(docs_df), "doc_id fingerprint component_id", *expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df,
        "doc_id",
        *((get_min_doc_id(group),) for group in set(groups.values())),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
