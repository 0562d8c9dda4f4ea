"""Near-duplicate document detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a bucket,
where they are compared using bit slicing. No match is missed and bucket sizes are not capped:
an oversized bucket is split into tiles of bounded size that together cover all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import comma_separated
from orderloom.llm.bit_slices import find_hamming_pairs
from orderloom.llm.cluster import (
    Batches,
    map_batches,
    run_boundaries,
    settle,
    materialize_with_cleanup,
)
from orderloom.llm.documents import DOCUMENT_KEY, prepare_documents
from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import (
    INPUT_PARTITION_ID,
    Lookup,
    sparse_join,
    look_up,
    bitmap_filter,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_SIDE = 8192

_HASHES_PER_BATCH = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text. Each bit is a strict majority vote of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle
    is treated as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return one row per input row with `doc_id`, its `fingerprint` as a signed integer, and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is
    the smallest ID in the connected component. It is null only if every ID in the component is null.
    Null and empty texts have fingerprint zero and are matched like any other. A tied vote leaves a bit
    unset. Duplicate rows get identical results, other columns are ignored, and an empty input produces
    no rows.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, tile_side)
    return members_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row from each of the `near_duplicate_groups`, choosing one with the smallest ID."""
    members_df = _assign_groups(docs, shingle_words, max_distance, TILE_SIDE)
    is_first = F.expr("id_key = first.id_key AND text_key = first.text_key AS is_first")
    duplicates_df = settle(
        members_df.groupBy(*DOCUMENT_KEY, is_first)
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    keyed_df = prepare_documents(docs).select(*DOCUMENT_KEY, "original")
    deduplicated_df = (
        sparse_join(keyed_df, duplicates_df, DOCUMENT_KEY)
        .filter("count IS NULL")
        .select("original")
    )
    tied_keys_df = duplicates_df.filter("is_first")
    if not tied_keys_df.isEmpty():
        tied_rows_df = bitmap_filter(keyed_df, Lookup(tied_keys_df, DOCUMENT_KEY)).join(
            tied_keys_df, DOCUMENT_KEY, "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            tied_rows_df.dropDuplicates(DOCUMENT_KEY).select("original")
        )
    return deduplicated_df.select("original.*")


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Build (node, neighbour) edges between the distinct values of `node`.

    The edges produce the same connected components as the full set of pairs within `max_distance`.
    """
    bucket_keys = comma_separated(
        f"xxhash64({index}, node & {mask}L)"
        for index, mask in enumerate(_bucket_masks(max_distance))
    )
    bucketed_df = fingerprints_df.selectExpr(
        "node", f"explode(array({bucket_keys})) AS bucket"
    )
    oversized_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.expr(f"ceil(count(*) / {tile_side}) AS strips"))
        .filter("strips > 1")
    )
    bucketed_df = look_up(
        bucketed_df,
        Lookup(settle(oversized_df), ["bucket"], "left"),
        spread_by=["node"],
    )
    replicated_df = bucketed_df.selectExpr(
        "node",
        "bucket",
        "pmod(xxhash64(node), coalesce(strips, 1)) AS own",
        "explode(sequence(0L, coalesce(strips, 1) - 1)) AS other",
    )
    # A tile compares one strip (hash partition) of a bucket with itself (side 0) or with another (sides 1 and 2).
    tiles_df = replicated_df.selectExpr(
        "shiftleft(xxhash64(bucket, least(own, other), greatest(own, other)), 1) | int(own <> other) AS tile",
        "CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END AS side",
        "node",
    )
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    return map_batches(
        sorted_df,
        partial(_link_tiles, radius=max_distance),
        "node long, neighbour long",
    ).distinct()


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each row's fingerprint and a `first` struct with the key and ID of its group's canonical document."""
    texts_df = prepare_documents(docs).select("doc_id", *DOCUMENT_KEY, "text")
    schema = "doc_id long, id_key long, text_key long, fingerprint long"
    fingerprints_df = settle(
        map_batches(
            texts_df, partial(_add_fingerprints, shingle_words=shingle_words), schema
        )
    )

    def find_canonical_docs() -> DataFrame:
        first_doc = F.expr("min(struct(id_key, text_key, doc_id)) AS first")
        nodes_df = settle(
            fingerprints_df.groupBy(F.col("fingerprint").alias("node")).agg(first_doc)
        )
        components_df = settle(
            find_connected_components(
                nodes_df, build_similarity_edges(nodes_df, max_distance, tile_side)
            )
        )
        canonical_df = components_df.groupBy("component").agg(
            F.min("first").alias("first")
        )
        resolved_df = look_up(
            components_df.drop("first"),
            Lookup(canonical_df, ["component"]),
            spread_by=["node"],
        )
        return resolved_df.selectExpr("node AS fingerprint", "first")

    groups_df = materialize_with_cleanup(docs.sparkSession, find_canonical_docs)
    return look_up(
        fingerprints_df,
        Lookup(groups_df, ["fingerprint"]),
        spread_by=[*DOCUMENT_KEY, INPUT_PARTITION_ID],
    )


def _add_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = np.fromiter(
            (fingerprint(text.as_py(), shingle_words) for text in texts),
            dtype=np.uint64,
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _bucket_masks(max_distance: int) -> list[int]:
    """Split the 64 bits into `max_distance` + 2 blocks and return a signed bitmask for each pair of blocks.

    Any two fingerprints within `max_distance` match on at least two blocks.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must lie between 0 and 62.")
    num_blocks = max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (left + right + 2**63) % 2**64 - 2**63
        for left, right in combinations(block_masks, 2)
    ]


def _iter_complete_tiles(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the rows as arrays of shape (columns, rows), splitting only at tile boundaries."""
    buffer = np.empty((3, 0), dtype=np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                buffer,
                np.array(
                    [column.to_numpy() for column in batch.columns], dtype=np.int64
                ),
            ]
        )
        complete_tiles, buffer = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_tiles
    yield buffer


def _link_tiles(batches: Batches, radius: int) -> Batches:
    """Emit an edge between each fingerprint and its cluster's root within the tile, instead of listing all pairs."""
    for tiles, sides, nodes in _iter_complete_tiles(batches):
        bounds = run_boundaries(tiles)
        indices = np.arange(len(nodes))
        ends = np.repeat(bounds[1:], np.diff(bounds))
        second_side_starts = np.searchsorted(3 * ends + sides, 3 * ends + 2)
        starts = np.choose(sides, [indices + 1, second_side_starts, ends])
        roots = indices.copy()
        for left, right in find_hamming_pairs(
            nodes.view(np.uint64), starts, ends, radius
        ):
            roots = _union_pairs(roots, left, right)
        is_non_root = roots != indices
        edges = np.sort([nodes[is_non_root], nodes[roots[is_non_root]]], axis=0)
        yield pa.record_batch({"node": edges[1], "neighbour": edges[0]})


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given index pairs and return the union-find forest with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
