"""Tests for Hilbert curve ordering and sequence packing, which must not drop, duplicate or reorder tokens."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import tokenizing
from orderloom.llm.hilbert import hilbert_keys
from orderloom.llm.packing import assemble_sequences, pack_documents, tokenizer_path
from orderloom.llm.queries import END_ID, TOKENIZER, packed_pieces, read_table
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 300)
    tokenizer_json = tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.Encoder(tokenizer_json)
    punctuated_text = (
        "It's ΟΔΟΣ, x., 'S. a'. 12.5, <|ENDOFTEXT|>. ́a Word word, word. .,"
    )
    for texts in (
        [text or "" for _, text in EDGE_CASE_ROWS],
        [generate_prose(1), generate_prose(906)],
        [""],
        [generate_prose(2), punctuated_text, generate_prose(1)],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_packing_fills_sequences_and_preserves_every_document(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(doc_id % 3)) for doc_id in range(30)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path(TOKENIZER), END_ID, sequence_length=128
    )
    pieces = sorted(
        packed_df.toArrow().to_pylist(),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )

    position, reconstructed_docs = 0, []
    for piece in pieces:
        assert divmod(position, 128) == (piece["sequence_id"], piece["offset"])
        assert piece["offset"] + piece["length"] <= 128
        if piece["start"] == 0:
            reconstructed_docs.append([piece["doc_id"], piece["doc_tokens"]])
        assert piece["start"] == len(reconstructed_docs[-1]) - 2
        reconstructed_docs[-1] += np.frombuffer(piece["ids"], "<u4").tolist()
        position += piece["length"]
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER)))
    encoded_docs = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID])
        for doc_id, text in rows
    )
    assert Counter(map(tuple, reconstructed_docs)) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in encoded_docs
    )
    assert all(
        prev["hilbert_key"] <= curr["hilbert_key"] for prev, curr in pairwise(pieces)
    )

    sequences = sorted(
        collect_rows(
            assemble_sequences(packed_df, pad_id=7, sequence_length=128),
            "sequence_id",
            "ids",
        )
    )
    padding = (7).to_bytes(4, "little") * (-position % 128)
    assert (
        b"".join(ids for _, ids in sequences)
        == b"".join(piece["ids"] for piece in pieces) + padding
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_path(TOKENIZER), END_ID
    ).isEmpty()


def test_hilbert_order_clusters_documents_by_language(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    first_pieces_df = (
        packed_pieces(spark, sample_dir)
        .filter("start = 0")
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
    )
    languages = [
        language
        for *_, language in sorted(
            collect_rows(first_pieces_df, "sequence_id", "offset", "lang")
        )
    ]
    assert np.mean([prev == curr for prev, curr in pairwise(languages)]) > 0.75
