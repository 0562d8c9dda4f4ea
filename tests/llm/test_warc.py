"""Round-trip tests for WARC archives. Malformed records are corrupted on purpose."""

from __future__ import annotations

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.defaults import BATCH_TIME
from orderloom.llm.queries import archived_pages
from orderloom.llm.warc import ArchiveLayout, read_warc, write_warc
from orderloom.llm.warc_format import chunked, serialize_record, decode_chunked
from orderloom.statements import statement
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import pages, generate_prose


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunked(chunked(payload, chunk_size)) == payload


@pytest.mark.parametrize(
    "body, payload",
    [
        (b"A;name=value\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n", b"0123456789"),
        (b"2\nab\n0\n\n", b"ab"),
        (b"5\r\nab\r\n0\r\n", None),
        (b"2\r\nab\r\n", None),
        (b"zz\r\n", None),
    ],
)
def test_decode_chunked_skips_extensions_and_trailers_and_rejects_invalid_framing(
    body, payload
):
    assert decode_chunked(body) == payload


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    special_text = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00" * 9
    long_text = generate_prose(1, 30_000)
    rows = [
        (1, "http://example.test/a b\r\n", None),
        (2, None, ""),
        (3, "c", long_text),
        (3, "c", long_text),
        (6, "d", special_text),
        (5, "e", special_text),
        (None, "f", special_text),
        (7, "g", "x" * 99),
        (8, "h", "x" * 99),
    ]
    write_warc(
        pages(spark, rows),
        str(tmp_path / "out"),
        BATCH_TIME,
        ArchiveLayout(segment_bytes=150, chunk_bytes=37),
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert_rows(
        records_df,
        "url record_type payload problem",
        ("http://example.test/a%20b%0D%0A", "response", b"", None),
        ("about:blank", "response", b"", None),
        *[("c", "response", long_text.encode(), None)] * 2,
        ("d", "revisit", b"", None),
        ("e", "response", special_text.encode(), None),
        ("f", "revisit", b"", None),
        *[(url, "response", b"x" * 99, None) for url in "gh"],
    )
    original_record_ids = collect_rows(
        records_df.filter("url IN ('d', 'e', 'f')").selectExpr(
            "coalesce(refers_to, record_id)"
        )
    )
    assert len(original_record_ids) == 1

    for archive in (tmp_path / "out").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )


def test_reassembles_segments_across_files_and_reports_each_error(spark, tmp_path):
    def make_segment(
        origin_id: str, number: int, block: bytes, total_length: int | None = None
    ) -> bytes:
        headers = (
            {"WARC-Record-ID": origin_id}
            if number == 1
            else {"WARC-Record-ID": "x", "WARC-Segment-Origin-ID": origin_id}
        )
        return serialize_record(
            headers
            | {
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": total_length,
            },
            block,
        )

    valid_segments = [
        make_segment(
            "sound", number, bytes([96 + number]), 12 if number == 12 else None
        )
        for number in range(1, 13)
    ]
    invalid_segments = [
        *(make_segment("gap", 1, b"a"), make_segment("gap", 3, b"c", 3)),
        *(make_segment("short", 1, b"a"), make_segment("short", 2, b"b", 5)),
        *(
            make_segment("split", 1, b"a"),
            make_segment("split", 2, b"b", 2),
            make_segment("split", 2, b"B", 2),
        ),
        *(make_segment("endless", 1, b"a"), make_segment("headless", 2, b"b", 2)),
    ]
    truncated_record = serialize_record({"WARC-Record-ID": "cut"}, b"0123456789")[:-9]
    (tmp_path / "one.warc").write_bytes(
        b"".join(
            [*valid_segments[::-2], b"noise\r\n", *invalid_segments, truncated_record]
        )
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(b"".join([*valid_segments[::2], valid_segments[3]]))
    )
    assert_rows(
        read_warc(spark, str(tmp_path)),
        "record_id payload problem",
        ("sound", b"abcdefghijkl", None),
        *[
            (origin_id, None, "missing_segment")
            for origin_id in ("gap", "endless", "headless")
        ],
        ("short", None, "wrong_total_length"),
        ("split", None, "conflicting_segments"),
        ("cut", None, "truncated"),
        (None, None, "not_a_record"),
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"), BATCH_TIME)
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()


def test_archived_sample_pages_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(
        archived_pages(spark, folder),
        statement("archived_pages"),
        folder,
        ["segments", "problem"],
    )
