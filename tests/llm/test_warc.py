import gzip
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strongroom.definitions import load_sql_definition
from strongroom.llm.jobs import archived_pages
from strongroom.llm.warc_files import parse_archive, read_archives, write_archives
from strongroom.llm.warc_revisits import (
    deduplicate_captures,
    deduplicate_archives,
    pages_to_captures,
    resolve_revisits,
)
from tests.llm.support import (
    PAGE_COLUMNS,
    to_multiset,
    run_sql,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, make_df

# Synthetic page content that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"

EDGE_CASE_PAGES = [
    (5, "https://a.example/five", WARC_LIKE_PAYLOAD),
    (2, "https://a.example/two words\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (None, "https://a.example/none", WARC_LIKE_PAYLOAD),
    (7, None, "x" * 100),
    (7, None, "x" * 100),
    (8, "https://a.example/small", "x" * 99),
    (8, "https://a.example/small", "x" * 99),
    (9, "https://a.example/null", None),
    (10, "https://a.example/empty", ""),
    (11, "https://a.example/long", "long " * 3_500_000),
]


def archive(spark, rows, output_dir, day=1):
    pages_df = with_conflicting_columns(make_df(spark, rows, **PAGE_COLUMNS))
    write_archives(
        deduplicate_captures(
            pages_to_captures(pages_df, datetime(2025, 1, day, tzinfo=UTC))
        ),
        str(output_dir),
    )
    return read_archives(spark, str(output_dir))


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES[:-1], []], ids=["odd", "empty"])
def test_job_matches_sql_definition(spark_at_scale, tmp_path, rows):
    pages = make_arrow_table(rows, PAGE_COLUMNS)
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = run_sql(load_sql_definition("archived_pages"), pages=pages)
    assert_same_rows(archived_pages(spark_at_scale, str(tmp_path)), expected)


def test_round_trip_through_standard_warc_files(spark, tmp_path):
    archived_df = archive(spark, EDGE_CASE_PAGES, tmp_path / "crawl")
    expected = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert to_multiset(resolve_revisits(archived_df), "page_id", "payload") == expected

    records_by_id = {
        row.record_id: row for row in archived_df.drop("payload").collect()
    }
    assert len(records_by_id) == len(EDGE_CASE_PAGES)
    revisits = [row for row in records_by_id.values() if row.record_type == "revisit"]
    originals = [records_by_id[row.refers_to_id] for row in revisits]
    assert {(r.page_id, o.page_id) for r, o in zip(revisits, originals)} == {
        (5, 2),
        (None, 2),
        (7, 7),
    }
    assert [(r.refers_to_url, r.refers_to_date) for r in revisits] == [
        (o.url, o.date) for o in originals
    ]

    file_contents = (
        path.read_bytes() for path in Path(tmp_path, "crawl").glob("*.warc.gz")
    )
    members = [
        member
        for content in file_contents
        for member in iter_gzip_members(content)
        if member
    ]
    assert len(members) == len(EDGE_CASE_PAGES)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert sum(WARC_LIKE_PAYLOAD.encode() in member for member in members) == 1


def test_merging_crawls_deduplicates_payloads(spark, tmp_path):
    archive(
        spark,
        [(3, "https://a.example/3", WARC_LIKE_PAYLOAD), (4, None, WARC_LIKE_PAYLOAD)],
        tmp_path / "crawl-1",
    )
    archive(
        spark,
        [(1, "https://a.example/1", WARC_LIKE_PAYLOAD)],
        tmp_path / "crawl-2",
        day=2,
    )
    deduplicate_archives(spark, f"{tmp_path}/crawl-*", f"{tmp_path}/merged")
    merged_df = resolve_revisits(read_archives(spark, f"{tmp_path}/merged"))
    assert set(
        to_multiset(merged_df, "page_id", "record_type", "refers_to", "date")
    ) == {
        (1, "response", None, "2025-01-02T00:00:00Z"),
        (3, "revisit", 1, "2025-01-01T00:00:00Z"),
        (4, "revisit", 1, "2025-01-01T00:00:00Z"),
    }


def test_parses_third_party_archives_and_raises_on_corrupt_input():
    uncompressed = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: one\r\n\ttwo\r\n"
        b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    )
    for content in (uncompressed, gzip.compress(uncompressed)):
        assert [(r["url"], r["payload"]) for r in parse_archive(content)] == [
            ("one two", b"body")
        ]
    with pytest.raises(ValueError, match="ends within"):
        list(parse_archive(uncompressed[:-7]))
    with pytest.raises(ValueError, match="expected a WARC record"):
        list(parse_archive(b"<html>"))
