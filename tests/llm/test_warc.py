import gzip
import hashlib
import zlib
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from stridebook.errors import InputError
from stridebook.llm import warc
from stridebook.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.llm.corpus import PAGE_SCHEMA, create_df, generate_text, write_parquet
from tests.support import collect_by_key, normalise_rows, collect_sorted_rows

HTML = [
    None,
    "",
    "x" * 999,
    "x" * 1000,
    "é" * 500,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀",
    generate_text(1, 400_000),
]
URLS = [None, "", "http://a.test/\r\nWARC-Type: revisit", "http://é.test/ a"]
EDGE_CASE_PAGES = [(i - 5, URLS[i % 4], HTML[i % 7]) for i in range(21)]


def make_third_party_record(record_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nX-Note: folded\r\n\tline\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pages", ["sample", "odd", "none"])
def test_archived_pages_match_reference_sql(
    spark, as_on_a_cluster, sample_data, tmp_path, pages
):
    folder = sample_data / "sf0.01" if pages == "sample" else tmp_path
    if pages != "sample":
        write_parquet(
            folder, "pages", EDGE_CASE_PAGES if pages == "odd" else [], PAGE_SCHEMA
        )
    connection = duckdb.connect()
    connection.read_parquet(str(folder / "pages.parquet")).create_view("pages")
    assert collect_sorted_rows(archived_pages(spark, str(folder))) == normalise_rows(
        connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    )


def test_duplicate_rows_are_all_written_and_null_id_ranks_lowest(spark, tmp_path):
    write_parquet(
        tmp_path,
        "pages",
        [(page_id, "u", "x" * 1000) for page_id in (3, 3, 2, 2, None)],
        PAGE_SCHEMA,
    )
    expected = [(3, "response", None), (2, "revisit", 3)] * 2 + [(None, "revisit", 3)]
    assert collect_sorted_rows(
        archived_pages(spark, str(tmp_path)), "page_id", "record_type", "refers_to"
    ) == normalise_rows(expected)


def test_normalise_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    source_dir = tmp_path / "one stream"
    seekable_dir = tmp_path / "100% seekable"
    warc.write_archives(
        create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(1),
        str(source_dir),
        datetime(2026, 1, 1),
    )
    report_df = warc.normalise_archives(spark, str(source_dir), str(seekable_dir))
    (source,), (archive,) = (
        [path.read_bytes() for path in folder.glob("*.warc.gz")]
        for folder in (source_dir, seekable_dir)
    )
    index_df = warc.read_index(spark, str(seekable_dir))
    members = [
        gzip.decompress(archive[row.offset : row.offset + row.length])
        for row in index_df.orderBy("offset").collect()
    ]

    assert collect_sorted_rows(report_df, "records", "error") == [(22, None)]
    assert b"".join(members) == zlib.decompress(source, 31) == gzip.decompress(archive)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.count(b"\r\nWARC-Type:") == 1
        for member in members
    )

    responses = warc.read_records(index_df.filter("record_type = 'response'")).collect()
    html = {page_id: (text or "").encode() for page_id, _, text in EDGE_CASE_PAGES}
    assert len(responses) == 15
    assert all(
        (row.payload, row.payload_digest)
        == (html[row.page_id], hashlib.sha1(html[row.page_id]).hexdigest())
        for row in responses
    )


def test_write_scans_pages_twice_and_balances_skewed_payloads_across_files(
    spark, as_on_a_cluster, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    pages_df = create_df(
        spark,
        [
            (n, "u", ["x" * 1000, "short", generate_text(n, 300)][n % 3])
            for n in range(900)
        ],
        PAGE_SCHEMA,
    )
    report_df = warc.write_archives(
        pages_df.mapInArrow(count_rows, pages_df.schema),
        str(tmp_path),
        datetime(2026, 1, 1),
    )
    page_counts = collect_by_key(report_df, "archive", "pages").values()
    assert sum(page_counts) == 900 and max(page_counts) < 900 / 4
    assert rows_read.value == 2 * 900


def test_normalises_third_party_archives_and_reports_corrupt_files(spark, tmp_path):
    uncompressed = make_third_party_record(
        "resource", b"one\r\n\r\ntwo"
    ) + make_third_party_record("metadata", b"")
    # The last four files are deliberately corrupted.
    contents = {
        "a/same.warc.gz": gzip.compress(uncompressed),
        "b/same.warc.gz": gzip.compress(uncompressed[:30])
        + gzip.compress(uncompressed[30:]),
        "plain.warc": uncompressed,
        "empty.warc.gz": gzip.compress(b""),
        "cut stream.warc.gz": gzip.compress(uncompressed)[:-12],
        "cut block.warc.gz": gzip.compress(
            make_third_party_record("resource", b"x" * 99)[:-50]
        ),
        "no length.warc": b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n",
        "no archive.warc.gz": b"<html>",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    report = collect_by_key(
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        "source",
    )
    results = [report[f"file:{tmp_path}/in/{name}"] for name in contents]
    assert [row.records for row in results] == [2, 2, 2, 0, None, None, None, None]
    assert [row.error is None for row in results] == [True] * 4 + [False] * 4
    assert len(list(Path(tmp_path / "out").iterdir())) == 8

    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    expected = [
        ("resource", b"one\r\n\r\ntwo", "folded line"),
        ("metadata", b"", "folded line"),
    ] * 3
    assert collect_sorted_rows(
        records_df.select("record_type", "payload", records_df.headers["x-note"])
    ) == normalise_rows(expected)


def test_write_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("x")
    with pytest.raises(InputError, match="not empty"):
        warc.write_archives(
            create_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA),
            str(tmp_path),
            datetime(2026, 1, 1),
        )


def test_converts_hadoop_paths_to_pyarrow_uris():
    # The bucket and host names are fictitious.
    expected = {
        "s3a://crawl/a b/s3a:100%": "s3://crawl/a%20b/s3a:100%25",
        "s3n://crawl/a": "s3://crawl/a",
        "hdfs://names.test:8020/a#1": "hdfs://names.test:8020/a%231",
    }
    assert {path: warc.to_arrow_uri(path) for path in expected} == expected
