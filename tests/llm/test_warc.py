"""Test that WARC archives round-trip exactly, are deterministic, and are committed by writing the manifest."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest

from holdfast.llm import jobs, warc
from holdfast.llm.definitions import ARCHIVE_RECORDS_SQL
from holdfast.llm.warc import ArchiveLayout, read_archive, read_manifest, write_archive
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

LAYOUT = ArchiveLayout(min_shards=3, file_bytes=6_000)
# Synthetic pages and URLs.
PAGES = [
    (n, f"https://site{n % 7}.example/{n}", f"<p>{prose(n % 50, 40)}</p>")
    for n in range(80)
]
EDGE_CASE_PAGES = [(100 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
    (
        200,
        "https://é.example/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (None, "https://no-id.example", PAGES[0][2]),
    *[(300, "https://thrice.example", "again")] * 3,
]


def pages(spark, rows, partitions=3):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(partitions)


def read_archive_files(archive_dir):
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    write_archive(
        with_conflicting_columns(pages(spark, PAGES + EDGE_CASE_PAGES)),
        archive_dir,
        LAYOUT,
    )
    return archive_dir


def test_round_trip_preserves_all_pages_and_payloads(spark, archive):
    records = read_archive(spark, archive).collect()
    records_by_id = {record.record_id: record for record in records}
    restored = Counter()
    for record in records:
        response = (
            records_by_id[record.refers_to_record]
            if record.record_type == "revisit"
            else record
        )
        restored[record.page_id, bytes(response.payload)] += 1
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(response.payload).digest()).decode()
        )
        assert record.payload_bytes == len(response.payload) and response.page_id >= (
            record.page_id or 0
        )
        assert record.refers_to == (None if record is response else response.page_id)
    assert restored == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES + EDGE_CASE_PAGES
    )
    assert len(records_by_id) == len(records)
    assert sum(record.record_type == "response" for record in records) == len(
        {payload for _, payload in restored}
    )


def test_files_are_sorted_rolled_over_and_listed_in_manifest(spark, archive):
    files = read_archive_files(archive)
    manifest = read_manifest(spark, archive).orderBy("shard", "file_no").collect()
    entries = [(row.file_name, row.n_bytes, row.sha256) for row in manifest]
    assert entries == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert {row.shard for row in manifest} == {0, 1, 2} and len(manifest) > 6
    assert all(row.n_bytes <= LAYOUT.file_bytes for row in manifest)
    urls = re.findall(
        rb"\nWARC-Target-URI: (https://site\S+)",
        gzip.decompress(b"".join(files.values())),
    )
    assert urls == sorted(url.encode() for _, url, _ in PAGES)
    assert not list(Path(archive).glob("_*"))


def test_urls_with_long_common_prefix_are_sorted_and_evenly_sharded(spark, out):
    # Synthetic URLs.
    suffixes = ["", "\0", "\0!", *(f"{n:02d}/{'tail' * 50}" for n in range(57))]
    rows = [
        (n, f"https://long.example/{'path/' * 40}{suffix}", f"page {n}")
        for n, suffix in enumerate(suffixes)
    ]
    manifest_df = write_archive(pages(spark, rows), out, ArchiveLayout(min_shards=3))
    records = sorted(
        read_archive(spark, out).collect(), key=lambda record: record.file_name
    )
    assert [record.page_id for record in records] == list(range(60))
    assert to_multiset(manifest_df, "shard", "n_records") == Counter(
        [(0, 20), (1, 20), (2, 20)]
    )


def test_interrupted_write_commits_nothing_and_retry_is_byte_identical(
    spark, archive, out, monkeypatch
):
    def fail_rename(*_):
        raise OSError("stopped")

    reordered_df = pages(spark, (PAGES + EDGE_CASE_PAGES)[::-1], partitions=7)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warc, "rename", fail_rename)
        write_archive(reordered_df, out, LAYOUT)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, out)
    write_archive(reordered_df, f"file://{out}", LAYOUT)
    assert read_archive_files(out) == read_archive_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(reordered_df, out, LAYOUT)


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(spark, out):
    rows = [(n, None, "long enough" if n < 2 else "short") for n in range(4)]
    write_archive(
        pages(spark, rows), out, ArchiveLayout(min_shards=1, min_revisit_bytes=6)
    )
    assert to_multiset(read_archive(spark, out), "page_id", "refers_to") == Counter(
        [(0, 1), (1, None), (2, None), (3, None)]
    )
    # Deliberately corrupt the file.
    ((name, data),) = read_archive_files(out).items()
    Path(out, name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"short", b"shirt"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, out).collect()


def test_archive_job_matches_sql_definition(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, pages=PAGES + EDGE_CASE_PAGES[:-4])
    assert_same_rows(
        jobs.archive_pages(spark, corpus_dir),
        run_duckdb_query(corpus_dir, ARCHIVE_RECORDS_SQL),
    )
