import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from shelfline.llm import archives, jobs, warc
from shelfline.llm.zip_directory import read_members
from tests.llm.corpus import (
    frame,
    prose,
    count_rows_by,
    with_conflicting_columns,
    write_folder,
)
from tests.support.tables import collect_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "error",
)
EDGE_CASE_HTML = "<p>é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"

# (page_id, url, html, id of the page that its revisit record should refer to)
CASES = [
    (5, "https://a.example/x y\r\nWARC-Type: no", EDGE_CASE_HTML, 2),
    (2, "https://www.a.example/é", EDGE_CASE_HTML, None),
    (2, "https://www.a.example/é", EDGE_CASE_HTML, None),
    (None, None, EDGE_CASE_HTML, 2),
    (7, "http://[", None, None),
    (8, "", "", 7),
    (8, "", "", 7),
    (None, "https://b.example/", "nameless", None),
    (-9, "https://b.example/", prose(1, 200_000), None),
    *((100 + n, f"https://c.example/{n}", prose(n, 99), None) for n in range(40)),
]
ROWS = [dict(zip(PAGE_SCHEMA.names, case)) for case in CASES]


def expected_report(cases: list[tuple] = CASES) -> Counter:
    report = Counter()
    for page_id, _, html, refers_to in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if refers_to is None else "revisit"
        report[page_id, len(payload), digest, record_type, refers_to, None] += 1
    return report


def build_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, data in members.items():
            zip_file.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_above", [zipfile.ZIP64_LIMIT, 20])
def test_read_members_returns_byte_range_of_each_member(monkeypatch, zip64_above):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_above)
    members = {
        "first": b"x" * 100,
        "empty": b"",
        "ü/late": b"PK\x05\x06" * 30,
        "small": b"y",
    }
    data = build_zip(members, comment=b"PK\x05\x06" + b"decoy" * 9)
    assert (b"PK\x06\x06" in data) == (zip64_above == 20)
    actual = read_members(pa.BufferReader(data))
    assert {
        member.name: data[member.start :][: member.size] for member in actual
    } == members


def test_read_members_rejects_truncated_file():
    data = build_zip({"a": b"x" * 50})
    for size in range(len(data)):
        with pytest.raises(ValueError):
            list(read_members(pa.BufferReader(data[:size])))


def test_revisit_records_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    payloads = [None, "", *(prose(n, 3) for n in range(60))]
    pages = [
        (page_id, "u", rng.choice(payloads))
        for page_id in rng.sample(range(-99, 999), 300)
    ]
    min_ids = [
        min(other[0] for other in pages if (other[2] or "") == (page[2] or ""))
        for page in pages
    ]
    cases = [
        (*page, None if min_id == page[0] else min_id)
        for page, min_id in zip(pages, min_ids)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, page)) for page in pages], PAGE_SCHEMA
    )
    report = collect_rows(
        jobs.archive_pages(spark, write_folder(tmp_path, pages=table))
    )
    assert count_rows_by(report, *REPORT_COLUMNS) == expected_report(cases)


def test_archive_pages_reports_each_page_after_round_trip(spark, tmp_path):
    folder = write_folder(tmp_path, pages=pa.Table.from_pylist(ROWS, PAGE_SCHEMA))
    assert (
        count_rows_by(collect_rows(jobs.archive_pages(spark, folder)), *REPORT_COLUMNS)
        == expected_report()
    )


def test_small_packages_preserve_payloads_and_open_with_standard_tools(spark, tmp_path):
    pages_df = with_conflicting_columns(
        frame(spark, ROWS, PAGE_SCHEMA), "digest", "payload", "original", "package"
    )
    packages_df = archives.write_packages(
        pages_df.coalesce(1), str(tmp_path), package_bytes=8000
    )
    records = collect_rows(
        archives.read_records(archives.read_index(packages_df, 300), 2000)
    )
    payloads = (
        None if refers_to else (html or "").encode() for *_, html, refers_to in CASES
    )
    assert count_rows_by(records, "payload", "error") == Counter(
        (payload, None) for payload in payloads
    )
    files = list(tmp_path.glob("*.wacz"))
    assert len(files) > 2
    for package in map(zipfile.ZipFile, files):
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_read_archives_handles_third_party_and_corrupt_packages(spark, tmp_path):
    chunks = b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    chunked_response = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    valid_record = warc.pack_record(
        {"WARC-Type": "response", "Content-Type": "application/http"}, chunked_response
    )
    # The corruption cases below are synthetic.
    bad_digest_record = warc.pack_record(
        {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"other"
    )

    def build_package(
        record: bytes, index_path: str = "indexes/a.cdxj", deflated=(), **overrides
    ) -> bytes:
        location = {
            "filename": "a.warc",
            "offset": "3",
            "length": len(record),
        } | overrides
        lines = b"!meta 0 {}\n" + warc.format_index_line(
            "https://a.example/", "2020", **location
        )
        if index_path.endswith(".gz"):
            lines = gzip.compress(lines[:30]) + gzip.compress(lines[30:])
        return build_zip(
            {"archive/a.warc": b"..." + record, index_path: lines}, deflated
        )

    expected_errors = {
        build_package(valid_record): None,
        build_package(gzip.decompress(valid_record), deflated=["indexes/a.cdxj"]): None,
        build_package(
            valid_record, "indexes/a.cdx.gz", deflated=["indexes/a.cdx.gz"]
        ): None,
        build_package(bad_digest_record): "digest",
        build_package(valid_record, length=20): "ended before",
        build_package(valid_record, offset=2): "not a whole WARC record",
        build_package(valid_record, offset=4): "outside its file",
        build_package(valid_record, offset="x"): "bad index line|no index",
        build_package(valid_record, filename="b.warc"): "is missing|no index",
        build_package(valid_record, "notes.txt"): "no index",
        build_package(valid_record, deflated=["archive/a.warc"]): "compressed by ZIP",
        build_package(valid_record)[:-5]: "no ZIP directory",
    }
    folder = tmp_path / "a b+c%"
    folder.mkdir()
    for i, data in enumerate(expected_errors):
        (folder / f"{i}.wacz").write_bytes(data)
    records = collect_rows(jobs.read_archives(spark, str(tmp_path)))
    for i, expected in enumerate(expected_errors.values()):
        package_rows = [row for row in records if row["package"].endswith(f"/{i}.wacz")]
        if expected is None:
            assert count_rows_by(package_rows, "payload", "http_status", "error") == {
                (b"abc", 404, None): 1
            }
        else:
            assert len(package_rows) == len(expected.split("|"))
            assert all(
                any(message in row["error"] for row in package_rows)
                for message in expected.split("|")
            )


def test_archive_pages_handles_empty_input(spark, tmp_path):
    assert not jobs.archive_pages(
        spark, write_folder(tmp_path, pages=PAGE_SCHEMA.empty_table())
    ).count()
