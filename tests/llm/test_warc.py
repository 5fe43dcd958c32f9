"""Tests for WARC round trips and capture assembly from records linked by other crawlers."""

import base64
import gzip
import hashlib

import pytest

from feedpulse.execution import literal_table
from feedpulse.llm import jobs, warc
from feedpulse.llm.captures import assemble_captures, resolve_revisits
from feedpulse.llm.warc_format import compress_record
from tests.llm.corpus import LONG_TEXT, sorted_rows, with_conflicting_columns

# All pages, URLs and WARC records in this file are synthetic.
PAGES = [
    (None, "http://a.example/none", "no id"),
    (-1, None, None),
    (0, "", ""),
    (
        1,
        "http://a.example/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (2, "http://a.example/twice", "<p>語 🙂</p>"),
    (2, "http://a.example/twice", "<p>語 🙂</p>"),
    (3, "http://a.example/twice", LONG_TEXT),
    (4, "<not a url>", LONG_TEXT),
    *[
        (page_id, f"http://b.example/{page_id}", "<p>not found</p>")
        for page_id in range(10, 90)
    ],
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "page_id long, url string, html string")
    )


def expected_pages(rows):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        {(row[0], row[2] or "") for row in rows if row[0] is not None}
    ):
        payload = html.encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    return expected


def make_warc_record(
    record_type, record_id, *concurrent_ids, block=b"", **extra_headers
):
    header = {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:{record_id}>"}
    header |= {key.replace("_", "-"): value for key, value in extra_headers.items()}
    version_line, rest = gzip.decompress(compress_record(header, block)).split(
        b"\r\n", 1
    )
    link_headers = [
        f"warc-concurrent-to:\r\n\t<urn:{linked_id}>".encode()
        for linked_id in concurrent_ids
    ]
    return b"\r\n".join([version_line, *link_headers, rest])


def test_pages_round_trip_through_captures(spark, tmp_path):
    output_dir = str(tmp_path / "an archive %20")
    manifest = warc.write_warc(make_pages_df(spark, PAGES).repartition(3), output_dir)
    captures = resolve_revisits(assemble_captures(warc.read_warc(spark, output_dir)))
    rows = (
        captures.withColumn("page_id", warc.page_id("metadata"))
        .orderBy("page_id")
        .collect()
    )
    html_by_id = {
        page_id: (html or "").encode()
        for page_id, _, html in PAGES
        if page_id is not None
    }
    assert [(row.page_id, row.response.payload) for row in rows] == sorted(
        html_by_id.items()
    )
    assert {(len(row.requests), len(row.metadata)) for row in rows} == {(1, 1)}
    assert all(
        row.requests[0].http_line == f"GET {row.target_uri} HTTP/1.1" for row in rows
    )
    assert rows[0].target_uri == "urn:page:-1"
    assert rows[2].target_uri == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged"

    warc_bytes = b"".join(
        gzip.open(f"{output_dir}/{row.file}").read() for row in manifest.collect()
    )
    assert (
        warc_bytes.count(b"<p>not found</p>") == 1
        and warc_bytes.count(b"WARC-Type: revisit") == 81
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages_df(spark, PAGES), output_dir)


def test_groups_records_linked_in_either_direction_across_files(spark, tmp_path):
    chunked = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nVia: a\r\nvia: b\r\n\r\n"
    )
    chunked += b"2\r\nhe\r\n3;note\r\nllo\r\n0\r\n\r\n"
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m3", "q2", "r2", "r3"),
        make_warc_record("request", "orphan", "lost"),
        make_warc_record(
            "revisit", "r3", WARC_Refers_To="<urn:lost>", WARC_Payload_Digest="sha1:ABC"
        ),
    ]
    gzip_records = [
        make_warc_record(
            "response", "r1", "q1", block=chunked, Content_Type="application/http"
        ),
        make_warc_record("metadata", "m2", "r2"),
        make_warc_record("resource", "r2", block=b"raw"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = resolve_revisits(assemble_captures(warc.read_warc(spark, str(tmp_path))))
    columns = (
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "response.payload",
    )
    assert sorted_rows(captures, *columns) == [
        ("urn:orphan", ["urn:orphan"], [], None),
        ("urn:r1", ["urn:q1"], ["urn:m1"], b"hello"),
        ("urn:r2", ["urn:q2"], ["urn:m2", "urn:m3"], b"raw"),
        ("urn:r3", [], [], None),
    ]
    responses = dict(captures.select("capture_id", "response").collect())
    assert responses["urn:r1"].headers["via"] == "a, b"
    assert (
        responses["urn:r3"].payload_digest == "ABC" and responses["urn:orphan"] is None
    )


def test_follows_long_link_chains_in_both_directions(spark, tmp_path):
    chain = [
        make_warc_record("metadata", f"m{i + 1:02d}", f"m{i:02d}") for i in range(20)
    ]
    other_records = [
        make_warc_record("response", "r"),
        make_warc_record("request", "q", "r", "named"),
        make_warc_record("metadata", "named"),
        make_warc_record("metadata", "m00", "q", "log"),
        make_warc_record("metadata", "stranger", "log"),
        make_warc_record("warcinfo", "log"),
    ]
    (tmp_path / "chain.warc").write_bytes(b"".join(chain + other_records))
    captures = assemble_captures(warc.read_warc(spark, str(tmp_path)).checkpoint())
    assert sorted_rows(
        captures, "capture_id", "requests.record_id", "metadata.record_id"
    ) == [
        ("urn:r", ["urn:q"], [*(f"urn:m{i:02d}" for i in range(21)), "urn:named"]),
        ("urn:stranger", [], ["urn:stranger"]),
    ]


def test_hot_record_ids_do_not_create_oversized_captures(spark, tmp_path):
    duplicates = [
        make_warc_record("response", "r", block=b"page"),
        make_warc_record("request", "q", "r"),
    ] * 300
    metadata = [make_warc_record("metadata", f"m{i:03d}", "log") for i in range(300)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([make_warc_record("warcinfo", "log"), *duplicates, *metadata])
    )
    captures = assemble_captures(warc.read_warc(spark, str(tmp_path)).checkpoint())
    columns = (
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "response.payload",
    )
    singletons = [
        (record_id := f"urn:m{i:03d}", [], [record_id], None) for i in range(300)
    ]
    assert sorted_rows(captures, *columns) == [
        *singletons,
        ("urn:r", ["urn:q"], [], b"page"),
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_file_error_includes_file_name(spark, tmp_path, pack):
    (tmp_path / "cut.warc").write_bytes(
        pack(make_warc_record("resource", "r", block=b"x" * 50))[:-20]
    )
    with pytest.raises(Exception, match="cut.warc: "):
        warc.read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_job_lists_responses_and_revisits(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result = jobs.archived_pages(spark, str(tmp_path))
    assert sorted_rows(result, *result.columns[:5]) == expected_pages(rows)
