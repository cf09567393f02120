"""Archives: exact round trips, revisits, dictionaries and damaged records.

All pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import struct
import uuid

import pytest
import zstandard

from starmart.llm import warc

PAGE = "<html><body><p>Number {} of the pages about harbours, tides and ships.</p></body></html>"


def page_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip_of_odd_pages(spark, scratch):
    same = PAGE.format(0) + "é日" * 20
    rows = [(9, "http://a/9", same), (3, "http://a/3", same), (5, None, same), (1, "http://a/\r\nX: 1", None), (2, "u", ""),
            (4, "u", "short"), (6, "u", "short"), (None, "u", same), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 9), (8, "u", "z" * 3_000_000)]
    rows += [(i, "http://b", PAGE.format(i)) for i in range(100, 400)]
    folder = f"{scratch}/archives-{uuid.uuid4().hex}"
    warc.write_archives(page_table(spark, rows).repartition(2), folder)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(rows) and not any(r.problem for r in found)
    stored = {r.record_id: r for r in found}
    for page_id, _, html in rows:
        content = (html or "").encode()
        record = stored[f"<urn:page:{'' if page_id is None else page_id}>"]
        assert (record.payload_bytes, record.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        first = page_id == 3 or html != same
        assert record.record_type == ("response" if first else "revisit")
        assert record.payload == (content if first else None) and record.refers_to == (None if first else "<urn:page:3>")
    assert stored["<urn:page:1>"].target_uri == "http://a/%0D%0AX: 1"


def test_no_record_is_lost_in_archives_of_many_pages(spark):
    pages = page_table(spark, [(i, "u", PAGE.format(i)) for i in range(2 * warc.SAMPLES + 10)]).coalesce(1)
    assert warc.archive_report(pages).select("page_id").distinct().count() == 2 * warc.SAMPLES + 10


def test_report_and_empty_table(spark):
    rows = [(i, "u", PAGE.format(i % 4) * 2) for i in range(40)]
    report = {r.page_id: r for r in warc.archive_report(page_table(spark, rows).repartition(5)).collect()}
    assert [r.refers_to for _, r in sorted(report.items())] == [None] * 4 + [i % 4 for i in range(4, 40)]
    assert warc.archive_report(page_table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def records():
    digest = hashlib.sha256(b"<p>text</p>").hexdigest()
    return [warc._record("response", f"<urn:page:{i}>", "u", "2024-01-01T00:00:00Z", digest, 11, b"<p>text</p>", None)
            for i in range(300)]


@pytest.mark.parametrize("compressed", [False, True])
def test_dictionary_at_the_head_is_needed_and_used(records, compressed):
    dictionary = zstandard.train_dictionary(4096, [r + bytes([i % 251]) * i for i, r in enumerate(records)])
    data = dictionary.as_bytes()
    data = zstandard.compress(data) if compressed else data
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    archive = struct.pack("<II", 0x184D2A5D, len(data)) + data + b"".join(map(compressor.compress, records))
    assert [r for _, r in warc.frames(archive)] == records
    assert all(r is None for _, r in warc.frames(archive[8 + len(data):]))


def test_damage_is_named_and_later_records_are_read(records):
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    parts = list(map(compressor.compress, records[:3]))
    parts[1] = parts[1][:20] + bytes([parts[1][20] ^ 255]) + parts[1][21:]
    found = [warc.parse_record(r) for _, r in warc.frames(b"".join(parts))]
    assert found[0].get("problem") is None and found[-1]["record_id"] == "<urn:page:2>"
    assert found[1]["problem"] == "damaged frame"
    assert [r is None for _, r in warc.frames(parts[0] + parts[2][:-9])] == [False, True]
    one = records[0]
    for changed, problem in [(one[:-1], "wrong record length"), (one.replace(b"text", b"tent"), "wrong digest"),
                             (one.replace(b"WARC-Date", b"Date"), "no header warc-date"), (b"", "no header"),
                             (one.replace(b"Length: 11", b"Length: 12"), "wrong content length"),
                             (one.replace(b"WARC/1.1", b"WARC/9.1"), "unknown version")]:
        assert warc.parse_record(changed)["problem"].startswith(problem)
