"""Web archives: round trips of pages made up for the test, and records damaged on purpose."""

import hashlib
import io
from collections import Counter

import pytest
import zstandard
from pyarrow.fs import FileSystem

from featurewright.llm import warc
from featurewright.workspace import run_folder

PAGES = [(i, f"http://a.example/{i}?q=ü x", f"<html><p>Page {i % 40}, é 漢</p>{'row ' * (i % 40) * 9}</html>", "extra") for i in range(200)]
PAGES += [(300, None, None, None), (301, "", "", None), (302, "x\r\nWARC-Type: evil", "\r\n\r\nWARC/1.1\r\n\r\n" * 9, None),
          (303, "u", "long " * 400_000, None), (None, "u", PAGES[39][2], None), PAGES[39], PAGES[79]]


def test_pages_come_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string").repartition(4)
    first = {}
    for page_id, _, html, _ in PAGES:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    expected = Counter()
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        again = page_id is not None and first.get(html, page_id) != page_id
        expected[page_id, len(data), hashlib.sha256(data).hexdigest(), *(("revisit", first[html]) if again else ("response", None)), None] += 1
    assert Counter(map(tuple, warc.archive_pages(pages).collect())) == expected
    manifest = warc.write_archives(pages, run_folder(spark, "test_archives"))
    assert manifest.agg({"records": "sum"}).first()[0] == len(PAGES)
    rows = warc.read_archives(manifest).where("record_type = 'response'").collect()
    assert {bytes(r["payload"]).decode() for r in rows} == {html or "" for _, _, html, _ in PAGES}
    assert warc.archive_pages(pages.limit(0)).count() == 0


def archive(records, dictionary=None):
    encoder = zstandard.ZstdCompressor(dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary))
    head = warc.DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary if dictionary else b""
    return head + b"".join(map(encoder.compress, records))


def test_frames_with_plain_and_without_dictionary():
    records = [bytes([i]) * n for i, n in enumerate([0, 1, 10, 70_000, 3_000_000, 5])]
    dictionary = zstandard.train_dictionary(2000, [f"some text {i} and more {i * 7}".encode() * 5 for i in range(500)]).as_bytes()
    for data in (archive(records), archive(records, dictionary)):
        assert list(warc.read_frames(io.BytesIO(data))) == records
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc.read_frames(io.BytesIO(data[:-3])))
    assert list(warc.read_frames(io.BytesIO(b""))) == []


def test_damaged_records_are_told(spark):
    good = warc.record("1", "http://a.example/", b"some page", hashlib.sha256(b"some page").hexdigest(), None, "2020-01-01T00:00:00Z")
    damaged = [good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"WARC-Date", b"Date"), good[:-4], good + b"x",
               good.replace(b"some page", b"same page"), good.replace(b"Length: 9", b"Length: 8")]
    assert warc.parse_record(good)["payload"] == b"some page"
    for data in damaged:
        with pytest.raises(ValueError):
            warc.parse_record(data)
    path = f"{run_folder(spark, 'test_damaged')}.warc.zst"
    store, place = FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place) as file:
        file.write(archive([good, damaged[0], good]) + b"no frame")
    rows = warc.read_archives(spark.createDataFrame([(path,)], "archive string")).collect()
    assert [r["problem"] is None for r in rows] == [True, False, True, False]
