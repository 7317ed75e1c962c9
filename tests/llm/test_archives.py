"""Web archives in ZIP packages: round trips, revisits and ZIP64. All pages are made up for the tests."""

import base64
import hashlib
import os
import tempfile
import zipfile

import pyarrow as pa
import pytest

from tidewater.llm import archives, queries
from tidewater.sources.tables import read_table


def records_of(pages, least=0):
    """Plain version of what the archives must say about each page."""
    firsts = {}
    for one, _, text in pages:
        data = (text or "").encode()
        if one is not None and len(data) >= least:
            firsts[data] = min(one, firsts.get(data, one))
    out = []
    for one, _, text in pages:
        data = (text or "").encode()
        first = firsts.get(data, one) if one is not None else one
        out.append((one, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    *(("response", None) if first == one else ("revisit", first))))
    return sorted(out, key=repr)


PAGES = [(7, "http://a.example/", "same"), (3, None, "same"), (9, "http://b.example/\r\nWARC-Type: x", "same"), (4, "é", None), (5, "u", ""),
         (6, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (8, "u", "ü" * 70_000), (None, "u", "same"), (3, None, "same"), (3, None, "other"),
         (10, "u", "line\nline"), (11, "u", "x")]


@pytest.mark.parametrize("least", [0, 2])
def test_odd_pages_come_back_from_small_packages(spark, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as id", "2 as payload").repartition(2)
    packages = archives.write_packages(pages, least=least, package_bytes=600)
    assert packages.count() > 2 and packages.selectExpr("sum(records)").first()[0] == len(PAGES)
    rows = archives.read_packages(packages).where("record_type <> 'warcinfo'").collect()
    assert all(r.intact for r in rows)
    got = sorted([(r.record_id and int(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to))
                  for r in rows], key=repr)
    assert got == records_of(PAGES, least)
    texts = {(r.record_id and int(r.record_id), bytes(r.payload).decode()) for r in rows if r.record_type == "response"}
    assert texts <= {(one, text or "") for one, _, text in PAGES}


def test_packages_are_ordinary_zip_files(spark):
    package = archives.write_packages(spark.createDataFrame(PAGES[:2], "page_id long, url string, html string").coalesce(1)).first().path
    with zipfile.ZipFile(package.removeprefix("file:")) as z:
        assert z.testzip() is None and {i.compress_type for i in z.infolist()} == {zipfile.ZIP_STORED}


def test_zip64_directories(monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="tidewater-zip-"), "many.zip")
    # A low limit makes small members use the fields of large ones.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    with zipfile.ZipFile(path, "w") as z:
        z.comment = b"made up"
        for i in range(300):
            z.writestr(f"m{i}", f"data {i}" * (i % 40))
    with pa.OSFile(path) as file:
        for i, (name, method, at, length) in enumerate(list(archives.zip_members(file))):
            file.seek(at)
            assert (name, method, file.read(length).decode()) == (f"m{i}", 0, f"data {i}" * (i % 40))


def test_members_without_an_index_and_compressed_ones(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-zip-")
    record = archives._page_record(5, "u", b"hello", None, "2026-01-01T00:00:00Z")
    with zipfile.ZipFile(f"{folder}/plain.zip", "w") as z:
        z.writestr("archive/x.warc", record * 3)
    with zipfile.ZipFile(f"{folder}/packed.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("archive/x.warc", record)
    read = lambda name: archives.read_packages(spark.createDataFrame([(f"{folder}/{name}",)], "path string")).collect()
    assert [bytes(r.payload) for r in read("plain.zip")] == [b"hello"] * 3
    with pytest.raises(Exception, match="compressed by the package"):
        read("packed.zip")


def test_no_pages_give_no_records(spark):
    assert archives.read_packages(archives.write_packages(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_registered_archive_of_whole_pages(spark, tables):
    got = queries.archived_pages(spark, tables)
    assert got.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    pages = [tuple(r) for r in read_table(spark, tables, "pages").select("page_id", "url", "html").collect()]
    assert sorted((tuple(r)[:5] for r in got.collect()), key=repr) == records_of(pages)
