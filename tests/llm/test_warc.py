import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from candela.llm.warc import archived_records, page_records, payload_facts, store_records, write_warc_files

SCHEMA = "page_id long, url string, html string, digest string, head int"
# Invented pages, with odd ones among them.
PAGES = [(k, f"http://example.test/{k}", f"<p>page {k % 7}</p>" * (k % 3 + 1), "x", 1) for k in range(1, 60)]
PAGES += [(100, None, None, None, None), (101, "http://example.test/a b\nc", "", None, None), (102, "u", "é" * 50_000, None, None)]


def store(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    store_records(page_records(pages, **options), pages.select(F.coalesce("html", F.lit("")).cast("binary").alias("payload")), folder)
    return archived_records(spark, folder)


@pytest.mark.parametrize("least", [0, 15])
def test_pages_come_back(spark, tmp_path, least):
    found = {r.page_id: r for r in payload_facts(store(spark, PAGES, f"{tmp_path}/a", min_revisit_bytes=least)).collect()}
    assert len(found) == len(PAGES)
    for page, _, html, _, _ in PAGES:
        data = (html or "").encode()
        last = max(p for p, _, h, _, _ in PAGES if (h or "") == (html or "")) if len(data) >= least else page
        expected = (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if page == last else "revisit", None if page == last else last)
        assert tuple(found[page]) == expected
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == len({h or "" for _, _, h, _, _ in PAGES})


def test_files_hold_whole_records(spark, tmp_path):
    """Every gzip member is a record whose stated lengths and digest are right."""
    archived = store(spark, PAGES, f"{tmp_path}/a")
    pages = {}
    for name in write_warc_files(archived, f"{tmp_path}/files"):
        with gzip.open(f"{tmp_path}/files/{name}") as held:
            data = held.read()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            first, *fields = head.decode().split("\r\n")
            fields = dict(f.split(": ", 1) for f in fields)
            size = int(fields["Content-Length"])
            http, payload = rest[:size].split(b"\r\n\r\n", 1)
            assert first == "WARC/1.1" and rest[size:size + 4] == b"\r\n\r\n" and http.startswith(b"HTTP/1.1 200")
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            else:
                assert payload == b"" and fields["WARC-Refers-To"].startswith("<urn:page:")
            pages[int(fields["WARC-Record-ID"][10:-1])] = payload
            data = rest[size + 4:]
    assert set(pages) == {p[0] for p in PAGES} and pages[102] == ("é" * 50_000).encode()


def test_changed_payload_is_noticed(spark, tmp_path):
    store(spark, PAGES, f"{tmp_path}/a")
    payloads = spark.read.parquet(f"{tmp_path}/a/payloads")
    (tmp_path / "b").mkdir()
    payloads.withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/records").write.parquet(f"{tmp_path}/b/records")
    with pytest.raises(Exception, match="no intact payload"):
        archived_records(spark, f"{tmp_path}/b").select(F.sum(F.octet_length("payload"))).collect()


def test_no_pages(spark, tmp_path):
    assert payload_facts(store(spark, [], f"{tmp_path}/a")).count() == 0
