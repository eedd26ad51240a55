import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from cumulus.llm.archives import read_archives, records, sha1_base32, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_round_trip(spark, scratch):
    # Made-up payloads that contain whole record headers of their own.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["<p>é</p>", fake, "x\r\n\r\n" + fake * 3 + "WARC/1.1", None, "", "<p>é</p>", "WARC/1.0\r\nContent-Length: 9999999\r\n\r\n", "<p>é</p>", "\r\n\r\n", "\n"]
    pages = spark.createDataFrame([(9 - i, None if i == 2 else f"http://x/ {i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.withColumn("digest", F.lit(1)).coalesce(1), f"{scratch}/warc")
    got = {int(r.record_id[10:-1]): r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        first = min(9 - j for j, other in enumerate(html) if (other or "") == (text or ""))
        r = got[9 - i]
        assert (r.payload_bytes, r.payload_digest) == (len((text or "").encode()), digest(text))
        if first == 9 - i:
            assert (r.record_type, r.refers_to, r.payload.decode()) == ("response", None, text or "")
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{first}>", None)


def test_small_payloads_are_stored_again(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (None, "u", "abc")], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/warc", revisit_bytes=3)
    got = read_archives(spark, f"{scratch}/warc", payloads=False).collect()
    assert sorted((r.record_id, r.record_type) for r in got) == [
        ("<urn:page:1>", "response"), ("<urn:page:2>", "response"), ("<urn:page:3>", "response"), ("<urn:page:4>", "revisit"), ("<urn:page:>", "response"),
    ]
    assert all(r.payload is None for r in got)


def test_a_page_with_a_very_long_url_stays_between_others(spark, scratch):
    urls = {1: "http://x/1", 2: "data:text/plain," + "a" * 100_000, 3: "http://x/3"}
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in urls.items()], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/warc")
    got = read_archives(spark, f"{scratch}/warc").collect()
    assert {(r.record_id, r.uri, r.payload.decode()) for r in got} == {(f"<urn:page:{i}>", url, f"page {i}") for i, url in urls.items()}


def test_only_records_on_the_chain_count():
    record = lambda body: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    inner = record(b"inner")
    data = record(b"one") + record(inner + inner) + record(b"")
    assert [data[i:j] for i, j in records(data)] == [record(b"one"), record(inner + inner), record(b"")]
    assert len(records(data[:-1])) == 2
    assert records(b"junk" + data) == [] and records(b"") == []


def test_archives_of_several_members_and_empty_pages(spark, scratch):
    parts = [b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nh%d\r\n\r\n" % i for i in range(3)]
    with open(f"{scratch}/a.warc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, parts)))
    assert sorted(r.payload for r in read_archives(spark, scratch).collect()) == [b"h0", b"h1", b"h2"]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(none, f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
    assert spark.createDataFrame([("é",)], "t string").select(sha1_base32(F.col("t"))).first()[0] == digest("é")
