"""Archives are written and read back; their files are plain WARC and index lines."""

import base64
import gzip
import hashlib
import json
import random
from collections import Counter
from glob import glob

import pytest
from pyspark.sql import functions as F

from ridelake.llm import web_archives
from ridelake.llm.web_archives import read_captures, url_key, write_archive


def made_up_pages():
    """Pages made up for the test: a hot URL, repeated, empty and long payloads, text with record separators."""
    rng = random.Random(5)
    payloads = [None, "", "é", "\r\n\r\nWARC/1.1\r\n\r\n", "<p>" + "x" * 300_000, *(f"<html>{i}" for i in range(20))]
    urls = [None, "", "http://hot.example.com/", "https://a.example.org/x y\nz?q=1#part", "no url", *(f"http://Site{i}.example.com:80/é/{i}" for i in range(30))]
    rows = [(i * 13 % 500, rng.choice(urls if i % 3 else urls[2:3]), rng.choice(payloads)) for i in range(200)]
    return rows


def by_hand(rows, least=0):
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    for i, _, html in rows:
        data, response = (html or "").encode(), first[html or ""]
        again = len(data) >= least and i > response
        yield i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", response if again else None


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(web_archives, "BLOCK_CAPTURES", 4)


@pytest.mark.parametrize("least", [0, 10])
def test_all_pages_come_back(spark, scratch, small_blocks, least):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumns({"key": F.lit(1), "digest": F.lit("clash")})
    write_archive(pages, f"{scratch}/web", least_bytes=least)
    got = read_captures(spark, f"{scratch}/web", pages.select("url")).collect()
    assert Counter((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == Counter(by_hand(rows, least))
    html = {i: (h or "").encode() for i, _, h in rows}
    assert all(r.payload == (None if r.record_type == "revisit" else html[r.id]) for r in got)


def test_one_url_is_found_by_its_key(spark, scratch, small_blocks):
    rows = made_up_pages()
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/web")
    find = lambda *urls: sorted(r.id for r in read_captures(spark, f"{scratch}/web", spark.createDataFrame([(u,) for u in urls], "u string"), payloads=False).collect())
    assert find("https://HOT.example.com/#top", "http://hot.example.com") == sorted(i for i, u, _ in rows if u == "http://hot.example.com/")
    assert find(None) == sorted(i for i, u, _ in rows if not u)
    assert find("http://elsewhere.example.com/") == []
    keys = spark.createDataFrame([("http://u:p@www.Example.com:8080/a?b#c",), ("//example.com?x",), ("mailto:x",), (" http://a.b/x y\n#z ",), (None,)], "u string").select(url_key(F.col("u"))).collect()
    assert [r[0] for r in keys] == ["com,example,www:8080)/a?b", "com,example)/?x", "mailto:x", "b,a)/x%20y", ""]


def test_files_are_plain_records_in_order_of_their_keys(spark, scratch, small_blocks):
    write_archive(spark.createDataFrame(made_up_pages(), "page_id bigint, url string, html string"), f"{scratch}/web")
    records = 0
    archives = {path.rsplit("/", 1)[1]: open(path, "rb").read() for path in glob(f"{scratch}/web/archive/*.warc.gz")}
    for path in glob(f"{scratch}/web/index/*.cdxj.gz"):
        lines = gzip.open(path).read().splitlines()  # all members in a row
        keys = [line.split(b" ")[0] for line in lines]
        assert keys == sorted(keys)
        for line in lines:
            at = json.loads(line.split(b" ", 2)[2])
            assert gzip.decompress(archives[at["filename"]][at["offset"] : at["offset"] + at["length"]]).startswith(b"WARC/1.1\r\nWARC-Type: re")
        records += len(lines)
    assert records == 200


def test_pages_without_ids_and_none_at_all(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "same"), (None, "u", "same"), (7, "u", "same"), (7, "u", "same"), (None, "v", "other")], "page_id bigint, url string, html string")
    write_archive(pages, f"{scratch}/a")
    got = read_captures(spark, f"{scratch}/a", pages.select("url")).collect()
    assert sorted((str(r.id), r.record_type, str(r.refers_to)) for r in got) == [("7", "response", "None")] * 2 + [("None", "response", "None")] + [("None", "revisit", "7")] * 2
    write_archive(pages.limit(0), f"{scratch}/b")
    assert read_captures(spark, f"{scratch}/b", pages.select("url")).count() == 0
