"""URL filter, page text and web archives."""

from __future__ import annotations

import gzip
import os
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.llm import jobs
from loanlens.llm.page_text import extract, extract_pages, winning_path
from loanlens.llm.url_filter import UrlRule, judge_urls
from loanlens.llm.urls import host, path
from loanlens.llm.warc import compress, digest, read_archives, record, salvage, write_archives

# A made-up page with the parts that surround an article.
PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><div id=wrap>
<div class="cookie-notice">C</div><div class="post post-12"><div class=hd><h1>Title</h1></div><div class="body">
<p>Hello <a href=x>you</a> &amp; me&nbsp;!<p>Second para <span class="ad">buy</span> end<ul><li>one<li>two</ul>
<form><input><button>Go</button></form></div></div><div class="comments"><p>nice</p></div><div class=sidebar>side</div>
</div><footer>f</footer></body></html>"""


def test_article_without_its_surroundings():
    assert extract(PAGE, None) == "Title\nHello you & me !\nSecond para end\none\ntwo"
    assert winning_path(PAGE).endswith("div.post.post-#")
    for page, text in ((None, ""), ("", ""), ("a < b and <b>c", "a < b and c"), ("<p>x", "x"), ("<!-- x", "")):
        assert extract(page, "/body/nothing") == text


@pytest.mark.parametrize("page, text", [  # made-up pages
    ("<div class='site has-sidebar'><article><p>Short text</article></div><div><p>Some text below</div>",
     "Short text\nSome text below"),
    ("<div class='with-nav'><div id=search-page><p>Most of the text</div><div class=ad>Buy</div></div><p>End",
     "Most of the text"),
    ("<div class='has-sidebar'><header><h1>Site</h1></header><main><h1>A</h1><p>Text</main><div class=comments><article>"
     "<p>A reply that is longer than the text</article></div></div>", "A\nText"),
    ("<div class=post><h1>A</h1><p>Text</div><div class=comments><article><p>A longer reply</article></div>", "A\nText"),
    ("<div hidden><article><p>Not shown to anybody</article></div><p>Text", "Text")])
def test_wrappers_with_names_of_surroundings(page, text):
    assert extract(f"<body>{page}</body>", None) == text


def test_pages_follow_their_host(spark):
    short = "<body><div class=a><p>Hi</div><div class=b><p>A long line that is no part of the article</div>"
    full = "<body><div class=a><p>" + "The article of this page. " * 20 + "</div><div class=b><p>Other</div>"
    rows = [("h", full, "x")] * 3 + [("h", short, "x"), (None, short, "x"), ("h", None, "x"), ("h", "", "x")]
    pages = spark.createDataFrame(rows, "site string, html string, text string")
    found = extract_pages(pages, F.col("site"))
    assert found.columns == ["site", "html", "text"] and found.count() == 7
    texts = {(row["site"], row["html"]): row["text"] for row in found.collect()}
    assert texts["h", short] == "Hi" and texts["h", None] == texts["h", ""] == ""
    assert extract_pages(pages.limit(0), F.col("site")).count() == 0


def test_hosts_and_paths(spark):
    urls = {"HTTP://A.Example.org:80/En/1?q=/#f": ("a.example.org:80", "/En/1"), "x://h": ("h", ""),
            "x://h?a://b/c": ("h", ""), "no scheme/": ("", ""), None: ("", ""), "x://É.org/a\nb#": ("É.org", "/a\nb")}
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select(
        "url", host(F.col("url")).alias("h"), path(F.col("url")).alias("p")).collect()
    assert {row["url"]: (row["h"], row["p"]) for row in rows} == urls


def test_rules_then_templates(spark):
    rules = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block")]
    rows = [("example.org", "/es/1", 1), ("a.example.org", "/en/1", 0), ("badexample.org", "/es/1", None),
            ("org", "", None), ("", "", None), ("com", "/x", None)]
    rows += [("m.com", f"/spam/{i}.html", 0) for i in range(60)] + [("m.com", f"/news/{i}", 1) for i in range(60)]
    rows += [("m.com", "/spam/new7.html", None), ("m.com", "/spam/777.html", None)]
    urls = spark.createDataFrame(rows, "host string, path string, good int").withColumn("rule", F.lit("old"))
    found = {(r["host"], r["path"]): (r["rule"], r["verdict"]) for r in judge_urls(urls, rules).collect()}
    assert found["example.org", "/es/1"] == ("example.org/es/", "block")
    assert found["a.example.org", "/en/1"] == found["badexample.org", "/es/1"] == ("org/", "allow")
    assert found["org", ""] == found["", ""] == found["com", "/x"] == (None, "allow")
    assert found["m.com", "/spam/777.html"] == (None, "block") and found["m.com", "/news/1"] == (None, "allow")
    assert judge_urls(urls.limit(0), rules).count() == 0


def test_damaged_archives_lose_only_the_damaged_records():
    random.seed(4)
    bodies = [random.randbytes(random.randint(0, 3000)) for _ in range(20)]
    members = [compress(record([("WARC-Payload-Digest", f"sha1:{digest(b)}")], b)) for b in bodies]
    data = bytearray(b"\0".join(members))
    start = sum(len(m) + 1 for m in members[:7])
    data[start + len(members[7]) // 2] ^= 0xFF  # deliberate damage to the eighth payload
    found = list(salvage(bytes(data)))
    assert [payload for *_, payload in found if payload is not None] == bodies[:7] + bodies[8:]
    gaps = [(first, stop) for first, stop, problem, *_ in found if problem]
    assert gaps == [(start, start + len(members[7]) + 1)]
    plain = record([], b"a") + b"WARC/1.1\r\nContent-Length: 9999\r\n\r\nshort" + record([], b"b")
    assert [payload for *_, payload in salvage(plain)] == [b"a", None, b"b"]
    assert list(salvage(b"")) == [] and [p for _, _, p, *_ in salvage(b"junk")] == ["no version line"]


def test_small_and_deep_sections_are_judged_by_their_own_labels(spark):
    rows = [("m.com", f"/news/{i}", 1) for i in range(6000)] + [("m.com", f"/spam/{i}", 0) for i in range(40)]
    rows += [("d.com", f"/a/b/c/{name}/e/{i}", good) for name, good in (("fine", 1), ("bad", 0)) for i in range(60)]
    rows += [("s.com", f"/{'xyz'[i % 3]}{chr(97 + i // 26)}{chr(97 + i % 26)}/p", int(i % 10 > 0)) for i in range(600)]
    judged = judge_urls(spark.createDataFrame(rows, "host string, path string, good int"), [])
    blocked = judged.where("verdict = 'block'").groupBy("host", "template").count().collect()
    assert {tuple(row) for row in blocked} == {("m.com", "/spam/*", 40), ("d.com", "/*/*/*/bad", 60)}


@pytest.mark.parametrize("random_bytes", [True, False])
def test_damaged_members_of_many_records_keep_the_others(random_bytes):
    random.seed(6)
    bodies = [random.randbytes(3000) if random_bytes else b"%d " % i * 9000 + random.randbytes(900) for i in range(20)]
    records = [record([("WARC-Payload-Digest", f"sha1:{digest(b)}")], b) for b in bodies]
    last = compress(record([], b"last"))

    def payloads(data: bytes) -> tuple[list[bytes], int]:
        found = list(salvage(data))
        return [row[4] for row in found if row[2] is None], sum(row[4] is None for row in found)

    # Deliberate damage: a record that was wrong before it was packed, a missing end, a changed byte.
    wrong = records[7].replace(b"sha1:", b"sha1:X")
    whole = compress(b"".join([*records[:7], wrong, *records[8:]]))
    assert payloads(whole + last) == ([*bodies[:7], *bodies[8:], b"last"], 1)
    member = compress(b"".join(records))
    assert payloads(member[:-8] + last) == ([*bodies, b"last"], 1)
    for rest in (b"", last):
        found, gaps = payloads(member[:len(member) // 2] + rest)
        assert 8 <= len(found) - bool(rest) <= 11 and gaps == 1
        assert found == bodies[:len(found) - bool(rest)] + [b"last"] * bool(rest)
    changed = bytearray(member)
    changed[len(member) // 2] ^= 0xFF
    found, gaps = payloads(bytes(changed) + last)
    assert found[:8] == bodies[:8] and found[-1] == b"last" and gaps and len(set(found)) == len(found)
    # A changed header that only the checksum shows: nothing is lost, and nothing passes as sound.
    doubtful = compress(record([("A", "b")], b"x"))
    doubtful = doubtful[:-8] + bytes([doubtful[-8] ^ 1]) + doubtful[-7:]
    assert [(bool(row[2]), row[4]) for row in salvage(doubtful + last)] == [(True, b"x"), (False, b"last")]


def test_archives_round_trip(spark):
    rows = [(1, "é\n", "u\r\nInjected: x"), (2, None, None), (3, "x" * 17_000_000, "long")]
    frame = spark.createDataFrame(rows, "id bigint, body string, url string")
    folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
    write_archives(frame.withColumn("body", F.encode("body", "UTF-8")), folder,
                   {"Id": F.col("id").cast("string"), "Url": F.col("url")}, "body")
    found = {row["headers"]["id"]: row for row in read_archives(spark, folder).collect()}
    assert {key: bytes(row["payload"]).decode() for key, row in found.items()} == {
        str(key): body or "" for key, body, _ in rows}
    assert found["1"]["headers"]["url"] == "u Injected: x" and "url" not in found["2"]["headers"]
    for file in Path(folder).glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") or not file.stat().st_size


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_archived_pages(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()
    first: dict[str, int] = {}
    for page in sorted(pages, key=lambda p: (p["page_id"] is None, p["page_id"])):
        first.setdefault(page["html"] or "", page["page_id"])
    expected = sorted((str(p["page_id"]), len((p["html"] or "").encode()), digest((p["html"] or "").encode()),
                       str(first[p["html"] or ""] if p["page_id"] is not None
                           and p["page_id"] != first[p["html"] or ""] else None)) for p in pages)
    found = jobs.page_archives(spark, folder).collect()
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], str(r["refers_to"]))
                  for r in found) == expected
    assert all((r["record_type"] == "revisit") == (r["refers_to"] is not None) for r in found)
