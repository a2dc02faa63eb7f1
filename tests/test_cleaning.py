"""Cleaning jobs on values whose results were worked out by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dirloom.functions.contacts import clean_email, phone_display, phone_key
from dirloom.functions.text import case_fold, clean_text, name_key
from dirloom.functions.urls import canonical_url
from dirloom.operators import contacts


def one(spark, col, *values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(col).collect()]


def test_text_examples(spark):
    got = one(spark, clean_text("v"), "  Москва&nbsp;  офис\n 1 ", "\x1c a　b ", "", None, "&amp;amp;", "&copy 2")
    assert got == ["Москва офис 1", "a b", None, None, "&amp;", "© 2"]


def test_phone_examples(spark):
    got = one(spark, phone_display("v"), "tel:+374%2010?x", "TEL:+374 10", "+374%3F5", "50%zz", "tel:")
    assert got == ["+374 10", "TEL:+374 10", "+374", "50%zz", None]
    keys = one(spark, phone_key(phone_display("v")), "+374 10 12-34-56", "+374(10)12 34 56", "37410", "+", "x")
    assert keys == ["+37410123456", "+37410123456", "37410", "+", None]


def test_email_examples(spark):
    got = one(spark, clean_email("v"), "MAILTO:A%40B.example?cc=c", "  Info@X.example ", "a@x,b@y", "mailto:")
    assert got == ["a@b.example", "info@x.example", "a@x,b@y", None]


def test_urls(spark):
    cases = [
        ("http://[::1]:8080/x", None, "http://[::1]:8080/x"),
        ("http://x[::1]/a", None, None),
        ("http://[::1]x:80/a", None, None),
        ("http://[bad", None, None),
        ("a//../b", "https://k.example/x/", "https://k.example/x/a/b"),
        ("../n", "https://k.example/p/q/r", "https://k.example/p/n"),
        ("?", "https://k.example/p?old=1", "https://k.example/p"),
        ("?new=2", "https://k.example/p?old=1", "https://k.example/p?new=2"),
        ("", "https://k.example/p", None),
        ("HTTPS://me:pw@K.Example//a//b#z", None, "https://k.example/a/b"),
        ("https://k.example:0443/", None, "https://k.example:443/"),
        ("https://k.example:65536/", None, None),
        ("https://k.example:port/", None, None),
        ("ftp://k.example/", None, None),
        ("JavaScript:go()", "https://k.example/", None),
        ("https://k.example/a/b?x=/../#", None, "https://k.example/a/b?x=/../"),
        ("https://k.example/a/../b", "https://k.example/", "https://k.example/a/../b"),
        ("https://k.example/a?", None, "https://k.example/a"),
        ("https://k.example", None, "https://k.example/"),
        ("/a/b/?q=1", "https://k.example?z", "https://k.example/a/b/?q=1"),
        ("/a/b", "https://K.example:0/x", "https://k.example/a/b"),
        ("/a/..b/.", "https://k.example/", "https://k.example/a/..b/"),
        ("//h.example/a", "http://k.example/", "http://h.example/a"),
        ("/a\n", " https://k.example/ ", "https://k.example/a"),
    ]
    df = spark.createDataFrame([(n, v, b) for n, (v, b, _) in enumerate(cases)], "n int, v string, b string")
    got = {r.n: r.url for r in df.select("n", canonical_url("v", "b").alias("url")).collect()}
    assert [got[n] for n in range(len(cases))] == [want for *_, want in cases]


def test_entity_lists_keep_first_spelling_and_order(spark):
    rows = [(5, 2, "phone", "+9 8-7", None), (5, 0, "phone", "tel:+98%207", None), (5, 1, "phone", "44", None), (5, 3, "phone", None, None)]
    df = spark.createDataFrame(rows, "entity_id bigint, pos int, kind string, value string, base_url string")
    assert [list(r.phones) for r in contacts.distinct_phones(df).collect()] == [["+98 7", "44"]]


def test_name_keys(spark):
    names = ["ООО «Ромашка»", "ооо ромашка!", "Straße", "ΣΟΦΙΑΣ", None, "—", "ﬁrma ſ", "Ꭰ", "Name_1"]
    got = one(spark, name_key("v"), *names)
    assert got[:5] == ["оооромашка", "оооромашка", "strasse", "σοφιασ", ""]
    assert got[6] == "firmas" and got[8] == "name_1"
    assert one(spark, case_fold("v"), "և")[0] == "եւ"


def test_case_folding_of_every_character(spark):
    """One text per block of 256 characters, and each character that becomes several by itself."""
    blocks = ["".join(map(chr, range(n, n + 256))) for n in range(0, 0x110000, 256) if not 0xD800 <= n < 0xE000]
    texts = blocks + [f"Aß{c}" for block in blocks for c in block if len(c.casefold()) > 1]
    assert one(spark, case_fold("v"), *texts) == [text.casefold() for text in texts]


def test_external_links_split(spark):
    rows = [
        (1, 0, "url", "https://m.facebook.com/x", "https://d.example/"),
        (1, 1, "url", "https://notfacebook.com/x", "https://d.example/"),
        (1, 2, "url", "https://m.dir.example/x", "https://d.example/"),
        (1, 3, "url", "https://www.dir.example/x", "https://d.example/"),
        (1, 4, "url", "https://apps.apple.com/app", "https://d.example/"),
        (1, 5, "url", "/relative/only", "https://d.example/"),
        (1, 6, "url", "https://notfacebook.com/x#frag", "https://d.example/"),
    ]
    contacts_df = spark.createDataFrame(rows, "entity_id bigint, pos int, kind string, value string, base_url string")
    rules = spark.createDataFrame(
        [("facebook.com", "social"), ("apps.apple.com", "app_store"), ("dir.example", "own_site")], "host string, kind string"
    )
    r = contacts.external_links(contacts_df, rules).collect()[0]
    assert list(r.websites) == ["https://notfacebook.com/x", "https://m.dir.example/x"]
    assert list(r.social_links) == ["https://m.facebook.com/x"]


def test_top_hosts_and_distinct_hosts(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    top = contacts.top_website_host_report(spark, d).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    counts = [(-r.entities, r.host) for r in top]
    assert counts == sorted(counts)
    est = contacts.approx_distinct_host_report(spark, d).collect()[0]
    urls = contacts.canonical_url_values(spark, d).filter(F.col("url").isNotNull())
    hosts = {u.split("/")[2].lower().removeprefix("www.") for u in [r.url for r in urls.collect()]}
    assert est.urls == urls.count()
    assert est.hosts == len(hosts)
