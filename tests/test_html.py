"""Element table, link discovery and profile extraction on small pages written for the tests.

All markup, names and contacts below are made up for the tests.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dirloom.functions.html_tokens import SCHEMA, _TreeBuilder, elements_from_batches, page_elements as tokenize
from dirloom.operators import html_pages, listings, profiles
from dirloom.sources import stages

BASE = "https://dir.example"

LISTING = """<html><body><nav><a href="/ru/companies/decoy/1">nav</a></nav>
<main id="content"><p>Найдено: 1 234 компании</p>
<a data-counter="1" href="/ru/companies/counter/9">c</a>
<div id="results_list_wrapper"><div class="results_list">
<a href="/ru/companies/alpha/1">a</a><a href="/ru/companies/beta/2#top">b</a>
<a href="/ru/companies/alpha/1#top">a again</a><a href="/ru/companies/bad_slug/3">x</a>
</div></div>
<div class="paging"><a href="/ru/yellow_pages-1/yp/7?">1</a><a href="/ru/yellow_pages-2/yp/7?">2</a>
<a href="/ru/yellow_pages-3/yp/7">3</a></div><a class="next_page" href="/ru/yellow_pages-2/yp/7?">next</a>
</main><footer><a href="/ru/companies/partner/5">p</a></footer></body></html>"""

FALLBACK_LISTING = """<html><body><div id="results_list_wrapper"><a href="/companies/x">odd</a></div>
<main><a href="/ru/companies/gamma/4">g</a></main></body></html>"""

# One page with a value for every field, in the list, table and block layouts, and with
# links outside the result block that must not count.
PROFILE = """<html><head><script type="application/ld+json">{"@type": "Corporation", </script>
<script type="application/ld+json">["crumbs", {"@type": "WebPage", "name": "Page"},
 {"@type": "Corporation", "name": "Honey Ltd", "telephone": "+1 200 77", "email": "Hive@Honey.example"}]</script></head>
<body><footer><a href="tel:+1 900 1">banner</a></footer>
<div class="result_main"><div class="preview_info_block">Raw honey &lt;3</div>
<h1 class="company_name">Honey<br> &amp; Wax</h1>
<table><tr><th>Юридическое название</th><td>Wax Works</td></tr>
<tr><th>Виды деятельности</th><td>Пасека</td></tr></table>
<dl><dt>Директор</dt><dd>Mira Bell, генеральный директор</dd><dt>Дата обновления</dt><dd>11.12.2025</dd></dl>
<p><a href="https://instagram.com/honey">photos</a> <a href="https://honey.example/shop?x=1&amp;y=2">shop</a>
<a href="https://dir.example/help">help</a> <a href="mailto:bees@honey.example">write</a>
<a href="tel:+1%20200%2033">call</a> <a href="tel:+1(200)33">same number</a> <a href="tel:+1 200 44">store</a></p>
</div></body></html>"""

TABLE_PROFILE = """<html><body><h1></h1>
<script type="application/ld+json">{"@type": "Corporation", "name": null}</script>
<table><tr><td>Руководитель:</td><td>Петров, мл.</td></tr></table>
<div class="inner_subtitle">Дата обновления информации</div><div>02.02.2020</div>
<div class="preview_info_block">   </div><dl><dt>Описание</dt><dd>label description</dd></dl>
</body></html>"""

JSON_ONLY = """<html><body><p>no heading</p>
<script type="application/ld+json">{"@type": "organization", "name": "Only Json",
 "telephone": "+374 55 555555", "address": "Plain address"}</script></body></html>"""


def elements(spark, pages):
    df = spark.createDataFrame(pages, "page_id bigint, html string")
    return html_pages.element_table(df, "test-elements")


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def tree(html):
    """Tag, classes and own text of every element of a page, read from its one stored text."""
    rows, error = tokenize(1, html)
    assert error is None
    named = [dict(zip(SCHEMA.names, row)) for row in rows]
    text = "".join(named[0]["page_text"])
    return [(r["tag"], r["classes"], text[r["text_start"] : r["text_end"]]) for r in named], named


def test_tokenizer_tree_and_text():
    elements, rows = tree("<div class='a b' id=x><p>one<p>two</div><br><script>var s='</p>';</script>")
    assert elements == [("div", ["a", "b"], "one two"), ("p", [], "one"), ("p", [], "two"), ("br", [], ""), ("script", [], "")]
    assert rows[0]["end_pos"] == 2 and rows[2]["parent_pos"] == 0  # the second p closed the first
    assert [r["depth"] for r in rows] == [0, 1, 1, 0, 0]
    assert rows[4]["raw_text"] == "var s='</p>';"


def test_profile_links_and_pager(spark):
    el = elements(spark, [(1, LISTING), (2, FALLBACK_LISTING)])
    bases = spark.createDataFrame([(1, BASE), (2, BASE)], "page_id bigint, base_url string")
    links = listings.profile_links(el, bases).orderBy("page_id", "link_rank").collect()
    assert [(r.page_id, r.url) for r in links] == [
        (1, f"{BASE}/ru/companies/alpha/1"),
        (1, f"{BASE}/ru/companies/beta/2"),
        (1, f"{BASE}/ru/companies/counter/9"),
    ]
    pager = listings.pagination_links(el, bases).orderBy("link_rank").collect()
    assert [r.url for r in pager] == [
        f"{BASE}/ru/yellow_pages-1/yp/7",
        f"{BASE}/ru/yellow_pages-2/yp/7",
        f"{BASE}/ru/yellow_pages-3/yp/7",
    ]
    counts = {r.page_id: r.result_count for r in listings.result_counts(el).collect()}
    assert counts == {1: 1, 2: None}


def extract(spark, pages):
    el = elements(spark, pages)
    src = spark.createDataFrame([(p, f"{BASE}/ru/companies/c/{p}") for p, _ in pages], "page_id bigint, source_url string")
    rules = spark.createDataFrame(
        [("instagram.com", "social"), ("apps.apple.com", "app_store"), ("dir.example", "own_site")], "host string, kind string"
    )
    return {r.page_id: r for r in profiles.extract_records(src, el, rules).collect()}


def test_profile_fields(spark):
    got = extract(spark, [(1, PROFILE), (2, TABLE_PROFILE), (3, JSON_ONLY)])
    p = got[1]
    assert (p.company_name, p.legal_name, p.company_description) == ("Honey & Wax", "Wax Works", "Raw honey <3")
    assert (p.director_name, p.director_position, p.last_updated) == ("Mira Bell", "генеральный директор", "11.12.2025")
    assert list(p.activity_types) == ["Пасека"]
    assert list(p.phone_numbers) == ["+1 200 33", "+1 200 44"]
    assert list(p.email_addresses) == ["bees@honey.example"]
    assert list(p.websites) == ["https://honey.example/shop?x=1&y=2"]
    assert list(p.social_links) == ["https://instagram.com/honey"]

    t = got[2]
    assert t.company_name is None  # empty heading, JSON-LD name is null
    assert t.director_name == "Петров, мл."
    assert t.director_position is None  # a td label does not give the position
    assert t.last_updated == "02.02.2020"
    assert t.company_description is None  # an empty block suppresses the labelled one

    j = got[3]
    assert j.company_name == "Only Json"
    assert list(j.phone_numbers) == ["+374 55 555555"]
    assert list(j.addresses) == ["Plain address"]
    assert list(j.websites) == []


def test_json_backfill_uses_first_organization(spark):
    page = PROFILE.replace('<h1 class="company_name">Honey<br> &amp; Wax</h1>', "").replace("tel:", "x:").replace("mailto:", "x:")
    r = extract(spark, [(1, page)])[1]
    assert (r.company_name, list(r.phone_numbers), list(r.email_addresses)) == ("Honey Ltd", ["+1 200 77"], ["hive@honey.example"])


def test_jsonld_lists_keep_their_objects(spark):
    objects = html_pages.jsonld_objects(elements(spark, [(1, PROFILE), (3, JSON_ONLY)])).collect()
    assert sorted((r.page_id, r["index"], r.name) for r in objects) == [(1, 1, "Page"), (1, 2, "Honey Ltd"), (3, 0, "Only Json")]


def test_label_prefix_only_without_exact_match(spark):
    page = "<html><body><h1>N</h1><div>Адрес: X</div><div>Y</div><span>Адрес</span><b>Z</b></body></html>"
    assert list(extract(spark, [(1, page)])[1].addresses) == ["Z"]
    page = "<html><body><h1>N</h1><div>Адрес: X</div><div>Y</div></body></html>"
    assert list(extract(spark, [(1, page)])[1].addresses) == ["Y"]


def test_scope_limits_contacts(spark):
    rows = html_pages.page_elements(spark.createDataFrame([(1, PROFILE)], "page_id bigint, html string"))
    scoped = profiles.with_scope(rows).filter(F.col("tag") == "a").select("in_scope", html_pages.attr("href").alias("h"))
    flags = {r.h: r.in_scope for r in scoped.collect()}
    assert flags["tel:+1 900 1"] is False
    assert flags["https://instagram.com/honey"] is True


def test_per_page_steps_do_not_shuffle_the_element_table(spark, request):
    el = elements(spark, [(1, PROFILE), (2, TABLE_PROFILE)])
    # Also where the pages' texts are too large to broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold))
    assert exchanges(profiles.label_matches(el)) == 0
    assert exchanges(profiles.label_values(el)) == 0
    assert exchanges(profiles.position_facts(el)) == 0
    values = {(r.page_id, r.field): r.value for r in profiles.label_values(el).collect()}
    assert values[(1, "legal_name")] == "Wax Works"
    assert values[(2, "director")] == "Петров, мл."


def test_element_buckets_follow_the_setting(spark):
    from dirloom.session import ELEMENT_BUCKETS_CONF, element_buckets

    bodies = spark.createDataFrame([(1, "<p>x</p>")], "page_id bigint, html string")
    assert element_buckets(spark) == 8
    spark.conf.set(ELEMENT_BUCKETS_CONF, "3")
    try:
        assert element_buckets(spark) == 3
        el = html_pages.element_table(bodies, "three-buckets")
        assert [r.tag for r in el.collect()] == ["p"]
        names = [t.name for t in spark.catalog.listTables() if t.name.startswith("dirloom_three_buckets_")]
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {names[0]}").collect()}
        assert details["Num Buckets"] == "3"
        assert details["Bucket Columns"] == "[`page_id`]"
    finally:
        spark.conf.unset(ELEMENT_BUCKETS_CONF)


def test_page_without_fields_keeps_its_row(spark):
    pages = spark.createDataFrame([(1, PROFILE), (2, "<html><body></body></html>")], "page_id bigint, html string")
    el = html_pages.element_table(pages, "test-empty-page")
    src = pages.select("page_id", F.lit(f"{BASE}/ru/companies/c/1").alias("source_url"))
    rules = spark.createDataFrame([("dir.example", "own_site")], "host string, kind string")
    rows = {r.page_id: r for r in profiles._per_page(pages, profiles.profile_fields(el, src, rules)).collect()}
    assert set(rows) == {1, 2}
    assert list(rows[2].activities) == [] and list(rows[2].phones) == []
    assert list(rows[1].activities) == ["Пасека"]


def test_released_element_tables_leave_the_catalog_but_keep_their_files(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>")], "page_id bigint, html string")
    el = html_pages.element_table(pages, "test-release")
    files = el.inputFiles()
    released = stages.release(spark, "test-release")
    assert any(name.startswith("dirloom_test_release_") for name in released)
    remaining = {t.name for t in spark.catalog.listTables()}
    assert not remaining & set(released)
    assert spark.read.parquet(*files).count() == 1


@pytest.mark.parametrize("tag", ["a", "div", "span"])
def test_rows_grow_with_the_page_at_any_depth(tag):
    """Twice the unclosed tags give about twice the stored characters, and lose no text."""

    def volume(count):
        elements, rows = tree("<main>" + "".join(f'<{tag} id="i{n}">w{n}' for n in range(count)))
        assert len(rows) == count + 1
        assert elements[0][2].split() == [f"w{n}" for n in range(count)]
        return sum(len(str(list(row.values()))) for row in rows)

    assert volume(8000) < 2.5 * volume(4000)


def test_next_anchor_closes_an_open_one():
    assert tree('<div><a class="x y">one<a>two<b>three</b></div><p>four')[0] == [
        ("div", [], "one two three"),
        ("a", ["x", "y"], "one"),
        ("a", [], "two three"),
        ("b", [], "three"),
        ("p", [], "four"),
    ]


def test_deep_nesting_keeps_links_and_long_texts(spark):
    """A phone below 300 blocks counts, and texts longer than one stored piece are whole."""
    about = " ".join(f"слово{n}" for n in range(3000))
    deep = "<div>" * 300 + '<a href="tel:+1 5">call</a>' + "</div>" * 300
    page = f'<body><p>{about}</p><div class="result_main"><h1>Deep</h1>{deep}<div class="preview_info_block">{about}</div></div><a href="tel:+1 6">out</a></body>'
    got = extract(spark, [(1, page)])[1]
    assert (got.company_name, list(got.phone_numbers), got.company_description) == ("Deep", ["+1 5"], about)


def test_contacts_plan_neither_labels_nor_json(spark):
    el = elements(spark, [(1, PROFILE)])
    src = spark.createDataFrame([(1, BASE)], "page_id bigint, source_url string")
    rules = spark.createDataFrame([("dir.example", "own_site")], "host string, kind string")
    plan = profiles.profile_fields(el, src, rules, ["phone", "email"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "from_json" not in plan and "array_join" not in plan


def test_elements_are_handed_on_in_small_batches():
    page = "<ul>" + "<li class='a'>x</li>" * 50 + "</ul>"
    pages = pa.RecordBatch.from_pydict({"page_id": pa.array(range(1000), pa.int64()), "html": [page] * 1000})
    sizes = [batch.num_rows for batch in elements_from_batches([pages])]
    assert sum(sizes) == 51_000
    assert max(sizes) < 20_000


def test_usual_spelling_reads_like_the_standard_library():
    # Markup made up for the test, in usual and unusual spellings.
    pieces = [
        "<!DOCTYPE html>", "<!-- a -->", "<!-- a-b -->", '<div class="a b">', "</div>", "<p>", "<br/>", "<a href='x&amp;y'>", "</a>",
        "<a b=1/>", "<input disabled>", "<LI Class=c>", "</li >", "<script>", "var x = '</p>';", "</script>", "</SCRIPT>", "<style>", "</style>",
        "text &lt; ", "&am", "<3", "<", ">", '"',
    ]
    choose = random.Random(1)
    for _ in range(3000):
        html = "".join(choose.choices(pieces, k=8))
        usual, standard = _TreeBuilder(1), _TreeBuilder(1)
        usual.read(html)
        standard.feed(html)
        standard.close()
        standard._close_to(0)
        assert (usual.rows, usual.pieces) == (standard.rows, standard.pieces), html


def test_elements_name_the_text_that_follows():
    """Next siblings and label values equal a search among the later children of the same parent."""
    choose = random.Random(2)
    for _ in range(300):
        tags = choose.choices(["dt", "dd", "td", "th", "div", "b", "/div"], k=12)
        rows = tree("<body>" + "".join("</div>" if t == "/div" else f"<{t}>w{n}" for n, t in enumerate(tags)))[1]
        for row in rows:
            later = [r for r in rows if r["parent_pos"] == row["parent_pos"] and r["pos"] > row["pos"]]
            value = {"dt": "dd", "th": "td", "td": "td"}.get(row["tag"])
            answers = [r for r in later if value in (None, r["tag"])]
            place = lambda found: (found[0]["text_start"], found[0]["text_end"]) if found else (None, None)
            assert (row["next_start"], row["next_end"]) == place(later)
            assert (row["value_start"], row["value_end"]) == place(answers)
            assert row["value_pos"] == (answers[0]["pos"] if answers else None)


def test_facts_need_no_window_over_all_elements(spark):
    """Only labels and headings are sorted, and each link is resolved once."""
    el = elements(spark, [(1, PROFILE)])
    src = spark.createDataFrame([(1, BASE)], "page_id bigint, source_url string")
    rules = spark.createDataFrame([("dir.example", "own_site")], "host string, kind string")
    plan = lambda *fields: profiles.profile_fields(el, src, rules, list(fields))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan("date_subtitle")
    assert plan("director", "address").count("Window ") == 1
    # The elements are read once for the scope and once for the links.
    assert plan("website", "social").count("Relation") == plan("phone", "email").count("Relation") == 2


def test_records_need_only_the_elements_that_are_stored_for_them(spark):
    pages = spark.createDataFrame(list(enumerate([PROFILE, TABLE_PROFILE, JSON_ONLY, "<p></p>"])), "page_id bigint, html string")
    src = pages.select("page_id", F.lit(f"{BASE}/ru/companies/c/1").alias("source_url"))
    rules = spark.createDataFrame([("dir.example", "own_site")], "host string, kind string")
    whole = html_pages.element_table(pages, "test-records")
    few = html_pages.element_table(pages, "test-records", profiles.record_elements())
    assert few.count() < whole.count() and not few.filter("tag = 'p' and pos > 0").count()
    of_whole, of_few = (sorted(profiles.extract_records(src, el, rules).collect()) for el in (whole, few))
    assert of_few == of_whole and len(of_few) == 4
