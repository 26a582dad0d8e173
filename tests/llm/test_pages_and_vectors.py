"""Page text, URL verdicts and embedding groups on small tables that state their results."""

from __future__ import annotations

import numpy as np
import pytest

from audience_lake.llm import embeddings, page_text, url_rules

PAGE = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a>Home</a></nav>"
        "<article class=x><h1>A&amp;B</h1><p>One  <b>two</b><br>three<p>Shared line</article>"
        "<div class='ad'>Buy</div><footer>End</footer>")


def test_page_text(spark):
    loose = "<p>Shared line</p><p>{}</p><p>Bottom</p>"
    pages = spark.createDataFrame(
        [(1, "http://h.x/a/1", PAGE, "old"), (2, "http://h.x/a/2", PAGE, None), (3, "http://l.x/b/1", loose.format("Own 1"), None),
         (4, "http://l.x/b/2", loose.format("Own 2"), None), (5, None, None, None), (6, "x", "<p>only &lt; text", None)],
        "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages.coalesce(1)).collect()}
    assert got[1] == got[2] == "A&B\nOne two three\nShared line"
    assert set(got) == {1, 2, 3, 4, 5, 6} and got[5] == "" and got[6] == "only < text"


@pytest.mark.parametrize("ranges, waiting", [(1, 1 << 24), (7, 1 << 24), (3, 0)])
def test_copies_keep_their_text_and_template_lines_go(spark, monkeypatch, ranges, waiting):
    monkeypatch.setattr(page_text, "WAITING_BYTES", waiting)
    loose, framed = "<p>Top</p><p>Own {}</p><p>Bottom</p>", "<p>Top</p><article>Own {}</article><p>Note {}</p><p>Bottom</p>"
    rows = [(i, f"http://l.x/b/{i // 4}?utm_source={i % 4}", loose.format(i // 4)) for i in range(40)]
    rows += [(100 + i, f"http://m.x/b/{i}", framed.format(i, i)) for i in range(10)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        got = {r.page_id: r.text for r in page_text.extract_text(
            spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {i: f"Own {i // 4}" for i in range(40)} | {100 + i: f"Own {i}\nNote {i}" for i in range(10)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article>Text</article>", "<body class='comments-open'><p>Text</p>",
    "<div id='header-and-main'><p>Logo</p><main class='no-sidebar'>Text</main></div>", "<article id='post-social'>Text<div class='ad'>Buy</div></article>",
    "<nav><article>Menu</article></nav><p>Text"])
def test_names_never_hide_an_article(page):
    assert [text for text, place in page_text.page_lines(page) if place != "furniture"] == ["Text"]


@pytest.mark.parametrize("page, text", [
    ("<body><form><nav>Menu</nav><article>Text</article><footer>End</footer></form>", ["Text"]),
    ("<body><form><div class='menu'>Menu</div><p>Long enough text</p></form><p>Tail</p>", ["Long enough text", "Tail"]),
    ("<body><form><p>Name and address</p></form><main>Text</main>", ["Text"]),
    ("<article>Text<form>Your comment on this</form></article>", ["Text"]),
    ("<form>Search</form><div><p>A longer text</p></div><form><p>Mail</p></form>", ["A longer text"]),
    ("<body><form><div><p>First part</p></div><main>Text</main><p>Last</form><form>Search</form>", ["First part", "Text", "Last"])])
def test_a_form_around_the_page_is_no_furniture(page, text):
    assert [line for line, place in page_text.page_lines(page) if place != "furniture"] == text


def test_shared_lines_are_a_longest_common_subsequence():
    assert page_text.shared_lines(list("abcab"), list("xbcaa")) == {1, 2, 3}
    assert page_text.shared_lines(["a"] * 5000, ["a"] * 4000) == set(range(4000))
    assert page_text.shared_lines([], ["a"]) == set()


def test_verdicts_follow_links_and_allow_wins(spark):
    rules = [("bad.x/", "block"), ("bad.x/ok/", "allow")]
    urls = ["http://WWW.Bad.x/p", "http://sub.bad.x/ok/1", "http://a.x/1", "http://b.x/2", "http://c.x/3", "http://notbad.x/", None, "bad.x/p"]
    links = [("http://a.x/1", "http://bad.x/p"), ("http://b.x/2", "http://bad.x/q"), ("http://b.x/2", "http://bad.x/ok/2"),
             ("http://c.x/3", "http://a.x/1")]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "id long, url string"),
                               spark.createDataFrame(links, "url string, target string"), rules)
    assert {r.id: (r.host, r.rule, r.verdict) for r in got.collect()} == {
        0: ("www.bad.x", "bad.x/", "block"), 1: ("sub.bad.x", "bad.x/ok/", "allow"), 2: ("a.x", None, "block"),
        3: ("b.x", None, "allow"), 4: ("c.x", None, "block"), 5: ("notbad.x", None, "allow"), 6: ("", None, "allow"),
        7: ("", None, "allow")}


def test_links_are_completed_before_they_join_pages(spark):
    link, base = "<link rel=canonical href='{}'>", "<base href='/deep/er/'>"
    pages = [("http://a.x/de/1", link.format("/de/page")), ("http://a.x/de/2", link.format("page.html")),
             ("https://a.x/3", link.format("//bad.x/p?a=1&amp;b=2")), ("http://a.x/4", base + link.format("q")),
             ("http://a.x/5", "<meta http-equiv=refresh content='0; url=../6'>"), ("http://a.x/7", link.format("http://[bad/")),
             ("http://a.x/8", link.format("http://b.x/full"))]
    links = url_rules.page_links(spark.createDataFrame(pages, "url string, html string"))
    assert {r.url: r.target for r in links.collect()} == {
        "http://a.x/de/1": "http://a.x/de/page", "http://a.x/de/2": "http://a.x/de/page.html", "https://a.x/3": "https://bad.x/p?a=1&b=2",
        "http://a.x/4": "http://a.x/deep/er/q", "http://a.x/5": "http://a.x/6", "http://a.x/8": "http://b.x/full"}
    urls = spark.createDataFrame([(url,) for url, _ in pages], "url string")
    assert [r.url for r in url_rules.judge_urls(urls, links, [("bad.x/", "block")]).where("verdict = 'block'").collect()] == ["https://a.x/3"]


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PIECE", 15)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 24))
    vectors = [centres[i % 12] + random.normal(size=24) * random.choice([0, 0.15, 0.3]) for i in range(150)]
    rows = [(i, v.tolist(), int(i % 12 > 5)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, vectors[0].tolist(), None), (904, [], 1), (905, [1.0, None], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    near &= np.equal.outer([r[2] for r in rows], [r[2] for r in rows]) & ~np.eye(len(rows), dtype=bool)
    assert sum(got[i][0] for i in range(150)) >= 0.99 * near.sum()
    assert all(got[i][0] <= near[i].sum() for i in range(150))
    assert all(got[i] == (0, i) for i in range(900, 906))
