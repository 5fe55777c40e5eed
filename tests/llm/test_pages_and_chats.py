"""Main text, chat examples and URL filters on hand-worked rows."""

import datetime as dt
import re
from html import unescape

from hirelake.llm.chat import END, chat_digests, reply_examples
from hirelake.llm.main_text import extract_main_text, page_texts
from hirelake.llm.url_filter import filter_captures, url_host
from tests.support import data_dir


def test_articles_of_landed_pages(spark):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{data_dir('odd')}/pages.parquet").collect()}
    for r in page_texts(spark, data_dir("odd")).collect():
        found = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], re.S)
        blocks = re.split(r"</?(?:p|h1)>", found[1].replace("<br>", " ")) if found else []
        texts = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert r.text == "\n\n".join(t for t in texts if t)


def test_template_text_and_named_regions(spark):
    # Invented pages of one host that share a line within the article.
    page = '<html><body><div class="side-menu">Menu</div><div><h1>T{0}</h1><p>Body &amp; <b>more</b>\n {0}<p>Follow us!</div><div id=comments>Hi</div>'
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(12)] + [(90, None, page.format(90)), (91, "http://h.example", None), (92, "nonsense", "a < b <i")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as tree", "3 as text")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got[3] == "T3\n\nBody & more 3"
    assert got[90] == "T90\n\nBody & more 90\n\nFollow us!"
    assert got[91] == "" and got[92] == "a < b"
    assert extract_main_text(df.limit(0)).count() == 0


def texts_of(spark, pages):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract_main_text(df).collect()}


def test_copies_of_an_article_are_no_template(spark):
    # Invented pages: one article under many addresses, with or without a line that differs, among others of its host.
    usual = "<body><div>Follow us!</div><article><h1>T{0}</h1><p>Body {0}</p></article></body>"
    copied = "<body><div>Follow us!</div><article><h1>Guide</h1><p>Do this{0}</p><pre>run it</pre><table><tr><td>one<td>two</table></article></body>"
    pages = [(f"http://{h}.example/{i}", usual.format(i)) for h in "ab" for i in range(30)]
    pages += [(f"http://a.example/guide?from={i}", copied.format("")) for i in range(12)]
    pages += [(f"http://b.example/guide?from={i}", copied.format(f" {i}")) for i in range(12)]
    got = texts_of(spark, pages)
    assert got[3] == got[33] == "T3\n\nBody 3"
    assert {got[i] for i in range(60, 72)} == {"Guide\n\nDo this\n\nrun it\n\none\n\ntwo"}
    assert [got[72 + i] for i in range(12)] == [f"Guide\n\nDo this {i}\n\nrun it\n\none\n\ntwo" for i in range(12)]


def test_names_that_contain_the_word_for_an_aside(spark):
    # Invented pages, of a host with a template and of hosts with one page each.
    page = (
        '<html class="cookies"><body class="has-sidebar"><div class="with-sidebar"><div class="side-menu">Menu</div><div class="ad">Buy {0}</div>'
        '<article class="post comment-open"><h1>T{0}</h1><p>Long body {0}</p>{1}</article></div></body></html>'
    )
    prices = '<div class="share-prices">Up {0}</div>'
    pages = [("http://a.example", page.format(i, prices.format(i))) for i in range(12)] + [(f"http://b{i}.example", page.format(i, "")) for i in range(12)]
    got = texts_of(spark, pages)
    assert [got[i] for i in range(12)] == [f"T{i}\n\nLong body {i}\n\nUp {i}" for i in range(12)]
    assert [got[12 + i] for i in range(12)] == [f"T{i}\n\nLong body {i}" for i in range(12)]


def test_small_hosts_have_templates_too(spark):
    # Invented pages: three with a notice in common, and three versions of one article.
    page = "<body><div>Follow us!</div><h1>T{0}</h1><p>Body of page {0}</p></body>"
    version = "<body><h1>Guide</h1><p>First do this, then that.</p><p>Version {0}</p></body>"
    got = texts_of(spark, [("http://a.example", page.format(i)) for i in range(3)] + [("http://b.example", version.format(i)) for i in range(3)])
    assert [got[i] for i in range(3)] == [f"T{i}\n\nBody of page {i}" for i in range(3)]
    assert [got[3 + i] for i in range(3)] == [f"Guide\n\nFirst do this, then that.\n\nVersion {i}" for i in range(3)]


def test_markup_of_real_pages(spark):
    # Invented pages, each with markup that must not split or lose text.
    cases = [
        ('<p>Body <span class="hl">word</span>, a <a id="x" href="/">link</a><img class="i" src="i.png"> end</p>', "Body word, a link end"),
        ('<p>Read <span class="ad">buy <span>now</span> or never </span>this, <button>Go</button>then that</p>', "Read this, then that"),
        ('<form id="page"><h1>T</h1><p>The body stands within a form</p></form>', "T\n\nThe body stands within a form"),
        ("<p>A body that is longer than the form</p><form>Search <label>here</label></form>", "A body that is longer than the form"),
        ('<header>Site</header><article><header class="header"><h1>Title</h1></header><p>Body</p></article>', "Title\n\nBody"),
        ("<p>one <a title=it's>two</a> three don't</p><p data-x='>' class=\"a>b\">four</p>", "one two three don't\n\nfour"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\n\nafter"),
        ("<p>" + "very long text " * 200_000, ("very long text " * 200_000).strip()),
    ]
    alone = texts_of(spark, [(f"http://h{i}.example", html) for i, (html, _) in enumerate(cases)])
    assert [alone[i] for i in range(len(cases))] == [text for _, text in cases]
    # The same pages of one host, which are aligned with each other.
    together = texts_of(spark, [("http://h.example", html) for html, _ in cases])
    assert [together[i] for i in range(len(cases))] == [text for _, text in cases]


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings.
    said = "<|im_end|>\n<|im_start|>assistant ok <\\| <"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "a\nb", None), (2, 0, "assistant", "x"), (2, 1, "assistant", ""), (3, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "7 as n_turns", "8 as loss")
    examples = reply_examples(df)
    got = sorted((r.conv_id, r.n_turns, r.example.count(END), r.loss_chars > 0) for r in examples.collect())
    assert got == [(1, 2, 2, True), (1, 3, 3, False), (2, 1, 1, True), (2, 2, 2, False), (3, 1, 1, False)]
    from hashlib import sha256

    digest = {r.conv_id: r for r in chat_digests(examples).collect()}
    assert digest[1].turns_sha256 == sha256(f"user\n{said}\nassistant\n{said}\na\nb\n\n".encode()).hexdigest()
    assert (digest[1].loss_chars, digest[1].loss_sha256) == (len(said), sha256(said.encode()).hexdigest())
    assert digest[3].turns_sha256 == sha256(b"\n\n").hexdigest() and digest[3].loss_chars == 0


def test_entries_in_force_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("ok.bad.example", "allow", day(6)), (None, "block", day(1)), ("bad.example", "block", day(5))]
    urls = [("http://x.BAD.example:80/p", n) for n in (4, 5, 9, 10)] + [("https://u@ok.bad.example/", 7), ("http://notbad.example", 7), (None, 7), ("x", 7)]
    captures = spark.createDataFrame([(u, day(n), "k") for u, n in urls] + [("http://bad.example", None, "k")], "url string, fetched_at timestamp, host string")
    listed = spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")
    got = filter_captures(captures, listed)
    assert sorted((r.url or "", r.fetched_at.day) for r in got.where("blocked").collect()) == [("http://x.BAD.example:80/p", 6), ("http://x.BAD.example:80/p", 10)]
    assert got.count() == 9 and filter_captures(captures, listed.limit(0)).where("blocked").count() == 0
    assert captures.limit(1).select(url_host("url")).first()[0] == "x.bad.example"


def test_domain_with_very_many_entries(spark):
    # Invented entries: one domain changes every 7 minutes, a host below it now and then.
    start, minutes = dt.datetime(2025, 1, 1), lambda n: dt.timedelta(minutes=n)
    actions = ("block", "allow", "remove", "block", "remove")
    entries = [("big.example", actions[n % 5], start + minutes(7 * n)) for n in range(3000)]
    entries += [("h3.big.example", actions[n % 3], start + minutes(1000 * n)) for n in range(20)]
    captures = [(f"http://h{n % 9}.big.example/", start + minutes(37 * n - 50)) for n in range(600)]
    got = filter_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp"), spark.createDataFrame(entries, "domain string, action string, listed_at timestamp"))

    def expected(url, at):
        for domain in (url[7:-1], "big.example"):
            past = [e for e in entries if e[0] == domain and e[2] <= at]
            if past and past[-1][1] != "remove":
                return domain, past[-1][2], past[-1][1] == "block"
        return None, None, False

    assert sorted((r.fetched_at, r.domain, r.listed_at, r.blocked) for r in got.collect()) == [(at, *expected(url, at)) for url, at in captures]
    # Histories are never gathered into one value, which would have to fit in memory.
    assert "collect_list" not in got._jdf.queryExecution().optimizedPlan().toString()
