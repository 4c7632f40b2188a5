"""Tests that main text extraction keeps full articles and drops boilerplate on synthetic sites."""

import re
from collections import Counter
from html import unescape

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm import jobs
from spokehouse.llm.html_tree import parse_page
from spokehouse.llm.main_text import extract_main_text
from tests.llm.corpus import prose, write_table
from tests.support import row_multiset, make_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"

MENU_HTML = "<ul><li><a href=/a>First</a><li><a href=/b>Second</a></ul>"
LEGAL = prose(900, 150)
# Only the first two templates label their sections with semantic tags or descriptive names.
# The others rely on entropy to separate content from boilerplate.
TEMPLATES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class=ad>{{random}}</div>"
    "<main><article><header><h1>{title}</h1></header>{body}<div class='share-bar'>Share</div>"
    "</article><section id=comments><article><p>{random}</p></article></section></main>"
    "<aside><p>{random}</aside><form><p>Sign up</form><footer>{random}</footer>",
    "named": f"<form><div class='page has-sidebar'><div id=topNav>{MENU_HTML}</div>"
    "<div class=cookie-note>{random}</div><div class='post post-{n}'><h1>{title}</h1>{body}</div>"
    "<div class=comment><p>{random} {random} {random}</div><div class=sidebar>{random}</div></div>",
    "bare": f"<div>{MENU_HTML}</div><div>{{advert}}</div><div><div><h2>{{title}}</h2>{{body}}"
    f"<div>Tell a friend</div></div><div><a href=/{{n}}>{{random}}</a></div></div>"
    f"<div>{LEGAL}</div><div>Served in {{n}} ms</div>",
    "table": f"<table><tr><td colspan=2>Welcome<tr><td>{MENU_HTML}<td><b>{{title}}</b>{{body}}"
    f"<tr><td><p>{LEGAL}</table>",
    "obscure": f"<div class=a1>{MENU_HTML}</div>{{banner}}<div class=zz><div class=q><h1>{{title}}</h1>"
    "{body}</div><div class=r><div class=s><p>{random}</p></div></div></div><div class=t>Bye</div>",
    "numbered": f"<div class=c1>{MENU_HTML}</div><div class=c2><h1>{{title}}</h1>{{body}}</div>"
    "<div class=c3>{thread}</div><div class=c4><p>{random}</div>",
    "thread-inside": "<div class=k><h1>{title}</h1>{body}<div class=z>{thread}</div></div>",
    "headed-comments": "<main><h1>{title}</h1>{body}<section><h2>{n} Responses</h2><p>{random}",
    "site-name-on-top": f"<div class=a><h1>Site</h1>{MENU_HTML}</div>"
    "<div class=b><h2>{title}</h2>{body}</div><div class=c>{thread}</div>",
    "in-a-form": f"<form><div>{MENU_HTML}</div><div class=b><h2>{{title}}</h2>{{body}}</div></form>",
    "misnamed": "<div class=sidebar-right><article class=comments-open><h1>{title}</h1>{body}"
    "</article><div class=comments>{thread}{thread}</div></div>",
    "inline-adverts": "<article><h1>{title}</h1><ins class=ad>{random}</ins>{body}"
    "<a class=sponsored href=/s>{random}</a></article>",
}

# (HTML, expected text) pairs for single pages, where neither entropy nor class/ID names help.
FIRST = prose(1, 120)
SECOND = prose(2, 50)
NOTE = prose(3, 12)
NON_SEMANTIC_CASES = [
    (
        f"<div>{NOTE}</div><div><h1>Title</h1><p>{FIRST}</div>"
        f"<div><div><p>{SECOND}</div></div><p>{NOTE}",
        f"Title {FIRST}",
    ),
    (
        f"<table><tr><td>{NOTE}<tr><td>{MENU_HTML}<td>{FIRST}<br>{SECOND}<td>{NOTE}</table>",
        f"{FIRST} {SECOND}",
    ),
    (f"{MENU_HTML}<div><p>{FIRST}</div><div><p>{SECOND}</div>", f"{FIRST} {SECOND}"),
    (f"<h1>Title</h1><div>{FIRST}</div><div>{NOTE}</div>", f"Title {FIRST} {NOTE}"),
    (
        f"<section><h1>Title</h1><p>{FIRST}</section><section>{NOTE}",
        f"Title {FIRST} {NOTE}",
    ),
    (
        f"<h1>Title</h1><p>{FIRST}<div>" + f"<div><h2>Part</h2><p>{SECOND}</div>" * 2,
        f"Title {FIRST} Part {SECOND} Part {SECOND}",
    ),
    (f"<div class=post-header><h1>Title</h1></div><div><p>{FIRST}", f"Title {FIRST}"),
]


def page(site, n):
    title = prose(n, 5)
    paragraphs = [prose(100 * n + k + 1000, 30) for k in range(1 + n % 4)]
    html = TEMPLATES[site].format(
        n=n,
        title=title,
        body="".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs),
        random=prose(n + 500, 20),
        thread="".join(
            f"<div>Reader {k}<p>{prose(50 * n + k, 40)}</div>" for k in range(n % 5)
        ),
        advert=prose(800 + n % 3, 12),
        banner="<div class=bb>Closed on Monday</div>" * (n % 3 == 0),
    )
    return html, " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory):
    """Map each case name to its extracted texts and expected texts."""
    cases = {site: [page(site, n) for n in range(30)] for site in TEMPLATES}
    cases |= {f"lone-{site}": [page(site, 3)] for site in ("semantic", "named")}
    cases |= {f"equal-{site}": [page(site, 3)] * 5 for site in ("semantic", "named")}
    cases["copied"] = [page("bare", n if n % 3 else 1) for n in range(60)]
    html, text = page("obscure", 40)
    blockquote_page = (html.replace("</h1><p>", "</h1><blockquote>"), text)
    cases["rare-node-in-copies"] = [blockquote_page, blockquote_page, *cases["obscure"]]
    cases |= {f"unnamed-{n}": [pair] for n, pair in enumerate(NON_SEMANTIC_CASES)}
    table_template = "<table><tr><th>Size<td>{}</table><ul><li><a href=/x>More</a></ul>"
    cases["listing"] = [
        (
            f"<article><p>{prose(n, 30)}{table_template.format(n)}</article>",
            f"{prose(n, 30)} Size {n}",
        )
        for n in range(5)
    ]
    long_text = prose(1, 200_000)
    cases["odd"] = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>Bye</footer>", ""),
    ]
    cases["plain"] = [("no  markup", "no markup")]
    cases["long"] = [("<div>" * 5000 + long_text.replace(" ly ", "<p>ly "), long_text)]
    rows = [
        (f"http://{case}.test/", *pair)
        for case, pairs in cases.items()
        for pair in pairs
    ]
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(rows)]
    )
    folder = write_table(tmp_path_factory.mktemp("pages"), "pages", pages_df)
    result_rows = sorted(jobs.page_main_texts(spark, folder).collect())
    assert all(row.n_chars == len(row.text) for row in result_rows)
    return {
        case: (
            [row.text for row in result_rows if row.url == f"http://{case}.test/"],
            [p[1] for p in pairs],
        )
        for case, pairs in cases.items()
    }


@pytest.mark.parametrize(
    "case",
    [
        *TEMPLATES,
        *(
            f"{kind}-{site}"
            for kind in ("lone", "equal")
            for site in ("semantic", "named")
        ),
        *(f"unnamed-{n}" for n in range(len(NON_SEMANTIC_CASES))),
        *("copied", "rare-node-in-copies", "listing", "odd", "plain", "long"),
    ],
)
def test_extracts_only_article_text(extracted, case):
    actual, expected = extracted[case]
    assert actual == expected


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a<B>b</B>c<br>d<p>e &amp;lt; &#233;&nbsp;\n f", ["abc d", "e &lt; é f"]),
        (
            '<script>x="</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<!DOCTYPE html><title>no</title><p title="a>b" data=it\'s>1 < 2 > 0',
            ["1 < 2 > 0"],
        ),
        ("</div></b><div>a<p>b</div>c", ["a", "b", "c"]),
        ("<p>cut off <a href='x", ["cut off"]),
        ("<p>a<script>never closed", ["a"]),
        ("<a " * 20_000, []),
    ],
    ids=range(7),
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [text for _, text in parse_page("site", html)[2]] == blocks


def test_boilerplate_is_detected_per_host(spark, no_broadcasts):
    def make_rows(host, notes):
        return [
            (n, host, f"<div>{prose(n, 30)}</div><div>{note}</div>")
            for n, note in enumerate(notes)
        ]

    pages = make_rows("http://a.test", ["A note"] * 3)
    pages += make_rows("http://b.test", ["A note", "Two", "Three"])
    result_df = (
        extract_main_text(make_dataframe(spark, PAGES_SCHEMA, pages))
        .filter("page_id = 0")
        .select("url", "text")
    )
    assert dict(result_df.collect()) == {
        "http://a.test": prose(0, 30),
        "http://b.test": f"{prose(0, 30)} A note",
    }


def count_mismatches_by_host(spark, pages_by_host):
    """Count extraction mismatches per host, given each host's (HTML, expected text) pairs."""
    rows = [(host, *pair) for host, pairs in pages_by_host.items() for pair in pairs]
    pages = [
        (n, f"http://{host}.test/{n}", html) for n, (host, html, _) in enumerate(rows)
    ]
    actual = dict(
        extract_main_text(make_dataframe(spark, PAGES_SCHEMA, pages))
        .select("page_id", "text")
        .collect()
    )
    return Counter(
        host for n, (host, _, expected) in enumerate(rows) if actual[n] != expected
    )


def test_keeps_rare_node_regardless_of_duplicate_count_on_large_host(spark):
    def make_page(tag, n, seed, rare_html="", rare_text=()):
        title = prose(seed, 5)
        body = prose(seed + 10_000, 60)
        html = (
            f"<div class=ad>{prose(n + 20_000, 8)}</div><div><a href=/x>{prose(n, 9)}</a></div>"
            f"<{tag}><h1>{title}</h1><p>{body}</p>{rare_html}<div>Tell a friend</div></{tag}>"
            f"<div>Served in {n} ms</div>"
        )
        return html, " ".join([title, body, *rare_text])

    rare_html = f"<h2 id=origins>Origins</h2><section id=history><p>{NOTE}</section>"
    pages_by_host = {
        f"{tag}-{num_copies}": [make_page(tag, n, n + 1) for n in range(2000)]
        + [
            make_page(tag, n, 0, rare_html, ["Origins", NOTE])
            for n in range(num_copies)
        ]
        for tag in ("article", "div")
        for num_copies in (4, 16, 3000)
    }
    assert count_mismatches_by_host(spark, pages_by_host) == {}


def test_keeps_text_of_near_duplicates_and_nested_sections_on_large_host(spark):
    def make_page(n, extra_html="", *extra_text):
        body = prose(n, 60)
        return f"<article><p>{body}</p>{extra_html}</article>", " ".join(
            [body, *extra_text]
        )

    def make_nested_page(n):
        tag = f"h{2 + n % 4}"
        texts = [prose(3 * n + k + 10_000, 2 + 6 * k) for k in range(3)]
        return make_page(
            n, "".join(f"<section><{tag}>{text}</{tag}>" for text in texts), *texts
        )

    def make_near_duplicate(n):
        edit = prose(n + 10_000, 4)
        return make_page(
            5000, f"<p>{edit}<section id=history><p>{NOTE}</section>", edit, NOTE
        )

    pages_by_host = {
        "edited": [*map(make_page, range(2000)), *map(make_near_duplicate, range(16))],
        "nested": [*map(make_nested_page, range(2000))],
    }
    assert count_mismatches_by_host(spark, pages_by_host) == {}


def test_classifies_unlabelled_sibling_rows_independently(spark):
    def make_page(prefix, row_template, num_menus, n):
        title, body = prose(n, 5), prose(n + 1000, 60)
        parts = [
            *[MENU_HTML] * num_menus,
            f"<h2>{title}</h2><p>{body}</p>",
            "Closed today",
            f"<p>{NOTE}",
        ]
        return prefix + "".join(map(row_template.format, parts)), f"{title} {body}"

    layouts = {"div": ("", "<div>{}</div>"), "tr": ("<table>", "<tr><td>{}</td></tr>")}
    pages_by_host = {
        f"{tag}-{num_menus}": [make_page(*markup, num_menus, n) for n in range(20)]
        for tag, markup in layouts.items()
        for num_menus in (2, 7, 11, 300)
    }
    assert count_mismatches_by_host(spark, pages_by_host) == {}


def test_sample_page_text_matches_article_element(spark, samples):
    def get_article_text(html):
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    folder = str(samples / "sf0.01")
    pages = jobs.read_table(spark, folder, "pages").collect()
    result_df = jobs.page_main_texts(spark, folder).select("page_id", "text")
    assert row_multiset(result_df) == row_multiset(
        (row.page_id, get_article_text(row.html)) for row in pages
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    pages_df = make_dataframe(spark, PAGES_SCHEMA, [(None, None, "<p>😀 text")] * 2)
    pages_df = pages_df.withColumns({"Text": lit(1), "layout": lit("mine")})
    result_df = extract_main_text(pages_df, keep=["page_id", "url", "Text", "layout"])
    assert row_multiset(result_df) == {(None, None, "mine", "😀 text", 6): 2}
    assert extract_main_text(pages_df.limit(0)).collect() == []
