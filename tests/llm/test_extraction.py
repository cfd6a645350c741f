"""Tests for boilerplate removal using style tree template detection, with markup as a fallback."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.dom import Page
from tallyhouse.llm.extraction import extract_text, style_tree
from tallyhouse.llm.queries import page_texts
from tallyhouse.sources.tables import read_table
from tests.llm.corpora import prose
from tests.support import sample_folder


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages.withColumns(
        {name: F.lit("extra") for name in ("text", "site", "template")}
    )


def unmarked_page(page_number, paragraphs):
    """Build an HTML page with no semantic markup identifying the main content."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        "<body><div><ul><li><a>Home</a><li><a>Shop</a></ul></div>"
        f"<div>{body}<div>Tell your friends about us</div></div>"
        f"<div><p>You are visitor {page_number * 37}</p><p>Ask us anything</p></div>"
    )


def test_infers_template_per_site_without_markup_hints(spark):
    rng = random.Random(1)
    articles = [
        [prose(rng, 30), "Sign off.", *[prose(rng, 9)] * (n % 3)] for n in range(12)
    ]
    articles += [articles[0]] * 300
    rows = [
        (n, f"https://A.example:80/{n}", unmarked_page(n, text))
        for n, text in enumerate(articles)
    ]
    rows += [(-1, "http://b.example/", unmarked_page(0, ["Alone"]))]
    actual = (
        extract_text(make_pages_df(spark, rows), trust_markup=False)
        .select("page_id", "text")
        .collect()
    )
    full_text = "Home\nShop\nAlone\nTell your friends about us\nYou are visitor 0\nAsk us anything"
    assert dict(actual) == {
        -1: full_text,
        **{n: "\n".join(text) for n, text in enumerate(articles)},
    }


@pytest.mark.parametrize("broadcast_rows", [corpus.BROADCAST_ROWS, 0])
def test_block_on_four_pages_is_boilerplate_regardless_of_site_size(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    articles = [prose(rng, 12) for _ in range(5000)]
    blocks = (
        ["<section>Garden desk</section>"] * 4
        + ["<h4>Seen thrice</h4>"] * 3
        + [""] * 4993
    )
    rows = [
        (n or None, f"//a.example/{n}", f"<div>Home</div><p>{article}</p>{block}")
        for n, (article, block) in enumerate(zip(articles, blocks))
    ]
    actual = extract_text(make_pages_df(spark, [*rows, rows[1]])).collect()
    expected = [
        text + "\nSeen thrice" * (4 <= n < 7) for n, text in enumerate(articles)
    ]
    assert sum("Garden desk" in row.text for row in actual) == 0
    assert sorted(row.text for row in actual) == sorted([*expected, expected[1]])


def test_importance_is_entropy_across_pages(spark):
    rows = [
        (n, "//a.example", f"<h1>same</h1><h2>{'ab'[n % 2]}</h2><h3>{'wxyz'[n]}</h3>")
        for n in range(4)
    ]
    leaves = style_tree(make_pages_df(spark, rows)).where("branch <> site").collect()
    assert sorted(row.importance for row in leaves) == pytest.approx(
        [0.9 / 4, 0.9 / 2, 0.9]
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &#x1F9FE;&nbsp;&copy; 1 < 2",
            ["a bc &amp; 🧾 © 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p><b>a<br><p>b</div></p></p>c<span hidden>d</span>e", ["a", "b", "ce"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><![odd]>d", ["a", "b", "c", "d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("a&#" + "9" * 5000 + "b", ["a\ufffdb"]),
    ],
    ids=[
        "references",
        "unseen",
        "unbalanced",
        "implied ends",
        "deep",
        "endless number",
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for _, text in Page(html, 0).blocks] == blocks


def test_handles_single_page_sites_and_edge_cases(spark):
    semantic_html = (
        "<header>Logo</header><form><div class=with-sidebar><nav>Menu</nav><div id=cookie-notice>OK"
        "</div><article><header><h1>Title</h1></header><p>Body<div class='ad slot'>Buy</div>"
        "<section class=comments><article>First!</article></section></article><aside>More</aside>"
        "</div></form><footer>Legal</footer>"
    )
    long_text = prose(random.Random(2), 100_000)
    cases = [
        (1, "http://c.example/1", semantic_html, "Title\nBody"),
        (2, None, semantic_html, "Title\nBody"),
        (3, "", None, ""),
        (4, "not a url", "", ""),
        (None, "http://d.example/", f"<p>{long_text}", long_text),
        (5, "http://e.example/", "<div>x" * 300, "\n".join("x" * 300)),
        *[(6, "http://f.example/", "<p>All copies", "All copies")] * 9,
    ]
    actual = extract_text(make_pages_df(spark, [case[:3] for case in cases])).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((n, url, text) for n, url, _, text in cases), key=str
    )


def test_style_tree_alone_removes_rotating_menus_and_ads_on_largest_site(spark):
    folder = sample_folder("sf0.1")
    pages = read_table(spark, folder, "pages")
    tree_only_texts = dict(
        extract_text(pages, trust_markup=False).select("page_id", "text").collect()
    )
    report = page_texts(spark, folder).toPandas()
    hosts = report.url.str.split("/").str[2]
    largest_site = report[hosts == hosts.mode()[0]]
    assert largest_site.text.tolist() == [
        tree_only_texts[page_id] for page_id in largest_site.page_id
    ]
    assert report.n_chars.tolist() == report.text.str.len().tolist()


def test_handles_empty_input(spark):
    assert extract_text(make_pages_df(spark, [])).collect() == []
