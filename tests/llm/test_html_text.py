"""Main texts of made-up web pages."""

import time

import pytest

from starload.llm import html_text, queries

PROSE = "this is a sentence of the article that has the words which are in it"
PAGES = {
    "article": (f"<body class='has-sidebar'><header><h1>Site</h1></header><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{PROSE}<p>Short.</article>"
                f"<div class=ad>{PROSE}</div><footer>&copy; us</footer>", f"Title\n{PROSE}\nShort."),
    "no article element": (f"<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><h2>Head</h2><div>{PROSE}</div><div>End &amp; more</div>", f"Head\n{PROSE}\nEnd & more"),
    "reader comments and forms": (f"<main><p>{PROSE}</p><form>Name <input></form><div id='comments'><p>{PROSE}</p></div><p>1 < 2</main>", f"{PROSE}\n1 < 2"),
    "short article": ("<div class='cookie-notice'>We use cookies</div><article><p>Hi<b>gh</b><br>up &lt;b&gt;\n now</article>", "High up <b> now"),
    "markup in scripts and comments": ("<script>var t='</p><p>x</p>';</script><!-- <p>y</p> --><p title='a>b'>z</p>", "z"),
    "another language": ("<article><p>" + "слово " * 30 + "</p></article>", ("слово " * 30).strip()),
    "text only": ("plain", "plain"),
    "unfinished tag": ("a<p class='", "a"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert html_text.main_text(html) == want


@pytest.mark.parametrize("html", ["<p>" * 100_000, '<a b="' * 100_000, "<" * 100_000, "<div>" * 30_000 + "</nav>" * 30_000, "<!--" * 100_000, "<script>" * 50_000])
def test_broken_pages_take_linear_time(html):
    start = time.process_time()
    html_text.main_text(html)
    assert time.process_time() - start < 5


def test_every_row_has_its_text(spark, tmp_path):
    rows = [(1, "u", PAGES["article"][0], "x"), (2, None, None, "x"), (2, None, "", "x"), (None, "v", "<p>ü", "x"), (None, "v", "<p>ü", "x")]
    # The other columns have names that the operator uses inside.
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").withColumnRenamed("text", "row").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.page_texts(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"] and dict(found.dtypes)["n_chars"] == "bigint"
    want = [(1, "u", PAGES["article"][1], len(PAGES["article"][1])), (2, None, "", 0), (2, None, "", 0), (None, "v", "ü", 1), (None, "v", "ü", 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert html_text.extract(spark.createDataFrame([], "page_id long, html string")).count() == 0
