"""The main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import os
import re
from html import unescape

import pytest

from basketry.llm.page_text import extract_pages, main_text

PROSE = "The rain fell on the roof of the old house and it was a long time before any of them went out to look at the garden again."
MENU = "<ul><li><a href='/a'>News</a><li><a href='/b'>Sport</a><li><a href='/c'>Contact us</a></ul>"


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("no markup at all", "no markup at all"),
    (f"<nav>{MENU}</nav><article><h1>A title</h1><p>{PROSE}<p>Short.</article><footer>About us</footer>", f"A title\n{PROSE}\nShort."),
    # Without any telling element: the title and the last line go with the prose, the line below the menu with the menu.
    (f"<div>{MENU}</div><div>Buy now</div><div><h1>A title</h1><p>{PROSE}</p><p>Short.</p></div>", f"A title\n{PROSE}\nShort."),
    (f"<article><p>{PROSE}</p>{MENU}<form>Your name <input></form><aside>{PROSE}</aside></article>", PROSE),
    (f"<main class='has-sidebar'><p>{PROSE}</p></main><div class='sidebar'><p>{PROSE} {PROSE}</p></div>", PROSE),
    (f"<article><header><h1>Kept</h1></header><p>{PROSE}</p><section id='comments'><p>{PROSE} {PROSE}</p></section></article>", f"Kept\n{PROSE}"),
    (f"<header><h1>Dropped</h1></header><p>{PROSE}</p><div class='cookie-notice'>We use cookies</div>", PROSE),
    ("<article><p>a<b>b</b> &amp;&lt;p&gt;&#x41;&nbsp;\n\t c<br>d</p></article>", "ab &<p>A c d"),
    ("<article><p>one<!-- <p>not this --><script>if (a < b) '</p>'</script>two</p></article>", "onetwo"),
    ("<article><p>a < b and 1<2</p></article>", "a < b and 1<2"),
    ("<article><p title='a > b'>text</p><p>open quote: <b class=\"x>y</b></p></article>", "text\nopen quote: y"),
    ("<article><p>before<!-- never closed <p>after</p>", "before"),
    ("<article><p>text</p><script>never closed <p>after</p>", "text"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_and_broken_pages_take_linear_time():
    assert main_text("<b>" * 200_000 + PROSE) == PROSE
    assert main_text("<" * 200_000) == "<" * 200_000
    assert len(main_text("<article>" + f"<p>{PROSE}" * 20_000)) == 20_000 * (len(PROSE) + 1) - 1


def test_extract_pages(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars int"
    rows = [(1, "u", "<article>é</article>", "other", 5), (1, "u", "<article>é</article>", "other", 5), (2, None, None, None, None), (None, "v", "", "", 0)]
    found = extract_pages(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", "é", 1), (1, "u", "é", 1), (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_pages(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the sample tables")
def test_articles_of_the_sample_pages(spark):
    """Whole texts equal the blocks of the article element; without telling elements most still do."""
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet").where("html is not null").collect()
    plain = 0
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (re.sub(r"<[^>]*>", "", block) for block in re.split(r"</?(?:p|h1)>", article))
        text = "\n".join(filter(None, (" ".join(unescape(block).split()) for block in blocks)))
        assert main_text(page.html) == text
        plain += main_text(re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page.html)) == text
    assert plain >= 0.7 * len(pages)
