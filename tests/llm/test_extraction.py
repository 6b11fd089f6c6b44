"""Tests for main-text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from comarca.llm import queries
from comarca.llm.extraction import Extractor, find_max_subarray
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import generate_text

MENU = "<ul>" + "<li><a href='/x'>Home page</a></li>" * 5 + "</ul>"
HEAD = (
    "<!doctype html><html><head><title>A title</title><script>a='</p>'</script></head>"
)
LAYOUTS = {
    "semantic": (
        "<body class='has-sidebar'><header><h1>Site</h1><nav>{menu}</nav></header><main>"
        "<article><header><h1>{title}</h1><p>By somebody</p></header><p>{first}</p>"
        "<div class='ad-slot'><p>{noise}</p></div><p>{second}</p><footer>Tags</footer></article>"
        "<section id=comments><article><p>{noise} {noise}</p></article></section></main>"
        "<aside><p>{noise}</p></aside><footer>{noise}</footer>"
    ),
    "named blocks": (
        "<body><div id='cookieNotice'>{noise}</div><div class=menu>{menu}</div>"
        "<div class='page with-sidebar'><div class=post><h2>{title}</h2><p>{first}"
        "<form><label>Your mail</label><input></form><p>{second}</div>"
        "<div class=sidebar><p>{noise}</div></div><div class='reader-comments'><p>{noise}</div>"
    ),
    "wrapped in a form": (
        "<body><form><div>{menu}</div><div role=main><h1>{title}</h1>{first}<br><br>{second}"
        "<span hidden>{noise}</span></div><div>{noise}</div></form>"
    ),
    "meaningless classes": (
        "<body><div class=x1>{menu}</div><div class=x2><p>{noise}</p></div><div class=x3>"
        "<h1>{title}</h1><p>{first}</p></div><div class=x3><p>{second}</p></div>"
        "<div class=x4><div class=x5>{noise}</div><div class=x5>{noise}</div></div>"
    ),
    "plain table": (
        "<BODY><TABLE><TR><TD>{menu}<TD><H1>{title}</H1><P>{first}<P>{second}<TD>{menu}</TABLE>"
        "<div><div><a href='/'>About</a> <a href='/'>Contact</a></div></div>"
    ),
}


def make_page_and_expected_text(layout, rng):
    parts = {
        name: generate_text(rng, size)
        for name, size in [("title", 4), ("first", 60), ("second", 9)]
    }
    page = HEAD + layout.format(menu=MENU, noise=generate_text(rng, 50), **parts)
    return page, " ".join(parts.values())


@given(st.lists(st.integers(-5, 5), max_size=14))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([0, 2, -2, 1, 1, -9, 2]) == slice(1, 2)


@pytest.fixture(scope="module", params=["unfitted", "fitted"])
def extractor(request, spark, data_dir):
    if request.param == "unfitted":
        return Extractor()
    return Extractor.fit(queries.read_table(spark, data_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_unseen_layouts(extractor, layout):
    page, text = make_page_and_expected_text(LAYOUTS[layout], random.Random(7))
    assert extractor.extract(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;\n c&#x1F600; &lt;p&gt;</p>", "a &amp; b c😀 <p>"),
        (
            "<article><p>un<b>break</b>able <a>link</a><p>1 < 2</article>",
            "unbreakable link 1 < 2",
        ),
        ("<p title='a > b'>one two<!-- <p>no</p> --> three</b></div>", "one two three"),
        ("<p>before it<script>never closed", "before it"),
        ("<nav>only a menu</nav>", ""),
        ("bare text", "bare text"),
        pytest.param("no &#" + "9" * 5000 + ";", "no \ufffd", id="endless reference"),
        ("<p><a href=x>A link</a> opens this</p>", "A link opens this"),
    ],
)
def test_handles_html_entities_and_malformed_markup(extractor, page, text):
    assert extractor.extract(page) == text


def test_word_weights_are_positive_and_tag_weights_negative(extractor):
    for feature in [*extractor.inside, "tag:unheard-of"]:
        assert extractor.weight(feature) * (1 if feature.startswith("word") else -1) > 0


def test_main_texts_match_article_elements(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<.*?>", " ", inner_html)).split())

    pages = collect_rows(queries.read_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.main_texts(spark, data_dir), expected)
