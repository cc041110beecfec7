import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orebook.llm import queries
from orebook.llm.html_extraction import composite_density, extract_article_text
from tests.llm.corpus import read_table_rows
from tests.support.compare import assert_rows_equal

# The pages below are synthetic.
FIRST_PARAGRAPH = (
    "The river rose all night, and by morning the lower town stood in brown water. " * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "Engineers say that the old dam held, though nobody had seen it for years. " * 2
    + "Ok."
)
COMMENT_TEXT = (
    "I have lived here for forty years and never saw the like, believe me, not once. "
    * 9
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Why</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = "\n\n".join(("Flood", FIRST_PARAGRAPH, "Why", SECOND_PARAGRAPH, "End."))
LINKS = "<ul>" + "<li><a href='/x'>Another story</a>" * 8 + "</ul>"
MARKUP = "<|</|<p>|</p>|<li>|<td>|<a href>|</div>|<div>|<![|&#|x|>".split("|")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>Flood</h1>
        </header>{BODY}<aside>{COMMENT_TEXT}</aside><form><label>Mail</label></form></article>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <footer>Us</footer>""",
    "named": f"""<div class="cookieNotice"><p>{COMMENT_TEXT}</p></div><div class="page has-sidebar">
        <div class="post"><h1>Flood</h1><div class="ad-slot">Buy</div>{BODY}</div>
        <div id="sidebar"><p>{COMMENT_TEXT}</p></div><div class="comment"><p>{COMMENT_TEXT}</p></div></div>""",
    "unnamed": f"""<div><div>{LINKS}</div><div><p>We use cookies. <a href="/">Agree</a></p></div>
        <div><h1>Flood</h1><div>{BODY}</div>{LINKS}</div><div><h3>More</h3>{LINKS}</div>
        <div>All rights reserved</div></div>""",
    "discussed": f"""<div><div>{LINKS}</div><div><h1>Flood</h1>{BODY}</div><div><h3>Replies</h3>
        {f'<div><b>Jo</b><p>{COMMENT_TEXT[:240]}</p></div>' * 4}</div><p><a href="/">Imprint</a></div>""",
    "listed": f"""<div>{LINKS}</div><div><h1>Flood</h1><ul><li>{FIRST_PARAGRAPH}<li>Why<li>{SECOND_PARAGRAPH}</ul>
        <blockquote>End.</blockquote></div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Flood</h1>{BODY}<tr><td>Imprint</table>",
    "in_a_form": f"<form><nav>{LINKS}</nav><div><h1>Flood</h1>{BODY}</div></form>",
    "bare": f"<title>Tab</title><div>{LINKS}</div><h1>Flood</h1>{BODY}",
    "breaks": f"<div>{LINKS}</div><div>{ARTICLE.replace('\n', '<br> ')}</div>",
    "split": f"""<div>{LINKS}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div>Advert</div>
        <div><h2>Why</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p></div>""",
    "deep": "<div>" * 20_000 + f"<h1>Flood</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav>a</nav><div class=ad>b</div><article> </article><footer>c</footer>", ""),
        ("just  text", "just text"),
        (f"<![x[ y ]]>a&#{'9' * 5000};b", "a\ufffdb"),
        ("<article><p>x</p></article>", "x"),
        (
            "<p>a&amp;b &lt;i&gt;\n caf&eacute;&#33; <b>bo</b>ld<br>up",
            "a&b <i> café! bold up",
        ),
        (
            "<p>one<!-- <p>no --><script>s='</p>'</script> two<span hidden>no</span>",
            "one two",
        ),
        (
            "<div><p><b>one<br><p>two <a href=/>and</a> three</i></div>",
            "one\n\ntwo and three",
        ),
    ],
)
def test_handles_minimal_and_malformed_html(page, text):
    assert extract_article_text(page) == text


def test_density_matches_formula_and_decreases_with_links():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert composite_density(100, 4, 0, 0, 0.3) > composite_density(100, 4, 20, 2, 0.3)
    assert composite_density(100, 4, 100, 4, 0.3) == 0


@given(st.lists(st.sampled_from(MARKUP)))
def test_handles_arbitrary_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_query_returns_text_blocks_of_each_article(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (re.sub("<[^>]*>", " ", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, data_dir), expected)
