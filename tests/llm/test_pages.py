"""Tests for main text extraction. All pages, including malformed ones, are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiftgauge.llm import queries
from shiftgauge.llm.outline import FURNITURE, Outline
from shiftgauge.llm.style_tree import extract_main_text, page_nodes, style_tree
from tests.llm.corpus import generate_words, table
from tests.support.comparison import collect_sorted_rows


def make_pages_df(spark, rows):
    rows_with_ids = [
        (page_id, url, markup) for page_id, (url, markup) in enumerate(rows)
    ]
    return table(spark, rows_with_ids, "page_id long, url string, html string")


def collect_texts(extracted_df):
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def generate_sentence(rng, length=12):
    return " ".join(generate_words(rng, length))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a<b>b</b> &amp;amp;\n c&#33;<p>d<br>e", ["ab &amp; c!", "d e"]),
        ('<title>t</title><SCRIPT>x="</p>"</script >a<!-- <p>b -->c<style>p{}', ["ac"]),
        ('<p title="a > b">1 < 2</p></div></p>3', ["1 < 2", "3"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<header><h1>site</h1></header><p>text<form>find</form><aside>x</aside>",
            ["text"],
        ),
        (
            "<article><header><h1>a</h1></header>b<footer>c</footer></article>d",
            ["a", "b"],
        ),
        (
            '<p>a</p><div id="userComments"><article><p>long comment</article></div>',
            ["a"],
        ),
        ('<form><div class="has-sidebar"><h1>a</h1><p>b</div></form>', ["a", "b"]),
        (
            '<p>a</p><p hidden>b</p><div style="display: none">c</div><li><a href=x>d</a>',
            ["a"],
        ),
        ('<article><pre>x <span class="comment"># y</span></pre></article>', ["x # y"]),
        ("<div>a" * 3_000, ["a"] * 3_000),
    ],
    ids=range(11),
)
def test_extracts_blocks_outside_explicit_boilerplate(markup, blocks):
    assert [
        text for node, text in Outline("", markup).blocks if node.role != FURNITURE
    ] == blocks


TAGS = ["p", "div", "li", "td", "tr", "b", "a", "nav", "h1", "article", "span hidden"]


@given(
    st.lists(
        st.sampled_from([*TAGS, *(f"/{tag.split()[0]}" for tag in TAGS)]), max_size=200
    )
)
def test_preserves_text_and_order_in_malformed_html(tags):
    markup = "".join(f"<{tag}> {i} " for i, tag in enumerate(tags))
    words = " ".join(text for _, text in Outline("", markup).blocks).split()
    assert words == list(map(str, range(len(tags))))


def test_entropy_detects_boilerplate_without_semantic_markup(spark):
    rng, rows, articles = Random(1), [], []
    legal_notice = generate_sentence(rng, 300)
    for i in range(60):
        title, paragraphs = generate_sentence(rng, 6), [
            generate_sentence(rng) for _ in range(2 + i % 3)
        ]
        paragraphs += ["a line that many articles have"] * (i % 2)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        markup = (
            f"<div>Home News</div><div><h1>{title}</h1>{body}<div>Tell a friend</div></div>"
            f"<div><p>{legal_notice}</p><div>visit {i}</div></div>"
        )
        rows.append(
            (f"{rng.choice(['http://', 'HTTPS://'])}One.example:80/{i}", markup)
        )
        articles.append(" ".join([title, *paragraphs]))
    rows += [rows[0]] * 30 + [
        ("http://two.example/", "<div>Home News</div><p>only page</p>")
    ]
    expected = [*articles, *[articles[0]] * 30, "Home News only page"]
    assert (
        collect_texts(extract_main_text(make_pages_df(spark, rows), trust_markup=False))
        == expected
    )


def test_excludes_unlabelled_comments_and_teasers_outside_title_subtree(spark):
    rng, rows, articles = Random(2), [], []
    for i in range(12):
        title, lead, body, teaser = (
            generate_sentence(rng, length) for length in (5, 10, 80, 15)
        )
        comments = "".join(
            f"<div><p>{generate_sentence(rng, 30)}</p></div>" for _ in range(i % 5)
        )
        markup = (
            f"<div><h1>The Site</h1></div><div><div><h1>{title}</h1><h2>{lead}</h2>"
            f"<div><p>{body}</p></div></div><div>{comments}</div></div><div>{teaser}</div>"
        )
        rows.append(("http://a/", markup))
        articles.append(f"{title} {lead} {body}")
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == articles


def test_importance_is_one_minus_the_entropy(spark):
    rows = [
        ("//a/", f"<h2>same</h2><h3>pair {n // 2}</h3><h4>own {n}</h4>")
        for n in range(4)
    ]
    tree_df = style_tree(page_nodes(make_pages_df(spark, rows))).dropna()
    assert collect_sorted_rows(tree_df, "importance", "information") == [
        (0, 0),
        (0.5, 3),
        (1, 5),
    ]


def test_preserves_near_duplicate_articles_and_handles_edge_case_pages(spark):
    template = (
        "<nav>menu</nav><article><h1>t{}</h1><p>same</p><ul><li>list</ul></article>"
    )
    rows = [("http://a/", template.format(n)) for n in range(3)]
    rows += [
        (None, None),
        ("", ""),
        ("::", "<html><nav>x"),
        (None, "plain"),
        ("b", "w " * 500_000),
    ]
    expected = [f"t{n} same list" for n in range(3)] + [
        "",
        "",
        "",
        "plain",
        "w " * 499_999 + "w",
    ]
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == expected
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected
