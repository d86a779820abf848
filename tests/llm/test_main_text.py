"""Test that articles are extracted in full, without boilerplate, across page layouts. All pages are synthetic."""

import html
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    read_stored_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows
from tillstream.llm.corpus import load
from tillstream.llm.html_blocks import Page
from tillstream.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
    page_main_text,
    get_prior_weights,
)
from tillstream.llm.min_cut import find_source_side

# Maps each layout to its (paragraph, reader comment, page) templates.
PAGE_TEMPLATES = {
    "landmarks": (
        "<p>{}</p>",
        "<article><footer>{name}</footer><p>{text}</p></article>",
        "<header><h1><a href=/>Site</a></h1><p>{short}</p></header><nav>{menu}</nav><main><article><header><h1>{title}"
        "</h1></header>{first}<aside><p>{long}</p></aside>{rest}<footer>{short}</footer><section>{comments}</section>"
        "</article><form><p>{long}</p><button>Send</button></form></main><footer><p>{long}</p></footer>",
    ),
    "named divs": (
        "<p>{}",
        "<li class='comment-item'><b>{name}</b><p>{text}",
        "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class=cookie-notice><p>{long}</p></div>"
        "<div class='content-sidebar-wrap'><div class='post'><div class=entry-header><h1>{title}</h1></div>"
        "<div class=entry-content>{first}<div class='ad slot'>{short}</div>{rest}</div></div>"
        "<div id=sidebar><p>{long}</p></div></div><ol id=comments>{comments}</ol>"
        "<div class=site-footer>{short}</div></div>",
    ),
    "nameless divs": (
        "<p>{}</p>",
        "<div class=q1><div class=q2><a href=/u>{name}</a></div><p>{text}</p></div>",
        "<div class=x1>{menu}</div><div class=x2>{short}</div><div class=x3><div class=x4><h1>{title}</h1>{first}{rest}"
        "</div><div class=x5><h3>More</h3>{menu}<p>{long}</p></div></div><div class=x6>{comments}</div>"
        "<div class=x7><p>{long}</p></div>",
    ),
    "wrapped paragraphs": (
        "<div><div>{}</div></div>",
        "<div><div>{name}</div><div>{text}</div></div>",
        "<div>{menu}</div><div><div><h1>{title}</h1></div><div>{first}{rest}</div></div><div>{comments}</div>"
        "<div>{short}</div>",
    ),
    "comments beside the paragraphs": (
        "<p>{}</p>",
        "<div class=k><span>{name}</span><p>{text}</p></div>",
        "<div>{menu}</div><div><h1>{title}</h1>{first}<div><a href=/buy>{short}</a></div>{rest}<div><h3>More</h3>"
        "{menu}</div><div><h3>Voices</h3>{comments}</div></div><div>{short}</div>",
    ),
    "main with a nameless column": (
        "<p>{}</p>",
        "<div><b>{name}</b><p>{text}</p></div>",
        "<div>{menu}</div><main><div class=u><h1>{title}</h1>{first}{rest}</div><div class=v><h3>About</h3>"
        "<p>{long}</p></div><div class=w>{comments}</div></main><div>{short}</div>",
    ),
    "sections": (
        "<p>{}</p>",
        "<div><b>{name}</b><p>{text}</p></div>",
        "<div>{menu}</div><div><h1>{title}</h1><section>{first}</section><section>{rest}</section></div>"
        "<div>{comments}</div>",
    ),
    "table": (
        "{}<br><br>",
        "<tr><td>{name}<td>{text}",
        "<form><TABLE><tr><td colspan=3>{short}<tr><td>{menu}<td><h2>{title}</h2><font size=2>{first}{rest}</font>"
        "<td>{short}<br>{menu}<tr><td>&copy; {short}</TABLE></form>",
    ),
    "flat": (
        "<p>{}</p>",
        "",
        "<div><a href=/a>Home</a> | <a href=/b>News</a></div><h1>{title}</h1>{first}{rest}<div>&copy; {short}</div>",
    ),
}


def generate_page(layout, seed):
    """Return a synthetic HTML page and its expected main text."""
    rng, (paragraph_template, comment_template, page_template) = (
        random.Random(seed),
        PAGE_TEMPLATES[layout],
    )

    def make_sentence(num_words):
        return " ".join(words(generate_text(rng.random(), num_words)))

    title = make_sentence(6)
    lines = [
        make_sentence(rng.choice((1, 4, 30, 60, 90)))
        for _ in range(rng.choice((1, 2, 5, 12)))
    ]
    lines[0] = make_sentence(40)
    styled_lines = (
        re.sub(r" (\w+) (\w+) ", r" <a href=/x>\1</a>\n<i>\2</i> ", line, count=1)
        for line in lines
    )
    paragraphs = [paragraph_template.format(line) for line in styled_lines]
    comments = (
        comment_template.format(
            name=make_sentence(2), text=make_sentence(rng.choice((8, 80)))
        )
        for _ in range(seed % 5)
    )
    body = page_template.format(
        title=title,
        first="".join(paragraphs[:2]),
        rest="".join(paragraphs[2:]),
        menu="<ul>"
        + "".join(f"<li><a href=/{i}>{make_sentence(2)}</a>" for i in range(5))
        + "</ul>",
        comments="".join(comments),
        short=make_sentence(9),
        long=make_sentence(70),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title} - Site</title></head><body>{body}",
        "\n".join([title, *lines]),
    )


def find_extraction_errors(layout, weights):
    pages = (generate_page(layout, seed) for seed in range(40))
    return [
        (page, actual)
        for page, expected in pages
        if (actual := extract_page_text(page, weights)) != expected
    ]


@pytest.mark.parametrize("build", PAGE_TEMPLATES)
def test_extracts_exact_article_text(build):
    assert not find_extraction_errors(build, get_prior_weights())[:1]


def test_weights_trained_on_one_layout_generalize_to_others(spark, sample_corpus):
    weights = fit_block_classifier(load(spark, sample_corpus, "pages"))
    assert (weights != get_prior_weights()).any()
    assert not {
        layout: len(errors)
        for layout in PAGE_TEMPLATES
        if (errors := find_extraction_errors(layout, weights))
    }


def test_keeps_tables_lists_quotes_and_nested_blocks_in_article():
    page = (
        "<nav>Home</nav><article><h1>a</h1><table><tr><th>b<td>c<br>d</table><ul><li>e<li>f</ul><blockquote>g"
        "</blockquote><div><b>h</b><p>i</div><figure><img><figcaption>j</figure><pre>k</pre><h2>l</h2></article>"
    )
    assert extract_page_text(page, get_prior_weights()) == "\n".join("abcdefghijkl")


def test_keeps_mid_article_link_but_drops_trailing_links():
    text = "<p>" + "Words of a paragraph. " * 9
    link = "<p><a href=/x>A source</a>"
    extracted = extract_page_text(
        f"<nav>Home</nav><div>{text}{link}{text}{link * 3}</div>", get_prior_weights()
    )
    assert [line[0] for line in extracted.split("\n")] == ["W", "A", "W"]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "a &amp;amp; b&nbsp;&#99;&#x64; &copy &unknown;",
            ["a &amp; b cd © &unknown;"],
        ),
        ("<p>in<b>line</b>\r\n\t end<br>next", ["inline end", "next"]),
        (
            "<script>a = '</p><p>x'</script ><style>p{}</style><!-- <p>y --><noscript><p>z</noscript>seen",
            ["seen"],
        ),
        ("<p title='a > b' class=c>1 < 2 <3", ["1 < 2 <3"]),
        (
            "<p hidden>a<p style='display: none'>b<p class='a hidden gem'>c<svg/>d<svg><text>e</svg>",
            ["cd"],
        ),
        ("<b><div>a</b>b</div></span></div>c", ["ab", "c"]),
        ("<p>cut <a href='off", ["cut"]),
        ("kept<!-- never closed <p>lost", ["kept"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


HTML_FRAGMENTS = re.findall(
    "<[^>]*>|.",
    "<p></p><a href=x></a><main><article></article><nav><h1><div></div><li></b><b><x =' &",
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=20))
def test_handles_arbitrary_html_fragments(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments), get_prior_weights())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 4), st.integers(0, 7)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(terminals, edge_specs):
    edges = [
        (start, start + offset, capacity) for start, offset, capacity in edge_specs
    ]

    def cost(labels):
        unary = sum(
            abs(terminal)
            for terminal, label in zip(terminals, labels)
            if (terminal > 0) != label
        )
        return unary + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(find_source_side(terminals, edges)) == min(
        map(cost, itertools.product((False, True), repeat=7))
    )


def test_handles_edge_case_pages_and_preserves_columns(spark):
    cases = [
        (None, ""),
        ("", ""),
        (
            "<nav>Home</nav><article></article><div>A stray line.</div><footer>Legal</footer>",
            "",
        ),
        *[("plain text", "plain text")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article>" + "<p>A line." * 20_000, "\n".join(["A line."] * 20_000)),
    ]
    pages = table(
        spark, "pages", [(None, None, page) for page, _ in cases], clashing=True
    ).withColumn("text", lit(1))
    assert_same_rows(
        extract_main_text(pages),
        [(None, None, page, *CONFLICTING_COLUMNS, text) for page, text in cases],
    )


@pytest.mark.parametrize("corpus", ["sample_corpus", "empty_corpus"])
def test_extracts_article_text_from_stored_pages(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = []
    for page_id, url, page in read_stored_rows(corpus_dir, "pages"):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_text(spark, corpus_dir), expected)
