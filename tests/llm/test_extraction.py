"""Tests for main-text extraction. The pages, including the malformed ones, are synthetic."""

import random
import re
from html import unescape
from itertools import combinations, product

import pytest

from orgweave.llm.extraction.main_text import (
    PRIOR_WEIGHTS,
    label_by_min_cut,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
    build_log_odds_table,
)
from orgweave.llm.queries import page_texts, read_table
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_sentence,
    with_colliding_columns,
)
from tests.support import as_tuples, assert_same_rows, sample_dir

FIRST, SECOND, REMARK = (
    random_sentence(random.Random(seed), length)
    for seed, length in enumerate((60, 45, 35))
)
STORY = (
    f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
)
STORY_TEXT = f"Title\n{FIRST}\nPart\none\ntwo\n{SECOND}"
LINKS = (
    "<ul><li><a href=/a>Home</a></li><li><a href=/b>All the other news</a></li></ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}<aside><p>{REMARK}</p></aside>"
    f"<form><p>Write to us.</p></form></article><section id=comments><article><p>{REMARK}</p></article></section>"
    "</main><footer>Imprint</footer>",
    "named": f"<div class='page with-sidebar'><div class=cookieNotice><p>{REMARK}</p></div><div class=post>{STORY}"
    f"<div class=ad-slot>Buy now.</div></div><div class=comment><p>{REMARK * 9}</p></div></div>",
    "unnamed": f"<div>{LINKS}</div><div>We use cookies to serve you better.</div><div>{STORY}</div>"
    f"<div><h3>Answers</h3><div><b>ada</b><p>{REMARK}</p></div></div><div>© Some Site</div>",
    "outweighed by comments": f"<div><div>{STORY}</div><div>{f'<div><p>{REMARK}</p></div>' * 20}</div></div>",
    "under a site name": f"<title>Title - S</title><div><h1>Site</h1></div><div>{STORY.replace('h1', 'h2')}</div>",
    "head and body": f"<div><div class=post-header><h1>Title</h1></div><div>{STORY[14:]}</div></div><p>{LINKS}",
    "lead apart": f"<div><h1>Title</h1><div><p>{FIRST}</p></div><div>{STORY.partition('</p>')[2]}</div></div>",
    "flat": f"{LINKS}{STORY}<p>© Some Site. All rights reserved.</p>",
    "table in a form": f"<form><table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved.</table></form>",
    "heading in a header": f"<article><header><h1>Title</h1><p>By Ada</p></header>{STORY[14:]}{LINKS}</article>",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def odds(request, spark) -> list[float]:
    pages = read_table(spark, sample_dir("sf0.01"), "pages")
    return build_log_odds_table(
        PRIOR_WEIGHTS if request.param == "prior" else fit_block_weights(pages)
    )


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    log_odds = [rng.randint(-4, 4) for _ in range(8)]
    edges = {
        pair: rng.randint(0, 3)
        for pair in rng.sample(list(combinations(range(8), 2)), 12)
    }

    def compute_cost(labels):
        unary_cost = sum(
            abs(value) for value, label in zip(log_odds, labels) if (value > 0) != label
        )
        return unary_cost + sum(
            weight for (i, j), weight in edges.items() if labels[i] != labels[j]
        ), sum(labels)

    assert label_by_min_cut(log_odds, edges) == list(
        min(product((False, True), repeat=8), key=compute_cost)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(odds, layout):
    assert extract_page_text(LAYOUTS[layout], odds) == STORY_TEXT


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#x1F600;&nbsp;\n\t caf&eacute; </p>",
            "a &amp; <b> 😀 café",
        ),
        (
            "<P>in<B>line</B> and<br>broken<p><b>unclosed<p>1 < 2",
            "inline and broken\nunclosed\n1 < 2",
        ),
        (
            '<p title="a>b">x<script>s="</p>"</script><!-- <p>no --><style>p{}</style>y</i></p>',
            "xy",
        ),
        (
            "<p>seen <span hidden>no</span><button>no</button>too</p><div style='display: none'><p>no</div>",
            "seen too",
        ),
        (
            f"<p>{FIRST}<p><a href=x>A link alone.</a><p>{SECOND}",
            f"{FIRST}\nA link alone.\n{SECOND}",
        ),
        ("<b><p>mis</b>nested &#" + "9" * 5_000, "misnested \ufffd"),
        ("<p>Same.<p>Same.<p>cut <a href='x", "Same.\nSame.\ncut"),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "hidden",
        "lone link",
        "misnested",
        "cut off",
    ],
)
def test_strips_markup_and_normalizes_whitespace(odds, inside, text):
    assert extract_page_text(f"<title>No</title><article>{inside}", odds) == text


def test_handles_edge_case_long_and_duplicate_rows(spark):
    nested_html = "<div>" * 20_000 + STORY
    long_html = "<article>" + "<p>Again and again.</p>" * 20_000
    cases = [
        (None, ""),
        ("", ""),
        ("<" + "a" * 99_999, ""),
        (LINKS, ""),
        ("Bare text.", "Bare text."),
    ]
    cases += [
        (nested_html, STORY_TEXT),
        (long_html, "\n".join(["Again and again."] * 20_000)),
        *[(STORY, STORY_TEXT)] * 2,
    ]
    pages = create_local_df(
        spark,
        [(None, None, html) for html, _ in cases],
        "page_id long, url string, html string",
    )
    result = extract_main_text(
        with_colliding_columns(pages, "text"), fit_block_weights(pages)
    )
    assert_same_rows(result.select("html", "text"), cases)
    assert_colliding_columns_preserved(result)
    assert fit_block_weights(pages.limit(0)) == PRIOR_WEIGHTS
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, html in as_tuples(
        read_table(spark, sample_dir("sf0.01"), "pages")
    ):
        parts = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir("sf0.01")), expected)
