"""Test the minimum cut against brute force, and main-text extraction from HTML pages. The markup is synthetic."""

import html
import itertools
import random
import re

import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import generate_text
from tillwise.llm import queries
from tillwise.llm.extraction import (
    ExtractionWeights,
    select_content_blocks,
    fit_weights,
    with_main_text,
)
from tillwise.llm.min_cut import min_cut_labels
from tillwise.llm.page_blocks import parse_page_blocks
from tillwise.runtime import create_literal_df

FIRST, SECOND, NOISE = (generate_text(seed, 60) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
LINKS = "<ul>" + "<li><a href=/more>More stories here</a>" * 5 + "</ul>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
    f"<div>{NOISE}</div><main>{ARTICLE_HTML}<aside>{NOISE}</aside></main><div>{NOISE}</div>",
    f"<article>{ARTICLE_HTML}<section id=comments><article><p>{NOISE * 9}</article></section></article>",
    f"<article>{ARTICLE_HTML.replace('<p>Yes', f'<div class=ad-slot>{NOISE}</div><p>Yes')}<form>{NOISE}</form>{LINKS}",
    f"<article><header><h1>Title</h1><p>By a writer</header>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</article>",
    f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><p>All rights reserved.</div>",
    f"<div class=cookieBanner>{NOISE}</div><div class=post>{ARTICLE_HTML}</div><div class=comment-list><p>{NOISE}</div>",
    f"<body class=sidebar><form><div class='page has-sidebar'>{ARTICLE_HTML}</div><div role=navigation>Home</div></form>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>© 2024</table>",
    f"<title>T</title><style>p{{}}</style>{ARTICLE_HTML}<script>'<p>x</p>'</script><p hidden>{NOISE}</p><!-- <p>x -->",
]
UNMARKED_BOILERPLATE = [
    f"<div>{ARTICLE_HTML}<h3>2 Comments</h3><div><h4>Reader</h4><p>{NOISE * 9}</div></div>",
    f"<div><div><h2>Most read</h2><p>{NOISE}</div>{ARTICLE_HTML}</div>",
    f"<article>{ARTICLE_HTML.replace('<p>Yes', '<div><a href=/buy>Buy one today.</a></div><p>Yes')}</article>",
]


def extract(markup, weights=ExtractionWeights()):
    return [
        block.text
        for block in select_content_blocks(parse_page_blocks(markup), weights)
    ]


def make_pages_df(spark, markups):
    return create_literal_df(spark, enumerate(markups), "page_id bigint, html string")


def test_min_cut_finds_lowest_cost_labelling():
    rng = random.Random(0)
    for num_nodes in [*range(9)] * 30:
        node_scores = [rng.randint(-9, 9) for _ in range(num_nodes)]
        edges = [
            (*rng.sample(range(num_nodes), 2), rng.randint(0, 6))
            for _ in range(2 * num_nodes)
            if num_nodes > 1
        ]
        costs = {
            labels: sum(
                abs(score)
                for score, label in zip(node_scores, labels, strict=True)
                if label != (score > 0)
            )
            + sum(cost for u, v, cost in edges if labels[u] != labels[v])
            for labels in itertools.product([False, True], repeat=num_nodes)
        }
        assert tuple(min_cut_labels(node_scores, edges)) == min(
            sorted(costs, key=sum), key=costs.get
        )


@pytest.mark.parametrize(
    "markup",
    LAYOUTS,
    ids=[
        "tags",
        "main",
        "comments",
        "inserts",
        "own header",
        "no names",
        "names",
        "wrappers",
        "table",
        "unseen",
    ],
)
def test_extracts_article_from_each_layout(markup):
    assert extract(markup) == ["Title", FIRST, "Yes.", SECOND]


@pytest.mark.parametrize(
    "markup", UNMARKED_BOILERPLATE, ids=["comments", "teasers", "advert"]
)
def test_removes_unmarked_boilerplate_inside_article(markup):
    assert extract(markup) == ["Title", FIRST, "Yes.", SECOND]


def test_decodes_entities_and_collapses_whitespace():
    markup = "<article><p> a&amp;lt;<b>b</b>\n\t c<br>d&nbsp;&#233; <script>x</script>e<p> <div>f<p>g</p>h</div>"
    assert extract(markup) == ["a&lt;b c d é e", "f", "g", "h"]


def test_neighbour_smoothing_keeps_link_block_rejected_by_classifier():
    markup = f"<div><p>{FIRST}<p>See <a href=/x>this</a><p>{SECOND}</div>"
    assert extract(markup) == [FIRST, "See this", SECOND]
    assert extract(markup, ExtractionWeights(adjacent=0, siblings=0, cousins=0)) == [
        FIRST,
        SECOND,
    ]


def test_extracts_main_text_from_corpus_pages(spark, corpus):
    def extract_article_text(markup):
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        return "\n\n".join(filter(None, blocks))

    pages = pd.read_parquet(f"{corpus}/pages.parquet").sort_values("page_id")
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages.itertuples()
    ]
    assert [
        row[:4] for row in collect_sorted_rows(queries.main_texts(spark, corpus))
    ] == expected


def test_handles_edge_case_and_very_long_pages(spark):
    long_html = "<article>" + "<p>Line." * 20_000
    nested_html = "<article>" + "<div>" * 5000 + "Deep."
    markups = [None, "", "<", "<p", "<nav>Menu", FIRST, FIRST, long_html, nested_html]
    pages = create_literal_df(
        spark,
        [(i, markup, "old") for i, markup in enumerate(markups)],
        "at int, html string, text string",
    )
    texts = [
        text
        for _, text in collect_sorted_rows(with_main_text(pages).select("at", "text"))
    ]
    assert texts == [
        "",
        "",
        "<",
        "",
        "",
        FIRST,
        FIRST,
        "\n\n".join(["Line."] * 20_000),
        "Deep.",
    ]
    assert with_main_text(pages.limit(0)).isEmpty()


def test_weights_fitted_on_tagged_pages_generalize_to_untagged_pages(spark):
    def make_glossary_page(seed, tag):
        entries = [
            (generate_text(10 * seed + i, 30), generate_text(i, 6) + ".")
            for i in range(4)
        ]
        body = "".join(
            f"<p><a href=/term>{term}</a> {definition}" for term, definition in entries
        )
        return f"<div>{LINKS}</div><{tag}>{body}</{tag}><div>© 2024</div>", list(
            map(" ".join, entries)
        )

    weights = fit_weights(
        make_pages_df(
            spark, [make_glossary_page(seed, "article")[0] for seed in range(300)]
        )
    )
    for markup, expected in (
        make_glossary_page(seed, "div") for seed in range(300, 320)
    ):
        assert (extract(markup), extract(markup, weights)) == ([], expected)


def test_training_does_not_regress_other_layouts(spark, corpus):
    markups = LAYOUTS + UNMARKED_BOILERPLATE
    for pages in (
        queries.read(spark, corpus, "pages"),
        make_pages_df(spark, markups),
        make_pages_df(spark, markups * 80),
    ):
        weights = fit_weights(pages)
        assert weights != ExtractionWeights()
        assert [extract(markup, weights) for markup in markups] == [
            ["Title", FIRST, "Yes.", SECOND]
        ] * len(markups)


def test_training_is_bounded_and_ignores_partitioning_duplicates_and_extra_columns(
    spark,
):
    pages = make_pages_df(spark, LAYOUTS)
    shuffled_df = (
        pages.union(pages).repartition(5).selectExpr("*", "1 AS ticket", "2 AS blocks")
    )
    assert fit_weights(shuffled_df) == fit_weights(pages)
    assert fit_weights(
        make_pages_df(spark, LAYOUTS[:1] * 50), max_pages=3
    ) == fit_weights(make_pages_df(spark, LAYOUTS[:1] * 3))


def test_training_without_tagged_articles_returns_default_weights(spark):
    pages = create_literal_df(
        spark,
        [(1, None), (2, ""), (None, f"<div>{ARTICLE_HTML}")],
        "page_id bigint, html string",
    )
    assert fit_weights(pages) == fit_weights(pages.limit(0)) == ExtractionWeights()
