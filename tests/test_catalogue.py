"""Tests for parsing crawled catalogue pages. The malformed markup is synthetic test data."""

import html
import re
from datetime import timedelta
from urllib.parse import urljoin

import pytest

from tests import made_up
from tests.comparing import collect_sorted_rows, run_sql
from tests.made_up import NOON
from tillwise.functions.markup import Page
from tillwise.operators import catalogue as operators
from tillwise.plans.catalogue import run_catalogue_extract
from tillwise.queries import catalogue
from tillwise.queries.catalogue_sql import SHOP_ATTRIBUTES
from tillwise.sources.tables import get_table_path

PRODUCT_URL = "https://market.example/Mug-in-box-i.007.42?from=list"


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            """<b class=x>1</b><B CLASS='y x'>2</B><b id="a>b" class="x\ty">3</b>""",
            ["1", "2", "3"],
        ),
        (
            '<b class="x-before">1</b><b class="X">2</b><b data-class="x">3</b><b class=y class=x>4</b>',
            [],
        ),
        (
            """<!-- <b class=x>1</b> --><script>a = "<b class=x>2</b>"</script><title><b class=x></title>""",
            [],
        ),
        (
            "<div class=x> a <i>&lt;b&gt;</i><br>&#233;&nbsp;<!-- no --></div>c",
            [" a <b>é\xa0"],
        ),
        ("<div class=x>a<div class=x>b</div>c</div>", ["abc", "b"]),
        ("<ul><li class=x>a<li class=x>b<ul><li>c</ul></ul>d", ["a", "bc"]),
        ("<p class=x>a<p class=x>b<div>c</div>", ["a", "b"]),
        ("<div class=x><span>a</i>b</div>c<img class=x>d", ["ab", ""]),
        ("<div class=x />a</div><![odd]><div class=x>1 < 2", ["a", "1 < 2"]),
        ('<div class=x>cut<a href="/of', ["cut"]),
    ],
    ids=[
        "quoting",
        "look-alikes",
        "false markup",
        "text",
        "nested",
        "lists",
        "paragraphs",
        "stray",
        "odd",
        "cut off",
    ],
)
def test_html_parsing_matches_browser_behaviour(markup, texts):
    assert Page(markup).texts("x") == texts


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<b><div class=x>A</b>B</div>C", ["AB"]),
        ("<label><div class=x>A</label>B</div>C", ["AB"]),
        ("<b class=x>A<i>B</b>C</i>", ["AB"]),
        ("<table><td class=x><div>A</td><td>B", ["A"]),
        (
            "<textarea class=x>a &amp; <b></textarea><title class=x>&lt;</title>",
            ["a & <b>", "<"],
        ),
        (
            f"<p class=x>&#{'9' * 5000};&#{'0' * 5000}65;<p class=x>after",
            ["\ufffdA", "after"],
        ),
    ],
    ids=[
        "formatting",
        "other inline",
        "inline only",
        "cell",
        "entities in text fields",
        "overlong entities",
    ],
)
def test_preserves_text_with_misnested_tags_and_edge_case_entities(markup, texts):
    assert Page(markup).texts("x") == texts


@pytest.mark.parametrize(
    "markup",
    [
        "<b><div class=result-item></b><a href=/a>",
        "<div class=result-item><b><p>x</b></p><a href=/a>",
    ],
)
def test_preserves_links_with_misnested_tags(markup):
    assert Page(markup).child_links("result-item", "https://market.example") == [
        "https://market.example/a"
    ]


def test_duplicate_json_keys_are_accepted_in_new_session(spark):
    new_session = spark.newSession()
    responses = [
        (1, "7", NOON, '{"error":0,"error":0,"data":{"item_count":1,"item_count":2}}')
    ]
    shops_df = operators.parse_shop_attributes(
        made_up.table(new_session, "shop_responses", responses)
    )
    assert collect_sorted_rows(shops_df.select("fetch_id", "item_count")) == [(1, 2)]
    trees = [
        (1, NOON, '{"data":{"category_list":[{"catid":5,"name":"Old","name":"Mugs"}]}}')
    ]
    urls_df = operators.build_category_urls(
        made_up.table(spark.newSession(), "category_trees", trees)
    )
    assert collect_sorted_rows(urls_df.select("url")) == [
        ("https://market.example/Mugs-cat.5",)
    ]


def test_extracts_only_direct_child_links_as_absolute_urls(spark):
    markup = """
    <div class="result-item"><a href="a-i.1.2?x=1&amp;y=é&copy=3"><img src=x></a>
        <span><a href="/seller">s</a></span></div>
    <div class="result-items"><a href="/no"></a></div>
    <div class="col result-item"><a>none</a><a href="//other.example/b-in-i.3.4-i.5.6"></a><a href="/c-iX1.2"></a></div>
    """
    pages = [
        (1, "https://market.example/list/all?page=1", NOON, markup),
        (2, "https://market.example", NOON, None),
    ]
    assert collect_sorted_rows(
        operators.extract_product_links(
            made_up.table(spark, "listing_pages", pages)
        ).drop("fetched_at")
    ) == [
        (1, 0, "https://market.example/list/a-i.1.2?x=1&y=é&copy=3", "1", "2"),
        (1, 1, "https://other.example/b-in-i.3.4-i.5.6", "3", "4"),
        (1, 2, "https://market.example/c-iX1.2", None, None),
    ]


def test_css_class_names_can_be_overridden(spark):
    markup = "<b class=title>Mug</b><b class=name>Seller</b><p class=opinion><b class=comment>Fine"
    pages_df = made_up.table(spark, "product_pages", [(1, PRODUCT_URL, NOON, markup)])
    record = operators.extract_product_fields(
        pages_df, name="title", review="opinion"
    ).first()
    assert (record.product_name, record.product_reviews) == ("Mug", [(0, "Fine", None)])


def test_job_preserves_edge_case_values_and_quarantines_invalid_pages(spark, tmp_path):
    full_html = """
    <a class=crumb>Home</a><a class=crumb> Kids &amp; Play</a><h1 class=name>Café\n🙂</h1><h1 class=name>second</h1>
    <b class=price></b><b class=color>Red</b><b class=color>Red</b><b class=stock>\n 5 left</b>
    <b class=favorite>Favorite (1.2k)</b><b class=joined>3  years</b>
    <div class=review><b class=likes>1</b></div><div class=review><b class=comment>"ok"\\</b></div><b class=likes>9</b>
    """
    pages = [
        (1, PRODUCT_URL, full_html),
        (2, PRODUCT_URL, "<i class=name>"),
        (3, PRODUCT_URL, None),
        (4, "/no-ids", full_html),
    ]
    bodies = {
        3: '{"data": {"item_count": 3}}',
        -3: '{"data": {"shop_location": ""}}',
        0: '{"data": {"item_c',
    }
    data_dir = made_up.write_tables(
        tmp_path,
        product_pages=[(page_id, url, NOON, markup) for page_id, url, markup in pages],
        shop_responses=[
            (5 - hours, "007", NOON + timedelta(hours=hours), body)
            for hours, body in bodies.items()
        ],
    )
    for _ in range(2):
        paths = get_table_path(data_dir, "product_pages"), get_table_path(
            data_dir, "shop_responses"
        )
        extract = run_catalogue_extract(spark, *paths, f"{tmp_path}/output")

    full_record, minimal_record = sorted(extract.records.collect())
    assert full_record[:9] == (
        1,
        NOON,
        "007",
        "42",
        "Café\n🙂",
        " Kids & Play",
        "",
        "",
        "",
    )
    assert full_record[13:19] == (
        ["Red", "Red"],
        [],
        "5",
        "1.2k",
        ["3", "years"],
        [(0, None, "1"), (1, '"ok"\\', None)],
    )
    assert minimal_record[4:19] == (
        "",
        "",
        "",
        "",
        None,
        None,
        None,
        None,
        None,
        [],
        [],
        None,
        None,
        None,
        [],
    )
    assert (full_record.item_count, full_record.shop_location) == (3, None)
    assert [row[0] for row in collect_sorted_rows(extract.set_aside)] == [3, 4]


def elements(markup, class_name):
    """Return the inner HTML of elements with the given class. Regexes suffice for the shallow sample pages."""
    visible_html = re.sub(r"(?s)<!--.*?-->|<script>.*?</script>", "", markup or "")
    opening_tag = rf"""<(\w+) class=(?:{class_name}|["'](?:[\w-]+ )*{class_name}(?: [\w-]+)*["'])>"""
    return [
        match[1]
        for match in re.findall(
            rf"(?s){opening_tag}((?:<\1\b.*?</\1>|.)*?)(?:</\1>|\Z)", visible_html
        )
    ]


def texts(markup, class_name):
    return [
        html.unescape(re.sub(r"</?[a-z][^>]*>", "", content))
        for content in elements(markup, class_name)
    ]


def first(values):
    return next(iter(values), None)


def parse_url_ids(url):
    return first(re.findall(r"-i\.(\d+)\.(\d+)", url)) or (None, None)


@pytest.fixture(scope="module")
def links(shop):
    """Return a (page, position, absolute URL) tuple for each product link on the listing pages."""
    page_links = []
    for page in run_sql("FROM listing_pages ORDER BY page_id", shop).to_pylist():
        anchors = [
            re.match(r"""<a href=["']?([^"'>]*)""", item)
            for item in elements(page["html"], "result-item")
        ]
        urls = [
            urljoin(page["url"], html.unescape(anchor[1]))
            for anchor in anchors
            if anchor
        ]
        page_links += [(page, position, url) for position, url in enumerate(urls)]
    return page_links


@pytest.fixture(scope="module")
def pages(shop):
    return run_sql("FROM product_pages ORDER BY page_id", shop).to_pylist()


def test_product_links_match_reference(spark, shop, links):
    expected = [
        (page["page_id"], position, url, *parse_url_ids(url))
        for page, position, url in links
    ]
    assert collect_sorted_rows(catalogue.product_links(spark, shop)) == expected


def test_crawl_backlog_lists_linked_products_without_valid_page(
    spark, shop, links, pages
):
    crawled_ids = {
        parse_url_ids(page["url"]) for page in pages if elements(page["html"], "name")
    }
    expected = []
    for ids in sorted(
        {parse_url_ids(url) for _, _, url in links} - crawled_ids - {(None, None)}
    ):
        fetch_times, urls = zip(
            *[
                (page["fetched_at"], url)
                for page, _, url in links
                if parse_url_ids(url) == ids
            ],
            strict=True,
        )
        expected.append(
            (
                *ids,
                min(urls),
                len(urls),
                min(fetch_times),
                sum(parse_url_ids(page["url"]) == ids for page in pages),
            )
        )
    assert collect_sorted_rows(catalogue.crawl_backlog(spark, shop)) == expected


def test_product_records_match_reference(spark, shop, pages):
    records = sorted(catalogue.catalogue_extract_run(spark, shop).collect())
    valid_pages = [
        page
        for page in pages
        if elements(page["html"], "name") and all(parse_url_ids(page["url"]))
    ]
    responses = run_sql(f"{SHOP_ATTRIBUTES} ORDER BY fetch_id", shop).to_pylist()
    for record, page in zip(records, valid_pages, strict=True):
        field_texts = {
            name: texts(page["html"], name) for name in operators.FIELD_CLASSES
        }
        assert record[:18] == (
            page["page_id"],
            page["fetched_at"],
            *parse_url_ids(page["url"]),
            field_texts["name"][0],
            *[*field_texts["crumb"], "", "", "", ""][1:4],
            *[
                first(field_texts[name])
                for name in ("price", "discount", "star", "rating", "sold")
            ],
            field_texts["color"],
            field_texts["size"],
            first(word for text in field_texts["stock"][:1] for word in text.split()),
            first(
                word[1:-1]
                for text in field_texts["favorite"][:1]
                for word in text.split()[1:]
            ),
            first(text.split() for text in field_texts["joined"]),
        )
        assert record.product_reviews == [
            (position, first(texts(review, "comment")), first(texts(review, "likes")))
            for position, review in enumerate(elements(page["html"], "review"))
        ]
        shop_responses = [
            response for response in responses if response["shop_id"] == record.shop_id
        ]
        nearest = min(
            shop_responses,
            key=lambda response: abs(response["fetched_at"] - page["fetched_at"]),
            default={},
        )
        assert list(record[19:]) == [
            nearest.get(name) for name in operators.SHOP_ATTRIBUTES
        ]

    assert sorted(catalogue.product_fields(spark, shop).collect()) == [
        record[:18] for record in records
    ]
    assert collect_sorted_rows(catalogue.product_reviews(spark, shop)) == [
        (record.page_id, position, record.shop_id, record.product_id, comment, likes)
        for record in records
        for position, comment, likes in record.product_reviews
    ]
