"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillmarket.llm import queries
from skillmarket.llm.html_extraction import (
    max_sum_subarray,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 25)
BODY_TEMPLATE = f"<h1>A title</h1>\n<p>{FIRST}</p>{{}}<p>{SECOND}</p>"
ARTICLE_TEXT = f"A title {FIRST} {SECOND}"
LINKS = "<ul>" + "<li><a href='/x?a>b'>Some link</a>" * 6 + "</ul>"
BOILERPLATE_HTML = f"<div class='ad-slot'>Buy now</div><form><label>Mail</label><input></form><aside>{LINKS}</aside>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY_TEMPLATE.format(BOILERPLATE_HTML)}</article><footer>{CHATTER}",
    "comments": f"<main><article>{BODY_TEMPLATE.format('')}</article><section id=comments><article><p>{CHATTER * 9}</article>",
    "classes": f"<body class=has-sidebar><div class=cookie-bar>{CHATTER}</div><div class='post-content'>"
    f"{BODY_TEMPLATE.format(BOILERPLATE_HTML)}</div><div class=x><p>{CHATTER}</p></div><div id=sidebar><p>{CHATTER}</div>",
    "no hints": f"<div>{LINKS}</div><div>A remark</div><div>{BODY_TEMPLATE.format('')}</div><div>{LINKS}</div><div>© us</div>",
    "nameless comments": f"<div><div>{BODY_TEMPLATE.format(BOILERPLATE_HTML)}</div><div>{f'<div><p>{CHATTER}</p></div>' * 6}</div></div>",
    "outweighed": f"<article>{BODY_TEMPLATE.format('')}</article>{f'<article><p>{CHATTER}</p></article>' * 40}",
    "sections": f"<div><div><h1>A title</h1><p>{FIRST}</p><div><p>{SECOND}</p></div></div><p>{CHATTER}</p></div>",
    "body apart": f"<div class=post><h1>A title</h1><div class=content><p>{FIRST}<p>{SECOND}</div></div><p>{CHATTER}",
    "in parts": f"<article><div><h1>A title</h1><p>{FIRST}</div><div><p>{SECOND}</div></article><p>{CHATTER}",
    "in sections": f"<div><section><h1>A title</h1><p>{FIRST}</section><section><p>{SECOND}</section></div>{LINKS}",
    "wrapped": f"<form><div class=sidebar-right><nav>{LINKS}</nav>{BODY_TEMPLATE.format(BOILERPLATE_HTML)}<footer>{CHATTER}</form>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY_TEMPLATE.format('')}<td>{LINKS}</table>",
    "unseen": f"<title>T</title><script>a = '<p>{CHATTER}'</script>{BODY_TEMPLATE.format('<!-- <p>x --><style>p{}</style>')}",
    "headline": f"<article><header><h1>A title</h1><p>By somebody</p></header><p>{FIRST}<br>{SECOND}</article>",
}


def make_pages_df(spark, html_pages, ids=None):
    return make_documents_df(spark, html_pages, ids).toDF("page_id", "html")


def extract_texts(spark, html_pages, model) -> list[str]:
    return [
        row.text
        for row in sorted(
            extract_main_text(make_pages_df(spark, html_pages), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_content_model(
        label_by_markup(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=14))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_sum_subarray(scores)]) == max([0, *sums])


def extract_reference_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
        "<b>", ""
    )
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def test_sample_pages_match_reference_text(spark, corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_reference_text(row["html"]),
            len(text),
        )
        for row in rows
    ]
    assert_rows_equal(queries.page_texts(spark, corpus_dir), expected)


def test_extracts_held_out_pages_without_semantic_markup(spark, sample_data, model):
    html_pages = pq.read_table(sample_data / "sf0.1/pages.parquet")["html"].to_pylist()[
        -300:
    ]
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in html_pages
    ]
    is_complete = [
        extract_reference_text(page) in text
        for text, page in zip(extract_texts(spark, stripped_pages, model), html_pages)
    ]
    assert sum(is_complete) >= 0.97 * len(html_pages)


def test_extracts_article_from_varied_layouts(spark, model):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, LAYOUTS.values(), model))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_training_labels_determine_extracted_text(spark):
    page = f"<p>{FIRST}</p><blockquote>{SECOND}</blockquote>"
    boundary = page.index("<blockquote>")

    def fit_and_extract(start: int, end: int) -> list[str]:
        labelled = spark.createDataFrame(
            [(page, start, end)] * 200, "html string, start int, end int"
        )
        return extract_texts(spark, [page], fit_content_model(labelled))

    assert (fit_and_extract(0, boundary), fit_and_extract(boundary, len(page))) == (
        [FIRST],
        [SECOND],
    )


def test_handles_entities_inline_tags_and_malformed_html(spark, model):
    cases = {
        "<p>Fish &amp; chips&#33; a&lt;b &euro;5 un<b>broken</b>\n\t1 < 2": "Fish & chips! a<b €5 unbroken 1 < 2",
        "</div></p>plain text <a href='never closed": "plain text",
        "<nav>only a menu</nav>": "",
        "<div>" * 50_000 + "deep": "deep",
        "<p>word " * 100_000: " ".join(["word"] * 100_000),
        "": "",
        None: "",
    }
    assert extract_texts(spark, cases, model) == list(cases.values())


def test_handles_edge_case_rows_and_missing_labels(spark):
    untrained_model = fit_content_model(
        label_by_markup(make_pages_df(spark, [None, "<p>unmarked"]))
    )
    edge_case_pages = with_conflicting_columns(
        make_pages_df(spark, [LAYOUTS["semantic"]] * 3, [None, 1, 1]), "text"
    )
    rows = extract_main_text(edge_case_pages, untrained_model).collect()
    assert [row.text for row in rows] == [ARTICLE_TEXT] * 3
    assert_columns_preserved(rows)
    assert (
        extract_texts(
            spark, [], fit_content_model(label_by_markup(make_pages_df(spark, [])))
        )
        == []
    )
