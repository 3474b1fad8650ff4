"""Tests for main text extraction from HTML. The pages, including notices and comments, are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm.html_text import extract_main_text
from stormledger.llm.markup import extract_text_blocks
from stormledger.llm.queries import page_texts
from stormledger.llm.suffixes import TOKEN_SEPARATOR, RunIndex
from tests.comparing import assert_same_rows, read_input_rows, to_sorted_tuples
from tests.llm.corpora import LONG_TEXT, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
COPYRIGHT_NOTICE = "All rights in this publication are reserved by its owners"


def extract_texts(spark, rows, **options):
    return [
        row.text
        for row in sorted(
            extract_main_text(
                spark.createDataFrame(rows, PAGE_SCHEMA), **options
            ).collect()
        )
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("012", max_size=25), min_size=1, max_size=5), st.integers(1, 7))
def test_run_index_page_counts_match_brute_force(pages, run_length):
    def max_page_count(page, position):
        runs = (
            page[start : start + run_length]
            for start in range(max(0, position - run_length + 1), position + 1)
        )
        return max(
            [
                1,
                *(
                    sum(run in other for other in pages)
                    for run in runs
                    if len(run) == run_length
                ),
            ]
        )

    streams = pa.array([TOKEN_SEPARATOR.join(page) for page in pages])
    index = RunIndex(streams, run_length, RunIndex(streams, run_length).repeated(2))
    for page, page_counts in zip(pages, index.cover(index.holders()), strict=True):
        assert page_counts[: len(page)].tolist() == [
            max_page_count(page, position) for position in range(len(page))
        ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' !-&;#x", "p", "a", "article", "script", "nav", " class="]
        )
    ).map("".join)
)
def test_extract_text_blocks_handles_malformed_html(page):
    assert all(block.words for block in extract_text_blocks(page))


def test_oversized_character_reference_decodes_to_replacement_character():
    assert extract_text_blocks(f"a&#{'9' * 5000};b")[0].words == ["a\ufffdb"]


@pytest.mark.parametrize("folder", ["sample_dir", "gappy_dir"])
def test_page_texts_extracts_article_from_every_page(spark, request, folder):
    def reference_article_text(page):
        blocks = re.split(
            "<[^>]*>", "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = request.getfixturevalue(folder)
    expected = [
        (row["page_id"], row["url"], reference_article_text(row["html"]))
        for row in read_input_rows(data_dir, "pages")
    ]
    assert_same_rows(
        page_texts(spark, data_dir).collect(), [(*row, len(row[2])) for row in expected]
    )


@pytest.mark.parametrize(
    "shard_pages", [1000, 256], ids=["one shard", "several shards"]
)
def test_removes_unmarked_boilerplate_and_preserves_duplicate_articles(
    spark, shard_pages
):
    rng = random.Random(0)
    articles = [
        [generate_text(rng, 5), generate_text(rng, 60), generate_text(rng, 40)]
        for _ in range(750)
    ]
    articles += [articles[0]] * 90 + [
        [*articles[1][:2], generate_text(rng, 9)] for _ in range(60)
    ]
    sections = [generate_text(rng, 12) for _ in range(3)]
    template = "<div>Daily Gale</div><div>{}</div><h1>{}</h1><p>{}<p>{}</p><div>Share this</div><div>{}, page {}</div>"
    pages = [
        template.format(sections[i % 3], *blocks, COPYRIGHT_NOTICE, i)
        for i, blocks in enumerate(articles)
    ]
    rows = [(i, f"https://Gale.example:{i}/{i}", page) for i, page in enumerate(pages)]
    other_host_row = (999, "https://other.example/", f"<p>{COPYRIGHT_NOTICE}</p>")
    assert extract_texts(spark, [*rows, other_host_row], shard_pages=shard_pages) == [
        *map("\n\n".join, articles),
        COPYRIGHT_NOTICE,
    ]


def test_removes_article_text_only_when_repeated_on_most_host_pages(spark):
    rng = random.Random(1)
    quotation = generate_text(rng, 70)
    articles = [
        [generate_text(rng, 30), *[quotation] * (i % 3 == 0)] for i in range(30)
    ]
    pages = [
        f"<article><p>{'<p>'.join([*blocks, COPYRIGHT_NOTICE])}</article>"
        for blocks in articles
    ]
    rows = [(i, "http://gale.example/", page) for i, page in enumerate(pages)]
    assert extract_texts(spark, rows) == list(map("\n\n".join, articles))


@pytest.mark.parametrize("shard_pages", [1000, 100], ids=["one shard", "ten shards"])
@pytest.mark.parametrize(("n_holders", "stays"), [(599, True), (600, False)])
def test_boilerplate_threshold_applies_per_host_across_shards(
    spark, many_tasks, shard_pages, n_holders, stays
):
    rng = random.Random(2)
    articles = [
        [generate_text(rng, 30), *[COPYRIGHT_NOTICE] * (i < n_holders)]
        for i in range(1000)
    ]
    rows = [
        (i, "http://gale.example/", f"<article><p>{'<p>'.join(blocks)}")
        for i, blocks in enumerate(articles)
    ]
    expected = ["\n\n".join(blocks) if stays else blocks[0] for blocks in articles]
    assert extract_texts(
        spark, [*[rows[0]] * 9, *rows], shard_pages=shard_pages + 9
    ) == [*[expected[0]] * 9, *expected]


def test_preserves_articles_when_host_has_only_duplicates_and_near_duplicates(spark):
    rng = random.Random(3)
    base_article = [generate_text(rng, 40), generate_text(rng, 40)]
    articles = [base_article] * 20 + [
        [*base_article, generate_text(rng, 20)] for _ in range(20)
    ]
    rows = [
        (i, "http://gale.example/", f"<article><p>{'<p>'.join(blocks)}")
        for i, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == list(map("\n\n".join, articles))


def test_handles_empty_shards(spark):
    rng = random.Random(4)
    articles = [generate_text(rng, 30) for _ in range(40)]
    rows = [
        (i, "http://gale.example/", f"<p>{text}<div>{COPYRIGHT_NOTICE}")
        for i, text in enumerate(articles)
    ]
    assert extract_texts(spark, rows, shard_pages=1) == articles


def test_all_passes_reuse_one_shuffle_exchange(spark, sample_dir, capsys):
    texts_df = page_texts(spark, sample_dir)
    texts_df.collect()
    texts_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("ArrowEvalPython") == 1
        and final_plan.count("ReusedExchange") == 2
    )


def test_strips_markup_and_boilerplate_and_decodes_entities_on_single_page(spark):
    page = """<!DOCTYPE html><HTML><head><title>Tab</title><style>p{}</style><script>if (a<b) x("</p>")</script></head>
        <body class="has-sidebar"><header>Masthead</header><div class="cookie-notice">We use cookies</div>
        <div class="content-sidebar"><main><div>Teaser</div><article class="post tag-social"><header><H1>Caf&eacute;
        &amp;amp; bar</H1></header><!-- <p>old</p> --><p title="a>b">One <b>bo</b>ld&nbsp;word,<br>1 < 2 &#x1F32A;
        <button>Like</button> <a href=/x/>link</a><div class=ad>Buy<div>now</div></div><ul><li>First<li>Second</ul>
        <form><p>Sign up</p></form><p hidden>Unseen</p><aside>Also</aside>Last
        <section id="comments"><article>Me too</article></section></article></main></div><footer>Foot</footer>"""
    assert extract_texts(spark, [(1, "http://a.example/", page)]) == [
        "Café &amp; bar\n\nOne bold word, 1 < 2 🌪 link\n\nFirst\n\nSecond\n\nLast"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, f"<p>{COPYRIGHT_NOTICE}<p>a"),
        (2, "", f"<p>{COPYRIGHT_NOTICE}<p>b"),
        (3, "x", None),
        (4, "x", "<nav>Home"),
    ]
    rows += [(5, "y", LONG_TEXT), *[(None, "z", "plain")] * 2]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS part"
    )
    expected_texts = [
        f"{COPYRIGHT_NOTICE}\n\na",
        f"{COPYRIGHT_NOTICE}\n\nb",
        "",
        "",
        " ".join(LONG_TEXT.split()),
        "plain",
        "plain",
    ]
    assert to_sorted_tuples(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert extract_texts(spark, []) == []
