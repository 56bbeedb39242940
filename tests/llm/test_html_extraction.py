"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re

import pytest

from playledger.llm import queries
from playledger.llm.html_extraction import extract_main_text
from playledger.sources.literals import literal_rows
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    prose,
    read_sample_table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages):
    pages_df = literal_rows(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    ).repartition(3)
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


def test_query_extracts_articles_from_sample_pages(spark, small_dir):
    def extract_article(source):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = sorted(read_sample_table(small_dir, "pages", "page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, small_dir)) == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_entropy_removes_site_template_without_markup_hints(spark):
    site_intro = prose(-1, 300)
    story_footer = prose(-2, 20)
    shared_quote = prose(-3, 15)

    def make_blocks(seed):
        return [
            prose(seed, 4),
            *(prose(100 * seed + i, 25) for i in range(1 + seed % 3)),
            shared_quote,
        ]

    def make_page(seed):
        title, *paragraphs = make_blocks(seed)
        story = f"<h2>{title}</h2>{''.join(f'<p>{text}</p>' for text in paragraphs)}<div>{story_footer}</div>"
        return f"<div>{site_intro}</div><div id=n{seed}>{story}</div><div>All rights {seed % 2}</div>"

    site_pages = [
        (f"https://Site.invalid:80/{seed}", make_page(seed)) for seed in range(10, 40)
    ]
    *texts, other_site_text = extract_texts(
        spark, [*site_pages, ("https://other.invalid/", make_page(10))]
    )

    assert texts == ["\n".join(make_blocks(seed)) for seed in range(10, 40)]
    assert site_intro in other_site_text


def test_removes_page_specific_boilerplate_and_keeps_full_article(spark):
    def make_page(seed):
        return f"""<!doctype html><html><head><title>Title</title><style>p > a {{}}</style></head><body>
        <div class="page with-sidebar"><header><h1>Site</h1></header>
        <div><a href="/a>b">{prose(seed, 3)}</a> <a href=x>{prose(seed + 50, 3)}</a></div>
        <div class="x7">{prose(seed + 100, 8)}</div>
        <main><article><header><h1>News {seed}</h1></header><!-- <p>no</p> -->
        <div class="body"><P>One&nbsp;&amp; <i>t</i>wo
           {seed} &lt; 3 < 4 &#x41;<script>"</p><p>no"</script><p>{prose(seed + 150, 200)}
        <ul><li>first<li>second</ul><div class="ad-slot">{prose(seed + 200, 9)}</div><p hidden>no</p></div></article>
        <section id="comments"><article><p>{prose(seed + 250, 400)}</p></article><form><p>Reply</p></form></section>
        </main><aside>{prose(seed + 300, 30)}</aside></div><div role="dialog" class="cookie">Cookies?</div>"""

    texts = extract_texts(
        spark, [(f"http://news.invalid/{seed}", make_page(seed)) for seed in range(8)]
    )
    assert texts == [
        f"News {n}\nOne & two {n} < 3 < 4 A\n{prose(n + 150, 200)}\nfirst\nsecond"
        for n in range(8)
    ]


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(seed, 10) for seed in range(20_000)]
    duplicate_page = (
        "http://copies.invalid/",
        "<nav>menu</nav><div><h1>Same</h1><p>story</p></div>",
    )
    cases = [
        (("http://a.invalid/", None), ""),
        (("http://a.invalid/", ""), ""),
        (
            (
                "http://a.invalid/",
                "<nav>only a menu</nav><footer>and a footer</footer>",
            ),
            "",
        ),
        ((None, "bare text"), "bare text"),
        (("no url", "</div></p>stray<br>tags<b"), "stray\ntags"),
        (("http://b.invalid/", "<p>cut off<script>var x"), "cut off"),
        (("http://c.invalid/", "<div>" * 3000 + "deep"), "deep"),
        (("http://d.invalid/", "<p>" + "<p>".join(paragraphs)), "\n".join(paragraphs)),
        *[(duplicate_page, "Same\nstory")] * 2,
    ]
    assert extract_texts(spark, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages_df = with_conflicting_columns(
        literal_rows(spark, [(None, None, "<p>text")], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, None, *CONFLICTING_COLUMN_NAMES, "text")
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
