"""Tests for minimum cuts against brute force and main text extraction from hand-written pages."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsentry.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from fleetsentry.llm.min_cut import find_source_side
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.tables import preserves_clashing_columns, pages, with_clashing_columns

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower field was a lake."
)
SECOND_PARAGRAPH = (
    "Nobody in the village could remember water that high, not even the miller."
)
BOILERPLATE_TEXT = "This sentence is just as long and well formed as those of the story, but not part of it."
BOILERPLATE_HTML = f"<p>{BOILERPLATE_TEXT}</p>"
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>So</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>High water</h1>{BODY_HTML}"
ARTICLE_TEXT = f"High water\n{FIRST_PARAGRAPH}\nSo\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"

NODES = st.integers(0, 6)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODES, NODES, st.integers(0, 6)), max_size=14),
)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def score_labelling(labels) -> tuple[int, int]:
        cut_weight = sum(
            weight for src, dst, weight in edges if labels[src] != labels[dst]
        )
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_weight, sum(labels)

    assert score_labelling(find_source_side(gains, edges)) == max(
        map(score_labelling, product([False, True], repeat=7))
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
        f"<div>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML}</article><div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>",
        f"<main>{ARTICLE_HTML}<section id=comments><article><p>{BOILERPLATE_TEXT * 9}</article></section></main>",
        f"<div class=cookieNotice>{BOILERPLATE_TEXT}</div><div class=post>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside>",
        f"<article><header><h1>High water</h1>By me</header>{BODY_HTML}{NAV_LINKS_HTML}</article>",
        "<article>"
        + ARTICLE_HTML.replace("<p>So", f"<div class=ad>{BOILERPLATE_TEXT}</div><p>So")
        + "</article>",
        f"<article>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}<input><button>Go</button></form></article>",
        f"<body class=sidebar><form><div class='has-sidebar'>{ARTICLE_HTML}</div></form>",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=a>Terms</a> | <a href=b>Jobs</a></div>",
        f"{NAV_LINKS_HTML}<div>Buy our boots, they keep out water.</div><div>{ARTICLE_HTML}</div><div>© {BOILERPLATE_TEXT}",
        f"<article class=comments-open><h1 id=ads>{ARTICLE_HTML[4:]}</article>{BOILERPLATE_TEXT * 9}",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>(c) 2024</table>",
        f"<title>T</title><style>p{{}}</style><script>'</p>'</script><!-- <p>x -->{ARTICLE_HTML}",
        f"{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}</p><p style='display: none'>{BOILERPLATE_TEXT}</p><noscript>On!</noscript>",
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert extract_page_text(html) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "extra",
    [
        f"<section><article><h4>Kim</h4>{BOILERPLATE_HTML}</article><article>{BOILERPLATE_HTML}</article></section>",
        f"<h2>3 Comments</h2><div><h3>Kim</h3>{BOILERPLATE_HTML}</div>{BOILERPLATE_HTML}",
        f"<div itemprop=comment>{BOILERPLATE_HTML}</div>",
        f"<div itemscope itemtype='https://schema.org/Comment'>{BOILERPLATE_HTML}</div>",
        f"<div id=commentlist>{BOILERPLATE_HTML}</div><div class=relatedposts>{BOILERPLATE_HTML}</div>",
        f"<div aria-label=Advertisement>{BOILERPLATE_HTML}</div><div aria-hidden=true>{BOILERPLATE_HTML}</div>",
        f"<p>Advertisement</p><div data-ad-slot=12>{BOILERPLATE_TEXT}</div>",
        f"<ad-slot>{BOILERPLATE_TEXT}</ad-slot><cookie-banner>{BOILERPLATE_TEXT}</cookie-banner>",
        f"<span class=share>{BOILERPLATE_TEXT}</span>",
    ],
)
def test_removes_comments_and_ads_inside_article(extra):
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}{extra}</article>") == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<div>{ARTICLE_HTML}</div><div><h3>Leave a reply</h3>{BOILERPLATE_HTML * 5}</div>",
        f"<main><article>{ARTICLE_HTML}</article>{f'<article><h3>More</h3>{BOILERPLATE_HTML}</article>' * 3}</main>",
        f"<h1>High water</h1><article>{BODY_HTML}</article>",
        f"<main><header><h1>High water</h1></header><article>{BODY_HTML}</article></main>",
        f"<article><h1>High water</h1><article>{BODY_HTML}</article></article>",
        f"<article><h1>High water</h1><div itemprop=articleBody>{BODY_HTML}</div></article>",
        f"<div class=left-sidebar><article><h2>High water</h2>{BODY_HTML}</article><aside>{BOILERPLATE_HTML}",
        f"<div>{ARTICLE_HTML}</div><div class=sidebar><article>{BOILERPLATE_HTML * 9}</article></div>",
        f"<header>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>",
        f"<div aria-hidden=true><main>{ARTICLE_HTML}</main></div><dialog>{BOILERPLATE_HTML * 9}</dialog>",
        f"<h2>Related posts</h2>{NAV_LINKS_HTML}{ARTICLE_HTML}",
        ARTICLE_HTML.replace("So</p>", "So<span class=ad>Buy boots now!</span></p>"),
        ARTICLE_HTML.replace(
            "<p>So</p>",
            f"<div>So<span class=promo><div>{BOILERPLATE_TEXT}</div></span></div>",
        ),
    ],
)
def test_extracts_article_from_misleading_layouts(html):
    assert extract_page_text(html) == ARTICLE_TEXT


def test_boilerplate_section_ends_at_next_heading_of_same_level():
    html = f"<article>{ARTICLE_HTML}<h2>Related stories</h2>{BOILERPLATE_HTML}<h2>Later</h2><p>{FIRST_PARAGRAPH}"
    assert extract_page_text(html) == f"{ARTICLE_TEXT}\nLater\n{FIRST_PARAGRAPH}"


def test_keeps_article_next_to_longer_text_without_semantic_markup():
    assert extract_page_text(
        f"<div>{ARTICLE_HTML}</div><div>{BOILERPLATE_HTML * 9}</div>"
    ).startswith(ARTICLE_TEXT)


def test_keeps_comments_in_code_blocks():
    html = f"<article>{ARTICLE_HTML}<pre><span class=comment># in metres</span></pre></article>"
    assert extract_page_text(html) == f"{ARTICLE_TEXT}\n# in metres"


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<article><p> a&amp;b&#33;\n&nbsp; <b>bo</b>ld<br>&lt;p&gt; <p><i>open<li>x<li>y"
    assert extract_page_text(html) == "a&b! bold <p>\nopen\nx\ny"


@pytest.mark.parametrize("broken", ["<a ", "<!-- ", "<![", "<a b='", "<script>"])
def test_unterminated_markup_is_skipped_in_linear_time(broken):
    assert (
        extract_page_text(
            f"<p title='1 > 0'>{FIRST_PARAGRAPH} 1 < 2</p>{broken * 200_000}"
        )
        == f"{FIRST_PARAGRAPH} 1 < 2"
    )


def test_short_block_takes_label_of_adjacent_blocks():
    short = "<div>In brief</div>"
    assert (
        extract_page_text(f"<div>{NAV_LINKS_HTML}{short}{NAV_LINKS_HTML}</div>") == ""
    )
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH}</p>{short}<p>{SECOND_PARAGRAPH}</p>")
        == f"{FIRST_PARAGRAPH}\nIn brief\n{SECOND_PARAGRAPH}"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <nav> </div> <a href> <![ <!-- </ &# <svg/> x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    lines = extract_page_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_handles_edge_cases_and_large_pages_and_preserves_other_columns(spark):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_html = "<div><b>" * 20_000 + f"<p>{FIRST_PARAGRAPH}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", long_html),
        (4, "u", nested_html),
        *[(None, "u", ARTICLE_HTML)] * 2,
    ]
    result_df = extract_main_text(with_clashing_columns(pages(spark, rows), "text"))
    texts = [text for _, text in collect_sorted_values(result_df, "page_id", "text")]
    assert texts == [
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert preserves_clashing_columns(collect_rows(result_df))


def test_classifier_trained_on_semantic_markup_generalizes_to_plain_pages(spark):
    semantic_html = f"<article>{'<div>A line of a verse</div>' * 9}</article><footer><p>{BOILERPLATE_TEXT}</footer>"
    weights = fit_block_classifier(
        pages(spark, [(1, "u", semantic_html), (2, "u", None)])
    )
    plain_html = "<div>Another line of verse</div>"
    assert (
        extract_page_text(plain_html) == ""
        and extract_page_text(plain_html, weights) == "Another line of verse"
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    assert fit_block_classifier(pages(spark, [])) == PRIOR_WEIGHTS
    assert collect_rows(extract_main_text(pages(spark, []))) == []
