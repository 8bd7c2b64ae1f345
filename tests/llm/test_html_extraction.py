"""Test main text extraction on synthetic page layouts, and the minimum cut against brute force."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.block_classifier import BlockModel, block_features, train_block_model
from starsift.llm.html_blocks import Page
from starsift.llm.html_extraction import extract_main_text, main_text
from starsift.llm.min_cut import minimum_cut
from starsift.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm.corpora import generate_prose, with_clashing_columns, split_words

PAGE_SCHEMA = "page_id long, url string, html string"


def paragraph(seed: int, num_words: int = 45) -> str:
    return " ".join(split_words(generate_prose(seed, num_words))).rstrip(".,") + "."


TITLE = "A plain title"
FIRST = paragraph(1)
SHORT = "Yes."
LAST = paragraph(2)
ARTICLE = "\n".join([TITLE, FIRST, SHORT, LAST])

HEADLINE = f"<h1>{TITLE}</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
BODY = HEADLINE + PARAGRAPHS
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)
ASIDE = f"<p>{paragraph(3)}</p>"
USER_COMMENTS = "".join(
    f"<div><b>reader{i}</b><p>{paragraph(10 + i, 90)}</p></div>" for i in range(6)
)
ANONYMOUS_COMMENTS = "".join(
    f"<div><p>{paragraph(20 + i, 90)}</p></div>" for i in range(3)
)
STORIES = "".join(
    f"<article><h3>Story {i}</h3><p>{paragraph(30 + i)}</article>" for i in range(3)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{ASIDE}</header><nav>{LINKS}</nav>
        <main><article>{BODY}</article></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>""",
    "named divs": f"""<div id=topMenu>{LINKS}</div><div class='cookie-notice'>{ASIDE}</div>
        <div class="post has-sidebar">{BODY}</div><div class="sidebar">{ASIDE}</div>""",
    "nameless divs": f"""<div class=x1>{LINKS}</div><div class=x2>Buy now and save</div>
        <div class=x3>{BODY}</div><div class=x4>{LINKS}<p>© Example. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Copyright Example</table>",
    "line breaks": f"<div>{LINKS}</div><div>{HEADLINE}{FIRST}<br>{SHORT}<BR/><br>{LAST}</div>",
    "long comments": f"<div>{BODY}</div><section id=comments><h2>Replies</h2>{USER_COMMENTS}</section>",
    "nameless comments": f"<div>{BODY}</div><div><h3>6 comments</h3>{USER_COMMENTS}</div>",
    "bare comments": f"<div>{BODY}</div><div>{USER_COMMENTS}</div>",
    "titled post": f"<div><div class=entry-header>{HEADLINE}</div>{PARAGRAPHS}</div>{LINKS}",
    "comments as articles": f"<article>{BODY}</article><article class=comment>{USER_COMMENTS}</article>",
    "teasers": f"<div>{BODY}</div><aside><article>{ASIDE}</article></aside>",
    "clutter inside": f"""<article><header>{HEADLINE}<p>By someone</p></header><p>{FIRST}
        <div class="ad-slot">{ASIDE}</div><p>{SHORT}<form><label>Mail</label><button>Go</button>
        </form><p hidden>Unseen</p><p>{LAST}<svg><text>icon</text></svg></p>{LINKS}</article>""",
    "form around all": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "misnamed wrapper": f"<body class=sidebar><div class=sidebar-right>{BODY}</div></body>",
    "sections": f"""<div>{LINKS}</div><div>{HEADLINE}<div><p>{FIRST}<p>{SHORT}</div>
        <div><p>{LAST}</div></div>""",
    "scripts and comments": f"""<!DOCTYPE html><title>{ASIDE}</title><style>p > a {{}}</style>
        <script>let a = "</p><p>{FIRST}";</script><!-- {ASIDE} --><div title="a > b">{BODY}""",
    "unclosed": f"<nav>{LINKS}</nav><ARTICLE>{HEADLINE}<p><b>{FIRST}<br><p>{SHORT}</i><p>{LAST}<a ",
    "remarks in main": f"<main><article>{BODY}</article><div>{ANONYMOUS_COMMENTS}</div></main>",
    "stories in main": f"<main><article>{BODY}</article><section>{STORIES}</section></main>",
    "nested replies": f"<article>{BODY}<section>{STORIES}</section></article>",
    "nested body": f"""<article>{HEADLINE}<p>{FIRST}</p>
        <article class=story-body><p>{SHORT}<p>{LAST}</article></article>""",
    "article under a lead": f"""<main>{HEADLINE}<p>{FIRST}</p>
        <article><p>{SHORT}<p>{LAST}</article></main>""",
    "lesser headline": f"<main><article><h2>{TITLE}</h2>{PARAGRAPHS}</article>{ANONYMOUS_COMMENTS}</main>",
    "headline before": f"<nav>{LINKS}</nav><div>{HEADLINE}<article>{PARAGRAPHS}</article></div>",
    "site name before": f"<h1>The daily example</h1><article>{BODY}</article>",
    "unsigned remarks": f"<div id=content><div>{BODY}</div><div>{ANONYMOUS_COMMENTS}</div></div>",
    "joined names": f"""<article>{BODY}<div class=cookiebar>{ASIDE}</div>
        <div id=sitefooter>{ASIDE}</div><div class=usercomments>{ASIDE}</div></article>""",
    "advert label": f"""<div>{HEADLINE}<p>{FIRST}</p><div>Advertisement</div>
        <p>{SHORT}<p>{LAST}</div>""",
}

LONG_PARAGRAPHS = [paragraph(40 + i, 80) for i in range(6)]
LONG_SECTION = "".join(f"<p>{text}</p>" for text in LONG_PARAGRAPHS)

UNEVEN_SECTION_LAYOUTS = {
    "under one headline": f"<div>{HEADLINE}<p>{SHORT}<div><p>{FIRST}</div><div>{LONG_SECTION}</div>",
    "of one class": f"""<div class=a>{HEADLINE}<p>{SHORT}</div><div class=a><p>{FIRST}</div>
        <div class=b>Buy now and save</div><div class=a>{LONG_SECTION}</div>""",
    "sections": f"""{HEADLINE}<section><p>{SHORT}<p>{FIRST}</section>
        <section>{LONG_SECTION}</section>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("layout", UNEVEN_SECTION_LAYOUTS)
def test_keeps_short_sections_next_to_long_section(layout):
    html = f"<div>{LINKS}</div>{UNEVEN_SECTION_LAYOUTS[layout]}"
    assert main_text(html).split("\n") == [TITLE, SHORT, FIRST, *LONG_PARAGRAPHS]


def test_keeps_short_article_with_long_standalone_headline():
    headline = paragraph(50, 12)
    text = paragraph(51, 20)
    html = f"<div>{LINKS}</div><div><h1>{headline}</h1></div><div><p>{text}<p>{SHORT}</div>"
    assert main_text(html).split("\n") == [headline, text, SHORT]


def test_anchors_table_headers_and_highlighted_code_are_not_boilerplate():
    html = f"""<article>{HEADLINE}<h2 id=related-work class=section-header>Related work</h2>
        <div class=commentary>{FIRST}</div><table><tr><th class=header>Year<tr><td>1999</table>
        <pre><span class=comment># Nothing else is needed</span></pre>
        <pre><span class=comment># End</span></pre></article>"""
    expected = [
        TITLE,
        "Related work",
        FIRST,
        "Year",
        "1999",
        "# Nothing else is needed",
        "# End",
    ]
    assert main_text(html, BlockModel(link_share=-20)).split("\n") == expected


def test_decodes_entities_once_and_collapses_whitespace():
    html = f"<article><p> a &amp;lt; b\n\t&#233;&#xE9; <b>bo</b>ld 1 < 2&nbsp;&#{'9' * 5000};"
    assert main_text(html) == "a &lt; b éé bold 1 < 2 \N{REPLACEMENT CHARACTER}"


def test_edge_weights_keep_single_link_between_paragraphs():
    html = f'<article><p>{FIRST}<p><a href="/">Source</a><p>{LAST}</article>'
    assert main_text(html) == f"{FIRST}\nSource\n{LAST}"
    assert (
        main_text(html, BlockModel(next_block=0, same_parent=0)) == f"{FIRST}\n{LAST}"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&! a", "<p>", "</p>", "<li>", "<td>", "<!--", "<a "])
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(main_text("".join(fragments)), str)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_minimum_cut_is_optimal_and_resolves_ties_to_false(node_scores, edges):
    def cost_and_size(labels) -> tuple[int, int]:
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return cut_weight - sum(node_scores[i] for i in range(7) if labels[i]), sum(
            labels
        )

    optimum = min(map(cost_and_size, product([False, True], repeat=7)))
    assert cost_and_size(minimum_cut(node_scores, edges)) == optimum


def test_returns_text_for_every_row_including_edge_cases(spark):
    long_text = "\n".join([FIRST] * 20_000)
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{LINKS}</nav>{LINKS}", ""),
        (3, "u", LAYOUTS["semantic"], ARTICLE),
        (3, "u", LAYOUTS["semantic"], ARTICLE),
        (4, "u", "<article>" + f"<p>{FIRST}" * 20_000, long_text),
        (5, "u", "<div><i>" * 50_000 + f"<p>😀 {FIRST}", f"😀 {FIRST}"),
    ]
    pages = with_clashing_columns(
        from_rows(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(extract_main_text(pages.withColumn("text", pages.url)), expected)
    assert extract_main_text(from_rows(spark, [], PAGE_SCHEMA)).isEmpty()


def reading_list(seed: int) -> tuple[str, str]:
    """Build ``(html, text)`` for an article ending in links to keep and a copyright line to drop."""
    lines = [
        TITLE,
        paragraph(seed),
        *(paragraph(100 * seed + i, 5) for i in range(2 + seed % 4)),
    ]
    links = "".join(f"<li><a href=/source>{line}</a>" for line in lines[2:])
    body = f"{HEADLINE}<p>{lines[1]}</p><ul>{links}</ul><p>© {2000 + seed} Example</p>"
    return f"<nav>{LINKS}</nav><article>{body}</article><div>{LINKS}</div>", "\n".join(
        lines
    )


def test_training_learns_site_layout_and_generalizes_to_held_out_pages(spark):
    train_df = from_rows(
        spark, list(map(reading_list, range(40))), "html string, text string"
    )
    model = train_block_model(with_clashing_columns(train_df.repartition(3)))
    held_out = list(map(reading_list, range(40, 70)))
    assert not any(main_text(html) == text for html, text in held_out)
    assert all(main_text(html, model) == text for html, text in held_out)
    assert main_text(LAYOUTS["semantic"], model) == ARTICLE
    prior_weights = BlockModel().in_content, BlockModel().next_block
    assert (model.in_content, model.next_block) == pytest.approx(prior_weights)


def test_training_without_usable_blocks_returns_prior(spark):
    prior = BlockModel(bias=-1)
    unusable = [
        (None, "text"),
        ("", ""),
        (LAYOUTS["semantic"], None),
        ("<p>Twice<p>Twice", "Twice"),
    ]
    for rows in unusable, []:
        assert (
            train_block_model(from_rows(spark, rows, "html string, text string"), prior)
            == prior
        )


def test_feature_order_matches_weight_order():
    (features,) = block_features(Page("text"))
    assert [*features, "next_block", "same_parent"] == list(vars(BlockModel()))
