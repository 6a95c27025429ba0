"""Tests for wrapper induction and text extraction. All pages and hosts are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphgauge.llm import queries
from graphgauge.llm.extraction import extract_main_text, induce_wrappers
from graphgauge.llm.page_trees import parse_page
from graphgauge.llm.wrappers import Slot, extract_article_text, match_trees
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

LEGAL_BOILERPLATE = "All rights are reserved by the owner of this site. " * 20
HTML_FRAGMENTS = '< > </ <div> </div> <p <nav> <h1> <!-- <script> =" &# x'.split()


def _make_pages_df(spark, rows):
    return documents(spark, rows, "html").toDF("page_id", "url", "html")


def _generate_non_semantic_page(rng: random.Random) -> tuple[str, str]:
    """Return the HTML and article text of a plain-div page with more boilerplate than content."""
    blocks = [
        random_text(rng, 4),
        *(random_text(rng, 20) for _ in range(rng.randint(2, 5))),
    ]
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[2:])
    html = (
        f"{'<div>Sale today only</div>' * rng.randint(0, 1)}<div>Home News Contact</div>"
        f"<div><h2>{blocks[0]}</h2><p>{blocks[1]}<p>Tell your friends</p>{paragraphs}</div>"
        f"<div>{LEGAL_BOILERPLATE}</div><center>{random_text(rng, 3)}</center>"
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text\n&amp; &#233;&#x41; &amp;lt; 1 < 2", "just text & éA &lt; 1 < 2"),
        (
            "<P TITLE='a>b'>un<B>closed<p>next</i> one<br>line",
            "unclosed\nnext one\nline",
        ),
        (
            "<title>t</title><script>'<p>x'</script><!-- <p>y --><p>z<svg/><style>cut",
            "z",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            "<div class=ad>a long advert</div><article>a<aside>b</aside>c</article>d",
            "a\nc",
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>t</h1></header>x</article>",
            "t\nx",
        ),
        (
            "<form><div class='sidebar-left'><h1>t</h1><p>x</div><button>go</button></form>",
            "t\nx",
        ),
        (
            "<main><p>x<div id=comments><article>a longer comment</article></div></main>",
            "x",
        ),
        (
            "<article>a <span hidden>b<span>c</span>d</span>e<ul><li><a>more</a></ul>",
            "a e",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<div><h1>title</h1></div><div><p>the whole body</p></div>",
            "title\nthe whole body",
        ),
    ],
)
def test_extracts_text_without_wrapper(html, text):
    assert extract_article_text(parse_page(html), None) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_wrapper_json_round_trip_preserves_extracted_text(fragments):
    page = parse_page("".join(fragments))
    wrapper = Slot.from_json(Slot.of(page).to_json())
    assert extract_article_text(page, wrapper) == extract_article_text(page, None)


def test_tree_matching_preserves_sibling_order():
    first = Slot.of(parse_page("<ul></ul><div><ol></ol><dl></dl></div><main></main>"))
    second = Slot.of(
        parse_page("<div></div><div><ol></ol><dl></dl></div><ul></ul><main></main>")
    )
    match = match_trees(first, second)
    assert match.size == 5 and [pair[:2] for pair in match.pairs] == [(1, 1), (2, 3)]


@pytest.mark.parametrize(("session", "fan_in"), [("spark", 128), ("strained", 4)])
def test_learns_template_from_pages_of_same_host(request, session, fan_in):
    rng = random.Random(1)
    examples = [_generate_non_semantic_page(rng) for _ in range(40)]
    assert all(
        extract_article_text(parse_page(html), None) != text for html, text in examples
    )
    rows = [
        (n, f"https://me@Site.example:80/{n}", html)
        for n, (html, _) in enumerate(examples)
    ]
    pages = _make_pages_df(request.getfixturevalue(session), rows)
    wrappers = induce_wrappers(pages, fan_in)
    assert_rows(wrappers.rows.select("host", "n_pages"), [("site.example", 40)])
    actual = extract_main_text(pages, wrappers).select("page_id", "text")
    assert_rows(actual, [(n, text) for n, (_, text) in enumerate(examples)])


@pytest.mark.parametrize(
    "layout",
    [
        "<table><tr><td>{short}<td>{article}<tr><td>{short}</table>",
        "<div class=c1>{short}</div><div class=c2>{article}</div><div class=c3>{long}</div>",
        "<section>{short}</section><section class='x7ad3'>{article}</section><p>{short}",
    ],
)
def test_excludes_variable_boilerplate_without_semantic_labels(layout):
    rng, pages = random.Random(2), {}
    for _ in range(6):
        title = random_text(rng, 4)
        body = random_text(rng, 80)
        article = f"<h1>{title}</h1><p>{body}"
        html = layout.format(
            short=random_text(rng, 6), long=random_text(rng, 120), article=article
        )
        pages[f"{title}\n{body}"] = parse_page(html)
    wrapper, *others = map(Slot.of, pages.values())
    for other in others:
        wrapper.absorb(other)
    assert [extract_article_text(page, wrapper) for page in pages.values()] == list(
        pages
    )


def _assert_extracted(session, examples: list[tuple[str, str]], fan_in: int = 4):
    rows = [
        (n, f"https://site.example/{n}", html) for n, (html, _) in enumerate(examples)
    ]
    pages = _make_pages_df(session, rows)
    wrappers = induce_wrappers(pages, fan_in)
    actual = extract_main_text(pages, wrappers).select("page_id", "text")
    assert_rows(actual, [(n, text) for n, (_, text) in enumerate(examples)])
    return wrappers


@pytest.mark.parametrize("n_distinct", [100, 3])
def test_removes_long_static_container_as_boilerplate(spark, n_distinct):
    rng = random.Random(3)
    clauses = "".join(
        f"<p>Clause {n % n_distinct} of the terms of this site" for n in range(100)
    )
    examples = [_generate_non_semantic_page(rng) for _ in range(12)]
    _assert_extracted(
        spark,
        [(html.replace(LEGAL_BOILERPLATE, clauses), text) for html, text in examples],
    )


def test_notice_in_long_articles_is_boilerplate_at_90_percent_of_pages(strained):
    rng, examples = random.Random(4), []
    for n in range(20):
        blocks = [random_text(rng, 8) for _ in range(120)]
        blocks[70:70] = ["On seventeen pages"] * (n < 17)
        page_blocks = blocks[:50] + ["On eighteen pages"] * (n >= 2) + blocks[50:]
        examples.append(
            (f"<article><p>{'<p>'.join(page_blocks)}</article>", "\n".join(blocks))
        )
    assert _assert_extracted(strained, examples).measured["chars"] < 500


def test_learns_full_template_with_many_containers(spark):
    rng = random.Random(5)
    sections = "".join(
        f"<section>{''.join(f'<div>Offer {n} of shop {shop}</div>' for n in range(30))}</section>"
        for shop in range(20)
    )
    examples = [_generate_non_semantic_page(rng) for _ in range(12)]
    _assert_extracted(spark, [(sections + html, text) for html, text in examples])


def test_distinguishes_unlabeled_divs_after_many_siblings(spark):
    rng, examples = random.Random(6), []
    divs = "".join(f"<div>Offer {n} of the shop</div>" for n in range(60))
    for _ in range(12):
        body = random_text(rng, 80)
        examples.append(
            (
                f"{divs}<div>{body}</div><div>{random_text(rng, 6)}</div><div>{LEGAL_BOILERPLATE}",
                body,
            )
        )
    _assert_extracted(spark, examples)


def test_page_specific_labels_do_not_grow_wrapper(spark):
    rng = random.Random(7)
    texts = {"x" * n: random_text(rng, 30) for n in range(1, 41)}
    examples = [
        (f"<div id={name}>{text}</div><div>{LEGAL_BOILERPLATE}", text)
        for name, text in texts.items()
    ]
    assert _assert_extracted(spark, examples, 16).measured["chars"] < 500


def test_fully_aligns_very_wide_pages():
    first, second = (
        Slot.of(
            parse_page(
                "".join(f"<div>{n}/{width}</div>" for n in range(width)) + "<div>end"
            )
        )
        for width in (20_000, 15_000)
    )
    pairs = match_trees(first, second).pairs
    assert len(pairs) == 15_001 and pairs[-1][:2] == (20_000, 15_000)


@given(st.randoms(use_true_random=True))
def test_tree_matching_finds_maximum_match(rng):
    def max_match_size(first, second):
        dp_row = [0] * (len(second.children) + 1)
        for left in first.children:
            prev_row = dp_row[:]
            for j, right in enumerate(second.children):
                size = max_match_size(left, right) if left.label == right.label else 0
                dp_row[j + 1] = max(dp_row[j], prev_row[j + 1], prev_row[j] + size)
        return 1 + bool(first.blocks.keys() & second.blocks.keys()) + dp_row[-1]

    fragments = "<div> <div> </div> </div> <ul> </ul> <dl></dl> <p>a <p>b <p>c".split()
    first, second = (
        Slot.of(parse_page("".join(rng.choices(fragments, k=60)))) for _ in range(2)
    )
    assert match_trees(first, second).size == max_match_size(first, second)


def test_handles_edge_case_rows(spark):
    blocks = [random_text(random.Random(n), 10) for n in range(20_000)]
    rows = [
        (1, None, "<p>no address"),
        (2, "no url", "<p>no host"),
        (3, "http://a.example", None),
    ]
    texts = ["no address", "no host", ""]
    for n in (0, 0, 1, 2, 3, 4, 5):
        rows.append(
            (
                None,
                f"http://copies.example/{n}",
                f"<nav>{n}</nav><div>one article</div>",
            )
        )
        texts.append("one article")
    rows.append(
        (4, "http://a.example/wide", "".join(f"<div>{block}</div>" for block in blocks))
    )
    rows.append((5, "http://b.example/deep", "<div>" * 20_000 + "bottom"))
    texts += ["\n".join(blocks), "bottom"]
    actual = extract_main_text(with_conflicting_columns(_make_pages_df(spark, rows)))
    expected = [(row[0], text, "mine") for row, text in zip(rows, texts, strict=True)]
    assert_rows(actual.select("page_id", "text", "host"), expected)


def test_handles_empty_table(spark):
    assert extract_main_text(_make_pages_df(spark, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_path):
    expected = []
    for page_id, url, html in sample_rows(
        sample_path, "page_id", "url", "html", table="pages"
    ):
        blocks = re.search("<article>(.*)</article>", html, re.DOTALL)[1].split("<p>")
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_path), expected)
