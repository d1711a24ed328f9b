"""Test HTML main-text extraction on handwritten pages, held-out layouts and sample data."""

import re
from html import unescape
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlake.llm import queries
from ringlake.llm.boosting import BoostedTrees
from ringlake.llm.dom import Forest, parse_pages
from ringlake.llm.html_extraction import (
    decode,
    default_model,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from ringlake.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpus import (
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

# The articles, notices and comments are synthetic test data.
ONE, TWO, REMARK = (
    generate_text(Random(num_words), num_words) for num_words in (60, 45, 70)
)
NAV_MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "About")
)
MARKUP_PATTERN = r"</?(p|a|b|li|td|div|svg)( class=ad| hidden)?>|x|<|<!--"
PAGES = {
    "semantic": f"""<header><h1>The Daily Site</h1><nav><ul>{NAV_MENU_HTML}</ul></nav></header>
        <div id="cookieBanner"><p>We use cookies to run this site.</p><button>OK</button></div>
        <main><article><header><h1>Big news</h1></header><p>{ONE}</p>
        <div class="ad-slot">Buy our fine things today, and save.</div><p>{TWO}</p>
        <footer><a href="#">Share</a></footer></article>
        <section id="comments"><h2>1 comment</h2><article><p>{REMARK}</p></article>
        <form><label>Name</label><input><textarea>Say it</textarea></form></section></main>
        <aside><h3>Related</h3><p>{REMARK}</p></aside><footer>&copy; The Daily Site</footer>""",
    "named": f"""<div class="wrap has-sidebar"><div id="menu"><ul>{NAV_MENU_HTML}</ul></div>
        <div class="post"><h2>Big news</h2><div class="entry-content"><p>{ONE}<p>{TWO}</div>
        <div class="comments"><div class="comment"><p>{REMARK}</p></div></div></div>
        <div class="sidebar"><p>{REMARK}</p></div></div>
        <div id="footer">Imprint and terms.</div>""",
    "bare": f"""<div class="c1"><ul>{NAV_MENU_HTML}</ul></div><div class="c2"><h1>Big news</h1>
        <p>{ONE}</p><p>{TWO}</p></div><div class="c3"><h3>More</h3><ul>{NAV_MENU_HTML}</ul></div>
        <div class="c4">Copyright by nobody.</div>""",
    "table": f"""<TABLE><TR><TD><ul>{NAV_MENU_HTML}</ul><TD><H1>Big news</H1><P>{ONE}<P>{TWO}</TABLE>""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert predict_main_texts(default_model(), [PAGES[layout]]) == [
        f"Big news {ONE} {TWO}"
    ]


@pytest.mark.parametrize(
    ("html", "visible"),
    [
        ("<p>a<b>b</b> <i>c<p>d<br>e", "ab c d e"),
        ("<p>1 < 2 &amp;amp; &#x1F600;&copy &#0065;", "1 < 2 &amp; 😀© A"),
        (
            '<script>s = "</p>"</script>a<style>p{}</style><!-- <p>b --><title>c</title>',
            "a",
        ),
        ('<p title="a > b">a</p><p hidden>b<p style="display: none">c</p>d', "a d"),
        ("<b><p>a</b>b</p>c</div>d", "ab cd"),
        ("<div>a</div> <span>b</span><div> </div>c", "a b c"),
        ("<svg/>a<svg><text>b</text></svg><select><option>c</select>d", "ad"),
        ("a<a href='cut off", "a"),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_parser_returns_browser_visible_text(html, visible):
    assert " ".join("".join(parse_pages([html]).texts).split()) == visible


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.from_regex(MARKUP_PATTERN, fullmatch=True)))
def test_arbitrary_markup_parses_to_tree_in_document_order(fragments):
    forest = parse_pages(["".join(fragments)])
    path = [-1]
    for node, parent in enumerate(forest.parents):
        path[path.index(parent) + 1 :] = [node]
    assert len(predict_main_texts(default_model(), ["".join(fragments)])) == 1


def test_decode_resolves_parent_child_conflicts_in_both_directions():
    forest = Forest(parents=[-1, 0, 1, 0, 3, 3, 0, 6])
    keep_mask = decode(forest, [0, -1, 9, 5, -3, -1, 1, -4])
    assert keep_mask == [True, False, False, True, False, True, False, False]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3_000, 4)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > 0
    model = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert np.mean((model.log_odds(features[2_000:]) > 0) == labels[2_000:]) > 0.95


def test_exact_match_rate_on_held_out_layouts():
    pages, expected = zip(*generate_synthetic_pages(400, seed=1))
    assert (
        np.mean(np.equal(predict_main_texts(default_model(), list(pages)), expected))
        > 0.9
    )


def test_fit_extractor_learns_site_specific_layout(spark):
    texts = [generate_text(Random(seed), 20 + seed) for seed in range(40)]
    examples = [
        (f"<article><p>{REMARK}</article><aside>{text}</aside>", text) for text in texts
    ]
    model = fit_extractor(
        spark.createDataFrame(examples[1:], "html string, text string"), 30
    )
    assert predict_main_texts(model, [examples[0][0]]) == texts[:1]


def test_handles_edge_cases_and_large_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav><ul>{NAV_MENU_HTML}</ul></nav>": "",
        f"<article>{f'<p>{ONE}' * 8_000}": " ".join([ONE] * 8_000),
        f"<article><p>{'<b></i>' * 50_000}{ONE}": ONE,
        f"{'<div>' * 20_000}<article><p>{ONE}": ONE,
    }
    rows = [*make_doc_rows(cases), (None, ""), (None, "")]
    pages_df = with_conflicting_columns(table(spark, rows, "page_id", "html"), "text")
    extracted = extract_main_text(pages_df).select("page_id", "text").collect()
    assert sorted_tuples(extracted) == sorted_tuples(
        (page_id, cases[html]) for page_id, html in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, samples):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(samples / "sf0.01" / "pages.parquet").to_pylist()
    rows = queries.html_extraction(spark, str(samples / "sf0.01")).collect()
    assert sorted_tuples(rows) == sorted_tuples(map(build_expected_row, pages))
