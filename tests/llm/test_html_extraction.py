"""Tests for main-text extraction on pages not seen during training. Pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.made_up import create_df, random_text, with_conflicting_columns
from tests.llm.other_sites import SITE_TEMPLATES
from wardhouse.llm.dom import DomForest
from wardhouse.llm.frames import read_corpus_table
from wardhouse.llm.html_extraction import (
    select_best_subtrees,
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
    load_extractor,
    save_extractor,
)
from wardhouse.llm.page_layouts import annotated_page

PAGES_SCHEMA = "page_id long, html string"
FIRST = random_text(1, 45)
SECOND = random_text(2, 30)
NOISE = random_text(3, 25)
MENU = '<a href="/">Home</a> | <a href="/a">About us</a> | <a href="/c">Contact</a>'
HANDWRITTEN_PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div class="cookie-banner">{NOISE}</div>
        <main><article><h1>Title</h1><p>{FIRST}</p><aside>{NOISE}</aside><div class="ad">{NOISE}</div><p>{SECOND}</p>
        </article><section id="comments"><h2>Comments</h2><article><p>{NOISE} {NOISE} {NOISE}</p></article></section>
        </main><aside><p>{NOISE}</p></aside><form><label>Mail</label><input></form><footer><p>{NOISE}</p></footer>""",
    "attributes": f"""<BODY class="has-sidebar"><div id="wrap"><div id="topNav">{MENU}</div><div class="post-content">
        <H1>Title</H1><P>{FIRST}<div class="share-buttons">Share this</div><P>{SECOND}</div>
        <div class='sidebar'><h3>More</h3><p>{NOISE}</p></div><div class=comment-list><p>{NOISE}</p></div>
        <div id="footer">{NOISE}</div></div>""",
    "misleading": f"""<div class="x1">{NOISE}</div><main><article class="post has-comments tag-social">
        <h2 class="section-header">Title</h2><p>{FIRST}</p><div role="dialog">{NOISE}</div><p>{SECOND}</p></article>
        <div><h3>Replies</h3><p>{NOISE}</p></div></main>""",
    "tables": f"""<table><tr><td>{MENU}<td><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><tr><td>{MENU}</table>""",
    "bare": f"""<title>No</title><style>p>a{{}}</style><h1>Title</h1><p>{FIRST}<!-- <p>no</p> --></p>
        <script>var t = "</p><p>no";</script><p style="display: none">{NOISE}</p><p title="a > b">{SECOND}""",
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    save_extractor(
        spark,
        fit_extractor(generate_layout_examples(spark)),
        path := f"{tmp_path_factory.mktemp('model')}/trees",
    )
    return load_extractor(spark, path)


def extract_texts(spark, model, pages):
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, page) for page in pages], PAGES_SCHEMA),
        "text",
        "n_chars",
    )
    rows = extract_main_text(pages_df, model).select("text", "n_chars").collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize("layout", HANDWRITTEN_PAGES)
def test_extracts_article_from_handwritten_layouts(spark, model, layout):
    assert extract_texts(spark, model, [HANDWRITTEN_PAGES[layout]]) == [
        f"Title {FIRST} {SECOND}"
    ]


@pytest.mark.parametrize(
    ("inside", "kept"),
    [
        *(
            (
                f'<section id="{name}"><h2>Part two</h2><p>{NOISE}</p></section>',
                f"Part two {NOISE} ",
            )
            for name in ("related-work", "social-history", "legal-status")
        ),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            "x = 1 # one ",
        ),
        ("<svg><text>logo", ""),
        ("<svg><svg><text>inner</text></svg><text>outer</text></svg><svg/>", ""),
        ("<script src=/a/>var leak=1;</script>", ""),
        *(
            (f'<div class="{name}"><p>{NOISE}</p></div>', "")
            for name in ("commentlist", "adslot", "kommentare")
        ),
    ],
)
def test_handles_misleading_markup_inside_article(spark, model, inside, kept):
    page = f"<nav>{MENU}</nav><article><h1>Title</h1><p>{FIRST}</p>{inside}<p>{SECOND}</p></article>"
    assert extract_texts(spark, model, [page]) == [f"Title {FIRST} {kept}{SECOND}"]


def test_exact_match_rate_on_held_out_site_templates(spark, model):
    pages = [
        template.format(first=FIRST, second=SECOND, noise=NOISE, menu=MENU)
        for template in SITE_TEMPLATES.values()
    ]
    assert extract_texts(spark, model, pages).count(
        f"Title {FIRST} {SECOND}"
    ) >= 0.8 * len(pages)


def test_accuracy_on_unseen_layouts(model):
    forest = DomForest(map(annotated_page, range(10_000, 10_300)))
    predictions = np.array(
        select_best_subtrees(forest.parents, model.log_odds(forest.features()))
    )
    assert (
        np.average(predictions == forest.labels(), weights=list(map(len, forest.texts)))
        > 0.98
    )


def test_extracts_articles_from_sample_pages(spark, model, data_dir):
    pages = extract_main_text(
        read_corpus_table(spark, str(data_dir / "sf0.1"), "pages"), model
    ).collect()
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_handles_edge_case_rows(spark, model):
    long_body = "".join(f"<p>{FIRST}</p>" for _ in range(5_000))
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
        "<article><p>a&amp;b &lt;p&gt;\n\t&#x1F600;&nbsp;un<b>broken</b><br>1 < 2</p>": "a&b <p> 😀 unbroken 1 < 2",
        f"<article>{long_body}<p>{SECOND}</p></article>": " ".join(
            [FIRST] * 5_000 + [SECOND]
        ),
        f"{'<div>' * 5_000}<article><p>{FIRST}</span></i></p></article><a href='cut": FIRST,
    }
    assert (
        extract_texts(spark, model, [*expected_by_html] * 2)
        == [*expected_by_html.values()] * 2
    )
    assert extract_texts(spark, model, []) == []


def test_decoding_never_selects_node_without_its_ancestors():
    parents = [0, 0, 1, 1, 0, 4]
    log_odds = np.array([1.0, -1.0, 3.0, -2.0, -5.0, 2.0])
    assert select_best_subtrees(parents, log_odds) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_decoding_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    parents = rng.integers(np.arange(1, 10)).tolist()
    log_odds = rng.normal(size=9)
    candidate_masks = (np.array(mask) for mask in product([False, True], repeat=9))
    best_mask = max(
        (mask for mask in candidate_masks if mask[parents][mask].all()),
        key=log_odds.dot,
    )
    assert select_best_subtrees(parents, log_odds) == best_mask.tolist()
