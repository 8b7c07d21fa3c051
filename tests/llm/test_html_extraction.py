"""Tests for HTML block parsing, the BiLSTM model, and text extraction on unseen synthetic pages."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest

from marketlens.llm import bilstm
from marketlens.llm.html_blocks import parse_blocks
from marketlens.llm.html_extraction import (
    BlockLabeller,
    TrainingConfig,
    extract_main_text,
)
from marketlens.llm.page_labels import RandomLayout
from marketlens.llm.tables import read_corpus_table
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_rows, make_df

TITLE = random_text(6, 1)
FIRST = f"{random_text(70, 2)}."
SECOND = f"{random_text(45, 3)}."
OTHER = f"{random_text(30, 4)}."
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>World</a><li><a href=/b>Sport</a></ul>"
)
SITES = {
    "semantic tags": f"""<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{STORY}
        </article><section id=comments><h2>3 comments</h2><article><p>{OTHER}</p></article>
        </section></main><aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "class names": f"""<div class=cookie-banner>{OTHER}</div><div id=topNav>{LINKS}</div>
        <div class="wrap has-sidebar"><div class=post-body>{STORY}</div><div class=sidebar>
        <p>{OTHER}</p></div></div><div class=comment-list><p>{OTHER}</p><p>{OTHER}</p></div>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class=ad-slot>{OTHER}</div><script>var p = "<p>x</p>";</script><p hidden>{OTHER}</p>
        <p>{SECOND}</p><form><label>Email</label><input><button>Send</button></form>
        <div class=share><a>Mail</a></div><div class=comments><p>{OTHER}</p></div></article>""",
    "run-together names": f"""<div class=cookiebar>{OTHER}</div><div id=main-content>{STORY}
        <ol class=commentlist><li><div class=content><p>{OTHER}</p></div></ol></div>
        <div id=sitefooter><p>{OTHER}</p></div>""",
    "unnamed boxes and teasers": f"""<div class=box><p>{OTHER}</p></div><article>{STORY}</article>
        <section><article><h3><a>{TITLE}</a></h3><p>{random_text(15, 5)}</p></article></section>""",
    "no hints": f"""<div class=x1>{LINKS}</div><div class=x2><div class=x3>{STORY}</div>
        <div class=x4><h3>Recent posts</h3>{LINKS}</div></div>
        <div class=x5>© All rights reserved. <a>Privacy policy</a></div>""",
    "table": f"""<table><tr><td><a>Home</a> | <a>News</a> | <a>Contact</a><tr><td>{LINKS}
        <td>{STORY}<tr><td class=footer>{OTHER}</table>""",
    "page in a form": f"<form><nav>{LINKS}</nav><div id=content>{STORY}</div></form>",
    "bare": STORY,
}


def make_pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def labeller(spark, small_sample_dir) -> BlockLabeller:
    return BlockLabeller.from_pages(read_corpus_table(spark, small_sample_dir, "pages"))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c<br>d\n\te&nbsp;&amp;lt;&#233;<p>f", ["a bc d e &lt;é", "f"]),
        ("a<div>b<p> </p>c</div></span>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<title>t</title><style>s</style><script>'</p>'</script><!-- <p>c -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><svg><text>x</text></svg><p",
            ["a", "b", "c"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["inline", "nested", "silent", "unclosed", "deep"],
)
def test_parse_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = bilstm.Weights.initial(5, 4, 3, rng)
    weights = bilstm.Weights(
        *(array + rng.normal(0, 0.3, array.shape) for array in initial)
    )
    features = rng.standard_normal((9, 5))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.integers(0, 2, 9)

    def compute_loss() -> float:
        logits = bilstm.compute_logits(
            weights, bilstm.embed(weights, features), lengths
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for array, gradient in zip(
        weights, bilstm.compute_gradients(weights, features, lengths, labels)
    ):
        perturbation = 1e-7 * rng.standard_normal(array.shape)
        loss_before = compute_loss()
        array += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_model_learns_bidirectional_context():
    def make_span_example(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(12)
        markers = np.float32([positions == start, positions == end]).T
        return markers, np.float32((positions > start) & (positions < end) & (end < 12))

    examples = [
        make_span_example(start, end) for start in range(5) for end in range(7, 17)
    ]
    weights = bilstm.train(examples, steps=200, seed=0)
    for features, labels in examples:
        logits = bilstm.compute_logits(
            weights, bilstm.embed(weights, features), np.array([12])
        )
        assert ((logits > 0) == labels).all()


def test_accuracy_on_held_out_layouts(labeller):
    words = random_text(5_000, 0).split()
    rng = Random("held out")
    pages, labels = zip(*(RandomLayout(words, rng).labelled() for _ in range(300)))
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) > 0.99
    )


@pytest.mark.parametrize("site", SITES)
def test_extracts_main_text_from_handwritten_sites(labeller, site):
    assert labeller.main_texts([SITES[site]]) == [f"{TITLE}\n\n{FIRST}\n\n{SECOND}"]


def test_extracts_exact_article_text_from_held_out_pages(
    spark, labeller, large_sample_dir
):
    def extract_article_text(html: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", html.split("<article>")[1].split("</article>")[0]
        )
        blocks = (
            " ".join(unescape(re.sub("<br?>", " ", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages_df = read_corpus_table(spark, large_sample_dir, "pages")
    expected = [
        (row.page_id, row.url, extract_article_text(row.html))
        for row in pages_df.collect()
    ]
    assert_rows(
        extract_main_text(pages_df, labeller), [(*row, len(row[2])) for row in expected]
    )


def test_extraction_handles_edge_case_pages(spark, labeller):
    paragraphs = [random_text(12, seed) + " 😀." for seed in range(10_000)]
    long_text = "\n\n".join(paragraphs)
    cases = [
        ((1, "u", None), ""),
        ((None, None, ""), ""),
        ((2, "u", f"<nav>{LINKS}</nav>"), ""),
        *[((3, None, f"<article><p>{FIRST}"), FIRST)] * 2,
        (
            (4, "u", f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}"),
            long_text,
        ),
    ]
    extracted_df = extract_main_text(
        make_pages(spark, [row for row, _ in cases]), labeller
    )
    assert_rows(extracted_df, [(*row[:2], text, len(text)) for row, text in cases])


def test_training_and_extraction_handle_empty_input(spark):
    pages_df = make_pages(spark, [])
    fast_config = TrainingConfig(layouts=20, steps=2)
    assert (
        extract_main_text(
            pages_df, BlockLabeller.from_pages(pages_df, fast_config)
        ).collect()
        == []
    )
