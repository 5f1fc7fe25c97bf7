"""Test HTML leaf block parsing, LSTM gradients, and main text extraction on held-out pages."""

import html
import re

import numpy as np
import pytest

from labelwright.llm import bidirectional_lstm as lstm
from labelwright.llm.html_blocks import parse_text_blocks
from labelwright.llm.jobs import read_table
from labelwright.llm.main_text import extract_main_text, fit_block_labeller
from tests.llm.corpus import make_pages_df, generate_text
from tests.llm.gradients import assert_gradients_match

TITLE = generate_text(6, 1)
FIRST = generate_text(60, 2)
SECOND = generate_text(45, 3)
OTHER = generate_text(35, 4)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/'>{generate_text(2, seed)}</a>" for seed in range(5))
    + "</ul>"
)


def wrap_in_boilerplate(content):
    return f"<nav>{LINKS}</nav>{content}<footer><p>{OTHER}</p></footer>"


LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}<aside>{OTHER}</aside></article>"
        f"<section id=comments><article><p>{OTHER}</p></article></section></main><footer><p>{OTHER}</p></footer>"
    ),
    "class names": (
        f"<div class='cookieNotice'>{OTHER}</div><div class='page has-sidebar'><div class='post-body'>{BODY}"
        f"<div class='ad-slot'><p>{OTHER}</p></div></div><div id='sidebar'><p>{OTHER}</p></div></div>"
        f"<form><p>{OTHER}</p><button>Send</button></form>"
    ),
    "only an article": f"<p>{OTHER}<main><article>{BODY}</article><div><h3>Re</h3><p>{OTHER}</div></main><p>{OTHER}",
    "no hints": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>© Copyright. All rights reserved.</div>",
    "fragment": BODY,
    "a wrapper named for its sidebar": wrap_in_boilerplate(
        f"<div class='content-sidebar-wrap'><article>{BODY}</article></div>"
    ),
    "a layout named for its sidebar": wrap_in_boilerplate(
        f"<div class='layout right-sidebar'><article>{BODY}</article></div>"
    ),
    "an article open for comments": wrap_in_boilerplate(
        f"<article class='post comments-open'>{BODY}</article>"
    ),
    "a page inside a form": f"<form>{wrap_in_boilerplate(f'<article>{BODY}</article>')}</form>",
    "comments as nested articles": wrap_in_boilerplate(
        f"<article>{BODY}{f'<article><p>{OTHER}</p></article>' * 2}</article>"
    ),
    "comments under an unknown name": wrap_in_boilerplate(
        f"<main>{BODY}<div id='disqus_thread'>{f'<p>{OTHER}' * 2}</div></main>"
    ),
    "a section named like furniture": wrap_in_boilerplate(
        f"<article><h1>{TITLE}</h1><p>{FIRST}</p><section id='social-history'><p>{SECOND}</p></section></article>"
    ),
    "a link named like furniture": wrap_in_boilerplate(
        "<article>{}</article>".format(
            BODY.replace(SECOND[20:40], f"<a class='related'>{SECOND[20:40]}</a>")
        )
    ),
}

# Synthetic pages based on common publishing systems. The training layouts were never tuned on these.
BYLINE = "<a href='/u'>ann</a>"
HELD_OUT_LAYOUTS = {
    "blog": (
        f"<div id=page class=site><header id=masthead><p><a href=/>Site</a><nav>{LINKS}</nav></header>"
        f"<div id=primary><main class=site-main><article class='post hentry'><header class=entry-header><h1>{TITLE}"
        f"</h1></header><div class=entry-content><p>{FIRST}<p>{SECOND}</div><footer>{BYLINE}</footer></article>"
        f"<div class=comments-area><ol><li><article><footer>{BYLINE}</footer><div><p>{OTHER}</div></article></ol>"
    ),
    "encyclopedia": (
        f"<div id=mw-head>{LINKS}</div><div id=content role=main><h1>{TITLE}</h1><div id=bodyContent>"
        f"<div class=parser-output><p>{FIRST}<p>{SECOND}</div></div></div><div id=footer>{LINKS}</div>"
    ),
    "documentation": wrap_in_boilerplate(
        f"<div class=wrapper><aside class=toc>{LINKS}</aside><main><div class=container><div class=row>"
        f"<div class=col>{BODY}</div></div></div></main></div>"
    ),
    "table": f"<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td>{BODY}<tr><td>{BYLINE} | {BYLINE}</table>",
    "news": wrap_in_boilerplate(
        f"<main><article><h1>{TITLE}</h1><div class=share-tools>{LINKS}</div><div class=story-body><p>{FIRST}</p>"
        f"<div class=ad-unit>{OTHER}</div><p>{SECOND}</p></div></article><aside><p>{OTHER}</aside></main>"
    ),
    "a box for each paragraph": wrap_in_boilerplate(
        f"<article><div><h1>{TITLE}</h1></div><div class=tx><p>{FIRST}</div><div class=tx><p>{SECOND}</div></article>"
    ),
    "teasers": wrap_in_boilerplate(
        f"<article>{BODY}</article><section class=more><article><h3>{BYLINE}</h3><p>{OTHER}</section>"
    ),
    "overlay": f"<div role=dialog><p>{OTHER}<button>OK</button></div><div id=app>{wrap_in_boilerplate(f'<div>{BODY}</div>')}</div>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(
        read_table(spark, sample_dir, "pages").filter("page_id < 60")
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c &amp;amp; &#233;&lt;p&gt;<p>d", ["a bc &amp; é<p>", "d"]),
        (
            "<title>t</title><script>x='</p>'</SCRIPT ><!-- <p>c --><style>p{}</style>a < b",
            ["a < b"],
        ),
        ("<a title='x > y' href=it's>a</a><br>b<br> <br>c", ["a b", "c"]),
        (
            "</div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<b><div>a</b>b</div><p>c<!-- never closed", ["ab", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "references",
        "invisible",
        "attributes and breaks",
        "implied ends",
        "broken",
        "deep",
    ],
)
def test_parser_decodes_entities_and_collapses_whitespace(page, blocks):
    assert [block.text for block in parse_text_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in lstm.init_weights(6, rng).items()
    }
    features = 5 * rng.standard_normal((12, 6))
    lengths = np.array([7, 0, 1, 4])
    labels = rng.integers(0, 2, 12)

    def compute_loss(weights):
        logits = lstm.ForwardPass(weights, features, lengths).logits
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients_match(
        compute_loss,
        weights,
        lstm.ForwardPass(weights, features, lengths).gradients(labels),
    )


def test_batched_forward_pass_matches_per_sequence_reference():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(6, rng)
    features = 5 * rng.standard_normal((12, 6))
    lengths = np.array([7, 0, 1, 4])

    def iter_hidden_states(inputs, direction):
        hidden = cell = np.zeros(lstm.STATE_SIZE)
        for x in inputs:
            gates = (
                x @ weights["gates"][direction]
                + hidden @ weights["recurrent"][direction]
            )
            *gates, candidate = np.split(gates + weights["gate_bias"][direction, 0], 4)
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            yield (hidden := output_gate * np.tanh(cell))

    expected = []
    for dense in np.split(
        np.tanh(features @ weights["dense"] + weights["dense_bias"]),
        np.cumsum(lengths)[:-1],
    ):
        for activations in zip(
            dense,
            iter_hidden_states(dense, 0),
            list(iter_hidden_states(dense[::-1], 1))[::-1],
        ):
            expected.append(
                np.concatenate(activations) @ weights["output"]
                + weights["output_bias"][0]
            )
    assert lstm.ForwardPass(weights, features, lengths).logits == pytest.approx(
        expected
    )


def test_perturbed_block_changes_all_logits_of_its_own_page_only():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(6, rng)
    features = rng.standard_normal((12, 6))
    lengths = np.array([3, 7, 2])
    perturbed = features + 5 * (np.arange(12) == 6)[:, None]
    before, after = (
        lstm.ForwardPass(weights, inputs, lengths).logits
        for inputs in (features, perturbed)
    )
    assert list(np.flatnonzero(abs(before - after) > 1e-9)) == list(range(3, 10))


def test_extracts_articles_from_held_out_pages(spark, sample_dir, labeller):
    held_out_df = read_table(spark, sample_dir, "pages").filter("page_id >= 60")
    text_by_page_id = {
        row.page_id: row.text
        for row in extract_main_text(held_out_df, labeller).collect()
    }
    for page in held_out_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert text_by_page_id[page.page_id] == "\n".join(filter(None, blocks))


def test_removes_boilerplate_across_layouts(spark, labeller):
    extracted_df = extract_main_text(
        make_pages_df(spark, [(0, page, name) for name, page in LAYOUTS.items()]),
        labeller,
    )
    assert {row.url: row.text for row in extracted_df.collect()} == dict.fromkeys(
        LAYOUTS, f"{TITLE}\n{FIRST}\n{SECOND}"
    )


def test_extracts_exact_article_from_most_held_out_layouts(spark, labeller):
    extracted_df = extract_main_text(
        make_pages_df(
            spark, [(0, page, name) for name, page in HELD_OUT_LAYOUTS.items()]
        ),
        labeller,
    )
    assert sum(
        row.text == f"{TITLE}\n{FIRST}\n{SECOND}" for row in extracted_df.collect()
    ) >= 0.75 * len(HELD_OUT_LAYOUTS)


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = [generate_text(12, seed) for seed in range(5000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>{OTHER}</footer>"
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, f"<nav>{LINKS}</nav>", "c"),
        *[(4, long_page, "d")] * 2,
    ]
    actual = (
        extract_main_text(make_pages_df(spark, rows), labeller)
        .select("page_id", "url", "text")
        .collect()
    )
    expected = [
        (1, "a", ""),
        (2, None, ""),
        (None, "c", ""),
        *[(4, "d", "\n".join(paragraphs))] * 2,
    ]
    assert list(map(tuple, actual)) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [])
    assert extract_main_text(
        empty_df, fit_block_labeller(empty_df, layouts=16, epochs=1)
    ).isEmpty()
