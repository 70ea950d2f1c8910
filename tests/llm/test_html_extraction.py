"""Test leaf block parsing, the linear-chain CRF against brute force, and extraction from synthetic held-out pages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.helpers import get_physical_plan, rows, values
from tests.llm.corpus import prose, table, with_conflicting_columns
from vitalspark.llm.crf import LinearChainCRF, fit_crf, compute_pair_marginals
from vitalspark.llm.html_blocks import parse_page
from vitalspark.llm.html_extraction import (
    TrainingLimits,
    extract_main_text,
    label_by_markup,
    main_text,
    train_extractor,
)

LABELLED_SCHEMA = "html string, main_text string"


def labelled_page(seed: int, semantic: bool = True) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(max_words: int) -> str:
        return " ".join(prose(rng, rng.randint(max_words // 4 + 1, max_words)))

    def wrap(start_tag: str, inner_html: str) -> str:
        start_tag = start_tag if semantic else "div"
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    links = (
        "<ul>"
        + "".join(f'<li><a href="/">{make_text(2)}</a>' for _ in range(4))
        + "</ul>"
    )
    blocks = [
        make_text(6),
        *(f"{make_text(rng.choice((3, 80)))}." for _ in range(rng.randint(1, 8))),
        f"{make_text(90)}.",
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    before = [
        wrap("nav", links),
        wrap('div class="cookie-bar"', f"{make_text(20)}."),
        wrap('div class="ad"', make_text(9)),
    ]
    after = [
        wrap("aside", links),
        wrap('div id="comments"', f"<div><p>{make_text(30)}.</div>"),
        wrap("footer", "© x"),
    ]
    parts = [*rng.sample(before, 2), wrap("article", article), *rng.sample(after, 2)]
    return "".join(parts), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    return train_extractor(
        table(
            spark,
            LABELLED_SCHEMA,
            [*map(labelled_page, range(60)), (None, "x"), ("x", None), ("", "")],
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a <b>b</b>c\n&amp;&nbsp;&#x1F600;&lt;p&gt;<br>d<p>e",
            ["a bc & 😀<p> d", "e"],
        ),
        (
            "<title>t</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- <p>c --></p>",
            ["ab"],
        ),
        ("<div>a<div>b</div>c</span></p></div>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<table><tr><td>a<td>b<tr><th>c</table><svg><text>no</text></svg>",
            ["a", "b", "c"],
        ),
        ('<p title="a > b">1 < 2<![weird]><select><option>no', ["1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=["inline", "unread", "nested", "implied-ends", "malformed", "deep", "empty"],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=7)))
    path_scores = paths @ scores + transitions[
        np.pad(paths, ((0, 0), (1, 0)))[:, :-1], paths
    ].sum(axis=1)
    model = LinearChainCRF(
        {str(step): score for step, score in enumerate(scores)}, transitions
    )
    assert (
        model.decode([[str(step), "unknown"] for step in range(7)])
        == paths[path_scores.argmax()].tolist()
    )
    marginals = compute_pair_marginals(
        np.concatenate(([3.0, -1.0], scores)), transitions, np.array([0, 2, 9])
    )
    assert marginals[2:, :, 1].sum(axis=1) == pytest.approx(
        np.exp(path_scores) @ paths / np.exp(path_scores).sum()
    )


def test_crf_labels_ambiguous_step_from_context():
    sequences = [[[feature], ["vague"], [feature]] for feature in ("no", "yes")]
    model = fit_crf(sequences * 20, [[0, 0, 0], [1, 1, 1]] * 20)
    assert list(map(model.decode, sequences)) == [[0, 0, 0], [1, 1, 1]]


@pytest.mark.parametrize(("semantic", "share"), [(True, 1.0), (False, 0.95)])
def test_accuracy_on_held_out_pages(model, semantic, share):
    pages = [labelled_page(seed, semantic) for seed in range(100, 200)]
    assert (
        np.mean([main_text(html, model) == expected for html, expected in pages])
        >= share
    )


def test_edge_case_pages(spark, model):
    html, expected = labelled_page(500)
    long_html = "<article>" + "<p>One more line of the story." * 5_000
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav><a href='/'>Home</a></nav>"),
        (4, html),
        (4, html),
        (None, long_html),
    ]
    source_df = with_conflicting_columns(
        table(spark, "page_id bigint, html string", pages)
    ).selectExpr("*", "1 AS text")
    result_df = extract_main_text(source_df, model)
    long_text = "\n\n".join(["One more line of the story."] * 5_000)
    assert [row["text"] for row in rows(result_df, "page_id")] == [
        long_text,
        "",
        "",
        "",
        expected,
        expected,
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(source_df.limit(0), model).count() == 0


def test_labels_article_despite_misleading_class_names(spark):
    article = "<h1>Title</h1><p>Body."
    boilerplate = "<p>" + "Many more words than the story has. " * 9
    pages = [
        f'<article class="post tags-social comments-open">{article}</article><aside>{boilerplate}</aside>',
        f'<form><article>{article}<div class="topnav">Menu</div></article></form>',
        "<article><header><h1>Title</h1><p>By someone</header><p>Body.</article>"
        f'<div id="comments"><article>{boilerplate}</article></div>',
    ]
    labelled_df = label_by_markup(
        table(spark, "html string", [(page,) for page in pages])
    )
    assert values(labelled_df, "main_text") == ["Title\n\nBody."] * 3


def test_ambiguous_markup_yields_null_label(spark):
    pages = [
        "<h1>Title</h1><article><p>The body of the story.</article>",
        "<article><header><h2>Title</h2></header><p>The body of the story.</article>",
        "<div><p>The body of the story.</div><div><article><p>A reply.</article></div>",
    ]
    labelled_df = label_by_markup(
        table(spark, "html string", [(page,) for page in pages])
    )
    assert values(labelled_df, "main_text") == [None] * 3


def test_label_by_markup_deduplicates_and_limits_sample(spark):
    semantic_pages = [labelled_page(seed) for seed in range(20)]
    source_df = table(
        spark,
        LABELLED_SCHEMA,
        [
            *semantic_pages,
            *semantic_pages,
            labelled_page(1, semantic=False),
            (None, None),
        ],
    ).select("html")
    actual = values(
        label_by_markup(source_df, TrainingLimits(max_pages=15)), "html", "main_text"
    )
    assert len(set(actual)) == len(actual) == 15 and set(actual) <= set(semantic_pages)
