"""Test message passing against enumeration, and extraction on held-out synthetic pages."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from hitparade.llm.html_tree import extract_node_features, parse
from hitparade.llm.main_text import (
    WRAPPER,
    extract_main_text,
    compute_pairwise_marginals,
    train_main_text_model,
)
from tests.building import make_df, collect_sorted
from tests.llm.building import pages, prose

LABELLED_SCHEMA = "html STRING, text STRING"


def page(seed: int) -> tuple[str, str]:
    """Generate a page and its main text. Only a paragraph's ancestors identify it as content."""
    rng = Random(seed)
    lines = [
        prose(rng.randrange(10**6), rng.choice([2, 40]))
        for _ in range(rng.randint(4, 9))
    ]
    sidebar, comment, *content = (f"<div><p>{line}</div>" for line in lines)
    parts = [f"<aside>{sidebar}</aside>", f"<div id=comments>{comment}</div>"]
    parts += [
        f"<article>{''.join(content)}</article>",
        "<ul><li><a href=/>Home<li><a href=/>Up</ul>",
    ]
    return "".join(rng.sample(parts, len(parts))), "\n".join(lines[2:])


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        *map(page, range(60)),
        (None, None),
        ("<nav>a</nav>", "not on the page"),
    ]
    return train_main_text_model(make_df(spark, LABELLED_SCHEMA, labelled))


def test_marginals_match_exhaustive_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(1).normal(0, 2, (7, 3, 3))
    expected = np.zeros_like(potentials)
    for states in product(range(3), repeat=7):
        indices = np.arange(7), np.array([*states, WRAPPER])[parents], states
        expected[indices] += np.exp(potentials[indices].sum())
    expected /= expected[0].sum()
    assert compute_pairwise_marginals(parents, depths, potentials) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <B>b</B>c&nbsp;&amp;lt; &#x1F600; <P>d<br/>e",
            ["a bc &lt; 😀", "d", "e"],
        ),
        (
            '<script>x = "</p>"</script><!-- <p>no --><style>p {}</style>1 < 2',
            ["1 < 2"],
        ),
        ('<title>no</title><a title="a > b" href=x>yes</a></div><svg/>!', ["yes", "!"]),
        ("<select><option>no</select>yes<script>never closed", ["yes"]),
        ("a <span hidden>no</span><span class=comment>b</span> c", ["a b c"]),
        ("cut off <div class=", ["cut off"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "</p>", "<", '<a b="', "<!--", "<button>", "<p a "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    nodes = parse(piece * 50_000)
    assert (
        len(extract_node_features(nodes)) == len(nodes)
        and max(node.depth for node in nodes) <= 256
    )


def test_extracts_exact_text_from_held_out_pages(spark, model):
    held_out = {seed: page(seed) for seed in range(100, 160)}
    rows = [(n, "u", html) for n, (html, _) in held_out.items()]
    result_df = extract_main_text(pages(spark, rows), model)
    expected = [(n, "u", text, len(text)) for n, (_, text) in held_out.items()]
    assert collect_sorted(result_df.drop("confidence")) == expected


def test_handles_edge_case_pages(spark, model):
    lines = [f"Line {n} 😀." for n in range(30_000)]
    long_html = f"<article>{''.join(f'<div><p>{line}</div>' for line in lines)}"
    rows = [
        *[(1, None, None)] * 2,
        (None, "u", ""),
        (2, "u", "<aside><p>no"),
        (3, "u", long_html),
    ]
    texts = ["", "", "", "", "\n".join(lines)]
    actual = collect_sorted(extract_main_text(pages(spark, rows), model))
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert all(0.5 <= row[4] <= 1 + 1e-9 for row in actual)


def test_handles_empty_input(spark, model):
    assert extract_main_text(pages(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled pages"):
        train_main_text_model(make_df(spark, LABELLED_SCHEMA, []))
