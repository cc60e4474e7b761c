"""Page text: markup that browsers forgive, and exact marginals."""

from itertools import product

import pytest

from inningscast.llm.main_text import evidence, extract_main_text, main_text, marginals, parse, potentials

# Made-up page.
STORY = "The story begins on a quiet day, and it takes its time to get going."
PAGE = '<nav class="menu"><a>Home</a></nav><article><h1>Title</h1><p>{}</p><p>Then it ends, with a few more words than that.</p></article><footer>Owners</footer>'
END = " Then it ends, with a few more words than that."


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>T</title></head><body>{}</body></html>", STORY),
    ("<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>", STORY),  # no </head>
    ("<head><title>T</title><script>var x = 1;</script>{}", STORY),  # neither </head> nor <body>
    ("<head><noscript><img src=x></noscript><title>T</title></head><body>{}", STORY),
])
def test_the_head_ends_where_the_body_begins(html, text):
    assert main_text(html.format(PAGE.format(text))) == f"Title {text}{END}"


@pytest.mark.parametrize(("inside", "text"), [
    (f"<svg/>{STORY}", STORY),
    (f'<svg viewBox="0"><path d="M0"/><text>drawn</text></svg>{STORY}', STORY),
    (f"{STORY} It holds that <math><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup><mspace/></math> there.", f"{STORY} It holds that a=b2 there."),
    (f"{STORY} <math/>So be it.", f"{STORY} So be it."),
    (f"{STORY}<br/>Next &amp; last", f"{STORY} Next & last"),
])
def test_drawings_go_and_formulas_stay(inside, text):
    assert main_text(f"<html><head></head><body>{PAGE.format(inside)}</body></html>") == f"Title {text}{END}"


def test_marginals_equal_a_sum_over_all_states():
    nodes = parse('<body><nav class="menu"><a>Up</a></nav><div class="post"><p>Some words.</p><div class="ad">Buy</div></div><p>Loose end</p></body>').nodes
    odds, edge = potentials()
    weight, total = [0.0] * len(nodes), 0.0
    for states in product((0, 1), repeat=len(nodes)):
        p = 1.0
        for node, state, features in zip(nodes, states, evidence(nodes)):
            for f in features:
                p *= odds.get(f, 1.0) if state else 1.0
            p *= edge[states[node.parent]][state] if node.parent >= 0 else 1.0
        total += p
        weight = [w + p * s for w, s in zip(weight, states)]
    assert marginals(nodes) == pytest.approx([w / total for w in weight], rel=1e-9)


def test_odd_rows(spark):
    rows = [(1, "u", None, "x"), (None, None, "", "x"), (2, "u", "<p>" + "word " * 300_000, "x"), (2, "u", "<<<>&#0;", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url) for r in got] == [r[:2] for r in rows]
    assert [r.n_chars for r in got[:3]] == [0, 0, 5 * 300_000 - 1]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
