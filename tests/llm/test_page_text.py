"""Main texts of small pages written for the test, with and without semantic tags."""

import itertools
import random
import time

import numpy as np

from airstar.llm import page_text as pt


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n)).capitalize() + "."


def _page(rng, semantic=True):
    own = [_prose(rng, rng.randrange(12, 60)) for _ in range(rng.randrange(2, 7))]
    title = _prose(rng, 5)
    menu = "".join(f'<li><a href="/{k}">{_prose(rng, 1)}</a>' for k in range(5))
    article, side = ("article", "aside") if semantic else ('div class="story-text"', 'div class="sidebar"')
    return (f'<html><head><title>{title}</title><script>if (a < b) "<p>no</p>"</script></head><body><nav><ul>{menu}</ul></nav>'
            f'<!-- <p>old</p> --><div class="cookie-notice">{_prose(rng, 9)}</div><{article}><h1>{title}</h1>'
            + "".join(f"<p>{t.replace(' ', ' <b>', 1)}</b>" for t in own)
            + f'<{side}><p>{_prose(rng, 15)}</p></{side.split()[0]}></{article.split()[0]}>'
            f'<div id="comments"><p>{_prose(rng, 25)}</p></div><footer>&copy; {_prose(rng, 6)}</footer></body></html>',
            "\n\n".join([title, *own]))


def test_main_text_of_pages_with_and_without_semantic_tags(spark):
    rng = random.Random(3)
    pages = [(i, f"u{i}", *_page(rng, semantic=i % 4 > 0)) for i in range(200)]
    rows = [(i, u, h, "x") for i, u, h, _ in pages] + [(900, None, None, "x"), (901, "u", "", "x"), (902, "u", "<p", "x")]
    got = {r.page_id: r for r in pt.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string, text string")).collect()}
    assert len(got) == len(rows)
    assert [got[i].text for i in (900, 901, 902)] == ["", "", ""]
    assert all(got[i].text == want for i, _, _, want in pages if i % 4)
    assert np.mean([got[i].text == want for i, _, _, want in pages if not i % 4]) > 0.9
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_blocks_of_untidy_markup():
    page = ("a &amp b<br>c\n &#233;<p>one<p title='x > y'>two <i>th</i>ree<table><tr><td>4<td>5</table><STYLE>p{}</STYLE>"
            "<textarea>no</textarea>6 < 7<div>8</span></div></div>9<!-- never closed <p>x")
    assert pt.page_blocks(page)[0] == ["a & b c é", "one", "two three", "4", "5", "6 < 7", "8", "9"]
    assert pt.page_blocks("<a '" * 20_000 + "<p>" * 20_000)[0] is not None


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    field = pt.ChainField(rng.normal(size=(len(pt._BIT), 2)), rng.normal(size=(2, 2)))
    lengths = np.array([3, 0, 5, 1])
    features = rng.integers(0, 1 << len(pt._BIT), lengths.sum())
    got, at = field.label(features, lengths), 0
    for n in lengths:
        score = pt._matrix(features[at:at + n]) @ field.weights
        best = max(itertools.product(range(2), repeat=int(n)), key=lambda y: sum(
            score[i, k] for i, k in enumerate(y)) + sum(field.moves[a, b] for a, b in zip(y, y[1:])))
        assert tuple(got[at:at + n]) == best
        at += n


def test_empty_table(spark):
    assert pt.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_stray_closing_tags_take_linear_time_and_references_end_at_tags():
    began = time.monotonic()
    blocks, _ = pt.page_blocks("<div>" * 60_000 + "a</section>" * 60_000 + "</div>b")
    assert time.monotonic() - began < 20
    assert blocks == ["a"] * 60_000 + ["b"]
    assert pt.page_blocks("<p>&<b>amp;</b> &amp;amp; &lt<i>;</i>")[0] == ["&amp; &amp; <;"]
