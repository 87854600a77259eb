"""Main text of pages, and packing into sequences."""

import random

import pytest

from orderstar.llm.labelled_pages import LABELLED_PAGES
from orderstar.llm.packing import best_fit, pack, word_lengths
from orderstar.llm.page_text import extract_text, learn_pages, page_blocks
from tests.llm.samples import documents


def test_pages_left_out_of_training():
    right = total = 0
    for k, html in enumerate(LABELLED_PAGES):
        blocks = page_blocks(html)
        chosen = learn_pages(LABELLED_PAGES[:k] + LABELLED_PAGES[k + 1 :]).choose([blocks])
        right += sum(bool(c) == b.kept for c, b in zip(chosen, blocks, strict=True))
        total += len(blocks)
    assert right / total > 0.85


#: A made-up article, and the menu and footer around it.
TITLE = "Herring in March"
LINES = [
    "The harbour master counted forty boats on the first morning, more than in any spring since the flood.",
    "Nobody had expected the herring so early, and the nets were still being mended.",
    "By noon the quay was full.",
    "Prices fell twice before the evening came, said one buyer who had driven down from the hills.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{line}</p>" for line in LINES)
MENU = "<nav><a href=/>Home</a> <a href=/n>News</a></nav>"
FOOTER = "<footer>&copy; Harbour Times. All rights reserved.</footer>"
PLAIN_MENU = "<div><a href=/>Home</a> <a href=/n>News</a></div>"
PLAIN_FOOTER = "<div>&copy; 2020 Harbour Times</div>"
LINKED = "Read the full report of the harbour office"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (f"{MENU}<article><h1>{TITLE}</h1><p>{LINES[0]}</p><p><a href=/r>{LINKED}</a></p><p>{LINES[1]}</p></article>{FOOTER}",
         [TITLE, LINES[0], LINKED, LINES[1]]),
        (f"{MENU}<article><h1>{TITLE}</h1><p>{LINES[0]}</p><ul><li><a href=/a>Tide tables</a></li><li><a href=/b>Net makers</a></li><li>Salt</li></ul>"
         f"<p>{LINES[1]}</p></article>{FOOTER}", [TITLE, LINES[0], "Tide tables", "Net makers", "Salt", LINES[1]]),
        (PLAIN_MENU + f"<div><h1>{TITLE}</h1>" + "".join(f"<div>{line}</div>" for line in LINES) + f"</div>{PLAIN_FOOTER}", [TITLE, *LINES]),
        (f"{PLAIN_MENU}<div>{ARTICLE}</div>{PLAIN_FOOTER}", [TITLE, *LINES]),
        (f"<form id=aspnetForm action=/x>{MENU}<div id=content>{ARTICLE}</div>{FOOTER}</form>", [TITLE, *LINES]),
        (f"{MENU}<div class='content-sidebar-wrap'><main class=content><article class=post>{ARTICLE}</article></main>"
         f"<aside class=sidebar><h3>Popular</h3><p>Our ten best recipes for smoked fish, tested at home.</p></aside></div>{FOOTER}", [TITLE, *LINES]),
        (f"<form method=post>{MENU}<div class=sidebar-layout><article>{ARTICLE}</article><div class=sidebar><p>Sign up for the weekly letter, it is free."
         f"</p></div></div>{FOOTER}</form>", [TITLE, *LINES]),
        (f"<header><h2>Harbour Times</h2></header><main>{ARTICLE}<section class=comments><p>I saw them too, a wonderful morning.</p></section></main>{FOOTER}",
         [TITLE, *LINES]),
    ],
)
def test_whole_article_of_other_layouts(html, blocks):
    found = page_blocks(f"<html><body>{html}</body></html>")
    assert [block.text for block, main in zip(found, learn_pages().choose([found]), strict=True) if main] == blocks


def test_text_of_odd_pages(spark):
    page = "<nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>two</b><br>three.<p>&#8220;Four&#8221;</article><footer>&copy; x</footer>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<script>var a = '<p>'</script>"), (5, "u", "<![if x]><p" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' as text")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages, learn_pages()).collect()}
    assert found.pop(1) == ("A & B\n\nOne two three.\n\n“Four”", 29)
    assert all(value == ("", 0) for value in found.values()) and len(found) == 4


def test_every_token_is_packed_once(spark):
    rng = random.Random(8)
    rows = [(k, "w " * rng.choice([0, 5, 300, 1023, 1024, 20_000])) for k in range(60)] + [(60, None), (1, "again"), (None, "no id")]
    lengths = word_lengths(documents(spark, rows))
    assert {r.n_tokens for r in lengths.where("doc_id = 60").collect()} == {1}
    pieces = pack(lengths).collect()
    assert sum(r.n_tokens for r in pieces) == sum(len((text or "").split()) + 1 for _, text in rows)
    bins = {}
    for r in pieces:
        bins.setdefault((r.bin_id, r.sequence_length, r.filled), []).append(r.n_tokens)
    assert all(sum(sizes) == filled <= length for (_, length, filled), sizes in bins.items())
    assert pack(lengths.where("false")).count() == 0


def test_bins_shrink_to_their_contents():
    import numpy as np

    bins, lengths = best_fit(np.array([900, 100, 24, 3000, 1000]), (1024, 2048, 4096))
    assert bins[3] == bins[4] and lengths[bins[3]] == 4096
    assert bins[0] == bins[1] == bins[2] and lengths[bins[0]] == 1024


def test_longer_bins_where_too_few_small_pieces_are_left():
    import numpy as np

    # Two pieces of 600 share a bin of 2048 with one of 700; a tiny piece does not make bins of 1024 fill up.
    sizes = np.array([700, 600, 600] * 50 + [2])
    bins, lengths = best_fit(sizes, (1024, 2048, 4096))
    assert np.all(np.bincount(bins, weights=sizes) <= lengths)
    assert sum(lengths) < 1.2 * sizes.sum()
    # The last bin was opened for more than came.
    assert best_fit(np.array([600, 300, 2]), (1024, 2048))[1] == [1024]
