import numpy as np
import pytest

from tidepool.llm import block_labeller
from tidepool.llm.main_text import article_texts, extract_articles, fit_labeller, read_blocks
from tidepool.llm.page_layouts import sample_pages


@pytest.fixture(scope="module")
def weights():
    return fit_labeller()


def test_blocks_of_a_page():
    html = ("<title>x</title><p>A&amp;B &copy <b>bo</b>ld<br>next\n  line<script>if (a<b) '</p>'</script><ul><li><a href=q>go</a>"
            "<li>two</ul><!-- <p>no</p> --><p class='siteHeader top'>last")
    blocks, _ = read_blocks(html)
    assert [b.text for b in blocks] == ["A&B © bold", "next line", "go", "two", "last"]
    assert [b.measures[1] for b in blocks] == [0, 0, 1, 0, 0]
    assert len(blocks[-1].paths) == 4
    assert read_blocks("") == read_blocks("<br><!-- open") == ([], [])


def test_slopes_match_small_changes():
    pages, labels = zip(*(read_blocks(h) for h in sample_pages(3, seed=5)))
    truth = np.array([y for own in labels for y in own], np.float32)
    weights = {k: w.astype(np.float64) for k, w in block_labeller.new_weights(1).items()}

    def loss():
        chance = block_labeller._Batch(list(pages), weights).chance
        return -np.mean(np.log(np.where(truth == 1, chance, 1 - chance)))

    slopes = block_labeller._Batch(list(pages), weights).slopes(truth)
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old = weights[name][place]
        weights[name][place] = old + 1e-2
        above = loss()
        weights[name][place] = old - 1e-2
        assert (above - loss()) / 2e-2 == pytest.approx(slope[place], rel=0.05), name
        weights[name][place] = old


def test_unseen_layouts_are_labelled(weights):
    pages, labels = zip(*(read_blocks(h) for h in sample_pages(300, seed=77)))
    right = [
        (chance >= 0.5) == np.array(own, bool)
        for chance, own in zip(block_labeller.chances(list(pages), weights), labels)
    ]
    assert np.concatenate(right).mean() > 0.98


def test_article_of_a_plain_page(weights):
    # A made-up page.
    page = """<body><header><a href="/">Daily News</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Sports</a></ul></nav>
    <div class="cookie-banner">We use cookies.</div><article><h1>Rain &amp; wind</h1><p>It rained all day.</p><p>Really.</p>
    <div class="advert">Buy now</div><p>The wind blew from the west until late.</p></article>
    <section class="comments"><p>Nice text!</p></section><footer>&copy; 2024 Daily News</footer></body>"""
    assert article_texts([page], weights) == ["Rain & wind It rained all day. Really. The wind blew from the west until late."]


def test_every_page_gets_a_row(spark, weights):
    long = "<article>" + "<p>One more line of text.</p>" * 30_000 + "</article>"
    rows = [(1, "u", None, 3), (2, None, "", 3), (2, None, "", 3), (None, "w", "<article><p>Text of it.</p></article>", 3), (5, "x", long, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = extract_articles(pages)
    assert found.columns == ["page_id", "url", "text"]
    got = {(r["page_id"], r["url"]): r["text"] for r in found.collect()}
    assert got == {(1, "u"): "", (2, None): "", (None, "w"): "Text of it.", (5, "x"): " ".join(["One more line of text."] * 30_000)}
    assert found.count() == 5 and extract_articles(pages.limit(0)).count() == 0
