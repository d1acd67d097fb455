"""Block sequences, and labels of pages made up for the test."""

import random

import pytest

from armscope.llm.html_text import extract_text, fit_labeller, page_blocks


def made_page(rng, i):
    words = lambda n: " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eta"]) for _ in range(n)).capitalize() + "."
    article = [words(4), *(words(rng.randint(3, 60)) for _ in range(rng.randint(1, 9)))]
    links = "".join(f"<li><a href=/x>{words(1)}</a></li>" for _ in range(5))
    html = (
        f"<html><head><title>{words(3)}</title><script>var t='</p>';</script></head><body><nav><ul>{links}</ul></nav>"
        f"<div class='ad'>{words(12)}</div><article><h1>{article[0]}</h1>"
        + "".join(f"<p>{p.replace(' ', '  <b>', 1)}" + rng.choice(["</b></p>", "<br>"]) for p in article[1:])
        + f"</article><footer>&copy; {words(9)}</footer></body></html>"
    )
    return i, f"http://example.com/{i}", html, " ".join(article)


def test_articles(spark):
    rng = random.Random(12)
    pages = [made_page(rng, i) for i in range(160)]
    odd = [(1000, None, None, ""), (1001, "u", "", ""), (1002, "u", "<<<&&", None), (1003, "u", "<script>x", "")]
    table = spark.createDataFrame([(*p[:3], "k") for p in pages + odd], "page_id long, url string, html string, text string")
    labeller = fit_labeller(table.where("page_id < 100"))
    rows = {r.page_id: r for r in extract_text(table, labeller).collect()}
    assert len(rows) == len(pages) + len(odd)
    for i, url, _, text in pages + odd:
        assert rows[i].url == url and rows[i].n_chars == len(rows[i].text)
        assert text is None or rows[i].text == text


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a&amp;b\n c<p>d<br>e", ["a&b c", "d", "e"]),
        ("<ul><li>x<li>y</ul>z<style>q</style><!-- no -->", ["x", "y", "z"]),
        (None, []),
    ],
)
def test_blocks(html, texts):
    assert [text for _, text in page_blocks(html)] == texts
