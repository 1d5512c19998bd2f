"""Main text of invented pages."""

import time

import pytest

from carnet.llm.html_text import extract_main_text, main_text

LONG = "A sentence of the article, long enough to count. "

PAGES = [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""), ("plain text only", "plain text only"),
    # unclosed tags, references, a heading and very short paragraphs
    (f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a>Menu</a></ul></nav>
      <div class="ad">An advert that is longer than the whole article, by far and by every count.</div>
      <article><h1>Fish &amp; chips</h1><p><b>One&nbsp;  two<br>three<p>Ok.</article><footer>&copy; me</footer>""",
     "Fish & chips\nOne two three\nOk."),
    # no article element; comments, a notice, a form and a side bar around it
    (f"""<body><header><p>Site name</p></header><div class="cookie-notice"><p>{LONG}</p></div><div id="page" class="has-sidebar">
      <div class="content"><h2>Title</h2><p>{LONG * 3}</p><p>{LONG}</p><ul><li>First item<li>Second item</ul></div>
      <div class="sidebar"><p>{LONG}</p></div><form><label>Your name</label></form><section id="comments"><p>{LONG * 4}</p></section></div></body>""",
     f"Title\n{(LONG * 3).strip()}\n{LONG.strip()}"),
    (f"<main><p>{LONG}</p><section class='reader-comments'><p>{LONG}</p></section><aside>{LONG}</aside><p>End.</p></main>", f"{LONG.strip()}\nEnd."),
]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<span>", "", "<noscript><img src=x><body>"])
def test_head_without_end_tag(start):
    assert main_text(f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{start}{LONG}") == LONG.strip()
    assert main_text(f"<head><template><div>Hidden</div></template>{start}{LONG}") == LONG.strip()


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    found = main_text(html)
    assert found.startswith(text) and (text or not found)
    assert "item" in found or found == text


@pytest.mark.parametrize("tag", ["section", "div", "article"])
@pytest.mark.parametrize("lengths", [[5] * 5, [5] * 40, [60, 1, 9, 2, 30, 1]])
def test_all_sections_of_a_long_page_stay(tag, lengths):
    menu = "<ul class='top'><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
    parts = [f"<{tag} id='part{i}'><h2>Part {i}</h2><p>{LONG * n}</p></{tag}>" for i, n in enumerate(lengths)]
    text = "\n".join(f"Part {i}\n{(LONG * n).strip()}" for i, n in enumerate(lengths))
    assert main_text(f"<body><div>{menu}</div>{''.join(parts)}") == text


def test_unlinked_text_between_sections_stays():
    page = f"<div class='tagline'>Site</div><div id='a'><div id='b'><p>{LONG}</p></div><div id='t'>Between</div><div id='c'><p>{LONG * 9}</p></div></div>"
    assert main_text(page) == f"{LONG.strip()}\nBetween\n{(LONG * 9).strip()}"


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(i, h, "old") for i, (h, _) in enumerate(PAGES)] + [(9, "<p>x" * 50_000, "")], "page_id long, html string, text string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert got[4].text == PAGES[4][1] and got[4].n_chars == len(PAGES[4][1]) and got[9].n_chars == 99_999
    assert extract_main_text(pages.limit(0)).count() == 0


def test_ids_inside_an_article_do_not_remove_its_parts():
    parts = [f'<h2 id="search-algorithms">Search</h2><p>{LONG}</p>', f'<section id="related-work"><p>{LONG * 2}</p></section>']
    page = f'<article class="post"><p>{LONG}</p>{"".join(parts)}<section id="comments"><p>{LONG}</p></section><div class="share-buttons">Share</div></article>'
    assert main_text(page) == f"{LONG.strip()}\nSearch\n{LONG.strip()}\n{(LONG * 2).strip()}"


@pytest.mark.parametrize("part", ["<div>x", "<b>x", "<p><b>x", "<section>x</div>", "<i><b>x</i>", "<div><b><p>x", "<li>x</ul>", "<a>x"])
def test_time_grows_with_the_page_when_tags_are_not_closed(part):
    def seconds(n):
        start = time.perf_counter()
        main_text("<i><div>" + part * n)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01) and seconds(40_000) < 5
