"""Main text of web pages; all pages are made up for the tests."""

import time

import pytest

from tablesync.llm import pages

LONG = "The ferry leaves at noon, stops twice, and reaches the island before dark. Bring water, bread and a warm coat."
MORE = "Nobody lives there now; the last keeper left in spring, when the lamp was replaced by a small automatic one."

CASES = {
    "article": (
        f"""<!doctype html><html><head><title>Ferry</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Daily News</h1></header>
        <nav><ul><li><a href=/a>Home</a><li><a href=/b>Sport</a></ul></nav><div class="cookie-notice"><p>{MORE}</p></div>
        <article class="post"><header><h1><a href=/x>To the <em>island</em></a></h1></header><p>{LONG}</p><script>if (a < b) "</p>"</script>
        <ul><li>Water</li><li>Bread &amp; butter</li></ul><aside>{MORE}</aside><p>{MORE}</p><footer>Filed under travel</footer></article>
        <section id="comments"><article class="comment"><p>{LONG} {LONG}</p></article></section><footer>&copy; Daily News</footer></body></html>""",
        ["To the island", LONG, "Water", "Bread & butter", MORE],
    ),
    "plain containers": (
        f"""<body><div><div>Daily News</div><ul><li><a href=/>Home</a></li><li><a href=/b>Sport, weather, traffic</a></li></ul></div>
        <div class=text><h2>To the island</h2><div>{LONG}<br>{MORE}</div><div>{MORE}</div><div>{LONG}</div></div>
        <div>All rights reserved.</div>""",
        ["To the island", f"{LONG} {MORE}", MORE, LONG],
    ),
    "one large form": (f"<body><form id=aspnetForm><div class=menu><a href=/>Home</a></div><h1>Island</h1><p>{LONG}<p>{MORE}</form>", ["Island", LONG, MORE]),
    "wrapper named after a sidebar": (f"<body><div class='content sidebar-right'><main><p>{LONG}</p></main><div class=sidebar><p>{MORE}</p></div></div>", [LONG]),
    "table and quote": (f"<article><p>{LONG}<blockquote>Mind the gap</blockquote><table><tr><td>Noon<td>12:00<tr><td>Dusk<td>19:30</table>", [LONG, "Mind the gap", "Noon", "12:00", "Dusk", "19:30"]),
    "references and white space": ("<article><p> a&nbsp;&lt;b&gt;\n\t c &#x1F600;&eacute; </p><p>&nbsp;</p></article>", ["a <b> c 😀é"]),
    "hidden parts": (f"<article><p>{LONG}</p><p hidden>{MORE}</p><div style='display: none'>{MORE}</div><div aria-hidden=true>x</div><input type=hidden></article>", [LONG]),
    "one short line": ("<nav><a href=/>Home</a></nav><div class=ad>Buy now, pay later.</div><article><h1>Yes.</h1></article><footer>Imprint, contact, terms.</footer>", ["Yes."]),
    "only menus": ("<ul><li><a href=/>Home</a></li><li><a href=/b>Sport</a></li></ul>", []),
    "cut off": (f"<article><p>{LONG}</p><p>{MORE}</p><a href='/next", [LONG, MORE]),
    "empty": ("", []), "no markup": (LONG, [LONG]),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    html, expected = CASES[name]
    assert pages.main_text(html).split("\n\n") == (expected or [""])


@pytest.mark.parametrize("part", ["<a", "<!--", "<div>", "<p>a", "<b>x", "<a href=\"", "<x y='\"", "</p>", "<title>", "&", "<li>"])
def test_broken_pages_take_linear_time(part):
    start = time.monotonic()
    pages.main_text(part * 50_000)
    assert time.monotonic() - start < 20


def test_tables(spark):
    rows = [(1, "u", CASES["article"][0], 7), (1, "u", CASES["article"][0], 7), (2, None, None, None), (3, "", "", 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    text = "\n\n".join(CASES["article"][1])
    found = pages.extract_text(table)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (3, "", "", 0)]
    assert pages.extract_text(table.limit(0)).collect() == []
