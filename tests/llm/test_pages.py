"""Web pages: archives restore every record, and main text is told from the rest."""

from __future__ import annotations

import base64
import hashlib
from functools import reduce

from txnscope.llm import main_text, web_archive
from txnscope.session import ship_code

SCHEMA = "page_id long, url string, html string, digest string, payload int, host string"


def test_archive_restores_every_record(spark, tmp_path):
    bodies = ["<p>ä</p>", None, "", "x" * 200_000, "<p>ä</p>", "a\r\n\r\nWARC/1.1\r\n", "<p>ä</p>"]
    rows = [(10 - i, None if i == 3 else f"http://h.example/a b{i}\r\nX: y", b, "d", 1, "h") for i, b in enumerate(bodies)]
    web_archive.write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    got = {r.page_id: r for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4
    for page_id, _, body, *_ in rows:
        body = body or ""
        first = min(i for i, _, other, *_ in rows if (other or "") == body)
        r, data = got[page_id], body.encode()
        assert (r.payload_bytes, r.payload) == (len(data), body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert r.record.endswith(f"Content-Length: {len(data)}\r\n\r\n{body}") and "\r\nX:" not in r.record
        assert ("WARC-Target-URI: http://h.example/a%20b" in r.record) == (page_id != 7)
    web_archive.export_warc_files(web_archive.read_archive(spark, str(tmp_path / "a")).coalesce(1), str(tmp_path / "w"))
    written = next((tmp_path / "w").glob("part-*")).read_bytes().decode()
    assert sorted(written.split("\r\n\r\nWARC/1.1\r\nWARC-Type")) and all(r.record + "\r\n\r\n" in written for r in got.values())


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a>Menu</a></nav>{body}
<div class="comments"><p>Reader {n}</p></div><form>Name</form><footer>&copy; site</footer></body></html>"""


def test_main_text_with_and_without_an_article(spark):
    article = "<article><h1>Title  {n}</h1><div class=ad>Buy</div><p>One &amp; <b>t</b>wo<br>three<p>Four &am</article>"
    loose = "<div><span>Welcome to this site</span></div><div><p>Text {n}.</p><p>More of {n}</p></div>"
    rows = [(n, "http://a.example/x", PAGE.format(body=article.format(n=n), n=n)) for n in range(5)]
    rows += [(n, "http://b.example/x", PAGE.format(body=loose.format(n=n), n=n)) for n in range(5, 10)]
    rows += [(10, None, None), (11, "no url", ""), (12, "http://a.example/y", "<article><p>Cut off</p"), (13, "http://A.example", "a < b")]
    rows += [(14, "http://c.example", "<div><p>Only</p><p>page</p></div>"), (15, "http://c.example", "<div><p>Only</p><p>page</p></div>")]
    rows = [(*r, "d", 1, "h") for r in rows]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for n in range(5):
        assert got[n] == f"Title {n}\n\nOne & two three\n\nFour &am"
    for n in range(5, 10):
        assert got[n] == f"Text {n}.\n\nMore of {n}"
    assert (got[10], got[11], got[12]) == ("", "", "Cut off") and got[13] == "a < b"
    assert got[14] == got[15] == "Only\n\npage"
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def texts_of(pages: list[str]) -> list[str]:
    """Main texts of the pages of one host."""
    parsed = [main_text.Wrapper.of_page(main_text.parse(page)) for page in pages]
    alignments = main_text.Alignments()
    wrapper = main_text.Wrapper.load(reduce(lambda a, b: a.merge(b, alignments), parsed).dump())
    return [main_text.main_text(page, wrapper, alignments) for page in pages]


def test_long_paragraphs_that_begin_alike_are_content():
    start = "This notice begins in the same way on every page. " * 5
    pages = [f"<div><h2>Notice {n}</h2><p>{start}Only here: {n}</p></div>" for n in range(5)]
    assert texts_of(pages) == [f"Notice {n}\n\n{start}Only here: {n}" for n in range(5)]


def test_content_that_only_one_page_has_is_kept():
    pages = [f"<div><b>Welcome</b></div><div><p>Text {n}</p></div>" for n in range(5)]
    pages.append("<div><b>Welcome</b></div><div><h2>Part</h2><p>Text</p><blockquote>Said</blockquote><table><td>Cell</table></div>")
    assert texts_of(pages) == [f"Text {n}" for n in range(5)] + ["Part\n\nText\n\nSaid\n\nCell"]


def test_content_beside_an_article_is_kept():
    card = "<body><div><p>Story {n}</p><p>goes on</p></div><article><b>Read on</b><p>Card {n}</p></article>"
    assert texts_of([card.format(n=n) for n in range(5)]) == [f"Story {n}\n\ngoes on\n\nRead on\n\nCard {n}" for n in range(5)]


def test_marks_of_the_whole_page_hide_nothing():
    assert texts_of([f"<body class=no-sidebar><article><p>Story {n}</p></article>" for n in range(5)]) == [f"Story {n}" for n in range(5)]


def test_edited_versions_of_a_story_keep_its_paragraphs():
    pages = ["<article>" + "".join(f"<h{i}>Part {i} of it</h{i}>" for i in range(1, 6)) + f"<p>{n}</p></article>" for n in range(5)]
    assert texts_of(pages) == ["\n\n".join([*(f"Part {i} of it" for i in range(1, 6)), str(n)]) for n in range(5)]


def test_wrappers_show_optional_and_repeated_parts():
    pages = ["<ul><li>a</li><li>b</li></ul><p>x</p>", "<ul><li>c</li></ul><b>!</b><p>y</p>"]
    first, second = (main_text.Wrapper.of_page(main_text.parse(page)) for page in pages)
    assert first.merge(second, main_text.Alignments()).expression() == "<ul> ( <li> # </li> )+ </ul> ( <b> )? ( ! )? ( </b> )? <p> # </p>"


def test_headings_that_recur_in_articles_are_kept():
    recipe = "<div><b>Welcome</b></div><article><h1>Dish {n}</h1><h2>Ingredients</h2><p>{n} eggs</p><h2>Method</h2><p>Boil {n}.</p></article>"
    want = [f"Dish {n}\n\nIngredients\n\n{n} eggs\n\nMethod\n\nBoil {n}." for n in range(6)]
    assert texts_of([recipe.format(n=n) for n in range(6)]) == want


def test_articles_in_elements_with_layout_marks_are_kept():
    around = ['<div class="has-sidebar">', '<div class="page comments-open">', "<form id=aspnet>"]
    pages = [f"{tag}<input><article><p title=\"a>b\">Story {n}</p></article>" for n, tag in enumerate(around)]
    pages.append('<div class="comments"><article><p>I agree</p></article></div><form>Name</form>')
    assert texts_of(pages) == ["Story 0", "Story 1", "Story 2", ""]


def test_time_grows_with_the_pages_of_a_host_with_many_layouts(spark):
    layout = lambda n: "".join(f'<div class="q{chr(97 + n % 26)}{chr(97 + n // 26)}{chr(97 + i)}"><p>{n} {i}</p></div>' for i in range(20))
    rows = [(n, "http://a.example/", layout(n), "d", 1, "h") for n in range(400)]
    ship_code()
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {n: "\n\n".join(f"{n} {i}" for i in range(20)) for n in range(400)}
