"""Main text in page layouts that hide it from simple rules. All sentences are made up for these tests."""

from __future__ import annotations

import pytest

from landfall.llm import html_text

GERMAN = " ".join(["Der Fluss war in der Nacht über die Ufer getreten und hatte das Feld mit dem Haus unter Wasser gesetzt."] * 3)
JAPANESE = "昨日の夜、川の水があふれて、町の中心にある古い橋が流されました。市は今日から新しい橋の計画を始めると発表しました。" * 2
ITALIAN = " ".join(["Il fiume era uscito dagli argini e aveva coperto il campo con la casa. La gente del paese non era pronta."] * 2)
RUSSIAN = " ".join(["Ночью река вышла из берегов и затопила поле возле дома. Жители деревни не были готовы к этому."] * 2)
MENU = '<div class="menu"><a href="x">One</a> <a href="y">Two</a></div>'


@pytest.mark.parametrize(
    ("body", "wanted"),
    [
        (f'<div class="content has-sidebar"><p>{GERMAN}</p><div class="sidebar"><p>{GERMAN}</p></div></div>', GERMAN),
        (f'<div class="layout-sidebar"><div><p>{GERMAN}</p></div><div id="comments"><p>{GERMAN * 2}</p></div></div>', GERMAN),
        (f'<form action="x"><div><p>{GERMAN}</p><input type="text"><button>Go</button></div></form>', GERMAN),
        (f"<div><p>{JAPANESE}</p></div><footer>町</footer>", JAPANESE),
        (f"<div><p>{ITALIAN}</p></div><footer>Paese</footer>", ITALIAN),
        (f"<div><p>{RUSSIAN}</p></div><footer>Дом</footer>", RUSSIAN),
        (f'<article><p>Brief.</p></article><div class="comments"><p>{GERMAN}</p></div>', "Brief."),
        (f'<p>{GERMAN}</p><form><p>{GERMAN}</p></form>', GERMAN),
        (f'<p>{GERMAN}<span class="ad"><b>Buy</b> now</span></p>', GERMAN),
    ],
)
def test_article_is_found(body, wanted):
    assert html_text.main_text(f"<html><body>{MENU}{body}</body></html>") == wanted


def test_passes_remove_link_lists_inside_an_article():
    links = '<p><a href="a">A first thing</a></p><p>More:</p><p><a href="b">A second thing</a></p>'
    assert html_text.main_text(f"<article><h1>Flood</h1><p>{GERMAN}</p>{links}</article>") == f"Flood\n{GERMAN}"


def test_every_row_of_a_table_gets_its_text(spark):
    rows = [(1, "u", f"<article><p>{GERMAN}</p></article>", "x"), (1, "u", None, "x"), (None, None, "", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {(r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract_text(frame).collect()}
    assert found == {(1, GERMAN, len(GERMAN)), (1, "", 0), (None, "", 0)}
    assert html_text.extract_text(frame.limit(0)).count() == 0
