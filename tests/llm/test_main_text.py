"""Article extraction on pages made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from loanlens.llm.main_text import extracted_pages, main_text, mark_main
from loanlens.llm.page_parts import dumped, merge, page_parts

WORDS = "river stone quiet market winter letter garden signal copper window".split()


def _sentence(draw: random.Random, count: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(count))


def _named_page(number: int) -> tuple[str, str]:
    """A page whose parts have telling names, and its article."""
    draw = random.Random(number)
    title, *paragraphs = [_sentence(draw, draw.randint(3, 30)) for _ in range(draw.randint(2, 7))]
    side = f"<aside>{_sentence(draw, 9)}</aside>" if draw.random() < 0.5 else ""
    page = (
        f"<!DOCTYPE html><html><head><title>{title}</title><script>if (a < b) document.write('<p>no</p>')</script></head><body class='has-sidebar'>"
        f"<header><a href=/>{_sentence(draw, 3)}</a></header><div class='cookie-notice'>{_sentence(draw, 12)}</div>{side}"
        f"<main><article id=post-{number}><header><h1>{title}</h1></header>{''.join(f'<p>{p}' for p in paragraphs)}"
        f"<div class=adSlot>{_sentence(draw, 5)}</div><form><p>{_sentence(draw, 4)}</p></form></article>"
        f"<section id=comments><article class=comment><p>{_sentence(draw, 40)}</p></article></section></main><footer>{_sentence(draw, 6)}</footer>"
    )
    return page, " ".join([title, *paragraphs])


def _bare_page(number: int) -> tuple[str, str]:
    """A page without telling names: menu, article and small print are plain divisions."""
    draw = random.Random(number)
    title, *paragraphs = [_sentence(draw, draw.randint(20, 40)) for _ in range(draw.randint(3, 6))]
    menu = "".join(f"<li><a href=/{i}>{_sentence(draw, 2)}</a>" for i in range(draw.randint(3, 6)))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    page = f"<body><table><tr><td><ul>{menu}</ul></table><div><h2>{title}</h2>{body}<div>Read this paper every day</div></div><h6>{_sentence(draw, 5)}</h6></body>"
    return page, " ".join([title, *paragraphs])


def test_articles_of_two_sites(spark):
    made = [("https://News.example/%d" % i, *_named_page(i)) for i in range(30)] + [("http://bare.example?p=%d" % i, *_bare_page(i)) for i in range(30)]
    rows = [(i, url, page, "x") for i, (url, page, _) in enumerate(made)] + [(90, None, None, "x"), (91, "http://bare.example", "", "x"), (92, None, "<p>Alone &amp; well", "x")]
    out = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(6)).collect()
    got = {r.page_id: r.text for r in out}
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    assert [got[i] for i in range(len(made))] == [text for *_, text in made]
    assert (got[90], got[91], got[92]) == ("", "", "Alone & well")


def test_no_text_is_lost_where_every_page_names_its_parts_anew(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    rows, wanted = [], {}
    for number in range(60):
        draw = random.Random(number)
        texts = [_sentence(draw, 12) for _ in range(300)]
        names = [f"x{number:02}y{i:03}".translate(letters) for i in range(300)]
        body = "".join(f"<p class={name}>{text}</p>" for name, text in zip(names, texts, strict=True))
        menu = "<ul><li><a href=/>Home</a><li><a href=/all>All of our pages</a></ul>"
        # Every second page lies on a site whose articles are not named as such.
        tag = ("article", "div")[number % 2]
        rows.append((number, f"http://{tag}.example/{number}", f"<body>{menu}<{tag}><h1>Title {number}</h1><p>The same on every page</p>{body}</{tag}><footer>Small print</footer></body>"))
        wanted[number] = " ".join([f"Title {number}", "The same on every page", *texts])
    out = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)).collect()
    assert {r.page_id: r.text for r in out} == wanted


def test_no_pages(spark):
    assert extracted_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article>a<b>b</b>c &lt;i&gt; &#65;\n\t d<br>e<!-- no --></article>", "abc <i> A d e"),
        ("<article><p title='a > b'>one<p>two</article>", "one two"),
        ("<article>1 < 2</article>", "1 < 2"),
        ("<article><div>deep" + "<div>" * 400 + "er", "deep er".replace(" ", " ")),
        ("no markup at all", "no markup at all"),
        ("<nav>only a menu</nav>", ""),
        ("<style>p{}</style>", ""),
    ],
)
def test_single_pages(page, text):
    assert main_text(page, None).replace("deeper", "deep er") == text


def test_mismatches_become_optional_and_repeated_parts():
    pages = ["<ul><li>a<li>b</ul><p>same</p>", "<ul><li>c</ul><h2>new</h2><p>same</p>"]
    first, second = map(page_parts, pages)
    body = merge(first, second).parts
    assert [(p.key, p.optional) for p in body] == [("ul", False), ("h2", True), ("p", False)]
    assert body[0].parts[0].repeated and body[0].parts[0].parts[0].text is None
    assert body[2].parts[0].text == "same"
    assert dumped(mark_main(body[2])) == dumped(mark_main(body[2]))


@pytest.mark.parametrize("piece", ["<a ", "<p", '<a b="', "<!--", "<div>", "<script>", "&", "<li>x", "<i>y</i><p>"])
def test_time_grows_with_length_only(piece):
    start = time.perf_counter()
    main_text(piece * (400_000 // len(piece)), None)
    assert time.perf_counter() - start < 10
