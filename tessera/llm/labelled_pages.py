"""Made-up web pages whose main text is marked, to train text extraction on.

Pages combine layouts for the frame (menus, banners, notices, sidebars, adverts, forms,
comments, footers) with layouts for the article.  The class ``maintext`` marks the
article; the trainer reads it as the label and hides it from the model.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Frame parts that stand before, beside or after an article. {w}: a word, {s}: a sentence.
BEFORE = [
    "<nav><ul><li><a href='/'>{w}</a></li><li><a href='/a'>{w}</a></li><li><a href='/b'>{w}</a></li></ul></nav>",
    "<header><h1>{w} {w}</h1><p>{s}</p></header>",
    "<header class='site-header'><div class='logo'>{w}</div><nav><a href='/'>{w}</a> <a href='/x'>{w}</a></nav></header>",
    "<div class='menu'><a href='/'>{w}</a> | <a href='/c'>{w}</a> | <a href='/d'>{w}</a></div>",
    "<div class='ad'>{s}</div>",
    "<div class='ad banner'><p>{s}</p><a href='/buy'>{w} {w}</a></div>",
    "<div class='cookie notice'><p>{s} {s}</p><button>{w}</button></div>",
    "<div id='breadcrumb'><a href='/'>{w}</a> &gt; <a href='/e'>{w}</a></div>",
    "<form action='/search'><label>{w}</label><input name='q'><button>{w}</button></form>",
]
AFTER = [
    "<aside><h2>{w}</h2><p>{s}</p><ul><li><a href='/1'>{w} {w}</a></li><li><a href='/2'>{w} {w}</a></li></ul></aside>",
    "<div class='sidebar'><h3>{w}</h3><p>{s} {s}</p></div>",
    "<div class='ad'>{s} {s}</div>",
    "<section class='comments'><h2>{w}</h2><div class='comment'><b>{w}</b><p>{s} {s}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div id='comments'><p>{s}</p><p>{s} {s}</p><form><textarea></textarea><button>{w}</button></form></div>",
    "<div class='related'><h3>{w} {w}</h3><a href='/3'>{s}</a><a href='/4'>{s}</a></div>",
    "<form class='newsletter'><p>{s}</p><input name='mail'><button>{w}</button></form>",
    "<div class='share social'><a href='/f'>{w}</a><a href='/t'>{w}</a></div>",
]
LAST = [
    "<footer>&copy; {w}.example &middot; {s}</footer>",
    "<footer><p>{s}</p><a href='/imprint'>{w}</a></footer>",
    "<div class='footer'><p>&copy; {w}</p><p>{s}</p></div>",
]
# {m} goes into the tag that holds the article, {b} is its body.
ARTICLES = [
    "<article class='{m}'>{b}</article>",
    "<main><article class='{m}'>{b}</article></main>",
    "<main class='{m}'>{b}</main>",
    "<div class='content {m}'>{b}</div>",
    "<div id='main'><div class='post {m}'>{b}</div></div>",
]
BODY = [
    "<p>{s} {s} {s}</p>", "<p>{s}</p>", "<p>{w}.</p>", "<p>{s} <a href='/l'>{w}</a> {s}</p>", "<h2>{w} {w}</h2>", "<p><b>{s}<br><p>{s}",
    "<ul><li>{s}</li><li>{w} {w}</li></ul>", "<blockquote>{s}</blockquote>", "<pre>{w} {w}</pre>", "<table><tr><td>{w}</td><td>{w} {w}</td></tr></table>",
]


def labelled_pages(count: int = 400, seed: int = 7) -> Iterator[str]:
    """``count`` pages, the same for the same seed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiou") + draw.choice("lmnrstdk") for _ in range(draw.randint(1, 4)))

    def fill(layout: str) -> str:
        while "{s}" in layout:
            words = " ".join(word() for _ in range(draw.choice((2, 6, 12, 30))))
            layout = layout.replace("{s}", words.capitalize() + draw.choice((".", ".", ".", "?", "")), 1)
        while "{w}" in layout:
            layout = layout.replace("{w}", word().capitalize(), 1)
        return layout

    for _ in range(count):
        body = [draw.choice(BODY) for _ in range(draw.randint(1, 8))]
        if draw.random() < 0.7:
            body.insert(0, "<h1>{w} {w} {w}</h1>")
        article = draw.choice(ARTICLES).replace("{m}", "maintext")
        parts = draw.sample(BEFORE, draw.randint(0, 3)) + [article.replace("{b}", "".join(body))]
        parts += draw.sample(AFTER, draw.randint(0, 3)) + draw.sample(LAST, draw.randint(0, 1))
        page = fill("".join(parts))
        yield f"<!DOCTYPE html><html><head><title>{word()}</title></head><body>{page}</body></html>"
