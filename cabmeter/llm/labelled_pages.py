"""Labelled web pages to train the main-text extractor on.

The pages are composed: regions that sites commonly have, each labelled as main
text or not, are put together in many orders and nestings and filled with
invented words. Words carry no meaning for the extractor, only the shape of a
text, its links and the elements around it do.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "an ber cor da el fi gra ho in ka lo mer no or pe qui ra sol te un ver za".split()
MENU = ["nav", 'div class="menu"', 'div id="navigation"', 'div class="navbar"', 'ul class="breadcrumb"', 'div role="navigation"', 'div class="toc"']
TOP = ["header", 'div class="header"', 'div id="masthead"', 'div class="banner"', 'div class="topbar"']
BOTTOM = ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div class="site-info"']
SIDE = ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'section class="related"', 'div class="recommended"', 'div class="trending"', 'div class="tags"']
ADVERT = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"', 'div class="promo"', 'aside class="ad"', 'div id="ad-top"']
NOTICE = ['div class="cookie"', 'div class="cookie-notice"', 'div id="consent"', 'div class="notice"', 'div class="alert"', 'div class="popup"', 'div class="modal"', 'div class="newsletter"', 'div class="subscribe"', 'div class="disclaimer"', "dialog"]
COMMENTS = ['div class="comments"', 'section id="comments"', 'div class="comment-list"', 'ol class="commentlist"', 'div id="disqus"', 'section class="comments"', 'div class="replies"', 'div class="reader-comments"']
SHARE = ['div class="share"', 'div class="social"', 'ul class="share-buttons"']
MAIN = ["article", "main", "article", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"', 'div class="article-body"', 'div class="story"', "section", "div", 'div class="main"', 'div class="text"']


class _Page:
    def __init__(self, random: Random):
        self.random = random
        self.main: set[str] = set()

    def words(self, low: int, high: int) -> str:
        r = self.random
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.random.choice("....?!") for _ in range(self.random.randint(low, high)))

    def text(self, text: str, main: bool) -> str:
        if main:
            self.main.add(text)
        return text

    def inside(self, element: str, content: str) -> str:
        return f"<{element}>{content}</{element.split()[0]}>"

    def links(self, element: str) -> str:
        items = [f'<a href="#">{self.text(self.words(1, 6), False)}</a>' for _ in range(self.random.randint(2, 8))]
        if element.split()[0] in ("ul", "ol"):
            return self.inside(element, "".join(f"<li>{x}</li>" for x in items))
        return self.inside(element, self.random.choice(["<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", " ".join(items), "".join(f"<p>{x}</p>" for x in items)]))

    def prose(self, element: str, main: bool = False, low: int = 1, high: int = 3) -> str:
        parts = [self.text(self.sentences(1, self.random.choice([1, 2, 6])), main) for _ in range(self.random.randint(low, high))]
        if element.split()[0] in ("ul", "ol"):
            return self.inside(element, "".join(f"<li><p>{x}</p></li>" for x in parts))
        return self.inside(element, parts[0] if len(parts) == 1 and self.random.random() < 0.5 else "".join(f"<p>{x}</p>" for x in parts))

    def form(self) -> str:
        return f"<form><label>{self.words(1, 4)}</label><p>{self.sentences(1, 2)}</p><button>{self.words(1, 2)}</button></form>"

    def aside(self) -> str:
        """Something that is not main text, wherever it stands."""
        r = self.random
        kind = r.randrange(8)
        if kind < 2:
            return self.prose(r.choice(ADVERT))
        if kind == 2:
            return self.links(r.choice(SHARE))
        if kind == 3:
            return self.prose(r.choice(NOTICE))
        if kind == 4:
            return self.form()
        return self.links(r.choice(SIDE)) if kind < 6 else self.prose(r.choice(SIDE))

    def article(self) -> str:
        r = self.random
        parts = [f"<h1>{self.text(self.words(2, 14).capitalize(), True)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.7:
                parts.append(f"<p>{self.text(self.sentences(1, r.choice([1, 1, 4, 10])), True)}</p>")
            elif kind < 0.76:
                parts.append(f"<h{r.randint(2, 4)}>{self.text(self.words(1, 8).capitalize(), True)}</h2>")
            elif kind < 0.82:
                parts.append("<ul>" + "".join(f"<li>{self.text(self.words(2, 20), True)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
            elif kind < 0.86:
                parts.append(f"<blockquote>{self.text(self.sentences(1, 3), True)}</blockquote>")
            elif kind < 0.9:
                parts.append("<table><tr>" + "".join(f"<td>{self.text(self.words(1, 4), True)}</td>" for _ in range(3)) + "</tr></table>")
            elif kind < 0.93:
                linked = self.words(3, 9)
                self.main.add(linked)
                parts.append(f'<p><a href="#">{linked}</a></p>')
            else:
                parts.append(self.aside())
        if r.random() < 0.15:
            parts.append(self.prose(r.choice(COMMENTS), high=5))
        return self.inside(r.choice(MAIN), "".join(parts))

    def build(self) -> str:
        r = self.random
        before = [self.links(r.choice(MENU))] if r.random() < 0.9 else []
        if r.random() < 0.5:
            before.insert(r.randint(0, 1), self.prose(r.choice(TOP), high=1) if r.random() < 0.6 else self.links(r.choice(TOP)))
        before += [self.aside() for _ in range(r.choice([0, 1, 1, 2]))]
        after = [self.aside() for _ in range(r.choice([0, 0, 1, 2]))]
        if r.random() < 0.45:
            after.insert(0, self.prose(r.choice(COMMENTS), high=6))
        if r.random() < 0.9:
            after.append(self.prose(r.choice(BOTTOM), high=2) if r.random() < 0.7 else self.links(r.choice(BOTTOM)))
        body = "".join([*before, self.article(), *after])
        return self.inside('div class="page"', body) if r.random() < 0.3 else body


def labelled_pages(count: int = 300, seed: int = 7) -> list[tuple[str, set[str]]]:
    """(html, texts of the main blocks) of composed pages; the same arguments give the same pages."""
    random, pages = Random(seed), []
    for _ in range(count):
        page = _Page(random)
        pages.append((f"<html><body>{page.build()}</body></html>", page.main))
    return pages
