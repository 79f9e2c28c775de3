"""Made-up pages with known main text, to train the page extractor on.

Pages differ in layout, tag and class names and in text lengths. Every word of the
main text carries ``MARK``, which no feature sees, so labels need no second table.
"""

from __future__ import annotations

import random

MARK = "q"
LETTERS = "abcdefghijklmnoprstuvwxyz"

# Names under which sites file their page parts.
FURNITURE = {
    "menu": ("nav", ["menu", "nav-main", "navbar", "topnav", "site-nav"]),
    "header": ("header", ["header", "site-header", "masthead", "top-header"]),
    "crumbs": ("nav", ["breadcrumb", "breadcrumbs"]),
    "advert": ("div", ["ad", "ads", "advert", "ad-slot", "sponsor", "promo", "banner"]),
    "notice": ("div", ["notice", "cookie-notice", "cookie-consent", "popup", "alert notice", "modal"]),
    "sidebar": ("aside", ["sidebar", "side-widget", "widget", "aside"]),
    "share": ("div", ["share", "social", "share-buttons"]),
    "related": ("section", ["related", "related-posts", "recommended"]),
    "form": ("form", ["newsletter-form", "login-form", "search", "subscribe", "signup"]),
    "comments": ("section", ["comments", "comment-list", "reader-comments", "responses comments"]),
    "footer": ("footer", ["footer", "site-footer", "copyright", "page-footer"]),
}
ARTICLE_NAMES = ["article", "post", "content", "entry-content", "main-content", "story", "article-body", "text"]
# Names that say nothing about what they hold: foreign, for layout only, or generated.
EMPTY_NAMES = ["beitrag", "inhalt", "cuerpo", "texte", "artykul", "wrap", "inner", "block", "col-8", "box", "row", "section-2", "w50"]


class PageWriter:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, mark: str = "") -> str:
        r, out = self.rng, []
        for i in range(r.randint(low, high)):
            word = "".join(r.choices(LETTERS, k=r.randint(1, 9))) + mark
            out.append((word.title() if i == 0 or r.random() < 0.05 else word) + r.choices(["", ",", "."], [12, 1, 1])[0])
        return " ".join(out)

    def empty_name(self) -> str:
        """An attribute that says nothing, or none."""
        r = self.rng
        name = r.choice([r.choice(EMPTY_NAMES), "css-" + "".join(r.choices(LETTERS + "0123456789", k=6)), ""])
        return f' {r.choice(["class", "class", "id"])}="{name}"' if name else ""

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.rng.randint(low, high))]
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return " | ".join(items)

    def part(self, kind: str) -> str:
        r = self.rng
        tag, names = FURNITURE[kind]
        semantic, named = r.random() < 0.6, r.random() < 0.75
        if tag == "div" or not semantic:
            tag, named = ("form" if kind == "form" else "div"), True
        attribute = f' {r.choice(["class", "class", "id"])}="{r.choice(names)}"' if named else ""
        inner = {
            "menu": lambda: self.links(3, 9),
            "header": lambda: f"<{(h := r.choice(['h1', 'div', 'p']))}>{self.words(1, 5)}</{h}>{self.words(0, 8)}",
            "crumbs": lambda: self.links(2, 4),
            "related": lambda: f"<h3>{self.words(1, 4)}</h3>{self.links(2, 6)}",
            "sidebar": lambda: "".join(
                f"<h3>{self.words(1, 4)}</h3>" + (self.links(2, 6) if r.random() < 0.6 else f"<p>{self.words(4, 60)}</p>")
                for _ in range(r.randint(1, 3))),
            "share": lambda: self.links(2, 5),
            "form": lambda: f"<label>{self.words(1, 5)}</label><input><p>{self.words(2, 20)}</p><button>Send</button>",
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<div class="{r.choice(["comment", "reply", "c"])}"><b>{self.words(1, 2)}</b><p>{self.words(3, 90)}</p></div>'
                for _ in range(r.randint(1, 6))),
            "footer": lambda: f"&copy; {self.words(2, 30)}" + (self.links(2, 5) if r.random() < 0.5 else ""),
        }.get(kind, lambda: (self.words(3, 60) if r.random() < 0.6 else f"<p>{self.words(3, 60)}</p>"))()
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def article(self) -> str:
        r, out = self.rng, []
        if r.random() < 0.8:
            title = f"<h1>{self.words(2, 14, MARK)}</h1>"
            out.append(f"<header>{title}</header>" if r.random() < 0.15 else title)
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14])):
            out.append(r.choices(
                [lambda: f"<p>{self.words(1, r.choice([6, 30, 120]), MARK)}</p>",
                 lambda: f"<p><b>{self.words(1, 80, MARK)}.<br>",
                 lambda: f"<h2>{self.words(1, 7, MARK)}</h2>",
                 lambda: "<ul>" + "".join(f"<li>{self.words(1, 20, MARK)}</li>" for _ in range(r.randint(2, 6))) + "</ul>",
                 lambda: f"<blockquote>{self.words(4, 40, MARK)}</blockquote>",
                 lambda: "<table>" + "".join(f"<tr><td>{self.words(1, 3, MARK)}</td><td>{self.words(1, 4, MARK)}</td></tr>"
                                             for _ in range(r.randint(2, 6))) + "</table>",
                 lambda: f'<p>{self.words(3, 20, MARK)} <a href="/y">{self.words(1, 5, MARK)}</a> {self.words(2, 30, MARK)}</p>',
                 lambda: f"<figure><img><figcaption>{self.words(2, 14, MARK)}</figcaption></figure>",
                 lambda: self.part(r.choice(["advert", "share", "related", "form"]))],
                [10, 2, 2, 2, 1, 1, 3, 1, 1])[0]())
        body = "".join(out)
        if r.random() < 0.6:  # most sites don't tell where the article stands
            tag = r.choice(["div", "div", "div", "section", "td"])
            body = f"<{tag}{self.empty_name()}>{body}</{tag}>"
            if tag == "td":
                return f"<table><tr>{body}</tr></table>"
            return f"<div{self.empty_name()}>{body}</div>" if r.random() < 0.3 else body
        tag = r.choice(["article", "article", "main", "div", "section"])
        name = "" if tag in ("article", "main") and r.random() < 0.6 else f' class="{r.choice(ARTICLE_NAMES)}"'
        return f"<{tag}{name}>{body}</{tag}>"

    def page(self) -> str:
        r = self.rng
        before = [k for k, p in (("header", 0.5), ("menu", 0.8), ("crumbs", 0.25), ("notice", 0.3), ("advert", 0.5)) if r.random() < p]
        after = [k for k, p in (("share", 0.2), ("related", 0.3), ("form", 0.3), ("comments", 0.4), ("advert", 0.2)) if r.random() < p]
        r.shuffle(before)
        main = self.article() + "".join(self.part(k) for k in after)
        side = self.part("sidebar") if r.random() < 0.35 else ""
        middle = side + main if r.random() < 0.5 else main + side
        if r.random() < 0.4:
            middle = f'<div class="{r.choice(["wrapper", "container", "page", "row"])}">{middle}</div>'
        elif r.random() < 0.4:
            middle = f"<div{self.empty_name()}>{middle}</div>"
        end = self.part("footer") if r.random() < 0.85 else ""
        return f"<html><head><title>x</title></head><body>{''.join(map(self.part, before))}{middle}{end}</body></html>"


def training_pages(count: int, seed: int) -> list[str]:
    writer = PageWriter(seed)
    return [writer.page() for _ in range(count)]
