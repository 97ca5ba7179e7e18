"""Made-up web pages whose article is known, to teach the block labeller.

A page is put together from parts: its article, and menus, notices, adverts, comments and so on
around and inside it. Tags and names vary as they do on the web. Running text is made of random
letters, so that only words typical of a part can tell it from the others.
"""

from __future__ import annotations

import random
from collections.abc import Callable

ARTICLE = "content post entry-content article-body story text post-body page-content main-content body news-text"
#: Tags and names by which each kind of other part is known.
PARTS = {
    "menu": ("nav ul div", "menu nav navbar navigation breadcrumbs main-menu topnav links toc"),
    "header": ("header div", "header site-header masthead top branding logo page-header toolbar"),
    "notice": ("div section aside", "notice cookie-notice cookies consent alert gdpr popup message newsletter modal"),
    "advert": ("div aside ins section", "ad ads advert advertisement sponsor sponsored promo banner adsbox commercial"),
    "form": ("form", "search login subscribe signup contact form"),
    "sidebar": ("aside div section", "sidebar widget related popular recommended trending side more-stories right-column"),
    "comments": ("section div ol", "comments comment-list discussion replies responses comment-thread reader-comments"),
    "share": ("div ul", "share social sharing tools follow tags meta byline"),
    "footer": ("footer div", "footer site-footer copyright legal colophon bottom imprint"),
}
PHRASES = {
    "menu": "Home|About us|Contact|News|Sports|Products|Archive|Next|Previous|Help",
    "header": "Log in|Sign up|Search|Welcome|Skip to content|Subscribe",
    "notice": "We use cookies to improve this site.|Accept all cookies|Please enable JavaScript.|Read our privacy policy."
              "|Subscribe to our newsletter|You have reached your limit of free articles.",
    "advert": "Advertisement|Sponsored|Buy now|Special offer|Ad",
    "form": "Your name|Email address|Password|Search|Send|Submit|Remember me",
    "sidebar": "Related articles|Most read|Read more|Popular posts|You may also like|Recent posts",
    "comments": "Reply|Report|3 comments|Leave a comment|Posted by|says:|Like",
    "share": "Share|Tweet|Print|Email|Follow us|Tags:",
    "footer": "© 2024|All rights reserved.|Privacy|Terms of use|Imprint|Powered by",
}


class _Page:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        letters = self.rng.choice(["etaoinshrdlu", "aeiourstlnmdpcg", "enisratdhulcgmobwfkzüä", "оеаинтсрвл", "的一是不了人我在"])
        return " ".join(
            "".join(self.rng.choices(letters, k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(least, most))
        )

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.rng.choice("..... !?|") for _ in range(self.rng.randint(1, most)))

    def element(self, tag: str, inside: str, names: str = "") -> str:
        if names:
            key = self.rng.choice(["class", "class", "id"])
            more = self.rng.choice(["", "", " " + self.words(1, 1)])
            return f'<{tag} {key}="{self.rng.choice(names.split())}{more}">{inside}</{tag}>'
        return f"<{tag}>{inside}</{tag}>"

    def several(self, make: Callable[[], str], least: int, most: int) -> str:
        return "".join(make() for _ in range(self.rng.randint(least, most)))

    def part(self, kind: str) -> str:
        tags, names = PARTS[kind]
        rng = self.rng
        tag = rng.choice(tags.split())

        def line() -> str:
            typical = rng.random() < 0.5
            return rng.choice(PHRASES[kind].split("|")) if typical else self.words(1, 5)

        if kind in ("menu", "sidebar", "share"):
            inside = self.several(lambda: f"<li><a href='/x'>{line()}</a></li>", 1, 9)
            inside = inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>"
        elif kind in ("advert", "comments", "notice"):
            inside = self.several(lambda: f"<p>{line()}</p>" if rng.random() < 0.5 else f"<p>{self.sentences(4)}</p>", 1, 6)
            if rng.random() < 0.4:
                inside = self.sentences(3)
        elif kind == "form":
            inside = self.several(lambda: f"<label>{line()}</label><input><br>", 1, 5)
        else:
            inside = self.several(lambda: self.element(rng.choice(["span", "p", "div", "a", "h1"]), line()), 0, 4)
            inside = inside + self.sentences(2) if rng.random() < 0.6 or not inside else inside
        known = tag in ("nav", "header", "footer", "form")
        return self.element(tag, inside, "" if known and rng.random() < 0.6 else names)

    def article(self) -> str:
        rng = self.rng

        def block() -> str:
            kind = rng.random()
            if kind < 0.72:
                broken = rng.random() < 0.1
                return f"<p><b>{self.sentences(5)}<br>" if broken else f"<p>{self.sentences(6)}</p>"
            if kind < 0.8:
                return f"<h2>{self.words(1, 8)}</h2>"
            if kind < 0.86:
                return "<ul>" + self.several(lambda: f"<li>{self.sentences(1)}</li>", 1, 5) + "</ul>"
            if kind < 0.9:
                return f"<blockquote>{self.sentences(3)}</blockquote>"
            if kind < 0.93:
                return "<table>" + self.several(lambda: f"<tr><td>{self.words(1, 3)}</td><td>7</td></tr>", 1, 4) + "</table>"
            if kind < 0.95:
                return f"<p>{self.words(2, 9)} <a href='/y'>{self.words(1, 6)}</a>.</p>"
            return f"{OUTSIDE}{self.part(rng.choice(['advert', 'share', 'sidebar', 'notice', 'form']))}{INSIDE}"

        title = f"<h1>{self.words(1, 12)}</h1>" if rng.random() < 0.8 else ""
        inside = INSIDE + title + self.several(block, 1, 14) + OUTSIDE
        if rng.random() < 0.25:
            inside += self.part("comments")
        tag = rng.choice(["article", "article", "main", "div", "div", "section", "td"])
        return self.element(tag, inside, "" if tag in ("article", "main") and rng.random() < 0.6 else ARTICLE)

    def html(self) -> str:
        rng = self.rng
        above = [self.part(k) for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
        below = [self.part(k) for k in ("comments", "sidebar", "advert", "share", "notice", "footer", "menu") if rng.random() < 0.45]
        inside = "".join([*above, self.article() if rng.random() < 0.97 else "", *below])
        for _ in range(rng.randint(0, 2)):
            inside = self.element("div", inside, "page wrapper container site outer row layout")
        return f"<html><head><title>{self.words(1, 6)}</title></head><body>{inside}</body></html>"


#: Mark where the article begins and ends; no tag of the web is called so.
INSIDE, OUTSIDE = "<article-text>", "</article-text>"


def sample_pages(count: int, seed: int = 11) -> list[str]:
    """`count` pages; the text between INSIDE and OUTSIDE is the article."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(count)]
