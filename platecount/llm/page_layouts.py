"""Generate labelled synthetic pages by inserting known prose into common web layouts.

Articles and boilerplate are drawn from the same prose, so a model must learn from page structure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

# Common selectors for each page region: an element, or a class or id on a generic element.
_SELECTORS = {
    "frame": ".page .wrapper .container .site .layout .row .inner .main .content .col main div "
    ".has-sidebar .with-sidebar .no-sidebar .with-comments .has-ads",
    "article": "article article article article main article.post article.story .post .content "
    ".article .entry-content .article-body .post-content .story .main-content .text div",
    "body": ".body .entry-content .article-body .post-body .text .content .section section div",
    "header": "header header .header .site-header .masthead .top-bar .banner .logo",
    "menu": "nav nav nav menu .menu .nav .navbar .navigation .breadcrumbs .pagination .tags .toc",
    "sidebar": "aside aside .sidebar .side .widget .related .related-posts .recommended .popular "
    ".complementary .rail .teaser .author-bio",
    "advert": ".ad .ad .ads .advert .advertisement .ad-slot .sponsor .sponsored .promo .banner",
    "notice": "dialog .cookie .cookie-banner .consent .gdpr .notice .alert .popup .modal .overlay "
    ".paywall .disclaimer .hidden",
    "sharing": ".share .social .share-buttons .toolbar .tools",
    "form": "form form form .newsletter .subscribe .signup .search .login",
    "comments": ".comments .comments .comment-list .comments-area .discussion .responses .replies "
    ".thread .feedback",
    "comment": ".comment .comment-body .comment-content .reply article.comment article div",
    "footer": "footer footer footer .footer .site-footer .foot .bottom .copyright .legal .colophon "
    ".contentinfo",
}

# Class name suffixes that appear on every region type and therefore carry no signal.
_NEUTRAL_WORDS = (
    "area article block body box container content inner item list main page post section site "
    "text wrap wrapper"
).split()

# Common boilerplate phrases for each region.
_BOILERPLATE_PHRASES = {
    "sidebar": ("Related articles", "Related", "Most read"),
    "advert": ("Advertisement", "Sponsored"),
    "notice": (
        "We use cookies to improve this site.",
        "Please read our privacy policy.",
    ),
    "sharing": ("Share", "Share this article"),
    "form": ("Subscribe", "Subscribe to our newsletter", "Search"),
    "comments": ("Comments", "3 comments", "Replies", "Leave a reply"),
    "footer": ("© All rights reserved.", "All rights reserved.", "Privacy"),
}


class SyntheticPage:
    """A randomly generated page. ``html`` is its markup and ``main_text`` its article text."""

    def __init__(self, prose: Sequence[str], seed: int):
        self._prose, self._random = prose, Random(seed)
        self._main: list[str] = []
        body = (
            self._several(lambda: self._content("p"), 3)
            if self._chance(0.05)
            else self._site()
        )
        self.html = f"<html><body>{body}</body></html>"
        self.main_text = "\n\n".join(self._main)

    def _site(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._form
        )
        middle = self._some(self._sidebar, self._advert, chance=0.25)
        middle += self._some(self._article, chance=0.97)
        middle += self._some(
            self._sharing, self._comments, self._sidebar, self._advert, self._form
        )
        if self._chance(0.06):
            middle = (
                f"<table><tr><td>{self._links()}</td><td>{middle}</td></tr></table>"
            )
        bottom = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        return self._framed(top + self._framed(middle) + bottom)

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance

    def _some(self, *builders: Callable[[], str], chance: float = 0.5) -> str:
        selected = [builder for builder in builders if self._chance(chance)]
        return "".join(
            builder() for builder in self._random.sample(selected, len(selected))
        )

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _words(self, max_words: int = 150) -> str:
        words = self._random.choice(self._prose).split(maxsplit=max_words)
        if max_words > 20 and self._chance(0.7):
            return " ".join(words[:max_words])
        return " ".join(words[: self._random.randint(1, min(max_words, 20))])

    def _plain(self, tag: str, max_words: int = 150) -> str:
        return f"<{tag}>{escape(self._words(max_words))}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{escape(self._words(max_words))}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(max_words), 6)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 6)}</ul>"
        )

    def _phrase(self, region: str, tag: str) -> str:
        return f"<{tag}>{self._random.choice(_BOILERPLATE_PHRASES[region])}</{tag}>"

    def _wrap(self, region: str, inner_html: str) -> str:
        tag, _, class_name = self._random.choice(_SELECTORS[region].split()).partition(
            "."
        )
        tag = tag or self._random.choice(("div", "div", "div", "section"))
        if class_name and self._chance(0.3):
            class_name += "-" + self._random.choice(_NEUTRAL_WORDS)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _region(self, region: str, *variants: str, tag: str = "p") -> str:
        phrase = self._phrase(region, tag) if self._chance(0.35) else ""
        return self._wrap(region, phrase + self._random.choice(variants))

    def _framed(self, inner_html: str) -> str:
        return self._wrap("frame", inner_html) if self._chance(0.4) else inner_html

    def _header(self) -> str:
        site_name = self._plain(self._random.choice(("h1", "h2", "div", "p")), 4)
        return self._wrap(
            "header", site_name + self._some(self._menu, lambda: self._plain("p", 12))
        )

    def _menu(self) -> str:
        return self._wrap("menu" if self._chance(0.85) else "frame", self._links())

    def _sidebar(self) -> str:
        blurb = self._several(lambda: self._plain("p"), 3)
        links = self._links(8)
        teaser = f"<article><h3>{self._link(8)}</h3>{self._plain('p', 30)}</article>"
        return self._region("sidebar", links, blurb, blurb + links, teaser, tag="h3")

    def _advert(self) -> str:
        return self._region(
            "advert", escape(self._words()), self._plain("p"), self._link(10)
        )

    def _notice(self) -> str:
        text = self._plain("p", 60)
        return self._region(
            "notice", escape(self._words()), text, text + self._plain("button", 2)
        )

    def _sharing(self) -> str:
        return self._region("sharing", self._links(1), self._plain("button", 2))

    def _form(self) -> str:
        fields = f"{self._plain('label', 4)}<input>{self._plain('button', 2)}"
        return self._region(
            "form", fields, self._plain("p", 40) + fields, self._plain("p", 40)
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(lambda: self._plain("div", 2))
            return self._wrap(
                "comment", author + self._several(lambda: self._plain("p"), 2)
            )

        if self._chance(0.2):
            return f"<div>{self._phrase('comments', 'h2')}{self._several(build_comment, 4)}</div>"
        return self._region(
            "comments", self._several(build_comment, 4), self._plain("p"), tag="h3"
        )

    def _footer(self) -> str:
        if self._chance(0.1):
            tag = self._random.choice(("p", "div"))
            return f"<{tag}>© {escape(self._words(20))}</{tag}>"
        links = self._links() + self._plain("p", 20)
        return self._region(
            "footer", f"© {escape(self._words())}", self._plain("p"), links
        )

    def _content(self, tag: str, max_words: int = 150) -> str:
        text = self._words(max_words)
        self._main.append(text)
        words = escape(text).split()
        if self._chance(0.15):
            n_link_words = self._random.randint(1, 4)
            words[:n_link_words] = [f'<a href="/">{" ".join(words[:n_link_words])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self) -> str:
        def build_table_row() -> str:
            return f"<tr>{self._several(lambda: self._content('td', 4), 3)}</tr>"

        boilerplate_builders = (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
        )
        builder_weights = {
            lambda: self._content("p"): 24,
            lambda: self._content(self._random.choice(("h2", "h3", "h4")), 8): 3,
            lambda: self._content(self._random.choice(("div", "pre", "blockquote"))): 2,
            lambda: f"<blockquote>{self._content('p')}</blockquote>": 1,
            lambda: f"<figure><img>{self._content('figcaption', 15)}</figure>": 1,
            lambda: f"<ul>{self._several(lambda: self._content('li', 15), 4)}</ul>": 2,
            lambda: f"<ol>{self._several(lambda: self._content('li', 40), 4)}</ol>": 1,
            lambda: f"<table>{self._several(build_table_row, 2)}</table>": 1,
            lambda: self._random.choice(boilerplate_builders)(): 3,
        }
        return self._random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _article(self) -> str:
        title = self._content("h1", 12) if self._chance(0.9) else ""
        title = f"<header>{title}</header>" if self._chance(0.15) else title
        body = self._several(self._passage, self._random.choice((1, 4, 12, 20)))
        body = self._wrap("body", body) if self._chance(0.3) else body
        trailer = self._some(
            self._sharing, self._comments, self._footer, self._sidebar, chance=0.12
        )
        article_html = title + body + trailer
        return (
            article_html if self._chance(0.05) else self._wrap("article", article_html)
        )
