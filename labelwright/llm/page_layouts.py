"""Data augmentation for the block labeller: render corpus paragraphs in random page layouts.

Training on pages with explicit article markup generalises poorly to pages without it. These layouts surround known
article text with menus, notices, adverts, forms, sidebars and comments, using semantic tags, descriptive class names
or no hints. Real markup can be misleading, so the same names also appear on article wrappers and sections.
"""

import html
import random
import string
from collections.abc import Sequence

PARAGRAPH_CHARACTERS = 1000

# Keywords in class, id and role attributes that identify article content and boilerplate.
ARTICLE_WORDS = "article content entry main post story".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion foot footer header login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget"
).split()
ADVERT_WORDS = "ad ads advert advertisement promo sponsored".split()
COMMENT_WORDS = "comment comments discussion replies reply".split()

# Common boilerplate text.
BOILERPLATE_TEXTS = (
    "We use cookies to improve your experience. By continuing you accept our cookie policy.",
    "Subscribe to our newsletter",
    "Sign in or create an account",
    "Share this article",
    "Advertisement",
    "Sponsored: buy now and save",
    "©",
    "© Copyright. All rights reserved.",
    "Privacy policy · Terms of use · Contact us",
)
COMMENT_HEADINGS = ("Comments", "3 comments", "Reader comments", "Leave a reply")


class SyntheticPageGenerator:
    """Generates one page at a time from ``paragraphs``, truncated to keep pages small for any corpus."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self.rng = rng
        self.style = ""
        self.hint_share = 0.0
        excerpts = [paragraph[:PARAGRAPH_CHARACTERS] for paragraph in paragraphs]
        self.paragraphs = excerpts or [
            " ".join(self._name() for _ in range(count)) for count in range(5, 90)
        ]

    def page(self) -> tuple[str, set[str]]:
        """Generate a page and return its HTML and the texts of its article blocks."""
        rng = self.rng
        self.style = rng.choices(["article", "main", "names", "bare"], [4, 2, 3, 2])[0]
        self.hint_share = {"article": rng.choice([0.3, 1.0]), "bare": 0.0}.get(
            self.style, 1.0
        )
        article, texts = self._article()
        body = article + self._some(
            self._comments, self._form, self._advert, self._sidebar, self._menu
        )
        if self.style in ("article", "names") and rng.random() < 0.5:
            body = self._holder("main", body)
        prefix = self._some(
            self._notice,
            self._masthead,
            self._menu,
            self._advert,
            self._sidebar,
            self._stray_text,
        )
        body = self._wrapped(
            f"{prefix}{self._wrapped(body)}{self._some(self._stray_text, self._footer, self._notice)}"
        )
        return rng.choice([body, f"<html><body>{body}</body></html>"]), texts

    def _wrapped(self, content: str) -> str:
        """Nest ``content`` in up to two wrapper elements whose class names carry no signal."""
        for _ in range(self.rng.choice([0, 0, 1, 1, 2])):
            tag = self.rng.choices(["div", "section", "form"], [8, 1, 1])[0]
            content = f'<{tag} class="{self._some(self._name, self._misleading_name)}">{content}</{tag}>'
        return content

    def _misleading_name(self, keywords: Sequence[str] = BOILERPLATE_WORDS) -> str:
        return f" {self.rng.choice(keywords)}-{self.rng.choice([self._name(), self._name(), *ARTICLE_WORDS[1:3]])}"

    def _article(self) -> tuple[str, set[str]]:
        rng, texts = self.rng, set()

        def build_block(tag: str, max_words: int | None = None) -> str:
            texts.add(text := self._text(max_words))
            first, space, rest = html.escape(text).partition(" ")
            first = (
                f'<a href="/">{first}</a>' if rest and rng.random() < 0.15 else first
            )
            return f"<{tag}>{first}{space}{rest}</{tag}>"

        def build_section() -> str:
            topics = sorted(set(BOILERPLATE_WORDS) - {*ADVERT_WORDS, *COMMENT_WORDS})
            name = self._some(self._name, lambda: self._misleading_name(topics))
            heading = (
                build_block(rng.choice(["h2", "h3"]), 7) if rng.random() < 0.6 else ""
            )
            return f'<section id="{name}">{heading}{"".join(build_block("p") for _ in range(rng.randint(1, 3)))}</section>'

        paragraph_tag = rng.choice(["p", "p", "p", "div"])
        builders = [
            lambda: build_block(paragraph_tag),
            lambda: build_block(rng.choice(["h2", "h3", paragraph_tag]), 7),
            lambda: build_block(rng.choice(["blockquote", "pre", "figcaption", "dd"])),
            lambda: "<{0}>{1}{2}</{0}>".format(
                rng.choice(["ul", "ol"]), build_block("li", 15), build_block("li", 15)
            ),
            lambda: f"<table><tr>{build_block('th', 3)}{build_block('td', 6)}</tr></table>",
            build_section,
            lambda: "" if self.hint_share < 1 else rng.choice(boilerplate_builders)(),
        ]
        boilerplate_builders = [
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._menu,
            self._notice,
            self._hidden,
        ]
        title = build_block("h1", 10) if rng.random() < 0.85 else ""
        title = (
            f"<header>{title}</header>"
            if self.style == "article" and rng.random() < 0.25
            else title
        )
        body = build_block(paragraph_tag) if rng.random() < 0.95 else ""
        body += "".join(
            build()
            for build in rng.choices(
                builders, [12, 3, 1, 2, 1, 3, 3], k=int(rng.expovariate(1 / 5))
            )
        )
        if rng.random() < 0.2:
            body = f'<div class="{self._name()} {self._some(lambda: rng.choice(ARTICLE_WORDS))}">{body}</div>'
        comments = (
            self._comments() if self.style != "bare" and rng.random() < 0.45 else ""
        )
        container = self._holder(self.style, title + body + comments)
        return (container if rng.random() < 0.7 else self._wrapped(container)), texts

    def _stray_text(self) -> str:
        """Optionally generate boilerplate identifiable only by its position outside a marked-up article."""
        return (
            self._some(lambda: self._line("p"))
            if self.style in ("article", "main")
            else ""
        )

    def _hidden(self) -> str:
        return f"<div hidden>{self._line('p')}</div>"

    def _menu(self) -> str:
        return self._box(
            "nav", ["menu", "nav", "navigation", "breadcrumb"], self._links(2)
        )

    def _masthead(self) -> str:
        title = self._line(self.rng.choice(["h1", "div", "p"]), 5)
        menu = self._menu() if self.style == "bare" else self._some(self._menu)
        return self._box("header", ["header", "masthead", "banner"], title + menu)

    def _notice(self) -> str:
        class_name = (
            self.rng.choice(BOILERPLATE_WORDS)
            if self.rng.random() < self.hint_share
            else ""
        )
        return (
            f'<div class="{class_name} {self._some(self._name)}">{self._stock()}</div>'
        )

    def _advert(self) -> str:
        return self._box(
            None,
            ADVERT_WORDS,
            self._line(self.rng.choice(["span", "p"]), 40, self.style == "bare"),
        )

    def _sidebar(self) -> str:
        content = (
            self._links(8)
            if self.style == "bare"
            else self._line("p") + self._some(lambda: self._links(8))
        )
        return self._box(
            "aside",
            ["sidebar", "related", "widget"],
            self._some(lambda: self._line("h3", 3)) + content,
        )

    def _form(self) -> str:
        prompt = self._some(lambda: self._line("p", 40), lambda: self._line("label", 4))
        return f"<form>{prompt}<input>{self._line('button', 2)}</form>"

    def _comments(self) -> str:
        """Generate a comment thread identifiable by its id and class names, heading, authors or structure alone."""
        rng = self.rng
        structure = rng.choices(
            ["div", "div div", "div article", "section article", "ol li"],
            [4, 3, 1, 1, 1],
        )[0]
        outer_tag, _, inner_tag = structure.partition(" ")
        names = [
            (
                rng.choice(COMMENT_WORDS)
                if rng.random() < 0.5 * self.hint_share
                else self._name()
            )
            for _ in range(2)
        ]
        author_tag = rng.choice(["div", "p", "h4", "footer", "b", "", "", ""])
        is_linked = rng.random() < 0.5
        thread = ""
        for _ in range(rng.randint(1, 4)):
            post = (
                self._line(author_tag, 2, is_linked) if author_tag else ""
            ) + self._line("p", 60)
            thread += (
                f'<{inner_tag} class="{names[1] * is_linked}">{post}</{inner_tag}>'
                if inner_tag
                else post
            )
        has_heading = self.style == "bare" or rng.random() < 0.5
        heading = (
            "<{0}>{1}</{0}>".format(
                rng.choice(["h2", "h3"]), rng.choice(COMMENT_HEADINGS)
            )
            * has_heading
        )
        if inner_tag == "article" and self.style == "article" and rng.random() < 0.4:
            return thread
        outer_tag = (
            "section"
            if names[0] in COMMENT_WORDS and outer_tag == "div" and rng.random() < 0.4
            else outer_tag
        )
        return f'<{outer_tag} id="{names[0]}">{heading}{thread}</{outer_tag}>'

    def _footer(self) -> str:
        links = self._some(lambda: self._links(2))
        return self._box(
            "footer",
            ["footer", "copyright"],
            links + (self._line("div", 12) if links else self._stock()),
        )

    def _holder(self, tag: str, content: str) -> str:
        """Wrap article content in a container element for the current page style."""
        if self.style in ("article", "main"):
            return f'<{tag} class="{self._some(self._name, self._misleading_name)}">{content}</{tag}>'
        return self._named(
            self.rng.choice(ARTICLE_WORDS) if self.style == "names" else "", content
        )

    def _box(self, tag: str | None, class_names: Sequence[str], content: str) -> str:
        """Wrap boilerplate in an element that may identify it with a semantic ``tag`` or one of ``class_names``."""
        if self.rng.random() >= self.hint_share:
            return self._named("", content)
        if tag and self.style != "names" and self.rng.random() < 0.8:
            return f"<{tag}>{content}</{tag}>"
        return self._named(self.rng.choice(class_names), content)

    def _named(self, class_name: str, content: str) -> str:
        tag = self.rng.choice(["div", "div", "div", "section", "td"])
        element = (
            f'<{tag} class="{class_name} {self._some(self._name)}">{content}</{tag}>'
        )
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _links(self, max_words: int) -> str:
        outer_tag, inner_tag = self.rng.choice(
            [("ul", "li"), ("ul", "li"), ("div", "span"), ("div", "p")]
        )
        links = " ".join(
            self._line(inner_tag, max_words, linked=True)
            for _ in range(self.rng.randint(1, 6))
        )
        return f"<{outer_tag}>{links}</{outer_tag}>"

    def _stock(self) -> str:
        if self.style != "bare" and self.rng.random() < 0.5:
            return self._line("p", 30)
        line = f"{self.rng.choice(BOILERPLATE_TEXTS)} {self._some(lambda: html.escape(self._text(8)))}"
        return "<{0}>{1}</{0}>".format(self.rng.choice(["p", "span"]), line)

    def _line(
        self, tag: str, max_words: int | None = None, linked: bool = False
    ) -> str:
        # Prepend a random word so boilerplate is not mislabelled for having the same text as an article block.
        text = html.escape(f"{self._name()} {self._text(max_words)}")
        return (
            f'<{tag}><a href="/">{text}</a></{tag}>'
            if linked
            else f"<{tag}>{text}</{tag}>"
        )

    def _text(self, max_words: int | None) -> str:
        return " ".join(
            self.rng.choice(self.paragraphs).split()[
                : max_words and self.rng.randint(1, max_words)
            ]
        )

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self.rng.random() < 0.45)

    def _name(self) -> str:
        return "".join(
            self.rng.choices(string.ascii_lowercase, k=self.rng.randint(5, 8))
        )
