"""Synthetic annotated pages in common layouts, for training an extractor when no hand-annotated pages exist.

The text is filler: the extractor uses only structure, attribute tokens and text length.
"""

import random

from wardhouse.llm.dom import TOKEN_FAMILIES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "foot": "footer",
    "side": "aside",
}
_MAIN = ' data-main="1"'
_NOT_MAIN = ' data-main="0"'


def annotated_page(seed: int) -> str:
    """Generate a random page whose main content is marked with `data-main`."""
    return _Layout(int(seed)).page()


class _Layout(random.Random):
    """Random page generator that identifies sections with semantic tags, attributes, or almost no markup hints."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._naming = self.choice(["tags", "tags", "attributes", "attributes", "none"])
        self._wordiness = self.choice([1, 3, 15, 40, 40, 120])
        self._clutter_scale = self.choice([0, 0.4, 1, 1])
        self._has_article = self.random() < 0.96

    def page(self) -> str:
        if self.random() < 0.03:
            return self._wrap(
                "body" + _MAIN,
                self._words(self._wordiness) + "".join(self._some("menu", "foot")),
            )
        top = self._some(
            "masthead", "menu", "menu", "notice", "advert", "form", "unnamed"
        )
        middle = [
            self._article() if self._has_article else "",
            *self._some("comments", "advert", "tools", "unnamed"),
        ]
        middle.insert(
            self.choice([0, 1, len(middle)]), "".join(self._some("side", "menu"))
        )
        wrapper_tag = self.choice(
            ["", "", "div", 'div class="content sidebar-left"', 'div id="main"', "main"]
        )
        body = self._wrap(
            wrapper_tag if self._naming != "none" else "div", "".join(middle)
        )
        html = "".join(
            [
                *top,
                body,
                *self._some("foot", "foot", "notice", "form", "advert", "unnamed"),
            ]
        )
        for _ in range(self.choice([0, 0, 1, 3])):
            html = self._wrap(
                self.choice(["div"] * 8 + ["form", 'div class="layout-sidebar"']), html
            )
        return html

    def _article(self) -> str:
        blocks = [self._block() for _ in range(self.choice([1, 1, 2, 4, 12]))]
        for boilerplate in self._some(
            "advert", "side", "tools", "notice", "form", "menu", "hidden", chance=0.12
        ):
            blocks.insert(self.randint(0, len(blocks)), boilerplate)
        body = self._wrap(
            self.choice(["", "", "", "div", "section", self._named("content")]),
            "".join(blocks),
        )
        heading = self.choice(["h1", "h1", "h2"]) + self.choice(
            ["", "", "", ' class="post-header"', ' id="header"']
        )
        title = self._wrap(heading, self._words(7)) if self.random() < 0.85 else ""
        if title and self._naming != "none" and self.random() < 0.3:
            byline = f"<p{_NOT_MAIN}>{self._words(4)}</p>" * self.randint(0, 1)
            title = self._wrap(
                self.choice(["header", 'div class="entry-header"']), title + byline
            )
        post_tag = f'article class="post on-{self.choice(" ".join(TOKEN_FAMILIES.values()).split())}"'
        tag_by_style = {
            "tags": self.choice(["article"] * 3 + [post_tag, "main"]),
            "attributes": self._named("content"),
        }
        start_tag = tag_by_style.get(
            self._naming, self.choice(["div", "td", "section"])
        )
        trailing_blocks = self._some(
            "comments", "foot", chance=0.15 * (self._naming != "none")
        )
        if self._naming == "none" and self.random() < 0.4:
            return "".join(
                self._wrap("p" + _MAIN, self._words(self._wordiness)) for _ in blocks
            )
        return self._wrap(start_tag + _MAIN, "".join([title, body, *trailing_blocks]))

    def _block(self) -> str:
        words = self._words(self._wordiness)
        items = [self._words(6) for _ in range(self.randint(2, 4))]
        choices = [
            *[f"<p>{words}</p>"] * 12,
            *[f'<p>{words} <a href="#">{self._words(2)}</a> {words}</p>'] * 2,
            f'<p>{words}<span class="ad"{_NOT_MAIN}>{self._words(4)}</span> {words}</p>',
            f'<p>{self.choice(["", self._words(3)])} <a href="#">{self._words(4)}</a></p><p>{words}</p>',
            f'<h2 class="{self.choice(["", "", "section-header"])}">{self._words(4)}</h2><p>{words}</p>',
            f"<section><h3>{self._words(4)}</h3><p>{words}</p></section>",
            *[
                self._wrap(
                    f'section id="{self._phrase()}"',
                    f"<h2>{self._words(3)}</h2><p>{words}</p>",
                )
            ]
            * 2,
            self._wrap(f'section id="{self._phrase()}"', f"<p>{words}</p>"),
            f'<h2 id="{self._phrase()}">{self._words(3)}</h2><p>{words}</p>',
            self._wrap(
                f'section id="{self._disguised("side")}"',
                f"<h2>{self._words(1)}</h2><p>{words}</p>",
            ),
            f"<div>{words}</div>",
            f"{words}<br>{words}",
            f"<blockquote><p>{words}</p></blockquote>",
            f"<pre>{words}</pre>",
            f"<figure><figcaption>{self._words(8)}</figcaption></figure>",
            f"<ul><li>{'<li>'.join(items)}</ul>",
            f"<table><tr><td>{'<td>'.join(items)}<tr><td>{'<td>'.join(items)}</table>",
        ]
        return self.choice(choices)

    def _some(self, *kinds: str, chance: float = 0.4) -> list[str]:
        # Text with no identifying tag or class counts as boilerplate only next to an article that has one.
        eligible = [
            kind
            for kind in kinds
            if kind != "unnamed" or self._has_article and self._naming != "none"
        ]
        blocks = [
            self._clutter(kind)
            for kind in eligible
            if self.random() < chance * self._clutter_scale
        ]
        self.shuffle(blocks)
        return blocks

    def _clutter(self, kind: str) -> str:
        links = [
            f'<a href="#">{self._words(self.choice([1, 1, 6]))}</a>'
            for _ in range(self.randint(2, 7))
        ]
        link_list = self.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )
        prose = self._wrap(
            self.choice(["", "p"]), self._words(self.choice([6, 15, 60]))
        )
        if kind == "form":
            return f"<form{_NOT_MAIN}>{prose}<label>{self._words(2)}</label><button>{self._words(1)}</button></form>"
        if kind == "hidden":
            return self._wrap(
                f"{self.choice(['div', 'p'])} hidden{_NOT_MAIN}", self._words(20)
            )
        if self._naming == "none" and kind in _SEMANTIC_TAGS:
            return self._wrap(self.choice(["div", "td"]) + _NOT_MAIN, link_list)
        heading = self._wrap(
            "h1" if kind == "masthead" else "h3", self._words(2)
        ) * self.randint(0, 1)
        inner_html = heading + self.choice([prose, prose, link_list, prose + link_list])
        if kind == "comments":
            comment_tag = self.choice(
                [
                    "article",
                    "div",
                    "li",
                    'div class="comment-body"',
                    'div class="text"',
                    "",
                ]
            )
            inner_html = heading + "".join(
                self._wrap(comment_tag, f"<p>{self._words(50)}</p>") for _ in links[1:]
            )
        semantic_tag = (
            _SEMANTIC_TAGS.get(kind)
            if self._naming == "tags" and self.random() < 0.8
            else None
        )
        start_tag = semantic_tag or (
            'div class="box"' if kind == "unnamed" else self._named(kind)
        )
        if kind == "comments" and self._naming != "none" and self.random() < 0.15:
            start_tag = f'section id="{self._phrase()}"'
        if not semantic_tag and "<" not in inner_html and self.random() < 0.3:
            start_tag = f"p {start_tag.split(' ', 1)[1]}"
        return self._wrap(start_tag + _NOT_MAIN, inner_html)

    def _named(self, family: str) -> str:
        class_name = self.choice(TOKEN_FAMILIES[family].split()) + self.choice(
            ["", "", "", "-box", "-content"]
        )
        if family != "content" and self.random() < 0.15:
            return f'div class="{self._disguised(family)}"'
        return f'{self.choice(["div", "div", "section"])} class="{class_name}"'

    def _disguised(self, family: str) -> str:
        """Build an out-of-vocabulary name by concatenating a known token with a filler word."""
        return self.choice(TOKEN_FAMILIES[family].split()) + "lorem"

    def _phrase(self) -> str:
        """Build a heading slug that happens to contain a token that usually indicates boilerplate."""
        return "-".join(
            self.sample(
                [self.choice(" ".join(TOKEN_FAMILIES.values()).split()), "lorem"], 2
            )
        )

    def _words(self, median_count: int) -> str:
        return " ".join(
            ["lorem"] * max(1, round(median_count * self.lognormvariate(0, 0.8)))
        )

    @staticmethod
    def _wrap(start_tag: str, inner_html: str) -> str:
        return (
            f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
            if start_tag
            else inner_html
        )
