"""Parse HTML into trees of block and text nodes and extract per-node features. Tolerates malformed markup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from html import unescape

import numpy as np

# Node categories by tag; each category is one feature.
_TAG_KINDS = {
    "text": "#text",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol li dl dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption details summary",
    "box": "div section center address fieldset",
    "article": "article",
    "main": "main",
    "frame": "nav aside footer menu dialog",
    "header": "header",
    "form": "form",
    "control": "button select option label legend",
}
# Families of tokens in class, id and role attributes; each family is one feature.
TOKEN_FAMILIES = {
    "content": "article content entry main post story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar skip",
    "masthead": "header masthead banner logo",
    "foot": "footer foot copyright legal contentinfo colophon",
    "side": "sidebar side aside widget related recommended trending popular rail complementary",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion",
    "comments": "comment comments reply replies respond discussion disqus",
    "tools": "share sharing social newsletter subscribe signup login search byline tags",
}
# Additional cues: a hidden element, a fuzzy match to a boilerplate token, a boilerplate token within an otherwise
# unknown name (e.g. an id generated from a heading), the section tag, and a non-block tag.
_OTHER_CUES = ("hidden", "lookalike", "phrase", "section", "inline")
CUES = {
    name: 1 << index
    for index, name in enumerate([*_TAG_KINDS, *TOKEN_FAMILIES, *_OTHER_CUES])
}
_ARTICLE_TAGS = CUES["article"] | CUES["main"]
_TITLED = CUES["section"] | CUES["heading"] | CUES["title"]
_CONTENT = _ARTICLE_TAGS | CUES["content"]
_BOILERPLATE = (
    sum(
        CUES[name]
        for name in [*TOKEN_FAMILIES, "frame", "header", "form", "control", "hidden"]
    )
    & ~_CONTENT
)
_BOILERPLATE |= CUES["lookalike"]
# Label bits, not features: annotated pages mark main content with data-main="1" and exclude it with "0".
_MARKED = 1 << len(CUES)
_UNMARKED = 2 << len(CUES)

_BLOCK_CUES = {
    tag: CUES[kind] for kind, tags in _TAG_KINDS.items() for tag in tags.split()
}
_BLOCK_CUES["section"] |= CUES["section"]
_TOKEN_CUES = {
    token: CUES[family]
    for family, tokens in TOKEN_FAMILIES.items()
    for token in tokens.split()
}
# Minimum fraction of a known token's character n-grams that an unknown token must contain for a fuzzy match.
_SIMILARITY_THRESHOLD = 2 / 3
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes. In addition, any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?:(?<!<script)[^<>]*/>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
        |[!?][^>]*>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Modifier classes, which describe an element's contents or topic rather than its role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_is_invisible = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
).search


def _char_trigrams(token: str) -> set[str]:
    """Return the character trigrams of a token prefixed with a start marker."""
    return {f"^{token}"[start : start + 3] for start in range(len(token) - 1)}


_BOILERPLATE_TRIGRAMS = [
    _char_trigrams(token) for token, cue in _TOKEN_CUES.items() if cue & _BOILERPLATE
]


def _token_cues(token: str) -> int:
    """Return a token's family cue. Unknown tokens, e.g. compound or foreign words, are fuzzy-matched to boilerplate."""
    if token in _TOKEN_CUES:
        return _TOKEN_CUES[token]
    trigrams = _char_trigrams(token)
    return CUES["lookalike"] * any(
        len(trigrams & known) >= _SIMILARITY_THRESHOLD * len(known)
        for known in _BOILERPLATE_TRIGRAMS
    )


def _attribute_cues(attributes: str, is_titled: bool = False) -> int:
    """Return the cue bitmask for an element's attributes. If `is_titled`, its id may just be a slug of its title."""
    cues = 0
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if name in ("class", "id", "role", "itemprop"):
            token_cues = {
                _token_cues(token.lower())
                for token in _TOKEN.findall(_MODIFIER.sub("", value))
            }
            is_phrase = (
                is_titled
                and name == "id"
                and 0 in token_cues
                and sum(token_cues) & _BOILERPLATE
            )
            cues |= CUES["phrase"] if is_phrase else sum(token_cues)
        elif (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and _is_invisible(value)
        ):
            cues |= CUES["hidden"]
        elif name == "data-main":
            cues |= _MARKED if value == "1" else _UNMARKED
    return cues


class DomForest:
    """DOM nodes for a batch of pages in document order: one root per page, its block elements, and text leaves.

    Inline elements are merged into the surrounding text unless their attributes mark them as boilerplate.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.parents: list[int] = []
        self.texts: list[str] = []
        self._cues: list[int] = []
        self._link_chars: list[int] = []
        self._attribute_cues = cache(_attribute_cues)
        self.roots = [self._read(page) for page in pages]

    def _add(self, parent: int, cues: int, text: str = "", link_chars: int = 0) -> int:
        self.parents.append(parent)
        self._cues.append(cues)
        self.texts.append(text)
        self._link_chars.append(link_chars)
        return len(self.parents) - 1

    def _read(self, page: str) -> int:
        root = self._add(len(self.parents), 0)
        tag_stack = [""]
        node_stack = [root]
        open_counts = defaultdict(int)
        text_buffer = []
        link_chars = 0
        link_depth = 0
        svg_depth = 0
        in_code = False
        parts = _MARKUP.split(page) + [None, "", "hr", ""]
        for text, is_end_tag, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not svg_depth:
                text_buffer.append(unescape(text))
                link_chars += len(text) if link_depth else 0
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "svg" and not attributes.endswith("/"):
                svg_depth = max(svg_depth - 1, 0) if is_end_tag else svg_depth + 1
            # A block tag implicitly closes any unclosed SVG element.
            svg_depth *= tag not in _BLOCK_CUES
            if svg_depth and tag != "hr":
                continue
            if tag == "br":
                text_buffer.append(" ")
            elif tag == "a":
                link_depth = 0 if is_end_tag else len(tag_stack)
            elif tag == "body":
                self._cues[root] |= _attribute_cues(attributes) & _MARKED
            block_cues = _BLOCK_CUES.get(tag, 0)
            in_code = not is_end_tag if tag == "code" else in_code and not block_cues
            # Inside code, class names are only used for syntax highlighting.
            use_attributes = (
                attributes
                and tag not in _VOID_TAGS
                and (block_cues or not (in_code or open_counts["pre"]))
            )
            attribute_cues = (
                self._attribute_cues(attributes, bool(block_cues & _TITLED))
                if use_attributes
                else 0
            )
            cues = (block_cues or CUES["inline"]) | attribute_cues
            if not (
                block_cues or cues & _BOILERPLATE or open_counts[tag] or tag == "hr"
            ):
                continue
            if (buffered_text := "".join(text_buffer)).strip():
                self._add(node_stack[-1], CUES["text"], buffered_text, link_chars)
                buffered_text = ""
            text_buffer = [" "] if block_cues or buffered_text or tag == "hr" else []
            link_chars = 0
            depth = len(tag_stack)
            if is_end_tag and open_counts[tag]:
                while tag_stack[depth := depth - 1] != tag:
                    pass
            elif block_cues and not is_end_tag:
                while tag_stack[depth - 1] == "p" or tag_stack[
                    depth - 1
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    depth -= 1
            while len(tag_stack) > depth:
                open_counts[tag_stack.pop()] -= 1
                node_stack.pop()
            if link_depth > depth:
                link_depth = 0
            if not is_end_tag and tag != "hr":
                node_stack.append(self._add(node_stack[-1], cues))
                tag_stack.append(tag)
                open_counts[tag] += 1
        return root

    def features(self) -> np.ndarray:
        """Build a features-by-nodes matrix: own and inherited cues, subtree densities, depth and sibling statistics."""
        parents = np.array(self.parents)
        cues = np.array(self._cues)
        num_nodes = len(self.parents)
        index, (depth, inherited, nearest), stops = (
            np.arange(num_nodes),
            self._lineage(),
            self._subtree_stops(),
        )
        page_roots = np.repeat(self.roots, np.diff(self.roots, append=num_nodes))

        def prefix_sum(values: np.ndarray) -> np.ndarray:
            return np.append(0, values.cumsum())

        def sum_subtrees(values: np.ndarray) -> np.ndarray:
            sums = prefix_sum(values)
            return sums[stops] - sums[:-1]

        def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        node_chars = np.array([len(text.strip()) for text in self.texts])
        node_link_chars = np.minimum(self._link_chars, node_chars)
        chars = sum_subtrees(node_chars)
        link_chars = sum_subtrees(node_link_chars)
        prose_chars = sum_subtrees(
            (node_chars - node_link_chars) * (nearest & _BOILERPLATE == 0)
        )
        siblings = np.bincount(parents, depth > 0, num_nodes)[parents]
        paragraph_siblings = np.bincount(
            parents, cues & CUES["paragraph"] > 0, num_nodes
        )[parents]
        is_title = cues & CUES["title"] > 0
        landmarks = [
            sum_subtrees(flags) > 0
            for flags in (is_title, cues & CUES["article"] > 0, cues & _CONTENT > 0)
        ]
        densities = [
            np.log1p(chars),
            ratio(link_chars, chars),
            ratio(prose_chars, chars),
            ratio(prose_chars, prose_chars[page_roots]),
        ]
        columns = [
            *(mask & cue > 0 for mask in (cues, inherited) for cue in CUES.values()),
            *(
                mask & kind > 0
                for mask in (inherited, nearest)
                for kind in (_CONTENT, _BOILERPLATE)
            ),
            *(
                values[node]
                for values in landmarks
                for node in (index, parents, parents[parents], page_roots)
            ),
            *(
                values[node]
                for values in densities
                for node in (index, parents, parents[parents])
            ),
            ratio(chars, stops - index),
            ratio(chars, chars[parents]),
            ratio(chars * siblings, chars[parents]),
            ratio(
                prefix_sum(node_chars)[index] - prefix_sum(node_chars)[page_roots],
                chars[page_roots],
            ),
            prefix_sum(is_title)[index + 1] > prefix_sum(is_title)[page_roots],
            depth,
            siblings,
            ratio(paragraph_siblings, siblings),
            (index + 1 < stops) & (np.roll(cues, -1) & CUES["heading"] > 0),
        ]
        return np.array(columns, np.float32)

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains text annotated as main content."""
        is_main = [False] * len(self.parents)
        for node, (parent, cues) in enumerate(zip(self.parents, self._cues)):
            is_main[node] = (
                bool(cues & _MARKED) or is_main[parent] and not cues & _UNMARKED
            )
        main_text_cumsum = np.append(
            0, np.cumsum(np.array(is_main) & (np.array(self._cues) == CUES["text"]))
        )
        return main_text_cumsum[self._subtree_stops()] > main_text_cumsum[:-1]

    def _lineage(self) -> np.ndarray:
        """Return each node's depth, all cues on its path to the root, and the nearest content or boilerplate cues."""
        depth = [0] * len(self.parents)
        inherited = list(self._cues)
        nearest = list(self._cues)
        for node, parent in enumerate(self.parents):
            if parent != node:
                depth[node] = depth[parent] + 1
                inherited[node] |= inherited[parent]
                node_cues = nearest[node]
                nearest[node] = (
                    node_cues & _ARTICLE_TAGS
                    or node_cues & (_CONTENT | _BOILERPLATE)
                    or nearest[parent]
                )
        return np.array([depth, inherited, nearest])

    def _subtree_stops(self) -> np.ndarray:
        """Return the exclusive end index of each node's subtree."""
        stops = list(range(1, len(self.parents) + 1))
        for node in reversed(range(len(stops))):
            if stops[node] > stops[parent := self.parents[node]]:
                stops[parent] = stops[node]
        return np.array(stops)
