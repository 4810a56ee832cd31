"""Split an HTML page into leaf blocks (text between block-level tags) and extract their features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend "
    "li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Elements whose content is never rendered as page text.
_NON_RENDERED_TAGS = "iframe noscript script style svg template textarea title".split()
# Maps a start tag to the open elements it implicitly closes (in addition to <p>), innermost first.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Landmarks identify the purpose of a page region; the other containers only group blocks.
_LANDMARK_TAGS = frozenset(
    "article aside button dialog footer form main menu nav".split()
)
_LANDMARK_FEATURES = frozenset(
    f"{kind}:{tag}" for kind in ("in", "near") for tag in _LANDMARK_TAGS
)
_CONTAINER_TAGS = _LANDMARK_TAGS | {"div", "section", "td"}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_INVALID_CHAR_REF_PATTERN = re.compile(
    r"&#[0-9]{100,};?"
)  # too many digits for Python to convert
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]{2,}(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"hidden=|aria-hidden=.?true|style=.*display:\s*none", re.DOTALL
)

# Keywords typical of notices, ads, footers and comment headings. They are a weak signal in long
# text, so there only the first character is checked, for a copyright sign.
_BOILERPLATE_PATTERN = re.compile(
    "©|advertis|comment|cookie|newsletter|privacy|related|repl[iy]|rights reserved|share|sponsor"
    "|subscri"
)
_MAX_BOILERPLATE_CHARS = 160

Features = tuple[str, ...]
FeaturePredicate = Callable[[str], bool]


class Block(NamedTuple):
    """A text block with its ancestor features (``ancestry``) and its own features (``traits``).

    ``same_container`` is true if it shares a container with the previous block.
    """

    text: str
    ancestry: Features
    traits: Features
    same_container: bool


class _Element(NamedTuple):
    tag: str
    ancestry: Features
    container: int


class _Leaf(NamedTuple):
    text: str
    linked_chars: int
    parent: _Element


def extract_leaf_blocks(
    html: str, is_known: FeaturePredicate | None = None
) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace normalized.

    Each block inherits features from all its ancestors. If ``is_known`` is given, only landmark
    features and those known to the model are kept, which bounds the block's size without changing
    its score.
    """
    leaves = _parse_leaves(html, is_known)
    prose_chars: Counter[int] = Counter()
    for text, linked_chars, parent in leaves:
        prose_chars[parent.container] += max(len(text) - linked_chars, 0)
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    has_article = any("near:article" in leaf.parent.ancestry for leaf in leaves)

    blocks = []
    previous_container = None
    heading_keyword = None
    past_title = False
    for text, linked_chars, (tag, ancestry, container) in leaves:
        match = _BOILERPLATE_PATTERN.search(
            text.lower() if len(text) <= _MAX_BOILERPLATE_CHARS else text[0]
        )
        boilerplate_keyword = match[0] if match else None
        if tag in _HEADING_TAGS:
            heading_keyword = (
                boilerplate_keyword if tag != "h1" and text.count(" ") < 3 else None
            )
            past_title |= tag == "h1"
        block_features = _format_block_features(
            min(len(text).bit_length(), 10),
            min(4 * linked_chars // len(text), 3),
            text[-1] in ".!?",
            3 * prose_chars[container] // max_prose_chars,
            has_article and "in:article" not in ancestry,
            past_title,
            boilerplate_keyword,
            heading_keyword,
        )
        blocks.append(
            Block(text, ancestry, block_features, container == previous_container)
        )
        previous_container = container
    return blocks


@lru_cache(maxsize=1 << 14)
def _format_block_features(*values: object) -> Features:
    names = (
        "length",
        "links",
        "sentence",
        "prose",
        "beside",
        "past_title",
        "word",
        "heading",
    )
    return tuple(f"{name}:{value}" for name, value in zip(names, values))


def _parse_leaves(html: str, is_known: FeaturePredicate | None) -> list[_Leaf]:
    """Parse leaf blocks in one pass, tolerating missing and unmatched end tags as browsers do."""
    leaves = []
    parts = []
    linked_chars = 0
    in_link = False
    stack = [_Element("", (), 0)]
    open_tags = Counter()
    position = 0
    while True:
        match = _MARKUP_PATTERN.search(html, position)
        if text := html[position : match.start() if match else None]:
            parts.append(
                unescape(_INVALID_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if in_link:
                linked_chars += len(parts[-1].strip())
        closing, tag, attributes = match.groups("") if match else ("/", "html", "")
        tag = tag.lower()
        if parts and tag in _BLOCK_TAGS:
            if text := _normalize_whitespace("".join(parts)):
                leaves.append(_Leaf(text, linked_chars, stack[-1]))
            parts, linked_chars = [], 0
        if not match:
            return leaves
        position = match.end()

        if tag not in _BLOCK_TAGS or tag in ("body", "hr", "html"):
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                parts.append(" ")
            elif (
                tag in _END_TAG_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
        elif not closing:
            for tag_to_close in ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ())):
                if stack[-1].tag == tag_to_close:
                    open_tags[stack.pop().tag] -= 1
            container = position if tag in _CONTAINER_TAGS else stack[-1].container
            names = _attribute_features(attributes) if attributes else ()
            ancestry = _ancestor_features(stack[-1].ancestry, tag, names, is_known)
            stack.append(_Element(tag, ancestry, container))
            open_tags[tag] += 1
        elif depth := open_tags[tag]:
            while open_tags[tag] == depth:
                open_tags[stack.pop().tag] -= 1


def _normalize_whitespace(text: str) -> str:
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _attribute_features(attributes: str) -> Features:
    """Return the tokens in an element's class, id and role, plus ``hidden`` if it is hidden."""
    names = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            names += (
                part.lower().removesuffix("s")
                for part in _NAME_PART_PATTERN.findall(value)
            )
        elif _HIDDEN_PATTERN.match(f"{name}={value}".lower()):
            names.append("hidden")
    return tuple(dict.fromkeys(names))


@lru_cache(maxsize=1 << 14)
def _ancestor_features(
    above: Features, tag: str, names: Features, is_known: FeaturePredicate | None
) -> Features:
    """Build an element's ancestor features from those of its parent (``above``).

    ``tag:`` is the element's own tag, ``in:`` covers all enclosing tags and attribute tokens, and
    ``near:`` covers the closest element that has attribute tokens or a landmark tag.
    """
    descriptors = (*names, tag) if tag in _LANDMARK_TAGS else names
    inherited_prefixes = ("in:",) if descriptors else ("in:", "near:")
    features = [feature for feature in above if feature.startswith(inherited_prefixes)]
    features += [f"in:{name}" for name in (tag, *names)]
    features += [*(f"near:{name}" for name in descriptors), f"tag:{tag}"]
    if is_known:
        features = [
            feature
            for feature in features
            if feature in _LANDMARK_FEATURES or is_known(feature)
        ]
    return tuple(dict.fromkeys(features))
