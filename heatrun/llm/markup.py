"""Parse possibly malformed HTML into block elements and their text, in document order."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import chain
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

CONTAINER_TAGS = frozenset(
    "article aside center div fieldset footer form header main nav section table td tr".split()
)
LIST_TAGS = frozenset(("dl", "menu", "ol", "ul"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | LIST_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dt figcaption figure li p pre summary th".split()
    )
)
_WRAPPER_TAGS = CONTAINER_TAGS - {"td"} | {"root"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TRANSPARENT_TAGS = frozenset(("html", "head", "body", "thead", "tbody", "tfoot"))
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that mark page chrome (the boilerplate around an article).
_CHROME_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
CHROME_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Names containing these words describe a layout, state or topic (e.g. "has-sidebar", "tag-social") and are ignored.
_QUALIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
# Generic position and layout words. An id with any other non-chrome word (e.g. "market-share") names a topic.
_WRAPPER_WORDS = _ARTICLE_WORDS | frozenset(
    """area articles bar block bottom box buttons container content form inline left links list main page panel posts
    reader right section site slot thread top user wrap wrapper""".split()
)

_TAG_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A class, role or id, tokenized into lowercase words.
Name = tuple[str, ...]


@dataclass(slots=True)
class Node:
    """A block element, or a text block if ``tag`` is empty. Its descendants are the following nodes before ``end``.

    ``token`` is a hash of the node's path from the root and, for a text block, its text. ``chrome`` is true if the
    markup identifies it as boilerplate. ``prose`` and ``links`` count the non-link and link characters in its subtree.
    """

    tag: str
    token: int
    parent: int
    chrome: bool = False
    text: str = ""
    prose: int = 0
    links: int = 0
    end: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool = False
    in_article: bool = False
    muted: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse a page into a list of nodes, root first. Scripts, styles, comments and inline markup are stripped."""
    builder, pos = _TreeBuilder(), 0
    while match := _TAG_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _TRANSPARENT_TAGS:
            continue
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if _is_self_closing(attributes)
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        else:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node("root", 0, -1)]
        self._stack = [_OpenElement("", 0)]
        self._n_open = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._has_words = False

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].muted:
            self._pieces.append(text := _decode_entities(raw))
            self._link_chars += len(text) * self._stack[-1].in_link
            self._has_words |= not text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and _is_self_closing(attributes)
        ):
            if tag in ("br", "hr"):
                self._end_block()
            return
        # Ignore ids on or inside a heading: they are anchors generated from its text (e.g. "market-share").
        block_tag = tag if tag in _BLOCK_TAGS else self._nodes[self._stack[-1].node].tag
        classes, id_words, hidden = (
            _parse_attributes(attributes) if attributes else ((), (), False)
        )
        parent = self._stack[-1]
        id_words = () if block_tag in _HEADING_TAGS else id_words
        is_topic_id = (parent.in_article or tag == "section") and not set(
            id_words
        ) - CHROME_WORDS <= _WRAPPER_WORDS
        has_chrome_name = _has_chrome_name(
            classes if is_topic_id else (*classes, id_words)
        )
        if tag in _BLOCK_TAGS:
            self._open_block(
                tag,
                (*chain(*classes), *id_words),
                tag in _CHROME_TAGS or has_chrome_name,
                hidden,
            )
        else:
            # Never drop an inline element by name from running text, or from code, which uses classes like "comment".
            is_standalone_chrome = (
                has_chrome_name
                and block_tag in _WRAPPER_TAGS
                and not self._n_open["code"]
                and not self._has_words
            )
            muted = (
                parent.muted or hidden or tag in _CHROME_TAGS or is_standalone_chrome
            )
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.in_link or tag == "a",
                    parent.in_article,
                    muted,
                )
            )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def finish(self) -> list[Node]:
        self._end_block()
        nodes = self._nodes
        for index in range(len(nodes) - 1, -1, -1):
            node = nodes[index]
            node.end = node.end or index + 1
            if index:
                nodes[node.parent].end = nodes[node.parent].end or node.end
        _unmark_content_wrappers(nodes)
        for node in nodes[1:]:
            node.chrome |= nodes[node.parent].chrome
        for node in reversed(nodes[1:]):
            if not node.chrome:
                nodes[node.parent].prose += node.prose
                nodes[node.parent].links += node.links
        return nodes

    def _open_block(
        self, tag: str, words: tuple[str, ...], chrome: bool, hidden: bool
    ) -> None:
        self.close("p")
        while self._nodes[self._stack[-1].node].tag in _IMPLICITLY_CLOSED_TAGS.get(
            tag, ()
        ):
            self._pop()
        parent = self._stack[-1]
        if tag == "header" or "header" in words:
            chrome |= not parent.in_article and _ARTICLE_WORDS.isdisjoint(words)
        # Treat a nested article as a reader comment.
        chrome |= tag == "article" and self._n_open["article"] > 0
        path_segment = " ".join((tag, *words))
        if tag in CONTAINER_TAGS and not words:
            self._siblings[parent.node, tag] += 1
            path_segment = f"{tag} {self._siblings[parent.node, tag]}"
        in_article = (
            parent.in_article
            or tag in ("article", "main")
            or not _ARTICLE_WORDS.isdisjoint(words)
        )
        self._stack.append(
            _OpenElement(
                tag,
                len(self._nodes),
                parent.in_link,
                in_article,
                parent.muted or hidden,
            )
        )
        self._nodes.append(
            Node(tag, self._token(parent.node, f"<{path_segment}"), parent.node, chrome)
        )

    def _pop(self) -> str:
        tag = self._stack[-1].tag
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._stack.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._stack[-1].node
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    "",
                    self._token(parent, f">{text}"),
                    parent,
                    False,
                    text,
                    len(text) - link_chars,
                    link_chars,
                )
            )
        self._pieces, self._link_chars, self._has_words = [], 0, False

    def _token(self, parent: int, path_segment: str) -> int:
        return xxh3_64_intdigest(path_segment.encode(), self._nodes[parent].token) >> 1


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # Python rejects integer strings with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw))


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted value such as ``src=/scripts/``."""
    if not attributes.endswith("/"):
        return False
    return all(
        match.end() < len(attributes)
        for match in _ATTRIBUTE_PATTERN.finditer(attributes)
    )


def _parse_attributes(attributes: str) -> tuple[tuple[Name, ...], Name, bool]:
    """Return an element's tokenized classes and roles, its tokenized id, and whether it is hidden."""
    classes, id_words, hidden = [], (), False
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "role"):
            classes += map(_tokenize_name, value.split())
        elif name == "id":
            id_words = _tokenize_name(value)
        hidden |= name == "hidden" or (name, value) == ("aria-hidden", "true")
        hidden |= name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value))
    return tuple(classes), id_words, hidden


def _tokenize_name(name: str) -> Name:
    words = tuple(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", name))
    )
    return words if _QUALIFIER_WORDS.isdisjoint(words) else ()


def _has_chrome_name(names: tuple[Name, ...]) -> bool:
    """Return whether any name marks the element as chrome.

    If the element has a single-word article name such as "post", only single-word chrome names count.
    """
    is_post = any(len(name) == 1 and name[0] in _ARTICLE_WORDS for name in names)
    return any(
        not CHROME_WORDS.isdisjoint(name) and (len(name) == 1 or not is_post)
        for name in names
    )


def _unmark_content_wrappers(nodes: list[Node]) -> None:
    """Clear ``chrome`` on forms and misnamed containers that wrap ``<main>``, or an ``<h1>`` and most of the text."""
    prose_prefix_sums = [0]
    for node in nodes:
        prose_prefix_sums.append(prose_prefix_sums[-1] + node.prose)
    content_tag_by_node = {}
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        content_tag = node.tag if node.tag == "main" else content_tag_by_node.get(index)
        if content_tag and node.tag in ("article", "div", "form", "main", "section"):
            has_most_text = (
                2 * (prose_prefix_sums[node.end] - prose_prefix_sums[index])
                > prose_prefix_sums[-1]
            )
            node.chrome &= not (content_tag == "main" or has_most_text)
        if (content_tag or node.tag == "h1") and content_tag_by_node.get(
            node.parent
        ) != "main":
            content_tag_by_node[node.parent] = content_tag or "h1"
