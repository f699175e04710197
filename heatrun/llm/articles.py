"""Extract article text from web pages by locating the content slots in each host's template."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from heatrun.functions.sql import text
from heatrun.llm.batches import slice_batches
from heatrun.llm.markup import CHROME_WORDS, CONTAINER_TAGS, LIST_TAGS, Node, parse_page
from heatrun.llm.templates import SupportThresholds, decode_templates, with_templates

_HOST_PATTERN = text(
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)

# An article paragraph can repeat on a few pages by chance, so it needs higher support to count as template text.
_MIN_PAGES_FOR_PLAIN_TEXT = 8
_MENU_LINK_RATIO = 0.8
_MAX_LABEL_WORDS = 5
# Fraction of the prose a slot must exceed to count as the article. The lower ratio applies if it has the headline.
_MAIN_CONTENT_RATIO = 0.5
_HEADLINED_CONTENT_RATIO = 0.2
_HEADING_PATTERN = re.compile("h[1-6]")

# Keywords that label reader comments and adverts in several European languages.
_COMMENT_WORDS = frozenset(
    "comentarios comentários commentaires commenti comments kommentare reacties replies".split()
)
_ADVERT_WORDS = frozenset(
    "advertentie anzeige pubblicità publicidad publicidade publicité werbung".split()
)
_LABEL_KEYWORDS = CHROME_WORDS | _COMMENT_WORDS | _ADVERT_WORDS
# Label keywords that are also common nouns.
_TOPIC_WORDS = frozenset(
    ("alert", "banner", "dialog", "navigation", "share", "sharing")
)


def extract_articles(
    pages: DataFrame, thresholds: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each ``(page_id, url, html)`` row.

    The template for the URL's host identifies static text and the average amount of prose in each slot. The article
    extends from the headline through the main slot and its adjacent sections. It excludes static text, link-only
    slots, and anything that the markup or a template label identifies as a menu, header, footer, sidebar, notice,
    advert, form or comment. Static headings, static table cells and link lists within the article body are kept.
    Character references are decoded, whitespace within a block collapses to one space, and blocks are joined by ``\\n``.

    If a host has several layouts, each layout with at least ``thresholds.min_pages`` pages also gets its own template,
    which takes precedence over the host template regardless of the layout's share of the host's pages.

    If the host has too few pages or the URL is null, extraction uses only the page's own markup and text. Null or
    empty HTML, or a page with no article, yields an empty string. Duplicate rows are preserved, extra columns are
    ignored, and empty input yields empty output. Ties between slots go to the first one. Page size is limited only
    by task memory.
    """
    host = f"nullif(lower(regexp_extract(url, {_HOST_PATTERN})), '') AS host"
    pages = pages.selectExpr("page_id AS page_id", "url AS url", "html AS html", host)
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return with_templates(pages, thresholds).mapInArrow(
        _extract_article_batches, schema
    )


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = (parse_page(html or "") for html in batch["html"].to_pylist())
        texts = list(
            map(
                _extract_article,
                pages,
                decode_templates(batch["host_template"]),
                decode_templates(batch["layout_template"]),
            )
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_article(
    nodes: list[Node], host: dict[int, dict], layout: dict[int, dict]
) -> str:
    layout_tokens = {
        token
        for token, entry in layout.items()
        if host.get(token, entry)["n_pages"] <= entry["n_pages"]
    }
    if layout_tokens and _is_copied_article(nodes, layout_tokens, host, layout):
        return _Page(
            nodes,
            {
                token: entry
                for token, entry in host.items()
                if token not in layout_tokens
            },
            {},
        ).article()
    return _Page(nodes, host, layout).article()


def _is_copied_article(
    nodes: list[Node],
    layout_tokens: set[int],
    host: dict[int, dict],
    layout: dict[int, dict],
) -> bool:
    """Return whether the layout-specific text is a duplicated article.

    This is the case if it has more prose than the variable text and none of the highest-level headings vary.
    """
    text_nodes = [
        node for node in nodes if node.text and node.prose and not node.chrome
    ]
    shared_nodes = [node for node in text_nodes if node.token in layout_tokens]
    variable_nodes = [
        node
        for node in text_nodes
        if node.token not in host and node.token not in layout
    ]
    headings = [
        (nodes[node.parent].tag, node.token in layout_tokens)
        for node in shared_nodes + variable_nodes
    ]
    if not min(
        (heading for heading in headings if _HEADING_PATTERN.fullmatch(heading[0])),
        default=("", True),
    )[1]:
        return False
    # Avoid misclassifying an article as a duplicate just because it is shorter than the layout average.
    root_entry = layout.get(nodes[0].token)
    shortfall = max(root_entry["prose"] - nodes[0].prose, 0) if root_entry else 0
    return (
        sum(node.prose for node in shared_nodes)
        > sum(node.prose for node in variable_nodes) + shortfall
    )


def _find_template_texts(nodes: list[Node], template: dict[int, dict]) -> Iterator[int]:
    """Yield the indexes of text nodes that the template generates along with their parent or another element."""
    entries = [template.get(node.token) for node in nodes]
    element_class_ids = {
        entry["class_id"] for node, entry in zip(nodes, entries) if entry and node.tag
    }
    for index, (node, entry) in enumerate(zip(nodes, entries)):
        if entry and not node.tag and entry["class_id"] in element_class_ids:
            parent_entry = entries[node.parent]
            if (
                entry["n_pages"] >= _MIN_PAGES_FOR_PLAIN_TEXT
                or parent_entry
                and parent_entry["class_id"] == entry["class_id"]
            ):
                yield index


class _Page:
    """A parsed page whose nodes are matched against its host and layout templates."""

    def __init__(
        self, nodes: list[Node], host: dict[int, dict], layout: dict[int, dict]
    ):
        self._nodes = nodes
        self._entries = [
            layout.get(node.token) or host.get(node.token) for node in nodes
        ]
        self._printed = {
            *_find_template_texts(nodes, host),
            *_find_template_texts(nodes, layout),
        }
        self._fixed = [0] * len(nodes)
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            if not node.chrome:
                self._fixed[index] += node.prose if self._is_fixed(index) else 0
                self._fixed[node.parent] += self._fixed[index]
        self._headlines = [
            index for index in self._tagged("h1") if not self._fixed[index]
        ]

    def article(self) -> str:
        slot = self._main_slot()
        headline = max(
            (index for index in self._headlines if index < self._nodes[slot].end),
            default=slot,
        )
        # If most of the slot is static, the host's pages are duplicates of one article rather than templated pages.
        is_templated = self._fixed[slot] <= max(
            self._weight(slot), self._nodes[slot].prose - self._fixed[slot]
        )
        is_templated |= slot == 0 and self._nodes[0].prose > self._fixed[0]

        # Buffer static headings and link lists, and include them only if more article text follows.
        selected, pending, has_paragraph = [], [], False
        index, end = min(headline, slot), self._article_end(slot, headline)
        while index < end:
            node = self._nodes[index]
            is_skippable = not index <= slot < node.end
            next_index = index + 1
            is_boilerplate = self._is_fixed(index) and (is_templated or index < slot)
            if (
                node.chrome
                or is_skippable
                and is_templated
                and self._is_labelled(index)
            ):
                next_index = node.end
            elif is_skippable and self._is_menu(index, slot):
                pending = (
                    [*pending, *self._texts(index)]
                    if node.tag in LIST_TAGS and has_paragraph
                    else []
                )
                next_index = node.end
            elif node.text and not is_boilerplate or self._is_cell(index, slot):
                selected += [*pending, index]
                pending = []
                has_paragraph = has_paragraph or not self._is_heading(index)
            elif node.text and has_paragraph and self._is_label(index, _COMMENT_WORDS):
                next_index = self._nodes[max(self._nodes[node.parent].parent, slot)].end
            elif (
                node.text and self._is_heading(index) and (selected or index > slot > 0)
            ):
                pending.append(index)
            index = max(next_index, index + 1)
        return "\n".join(self._nodes[index].text for index in selected)

    def _article_end(self, slot: int, headline: int) -> int:
        """Return the article's end index, including later siblings with paragraphs if the slot is just one section."""
        nodes = self._nodes
        while nodes[slot].parent > headline:
            slot = nodes[slot].parent
        end = index = nodes[slot].end
        if nodes[slot].tag == "section" or headline < slot and nodes[slot].tag == "div":
            while index < nodes[nodes[slot].parent].end:
                if any(
                    nodes[nodes[i].parent].tag == "p" and not self._is_fixed(i)
                    for i in self._texts(index)
                ):
                    end = nodes[index].end
                index = nodes[index].end
        return end

    def _main_slot(self) -> int:
        """Return the best ``<article>`` element, falling back to the innermost slot with most of the variable prose."""
        articles = self._tagged("article")
        if articles := [
            i
            for i in articles
            if self._has_headline(i) or self._holds(i, 0, _HEADLINED_CONTENT_RATIO)
        ]:
            return max(
                articles,
                key=lambda i: (
                    self._has_headline(i),
                    self._weight(i),
                    self._nodes[i].prose,
                ),
            )
        slot = next(iter(self._tagged("main")), 0)
        while (child := self._inner_slot(slot)) is not None:
            slot = child
        return slot

    def _inner_slot(self, parent: int) -> int | None:
        children, index = [], parent + 1
        while index < self._nodes[parent].end:
            if not self._nodes[index].chrome:
                children.append(index)
            index = self._nodes[index].end
        # A container is only part of the article if its siblings include paragraphs, a heading or the same token.
        variable_tags = (
            self._nodes[i].tag
            for i in children
            if self._nodes[i].prose > self._fixed[i]
        )
        if parent and any(
            tag == "p" or _HEADING_PATTERN.fullmatch(tag) for tag in variable_tags
        ):
            return None
        token_counts = Counter(self._nodes[i].token for i in children)
        containers = [
            i
            for i in children
            if self._nodes[i].tag in CONTAINER_TAGS
            and token_counts[self._nodes[i].token] == 1
        ]
        containers = [
            i for i in containers if self._entries[i] or self._nodes[i].end > i + 2
        ]
        with_headline = (
            i
            for i in containers
            if self._has_headline(i)
            and self._holds(i, parent, _HEADLINED_CONTENT_RATIO)
        )
        return next(
            with_headline,
            next(
                (i for i in containers if self._holds(i, parent, _MAIN_CONTENT_RATIO)),
                None,
            ),
        )

    def _tagged(self, tag: str) -> list[int]:
        return [
            i
            for i, node in enumerate(self._nodes)
            if node.tag == tag and not node.chrome
        ]

    def _has_headline(self, index: int) -> bool:
        position = bisect_left(self._headlines, index)
        return (
            position < len(self._headlines)
            and self._headlines[position] < self._nodes[index].end
        )

    def _holds(self, index: int, ancestor: int, min_ratio: float) -> bool:
        """Return whether an element, excluding its headline, has more than ``min_ratio`` of the ancestor's prose."""
        headline = (
            self._headlines[bisect_left(self._headlines, index)]
            if self._has_headline(index)
            else None
        )
        return self._weight(index) - (
            self._weight(headline) if headline else 0
        ) > min_ratio * self._weight(ancestor)

    def _weight(self, index: int) -> float:
        """Return an element's amount of variable prose, using the template mean for a slot and this page otherwise."""
        entry = self._entries[index]
        return max(
            (entry["prose"] if entry else self._nodes[index].prose)
            - self._fixed[index],
            0,
        )

    def _is_fixed(self, index: int) -> bool:
        return index in self._printed

    def _is_labelled(self, index: int) -> bool:
        """Return whether a container starts with a short template label such as "Advertisement" or "Comments"."""
        if self._nodes[index].tag not in CONTAINER_TAGS or not self._fixed[index]:
            return False
        label_index = next(
            i for i in range(index, self._nodes[index].end) if self._nodes[i].text
        )
        return self._is_label(label_index, _LABEL_KEYWORDS)

    def _is_label(self, index: int, keywords: frozenset[str]) -> bool:
        words = re.findall(r"\w+", self._nodes[index].text.lower())
        if not self._is_fixed(index) or len(words) > _MAX_LABEL_WORDS:
            return False
        # Common nouns only match as the first word: "Share this" is a label, but "Market share" is a heading.
        return any(
            word in keywords and (position == 0 or word not in _TOPIC_WORDS)
            for position, word in enumerate(words)
        )

    def _is_heading(self, index: int) -> bool:
        return bool(
            _HEADING_PATTERN.fullmatch(self._nodes[self._nodes[index].parent].tag)
        )

    def _is_cell(self, index: int, slot: int) -> bool:
        """Return whether a node is the text of a table cell within the article."""
        if not self._nodes[index].text or (
            cell := self._nodes[self._nodes[index].parent]
        ).tag not in ("td", "th"):
            return False
        table = self._nodes[cell.parent].parent
        return table > slot and self._nodes[table].prose > self._fixed[table]

    def _texts(self, index: int) -> Iterator[int]:
        return (
            i
            for i in range(index, self._nodes[index].end)
            if self._nodes[i].text and not self._nodes[i].chrome
        )

    def _is_menu(self, index: int, slot: int) -> bool:
        """Return whether a container or list is mostly links. Inside the article slot, this needs a template entry."""
        node = self._nodes[index]
        entry = self._entries[index]
        if (
            node.tag not in CONTAINER_TAGS
            and node.tag not in LIST_TAGS
            or (0 < slot < index and not entry)
        ):
            return False
        prose, links = (
            (entry["prose"], entry["links"]) if entry else (node.prose, node.links)
        )
        return links > _MENU_LINK_RATIO * (links + max(prose - self._fixed[index], 0))
