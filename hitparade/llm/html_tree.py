"""Parse HTML into a tree of block elements and text blocks, and extract features for each node."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table td th tr ul
""".split())
# Elements whose content is never body text.
_SKIPPED_TAGS = frozenset("""
    audio button canvas iframe noframes noscript object script select style svg template textarea
    title video
""".split())
_FORM_CONTROL_TAGS = frozenset("button input label select textarea".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements nested beyond this depth become siblings, as they do in browsers.
_MAX_DEPTH = 256

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|nav|bar|tags|meta|reply|top|foot|side)(?![a-z])|advert|adsby|sponsor|promo"
    r"|banner|menu|navbar|navigation|breadcrumb|masthead|footer|sidebar|widget|related|recommend"
    r"|popular|share|social|comment(?!ary)|disqus|discussion|cookie|consent|gdpr|notice|alert|modal"
    r"|popup|dialog|newsletter|subscri|signup|login|search|pagina|copyright|legal|contentinfo"
    r"|complementary|respon(?:d|ses)"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|content|entry|post|story|main|body|text|prose"
)
# Phrases that are typical of boilerplate text.
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|cookie|advertis|sponsored|subscribe|newsletter|sign (?:up|in)|log ?in|privacy|comments"
    r"|\breply\b|share (?:this|on)|related|read more|\b(?:says|wrote):"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S+)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display:\s*none"""
)


@dataclass(slots=True)
class Node:
    """An HTML element, or a text block if the tag is ``#text``. Sizes include all descendants."""

    tag: str
    parent: int
    depth: int
    attributes: str = ""
    text: str = ""
    size: int = 0
    linked: int = 0
    has_control: bool = False
    has_title: bool = False
    prose: int = 0


class _TreeBuilder:
    """Builds a tree from tags and text in document order, tolerating unclosed or unmatched tags."""

    def __init__(self) -> None:
        self.nodes = [Node("#page", -1, 0)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False

    def text(self, raw_text: str) -> None:
        self._pending.append(_unescape_html(raw_text))
        self._linked += len(raw_text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (attributes and self._stands_alone(tag, attributes)):
            self.end_block()
            while self._top().tag == "p" or self._top().tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            if len(self._open) >= _MAX_DEPTH:
                self._pop()
            self.nodes.append(
                Node(tag, self._open[-1], len(self._open), attributes.lower())
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _FORM_CONTROL_TAGS:
            self._top().has_control = True

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == self._top().tag:
            self.end_block()
            while self._open_tags[tag] and self._pop() != tag:
                continue
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            node = Node(
                "#text", self._open[-1], len(self._open), text=text, size=len(text)
            )
            node.linked = min(self._linked, len(text))
            self.nodes.append(node)
        self._pending, self._linked = [], 0

    def _stands_alone(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element has a boilerplate name and sits between text blocks."""
        return (
            tag in ("ins", "small", "span")
            and self._top().tag in ("#page", "article", "div", "main", "section")
            and not any(map(str.strip, self._pending[-2:]))
            and "furniture-name" in _extract_attribute_features(attributes.lower())
        )

    def _top(self) -> Node:
        return self.nodes[self._open[-1]]

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _unescape_html(text: str) -> str:
    # Python rejects integers with thousands of digits, which are not valid code points anyway.
    return html.unescape(re.sub(r"&#\d{99,};?", "�", text)) if "&" in text else text


def parse(page: str) -> list[Node]:
    """Parse HTML in linear time and return its nodes in document order, parents before children."""
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    page = page.removeprefix("﻿")
    while markup := _MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup[3])
            should_skip = tag in _SKIPPED_TAGS or (
                tag == "span" and _HIDDEN_PATTERN.search(markup[3])
            )
            if should_skip and tag not in unclosed_tags and not markup[3].endswith("/"):
                if closing_tag := re.compile(rf"(?i)</{tag}\b").search(page, pos):
                    pos = closing_tag.start()
                elif tag in ("script", "style"):
                    pos = len(page)
                else:
                    unclosed_tags.add(tag)
    builder.text(page[pos:])
    builder.end_block()
    return _compute_subtree_sizes(builder.nodes)


def _compute_subtree_sizes(nodes: list[Node]) -> list[Node]:
    """Aggregate sizes bottom-up. ``prose`` counts the non-link text in an element's own blocks."""
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.size += node.size
        parent.linked += node.linked
        parent.has_control |= node.has_control
        parent.has_title |= node.has_title or (parent.tag == "h1" and not node.linked)
        if node.text:
            container = nodes[parent.parent] if parent.tag == "p" else parent
            container.prose += node.size - node.linked
    return nodes


def _extract_attribute_features(attributes: str) -> str:
    names = " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    is_boilerplate = bool(_BOILERPLATE_NAME_PATTERN.search(names))
    is_article = bool(_ARTICLE_NAME_PATTERN.search(names))
    return (
        f" named={is_boilerplate:d}{is_article:d}"
        + " header-name" * ("header" in names)
        + " furniture-name" * is_boilerplate
        + " hidden" * bool(_HIDDEN_PATTERN.search(attributes))
    )


def extract_node_features(nodes: list[Node]) -> list[str]:
    """Return a space-separated feature string for each node."""
    non_link_chars = max(1, nodes[0].size - nodes[0].linked)
    max_prose = max(node.prose for node in nodes)
    title_indices = [
        index for index, node in enumerate(nodes) if node.tag == "h1" and node.has_title
    ]
    node_features = []
    for index, node in enumerate(nodes):
        node_type = "text" if node.text else "box"
        position = (
            "untitled"
            if not title_indices
            else "before" if index < title_indices[-1] else "after"
        )
        features = (
            f"{node.tag} {node.tag}<{nodes[node.parent].tag if index else ''}"
            f" {node_type}-size={min(node.size.bit_length() // 2, 5)}"
            f" {node_type}-links={-(-4 * node.linked // max(1, node.size))}"
            f" {node_type}-{'title' if node.has_title else position}"
        )
        if node.text:
            features += " sentence" * node.text.endswith((".", "!", "?"))
            has_phrase = node.size < 200 and _BOILERPLATE_PHRASE_PATTERN.search(
                node.text.lower()
            )
            features += " phrase" * bool(has_phrase)
        else:
            features += f" share={4 * (node.size - node.linked) // non_link_chars}"
            features += " control" * node.has_control
            features += " most-prose" * (0 < node.prose == max_prose)
            features += (
                _extract_attribute_features(node.attributes) if node.attributes else ""
            )
        node_features.append(features)
    return node_features
