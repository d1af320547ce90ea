"""Lenient, non-recursive parsing of an HTML page into nodes in document order, and text extraction from those nodes."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Container tags only lay out other elements. Block tags include them and every other tag that starts a new text block.
CONTAINER_TAGS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer head header hgroup hr "
        "li menu nav ol p pre summary tfoot th thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open blocks that each start tag implicitly closes. Any block tag closes an open <p> or <head>.
_IMPLIED_END_TAGS = {tag: {"p", "head"} for tag in BLOCK_TAGS} | {
    tag: {"p", "head", *closed_tags.split()}
    for start_tags, closed_tags in [
        ("li", "li"),
        ("dt dd", "dt dd"),
        ("td th", "td th"),
        ("tr", "td th tr"),
    ]
    for tag in start_tags.split()
}

# Boilerplate around an article is identified by its tag, or by a word in its class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog foot footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing side sidebar social sponsor sponsored subscribe "
    "widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe|template)(?=[\s/>])(?:[^<]++|<(?!/\1[\s>]))*+[^>]*+>?"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


class Node:
    """An element, or a text node if `tag` is empty. `token` is a hash of its label and its path from the root."""

    __slots__ = "tag token parent block text index end is_furniture prose has_headline has_article".split()

    def __init__(
        self,
        tag: str,
        label: str,
        parent: "Node | None",
        index: int,
        is_boilerplate: bool = False,
    ):
        self.tag = tag
        self.parent = parent
        self.index = index
        self.end = index + 1
        self.is_furniture = is_boilerplate
        self.token = (
            xxh3_64_intdigest(label.encode(), parent.token if parent else 0) >> 1
        )
        self.block = index if parent is None or tag in BLOCK_TAGS else parent.block
        self.text = "" if tag else label
        self.prose = len(self.text.strip())
        self.has_headline = tag == "h1"
        self.has_article = tag in ("article", "main")


class Page:
    """A parsed page as a flat list of `nodes`, where `nodes[node.index : node.end]` is a node's subtree.

    `node.prose` is the number of characters in the subtree, excluding links and boilerplate (`is_furniture`).
    """

    def __init__(self, source: str):
        self.root = Node("html", "", None, 0)
        self.nodes = [self.root]
        self._innermost, self._open = self.root, Counter()
        parts = _MARKUP_PATTERN.split(source)
        self._add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._measure()

    def children(self, node: Node) -> Iterator[Node]:
        index = node.index + 1
        while index < node.end:
            yield self.nodes[index]
            index = self.nodes[index].end

    def blocks(self, region: Node, is_excluded: Callable[[Node], bool]) -> list[str]:
        """Return the text of each block under `region`, with entities decoded and whitespace collapsed."""
        blocks = []
        index = region.index + 1
        current_block = None
        while index < region.end:
            node = self.nodes[index]
            if node.block != current_block:
                blocks.append([])
                current_block = node.block
            if is_excluded(node):
                index = node.end
            else:
                blocks[-1].append(
                    " " if node.tag == "br" else _decode_entities(node.text)
                )
                index += 1
        return [text for parts in blocks if (text := " ".join("".join(parts).split()))]

    def _add_text(self, text: str) -> None:
        self.nodes.append(Node("", text, self._innermost, len(self.nodes)))

    def _start(self, tag: str, attributes: str) -> None:
        while (
            block_tag := self.nodes[self._innermost.block].tag
        ) in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(block_tag)
        if tag == "a":
            self._end(tag)
            if "href" not in attributes.lower():
                return
        label, is_boilerplate = _classify_element(
            tag, "" if tag == "a" else attributes, self._open["article"] > 0
        )
        self.nodes.append(
            Node(tag, label, self._innermost, len(self.nodes), is_boilerplate)
        )
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._innermost = self.nodes[-1]
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open[tag] and tag in ("p", "br"):
            self._start(tag, "")
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._innermost = self._innermost.tag, self._innermost.parent
            self._open[closed_tag] -= 1

    def _measure(self) -> None:
        total_chars = sum(node.prose for node in self.nodes)
        for node in self.nodes[:0:-1]:
            parent = node.parent
            parent.end = max(parent.end, node.end)
            # An element that wraps both the headline and the article is never boilerplate, however it is marked.
            if node.has_headline and (node.has_article or 2 * node.prose > total_chars):
                node.is_furniture = False
            if not node.is_furniture:
                parent.prose += node.prose if node.tag != "a" else 0
                parent.has_headline |= node.has_headline
                parent.has_article |= node.has_article
        for node in self.nodes[1:]:
            if node.is_furniture or node.tag == "a" or not node.parent.prose:
                node.prose = 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's label and whether it is boilerplate. The label omits digits, which vary between pages."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("id", "class", "role")).split()
    phrases = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        for name in names
    ]
    words = {
        word
        for phrase in phrases
        if not {"has", "no", "with", "without"} & set(phrase)
        for word in phrase
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_word = tag not in ("html", "body", "main") and bool(
        words & _BOILERPLATE_WORDS
    )
    is_page_header = not in_article and (
        tag == "header" or words in ({"header"}, {"site", "header"})
    )
    return (
        " ".join([f"<{tag}", *sorted(words)]),
        tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_word or is_page_header,
    )


def _decode_entities(text: str) -> str:
    return html.unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"\1", text) if "&#" in text else text
    )
