"""Parse possibly malformed HTML into a well-nested tree of block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags and break tags both start a new text block. Break tags have no content.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{64,}")
_MAX_DEPTH = 100


@dataclass(slots=True)
class Node:
    """An element or text block. Only nodes of the same `kind` can match the same wrapper term."""

    tag: str
    kind: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    marked_as_furniture: bool = False


def parse_page(html: str) -> Node:
    """Parse HTML, stripping scripts, styles, comments and inline markup and closing unclosed tags."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's kind, with numeric IDs stripped, and whether it is marked as boilerplate."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    element_id = (
        "" if tag in HEADING_TAGS else re.sub("[-_][0-9]+", "", attrs.get("id", ""))
    )
    names = f"{attrs.get('class', '')} {element_id} {attrs.get('role', '')}"
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", names)
    )
    name_match = re.search(r"[\w-]{1,40}", re.sub("[0-9]{3,}", "", names), re.ASCII)
    kind = f"{tag}.{name_match[0]}" if name_match else tag
    return kind, tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_keyword


class _TreeBuilder:
    def __init__(self) -> None:
        self._root = Node("page", "page")
        self._open = [("", self._root)]
        self._open_tags: Counter[str] = Counter()
        self._muted_from: int | None = None
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._muted_from is None:
            if "&" in text:
                text = unescape(_OVERSIZED_CHAR_REF.sub("&#0", text))
            self._text.append(text)
            self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _BREAK_TAGS:
            self._end_block()
        elif self._muted_from is not None:
            self._push(tag, self._open[-1][1])
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif _classify_element(tag, attributes)[1] and not attributes.endswith("/"):
            # Skip inline boilerplate without ending the enclosing text block.
            self._muted_from = len(self._open)
            self._push(tag, self._open[-1][1])
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._root

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        kind, is_boilerplate = _classify_element(tag, attributes)
        node = parent = self._open[-1][1]
        # Beyond the depth limit, text is attached to the deepest retained element.
        if len(self._open) < _MAX_DEPTH or (
            is_boilerplate and not parent.marked_as_furniture
        ):
            node = Node(tag, kind, marked_as_furniture=is_boilerplate)
            parent.children.append(node)
        self._push(tag, node)

    def _push(self, tag: str, node: Node) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if self._muted_from is None:
            self._end_block()
            self._in_link = False
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if self._muted_from == len(self._open):
            self._muted_from = None
        parent = self._open[-1][1]
        if node is not parent:
            parent.chars += node.chars
            # Distinguish unnamed containers by the kind of their first child.
            if node.kind in ("div", "section", "td") and node.children:
                node.kind = f"{node.kind}:{node.children[0].kind}"[:60]
        return tag

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            parent = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            parent.children.append(
                Node(TEXT_TAG, TEXT_TAG, [], text, len(text), link_chars)
            )
            parent.chars += len(text)
        self._text, self._link_chars = [], 0
