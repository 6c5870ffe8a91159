"""Parse an HTML page into a tree of block elements and text lines, removing boilerplate identified by its markup.

A name such as `share-bar` marks an element as boilerplate. An ambiguous one such as `related-work` or `category-social`
only flags it as a candidate, which is resolved using other pages from the same host (see `wrappers`).
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

# HTML element categories.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup".split()
)
_LANDMARK_TAGS = set("html body main article".split())
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _LANDMARK_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address caption center details div fieldset form legend section summary table tbody td tfoot th thead tr".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate. The ambiguous ones also occur in titles and topics.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsored".split()
)
_AMBIGUOUS_WORDS = set(
    "banner complementary consent cookie cookies dialog menu modal navigation notice related replies reply share "
    "social sponsor".split()
)
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _AMBIGUOUS_WORDS
    | set(
        "breadcrumb breadcrumbs comment comments contentinfo footer header masthead nav navbar newsletter pagination "
        "popup sidebar subscribe widget".split()
    )
)

# Words that only describe position or layout, and modifier prefixes such as the `has` in `has-sidebar`.
_LAYOUT_WORDS = set(
    "area articles bar block body bottom box button buttons container content form icons inner item items left links "
    "list message overlay panel posts right section stories text this tools top wrap wrapper".split()
)
_MODIFIER_WORDS = set("cat category has no tag topic with without".split())

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

# A paragraph in an article header counts as a lead (not a byline or date) with no class or at least this many words.
_LEAD_WORDS = 10

# As in browsers, elements beyond this depth are flattened into siblings. Their text is kept unless it is boilerplate.
_MAX_DEPTH = 128

LINE_TAG = "#line"


class Node:
    """A block element or a line of `text`. `size` is its total character count and `linked` the count inside links."""

    def __init__(
        self,
        tag: str,
        label: str = "",
        boilerplate_types: frozenset = frozenset(),
        text: str = "",
        linked: int = 0,
    ):
        self.tag = tag
        self.label = label or tag
        self.furniture = boilerplate_types
        self.text = text
        self.size = len(text)
        self.linked = linked
        self.parent = None
        self.children = []
        self.is_suspect = False

    def add(self, child: "Node") -> "Node":
        child.parent = self
        self.children.append(child)
        return child

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def ancestors(self) -> Iterator["Node"]:
        node = self
        while node:
            yield node
            node = node.parent


def _match_boilerplate_types(name: str) -> set[str]:
    """Return the boilerplate types that a class, id or role unambiguously indicates."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    matches = _BOILERPLATE_WORDS.intersection(parts)
    if not matches or parts[0] in _MODIFIER_WORDS:
        return set()
    is_ambiguous = (
        matches <= _AMBIGUOUS_WORDS and parts[-1] not in matches | _LAYOUT_WORDS
    )
    return set() if is_ambiguous else matches


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root, self.title = Node("#page"), ""
        # One stack entry per open element: its tag, the block that holds its text, and whether that text is skipped.
        self._stack, self._open = [("#page", self.root, False)], Counter()
        self._parts, self._linked = [], 0

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._stack[-1][1].add(
                Node(LINE_TAG, text=text, linked=min(self._linked, len(text)))
            )
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._stack[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, block, skipped = self._stack[-1]
        if not skipped and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_line()
        if tag in _VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        # Ignore heading ids, since they are generated from the heading text.
        name_attrs = (
            ()
            if tag in _LANDMARK_TAGS
            else ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join(attr_map.get(name, "") for name in name_attrs).split()
        matches = (
            set().union(*map(_match_boilerplate_types, names))
            | {tag} & _BOILERPLATE_TAGS
        )
        too_deep = len(self._stack) > _MAX_DEPTH
        skipped = (
            skipped
            or tag in _SKIPPED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        )
        if tag not in _BLOCK_TAGS or too_deep:
            skipped = skipped or bool(
                matches - {"header"} if tag in _BLOCK_TAGS else matches & _ADVERT_WORDS
            )
        elif not skipped:
            label = " ".join([tag, *_NAME_PART.findall("".join(names[:1]))])
            block = block.add(Node(tag, label, frozenset(matches | {tag} & {"form"})))
            block.is_suspect = not _BOILERPLATE_WORDS.isdisjoint(
                map(str.lower, _NAME_PART.findall(" ".join(names)))
            )
        self._stack.append((tag, block, skipped))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1][2]:
            self.end_line()
        if not self._open[tag]:
            return
        depth = next(
            depth
            for depth in reversed(range(len(self._stack)))
            if self._stack[depth][0] == tag
        )
        # Closing an inline element does not close the blocks opened inside it.
        closed = slice(
            depth, None if tag in _BLOCK_TAGS or self._stack[depth][2] else depth + 1
        )
        self._open.subtract(name for name, _, _ in self._stack[closed])
        del self._stack[closed]

    def handle_data(self, data: str) -> None:
        tag, _, skipped = self._stack[-1]
        if not skipped:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0
        elif tag == "title":
            self.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)


def _compute_node_sizes(root: Node) -> None:
    for node in reversed(list(root.walk())):
        if node.tag != LINE_TAG:
            node.size = sum([child.size for child in node.children])
            node.linked = sum([child.linked for child in node.children])


def _is_content_wrapper(node: Node, root: Node) -> bool:
    """Return whether an element such as `<form>` or `<div class="has-sidebar">` wraps the main content."""
    text_ratio = (node.size - node.linked) / max(1, root.size - root.linked)
    marker_tags = {"h1", "main"} | ({"article", "nav"} if text_ratio > 0.95 else set())
    return (
        node.tag not in _BOILERPLATE_TAGS
        and text_ratio > 0.5
        and any(inner.tag in marker_tags for inner in node.walk())
    )


def _extract_header_content(header: Node) -> list[Node]:
    """Return a header's headings, plus its lead paragraphs unless it is the page-level header."""

    def is_lead(node: Node) -> bool:
        return node.label == "p" or (
            node.tag == "p" and len(_plain_text(node).split()) >= _LEAD_WORDS
        )

    is_page_header = header.parent.tag in ("#page", "html", "body")
    return [
        node
        for node in header.walk()
        if node.tag in HEADING_TAGS or (is_lead(node) and not is_page_header)
    ]


def parse_page(html: str) -> tuple[str, Node]:
    """Return a page's title and tree. Boilerplate elements are emptied, except for a header's headings and lead."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    builder.end_line()
    _compute_node_sizes(builder.root)
    for node in builder.root.walk():
        if node.furniture and not _is_content_wrapper(node, builder.root):
            header_content = (
                _extract_header_content(node) if node.furniture == {"header"} else []
            )
            if node not in header_content:
                node.children = []
                for inner in header_content:
                    node.add(Node(inner.tag)).add(
                        Node(LINE_TAG, text=_plain_text(inner), linked=inner.linked)
                    )
    _compute_node_sizes(builder.root)
    return builder.title, builder.root


def _plain_text(node: Node) -> str:
    return " ".join(child.text for child in node.children if child.text)
