"""Parse arbitrary HTML into a tree of layout elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Element roles inferred from the markup. `FURNITURE` marks boilerplate. A `TITLE` is a `HEADLINE`
# outside any article or section, so only its position indicates where the article is.
PLAIN, FURNITURE, ARTICLE_PROSE, HEADLINE, TITLE = range(5)

_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody "
    "tfoot thead tr ul".split()
)
_CELL_TAGS = {"td", "th"}
_CONTAINER_TAGS = set(
    "address article center details div fieldset header hgroup main section summary".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_LAYOUT_TAGS = _PROSE_TAGS | _CELL_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_NO_CONTENT_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
}
_IMPLIED_END_TAGS["tr"] = _CELL_TAGS | {"tr"}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}"
    r".*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Eight significant digits already exceed the Unicode range, so the rest can be dropped.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
# Elements beyond the depth or same-style sibling limit share a node. No text is lost.
_MAX_DEPTH = 48
_MAX_SIBLINGS = 12


@dataclass(slots=True, eq=False)
class Node:
    """The elements of a page that map to the same position in the site's tree.

    `path` holds the node keys from the root to this node. `layout` lists the styles of the
    children, with consecutive duplicates collapsed.
    """

    tag: str
    path: list[int]
    parent: "Node | None" = None
    role: int = PLAIN
    in_article: bool = False
    characters: int = 0
    link_characters: int = 0
    layout: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)


class Outline:
    """A parsed page: its `nodes`, parents first, and (node, text) `blocks` in document order."""

    def __init__(self, site: str, html: str):
        root = Node("", [_node_key(0, site)])
        self._by_key = {root.path[-1]: root}
        self._open = [("", root)]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._link_characters = 0
        self.blocks: list[tuple[Node, str]] = []

        parts = _MARKUP.split(html)
        self._text.append(_decode_entities(parts[0]))
        for is_end_tag, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text.append(_decode_entities(text))
                self._link_characters += (
                    len(text.strip()) if self._open_tags["a"] else 0
                )
        self._end_block()
        self.nodes = list(self._by_key.values())
        self._settle_roles()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _NO_CONTENT_TAGS or (tag == "svg" and attributes.endswith("/")):
            if tag in ("br", "hr"):
                self._text.append(" ")
            return
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ([], False)
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        if tag in _LAYOUT_TAGS:
            self._end("p")
            while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][1].tag)
        node = self._open[-1][1]
        if (
            tag in _LAYOUT_TAGS
            or is_hidden
            or (is_boilerplate and node.role != ARTICLE_PROSE)
        ):
            self._end_block()
            node = self._child(node, tag, keywords + ["hidden"] * is_hidden)
            node.in_article |= tag in ("article", "main")
            if is_boilerplate or (
                not node.in_article and (tag == "header" or keywords == ["header"])
            ):
                node.role = FURNITURE
            elif (
                node.in_article
                and not keywords
                and (tag in _PROSE_TAGS or tag in _CELL_TAGS)
            ):
                is_wrapped = node.parent.tag == "div"
                node.role = PLAIN if is_wrapped else ARTICLE_PROSE
            if tag == "h1" and node.role == PLAIN:
                in_article_or_section = (
                    self._open_tags["article"] or self._open_tags["section"]
                )
                node.role = HEADLINE if in_article_or_section else TITLE
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if (
                self._open[-1][1] is not self._open[-2][1]
                or self._open[-1][0] in _LAYOUT_TAGS
            ):
                self._end_block()
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            node = self._open[-1][1]
            if node.tag not in _PROSE_TAGS and node.role != ARTICLE_PROSE:
                node = self._child(node, "#text", [])
            node.characters += len(text)
            node.link_characters += self._link_characters
            self.blocks.append((node, text))
        self._text, self._link_characters = [], 0

    def _child(self, parent: Node, tag: str, keywords: list[str]) -> Node:
        """Get or create a child node. Only containers and cells are keyed by sibling position."""
        parent = parent.parent if len(parent.path) == _MAX_DEPTH else parent
        style = path_segment = " ".join([tag, *keywords])
        if tag in _CONTAINER_TAGS or tag in _CELL_TAGS:
            parent.children[style] = min(
                parent.children.get(style, 0) + 1, _MAX_SIBLINGS
            )
            path_segment += str(parent.children[style])
        if parent.layout[-1:] != [style]:
            parent.layout.append(style)
        key = _node_key(parent.path[-1], path_segment)
        if key not in self._by_key:
            self._by_key[key] = Node(
                tag, [*parent.path, key], parent, PLAIN, parent.in_article
            )
        return self._by_key[key]

    def _settle_roles(self) -> None:
        """Finalize node roles using rules that need the whole page."""
        # A wrapper around the headline and much of the text is not boilerplate, even if it is a
        # form or matches a boilerplate keyword.
        subtree_chars = Counter()
        for node in reversed(self.nodes):
            subtree_chars[node] += node.characters
            subtree_chars[node.parent] += subtree_chars[node]
        for node in self.nodes:
            wrapper = node if node.tag in ("h1", "main") else None
            while wrapper:
                is_wrapper_tag = wrapper.tag in (
                    "article",
                    "div",
                    "form",
                    "main",
                    "section",
                )
                if is_wrapper_tag and 3 * subtree_chars[wrapper] > subtree_chars[None]:
                    wrapper.role = PLAIN
                wrapper = wrapper.parent
        for node in self.nodes[1:]:
            node.role = FURNITURE if node.parent.role == FURNITURE else node.role

        content_nodes = [
            node for node in self.nodes if node.characters and node.role != FURNITURE
        ]
        article_chars = sum(
            node.characters for node in content_nodes if node.in_article
        )
        has_article = 3 * article_chars > sum(node.characters for node in content_nodes)
        has_title = any(node.tag == "h1" and node.in_article for node in content_nodes)
        for node in content_nodes:
            is_link_dense = node.link_characters > 0.8 * node.characters
            is_title = node.tag == "h1" and not has_title
            if (has_article or is_link_dense) and not node.in_article and not is_title:
                node.role = FURNITURE


def _decode_entities(text: str) -> str:
    """Decode HTML character references, including those over Python's integer digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))


def _node_key(parent_key: int, path_segment: str) -> int:
    return xxhash.xxh3_64_intdigest(path_segment.encode(), parent_key) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes)
    }
    identifiers = (
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [word.lower() for word in _NAME_WORD.findall(identifiers)], is_hidden
