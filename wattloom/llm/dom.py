"""Parse an HTML page into a tree of blocks, tolerating malformed markup as a browser does."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

TEXT = "#text"

# Block elements that hold prose, and containers that only group other elements.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address".split()
)
_CONTAINER_TAGS = frozenset(
    "div main article section header footer nav aside form fieldset dialog menu details summary "
    "hgroup center table thead tbody tfoot tr td th".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button select label svg video audio object canvas".split())
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo "
    "sidebar complementary widget related share social ad ads advert adverts advertisement banner "
    "promo sponsor sponsored cookie cookies consent notice alert popup modal newsletter subscribe "
    "comment comments reply replies".split()
)
# Modifier classes such as `has-comments` describe related content, not the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_A-Z]\S*")
# Captions that start a comment, ad or teaser section, in English, German, French and Spanish.
_BOILERPLATE_CAPTION = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments?|leave a (?:comment|reply)"
    r"|advertisement|sponsored|related (?:articles|posts|stories)|you may also like"
    r"|kommentare?|anzeige|commentaires?|publicité|comentarios?|publicidad)[\W\d]*+",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Elements nested deeper than this are flattened, but their text is preserved.
_MAX_DEPTH = 80
# Maximum number of nodes to scan for an article's first paragraph.
_ARTICLE_SCAN_LIMIT = 64


@dataclass(slots=True, eq=False)
class Node:
    """A block element, labelled by its tag and first class, or a block of text."""

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    n_linked: int = 0
    is_furniture: bool = False
    full_name: str = ""

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()


def parse(page: str) -> Node:
    """Parse a page into a tree, decoding HTML entities and collapsing whitespace in its text."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.root


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role, and whether it is hidden or boilerplate."""
    if not raw_attributes or (tag == "a" and "class" not in raw_attributes):
        return "", False
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    # Heading and paragraph ids are usually generated from the text, so they do not indicate a role.
    names = (
        attributes.get("class", "") if tag[0] in "hp" and tag in PROSE_TAGS else names
    )
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    words = map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names)))
    return "".join(names.split()[:1]), is_hidden or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )


def _is_article_with_paragraph(node: Node) -> bool:
    return node.tag == "article" and any(
        descendant.tag == "p" for descendant in islice(node.walk(), _ARTICLE_SCAN_LIMIT)
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "body")
        self._open = [self.root]
        self._pieces = []
        self._n_linked = 0
        self._in_link, self._muted = False, []

    def add_text(self, raw_text: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(raw_text))
            self._n_linked += len(self._pieces[-1]) if self._in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Node(
                    TEXT, TEXT, text=text, n_linked=min(self._n_linked, len(text))
                )
                self._open[-1].children.append(block)
                if not block.n_linked and _BOILERPLATE_CAPTION.fullmatch(text):
                    self._flag_captioned_box()
            self._pieces, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _VOID_TAGS or tag in ("html", "body") or attributes.endswith(" /"):
            return
        elif self._muted:
            self._muted += [tag] * (tag == self._muted[0])
        elif tag in _CONTROL_TAGS or _classify_element(tag, attributes)[1]:
            self._muted = [tag]
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            self._end_innermost({tag}, set())
            self._in_link, self._muted = False, []
        elif self._muted[-1:] == [tag]:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False

    def _flag_captioned_box(self) -> None:
        """Flag the innermost container as boilerplate if it starts with the block just parsed."""
        for node in reversed(self._open):
            if len(node.children) > 1:
                return
            if node.tag not in PROSE_TAGS and node.tag != "header":
                node.is_furniture |= node.tag in ("div", "section")
                return

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        if self._open[-1].tag == "p":
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._end_innermost(*_IMPLIED_END_TAGS[tag])
        if len(self._open) < _MAX_DEPTH:
            name, is_boilerplate = _classify_element(tag, attributes)
            if tag == "header":
                is_boilerplate = all(
                    node.tag not in ("article", "main") for node in self._open
                )
            if tag == "article":
                # By HTML convention, a nested article after the outer article's text is a comment.
                is_boilerplate |= any(map(_is_article_with_paragraph, self._open))
            # Keep only letters, since numbers in names such as `post-17` often vary between pages.
            normalized_name = "".join(_NAME_WORD.findall(name))
            node = Node(
                tag,
                f"{tag}.{normalized_name}" if normalized_name else tag,
                full_name=name,
            )
            node.is_furniture = is_boilerplate or tag in _BOILERPLATE_TAGS
            self._open[-1].children.append(node)
            self._open.append(node)

    def _end_innermost(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return
            if self._open[depth].tag in boundary_tags:
                return
