"""Parse an HTML page into a tree of block elements and their text blocks.

Like a browser, the parser tolerates malformed markup such as unclosed paragraphs and unmatched end
tags. Runtime is linear in page size. Each node is identified by its path from the root, so a given
position in a site's template has the same identifier on every page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Node roles inferred from markup; the default is "". FURNITURE marks boilerplate. SUSPECT marks
# likely boilerplate that may still wrap the article, such as a form or a "sidebar-left" element.
MAIN = "main"
ARTICLE = "article"
HEADLINE = "headline"
PROSE = "prose"
FURNITURE, SUSPECT = "furniture", "suspect"

_MARKUP_PATTERN = re.compile(
    r"<(?:(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>|\Z)"
    r"""|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile(r"\d+")
# Match page- or post-specific numbers, but not those in layout classes like "col-8" or "c2".
_SERIAL_IN_ID = re.compile(r"(?<=[-_])\d+|\d{3,}")
_SERIAL_IN_CLASS = re.compile(r"(?<=[-_])\d{3,}")

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dt",
    "dd",
    "blockquote",
    "pre",
    "figure",
    "figcaption",
}
_WIDGET_TAGS = {
    "button",
    "select",
    "svg",
    "template",
    "object",
    "video",
    "audio",
    "canvas",
}
_BOILERPLATE_TAGS = _WIDGET_TAGS | {
    "nav",
    "header",
    "footer",
    "aside",
    "address",
    "menu",
    "dialog",
}
LISTING_TAGS = {"ul", "ol", "dl", "table", "caption", "tr", "td", "th"}
_GROUPING_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "form",
    "center",
    "details",
    "summary",
}
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | LISTING_TAGS | _GROUPING_TAGS
# Inline tags are only tracked if they are boilerplate, or to match the end tag of one that is.
_INLINE_TAGS = {"span", "a", "ins", "small"}
# Open elements that are implicitly closed by any block start tag, or by specific start tags.
_TAGS_CLOSED_BY_BLOCK = _INLINE_TAGS | {"p"}
_IMPLIED_END_TAGS = dict.fromkeys(HEADING_TAGS, HEADING_TAGS) | {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = set("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination masthead banner topbar
    footer contentinfo copyright sidebar aside complementary widget related recommended trending
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login
    search share sharing social ad ads advert adverts advertisement advertising sponsor sponsored
    promo comment comments reply replies discussion
    """.split())
# Leading headings that mark their container as likely boilerplate.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|responses|replies|kommentare|commentaires|comentarios"
    r"|leave a (?:reply|comment)|related (?:articles|posts|stories)|advertisement|sponsored)"
    r"[\W\d]*",
    re.IGNORECASE,
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_DATE_LINE_LENGTH = 100


@dataclass(slots=True)
class _Node:
    path: int
    parent: int
    signature: str
    role: str
    children: list[str] = field(default_factory=list)
    characters: int = 0
    link_characters: int = 0


class _Element(NamedTuple):
    """An open element: its tag, node index and child counts by signature."""

    tag: str
    node: int
    children: dict[str, int]


class _PageParser:
    def __init__(self, site: str) -> None:
        self.nodes = [_Node(_hash(site), -1, "", "")]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[tuple, int] = {}
        self._open = [_Element("", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_depth = 0

    def read(self, html: str) -> None:
        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, raw_attributes = match.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._add_text(html[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        text = unescape(text)
        self._pending.append(text)
        if self._link_depth:
            self.nodes[self._open[-1].node].link_characters += len(
                " ".join(text.split())
            )

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self._link_depth = (
                len(self._open) if "href" in raw_attributes.lower() else 0
            )
        if tag in _BLOCK_TAGS or tag in _INLINE_TAGS or "-" in tag:
            if tag != "svg" or not raw_attributes.endswith("/"):
                self._open_element(
                    tag,
                    (
                        _parse_attributes(raw_attributes)
                        if _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attributes)
                        else {}
                    ),
                )
        elif tag in ("br", "hr"):
            self._pending.append(" ")

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag == tag
        ):
            while self._close_element() != tag:
                continue
        elif tag in ("p", "br"):
            self._pending.append(" ")

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        role = self._role(tag, attributes)
        if tag in _INLINE_TAGS:
            is_boilerplate = role in (FURNITURE, SUSPECT) and not self._open_tags["pre"]
            if not is_boilerplate and self._open[-1].tag != tag:
                return
        elif tag not in _WIDGET_TAGS:
            while (
                open_tag := self._open[-1].tag
            ) in _TAGS_CLOSED_BY_BLOCK or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
        self._end_block()

        _, parent, sibling_counts = self._open[-1]
        signature = _build_signature(tag, attributes)
        # Prose siblings with the same signature and role share a node. Others each get their own.
        sibling_counts[signature] = sibling_counts.get(signature, 0) + (
            tag not in _PROSE_TAGS
        )
        key = (self.nodes[parent].path, signature, role, sibling_counts[signature])
        if key not in self._numbers:
            self._numbers[key] = len(self.nodes)
            self.nodes.append(_Node(_hash(key), parent, signature, role))
            self.nodes[parent].children.append(signature)
        self._open.append(_Element(tag, self._numbers[key], {}))
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append((self._open[-1].node, text))
            self.nodes[self._open[-1].node].characters += len(text)
            if self._open[
                -1
            ].tag in HEADING_TAGS and _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                container = self.nodes[self._open[-2].node]
                if (
                    len(container.children) == 1
                    and not container.role
                    and not container.characters
                ):
                    container.role = SUSPECT
        self._pending.clear()

    def _role(self, tag: str, attributes: dict[str, str]) -> str:
        tokens = _extract_name_tokens(attributes) if attributes else set()
        if tag == "header" or "header" in tokens:
            in_main_content = self._open_tags["article"] or self._open_tags["main"]
            return "" if in_main_content or tokens & _ARTICLE_WORDS else FURNITURE
        if tag in _BOILERPLATE_TAGS or _is_hidden(attributes):
            return FURNITURE
        if tag == "form" or tokens & _BOILERPLATE_WORDS:
            return SUSPECT
        if tag == "article" or attributes.get("role") == "article":
            return ARTICLE
        if tag == "main" or attributes.get("role") == "main":
            return MAIN
        return (
            HEADLINE
            if tag == "h1"
            else PROSE if tag in _PROSE_TAGS and not tokens else ""
        )


def parse_page(
    site: str, html: str
) -> tuple[int, list[tuple], list[tuple], list[tuple]]:
    """Parse a page into its layout hash, nodes (parents first), text blocks and block features.

    A node holds its path, parent index, signature, role, child sequence hash, and the total and
    link character counts of its own text. A block holds its node index and text, with character
    references decoded and whitespace collapsed. A feature holds the path, hash and length of a
    distinct block. Numbers in short blocks are normalized first, so that blocks such as date lines
    compare equal.
    """
    parser = _PageParser(site)
    parser.read(html)
    nodes = [
        (
            n.path,
            n.parent,
            n.signature,
            n.role,
            _hash(n.children),
            n.characters,
            n.link_characters,
        )
        for n in parser.nodes
    ]
    distinct_blocks = dict.fromkeys(
        (
            node_index,
            (
                _DIGITS_PATTERN.sub("0", text)
                if len(text) <= _MAX_DATE_LINE_LENGTH
                else text
            ),
        )
        for node_index, text in parser.blocks
    )
    features = [
        (parser.nodes[node_index].path, _hash(text), len(text))
        for node_index, text in distinct_blocks
    ]
    return (
        _hash([(node.path, node.role) for node in parser.nodes]),
        nodes,
        parser.blocks,
        features,
    )


def _hash(value: object) -> int:
    return xxh3_64_intdigest(str(value).encode()) >> 1


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _build_signature(tag: str, attributes: dict[str, str]) -> str:
    """Build a signature from the tag, id and first class, with serial numbers stripped."""
    if not attributes:
        return tag
    element_id = _SERIAL_IN_ID.sub("", attributes.get("id", ""))
    classes = _SERIAL_IN_CLASS.sub("", attributes.get("class", "")).split()
    return f"{tag} {'.'.join([element_id, *classes[:1]])}".rstrip()


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return set(
        map(
            str.lower,
            re.findall("[A-Z]?[a-z]+|[A-Z]+", _STATE_CLASS_PATTERN.sub("", names)),
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
