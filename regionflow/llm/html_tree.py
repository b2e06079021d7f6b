"""A lenient HTML tree builder that infers omitted tags and drops hidden content."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from regionflow.llm.html_styles import StyleSheet

# Element categories from the parsing and rendering sections of the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = RAW_TEXT - {"textarea", "xmp"} | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
PARAGRAPHS = (
    HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav search section summary""".split()
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 128

_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (TABLE_PARTS, _TABLE_SCOPE)),
}

# Every alternative also matches at the end of the input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_RAW_END = {tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT}
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*(\w+)")
_DISPLAY_NONE = re.compile(r"display\s*+:\s*+none")
_IS_VISIBLE = {"visible": True, "hidden": False, "collapse": False}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Element:
    """An HTML element and its displayed children, which are strings or nested elements."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    is_shown: bool = True
    is_visible: bool = True

    @property
    def is_folded(self) -> bool:
        """Whether this is a collapsed ``details`` element, which displays only its summary."""
        return self.tag == "details" and "open" not in self.attributes


def build_tree(html: str) -> Element:
    """Parse a page into a tree of its displayed content, tolerating any malformed markup."""
    html = html.removeprefix("\N{BOM}").replace("\0", "")
    builder = _TreeBuilder(_parse_style_sheet(html))
    for kind, value, raw_attributes in _tokenize(html):
        if kind == "text":
            builder.add_text(value)
        elif value in _DOCUMENT_TAGS:
            continue
        elif kind == "start":
            builder.start(value, raw_attributes)
        else:
            builder.end(value)
    return builder.open[0]


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``text``, ``start`` and ``end`` tokens as (kind, text or tag name, raw attributes)."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield "text", _decode_entities(html[pos : match.start()]), ""
        pos = match.end()
        slash, name, raw_attributes = match.groups()
        if name:
            tag = name.lower()
            yield "end" if slash else "start", tag, raw_attributes
            if (
                tag in RAW_TEXT
                and not slash
                and (tag, raw_attributes.strip()) != ("title", "/")
            ):
                content = html[pos : _RAW_END[tag].search(html, pos).start()]
                yield "text", (
                    _decode_entities(content) if tag == "textarea" else content
                ), ""
                pos += len(content)
    yield "text", _decode_entities(html[pos:]), ""


def _decode_entities(text: str) -> str:
    # Truncate numeric references to stay under Python's digit limit for integer parsing.
    # Eight digits already exceed the Unicode range.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw))
    }


def _parse_style_sheet(html: str) -> StyleSheet:
    """Parse all ``style`` elements up front, since their rules also apply to earlier elements."""
    sheet, template_depth = StyleSheet(), 0
    if _DISPLAY_NONE.search(html.lower()):
        for (kind, tag, raw_attributes), (_, css, _) in pairwise(_tokenize(html)):
            if tag == "template" and kind != "text":
                template_depth = max(0, template_depth + (1 if kind == "start" else -1))
            elif (kind, tag) == ("start", "style") and not template_depth:
                media = (
                    _parse_attributes(raw_attributes).get("media", "").strip().lower()
                )
                sheet.add(css, is_conditional=media not in ("", "all", "screen"))
    return sheet


def _create_child(
    parent: Element, tag: str, attributes: dict[str, str], sheet: StyleSheet
) -> Element:
    """Create a child element with its display and visibility state resolved."""
    style = dict(_DECLARATION.findall(attributes.get("style", "").lower()))
    is_hidden = (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or (
            style["display"] == "none"
            if "display" in style
            else sheet.hides(tag, attributes)
        )
        or (tag == "dialog" and "open" not in attributes)
        or (parent.is_folded and tag != "summary")
    )
    is_visible = _IS_VISIBLE.get(style.get("visibility"), parent.is_visible)
    return Element(tag, attributes, [], parent.is_shown and not is_hidden, is_visible)


class _TreeBuilder:
    """Tree builder backed by a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, sheet: StyleSheet) -> None:
        self.sheet = sheet
        self.open = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        current = self.open[-1]
        if current.tag in ("pre", "textarea") and not current.children:
            text = text.removeprefix("\r").removeprefix("\n")
        if current.is_shown and current.is_visible and not current.is_folded:
            self._parent().children.append(text)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in TABLE_PARTS and "table" not in self.depths:
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in TABLE_PARTS:
            self._close_from(self._deepest(_TABLE_SCOPE | ROW_GROUPS | {"tr"}) + 1)
            if tag in CELLS and self.open[-1].tag != "tr":
                self._push("tr", {})
        self._push(tag, _parse_attributes(raw_attributes))
        if tag in VOID or (
            raw_attributes.endswith("/") and self._deepest({"svg", "math"})
        ):
            self._close_from(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag in TABLE_PARTS or tag == "table":
            scope = _TABLE_SCOPE
        elif tag in HIDDEN_TAGS:
            scope = frozenset()
        else:
            scope = _SCOPE | LISTS if tag == "li" else _SCOPE
        if not self._close(HEADINGS if tag in HEADINGS else {tag}, scope) and tag in (
            "br",
            "p",
        ):
            self._push(tag, {})
            self._close_from(len(self.open) - 1)

    def _parent(self) -> Element:
        return self.open[min(len(self.open), MAX_DEPTH) - 1]

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = _create_child(self.open[-1], tag, attributes, self.sheet)
        if element.is_shown:
            self._parent().children.append(element)
        self.depths[tag].append(len(self.open))
        self.open.append(element)

    def _deepest(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` unless a ``scope`` boundary element is open inside it."""
        depth = self._deepest(tags)
        if not depth or self._deepest(scope) > depth:
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]
