"""Lenient HTML parser that builds an element tree from real-world pages, inferring omitted tags."""

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

# Elements nested beyond this depth become siblings, as in browsers. This bounds the work per tag.
MAX_DEPTH = 160


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a whitespace-separated string."""
    return frozenset(names.split())


# Element categories from the parsing section of the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("thead tbody tfoot")
BLOCKS = HEADINGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p pre search section summary
    table ul xmp"""
)
_VOID = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = tag_set("iframe noembed noframes noscript script style xmp")
_ESCAPABLE_TEXT = tag_set("textarea title")
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
_SCOPES = CELLS | tag_set("applet button caption marquee object table template")
_LIST_SCOPES = _SCOPES | tag_set("dir dl menu ol ul")
_TABLE_SCOPES = tag_set("table template")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _LIST_SCOPES),
    "a": (tag_set("a"), _SCOPES | BLOCKS),
    "option": (tag_set("option"), tag_set("select datalist")),
    "optgroup": (tag_set("option optgroup"), tag_set("select")),
    "table": (tag_set("table"), _SCOPES),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _LIST_SCOPES)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption colgroup"), _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPES)),
}

# Every alternative matches up to its terminator or the end of input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_END_OF_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT | _ESCAPABLE_TEXT
}
# Long numeric character references are truncated because Python rejects very long integer
# strings. Eight digits are already outside the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with a tag name, attributes and children (elements or text)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []


def parse_page(page: str) -> tuple[Element, list[str]]:
    """Parse an HTML page into its body element and stylesheets. Accepts any string."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    page = page.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    while match := _MARKUP.search(page, position):
        builder.add_text(_decode_entities(page[position : match.start()]))
        position = match.end()
        is_end_tag, tag, raw_attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        if (
            builder.start(tag, attributes, raw_attributes.endswith("/"))
            and tag in _END_OF_TEXT
        ):
            content = page[position : _END_OF_TEXT[tag].search(page, position).start()]
            position += len(content)
            builder.add_text(
                _decode_entities(content) if tag in _ESCAPABLE_TEXT else content
            )
            if tag == "style" and attributes.get("media", "all") in ("all", "screen"):
                stylesheets.append(content)
    builder.add_text(_decode_entities(page[position:]))
    return builder.body, stylesheets


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


class _TreeBuilder:
    """Builds the element tree using a stack of open elements.

    All content goes into a single body, since head elements are not rendered wherever they appear.
    """

    def __init__(self) -> None:
        self.body = Element("body", {})
        self._stack = [self.body]
        self._n_open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text:
            self._stack[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether its element is now open."""
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PARTS and not self._n_open["table"]
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close(("p",), _SCOPES)
            if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
                self._pop()
        if tag in CELLS and self._find(("tr",), _TABLE_SCOPES) is None:
            self.start("tr", {})
        if len(self._stack) == MAX_DEPTH:
            self._pop()
        element = Element(tag, attributes)
        self._stack[-1].children.append(element)
        self._stack.append(element)
        self._n_open[tag] += 1
        if tag in _VOID or (
            self_closing and (self._n_open["svg"] or self._n_open["math"])
        ):
            self._pop()
            return False
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag, ignoring it if no matching element is in scope."""
        if tag == self._stack[-1].tag and tag != "body":
            self._pop()
        elif tag == "br":
            self.start(tag, {})
        elif tag == "p" and self._find(("p",), _SCOPES) is None:
            self._stack[-1].children.append(Element("p", {}))
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), _TABLE_SCOPES)
        elif tag == "template":
            self._close((tag,), ())
        elif tag in BLOCKS or tag in _SCOPES:
            scopes = _LIST_SCOPES if tag == "li" else _SCOPES
            self._close(HEADINGS if tag in HEADINGS else (tag,), scopes)
        elif (index := self._find((tag,), _SCOPES)) is not None:
            self._end_inline(index)

    def _end_inline(self, index: int) -> None:
        """Close an inline element, leaving any block element nested inside it open."""
        if any(element.tag in BLOCKS for element in self._stack[index:]):
            self._n_open[self._stack.pop(index).tag] -= 1
        else:
            self._close((self._stack[index].tag,), ())

    def _find(self, tags: Collection[str], scopes: Collection[str]) -> int | None:
        if any(map(self._n_open.get, tags)):
            for index in range(len(self._stack) - 1, 0, -1):
                if self._stack[index].tag in tags:
                    return index
                if self._stack[index].tag in scopes:
                    break
        return None

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> bool:
        index = self._find(tags, scopes)
        while index is not None and len(self._stack) > index:
            self._pop()
        return index is not None

    def _pop(self) -> None:
        self._n_open[self._stack.pop().tag] -= 1
