"""Convert HTML pages to plain text while preserving their layout.

All visible text is kept, including navigation and footers. Block elements start on a new line,
paragraphs are separated by blank lines, list items keep their markers and nesting, and table cells
are aligned in columns.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.batches import map_text_batches, to_strings
from fitloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    MAX_DEPTH,
    ROW_GROUPS,
    Element,
    parse_page,
    tag_set,
)

# Wider cells are rendered in full, but do not widen the column any further for other rows.
MAX_COLUMN_WIDTH = 60
MAX_TABLE_WIDTH = 1000
COLUMN_GAP = 2

# Default styles from the HTML standard, assuming scripting is enabled.
_NOT_RENDERED = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_LISTS = tag_set("dir menu ol ul")
_PREFORMATTED = tag_set("listing pre textarea xmp")
_PARAGRAPH_TAGS = (
    HEADINGS | _LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAK_TAGS = (
    BLOCKS | CELLS | tag_set("caption legend optgroup option textarea tr")
)
_MAX_COLSPAN = 1000
# Table headers render first and footers last, regardless of source order.
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}

_IRREGULAR_SPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def render_page(page: str) -> str:
    """Return the visible text of an HTML page."""
    body, stylesheets = parse_page(page)
    return "\n".join(_Renderer(stylesheets).lines(body.children, _InheritedState()))


def with_page_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column containing the visible text of each page.

    Excludes scripts, styles, the head, comments, closed dialogs and details, and anything hidden by
    the ``hidden`` attribute, an inline style or a stylesheet rule. Tag, class, id and descendant
    selectors are supported. Malformed or truncated markup never raises an error, and a null or
    empty page produces an empty string. Rows are processed independently, so duplicate rows are
    preserved and empty input produces empty output.
    """
    return pages.withColumn(
        output, map_text_batches(pages, html, _render_batch, "string")
    )


def _render_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(render_page, to_strings(pages)), pa.string())


class _ListMarkers:
    """Generates list item markers: dashes, or sequential numbers or letters."""

    def __init__(self, element: Element) -> None:
        self._kind = element.attributes.get("type", "1") if element.tag == "ol" else "-"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(getattr(node, "tag", "") == "li" for node in element.children)
        self._next = _get_int_attribute(
            element, "start", 1 if self._step > 0 else n_items
        )

    def of(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        letters = ""
        self._next = number + self._step
        while self._kind in ("a", "A") and number > 0:
            number, letter = divmod(number - 1, 26)
            letters = chr(ord(self._kind) + letter) + letters
        return "- " if self._kind == "-" else f"{letters or number}. "


class _InheritedState(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None
    # Selector prefixes matched by ancestor elements, each with a trailing space.
    scopes: frozenset[str] = frozenset(["", "html ", "body ", "html body "])


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


class _TextFlow:
    """Accumulates lines of text, collapsing breaks between adjacent blocks to the largest one."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._breaks = 0

    def add_words(self, text: str) -> None:
        text = _IRREGULAR_SPACE.sub(" ", text)
        if self._breaks or not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.add_lines([text])

    def add_lines(self, lines: Iterable[str]) -> None:
        """Append the first line to the current one, then start a new line for each of the rest."""
        for i, line in enumerate(lines):
            if i or (self._breaks and self._line):
                self._end_line()
            if self._breaks > 1 and self._lines and self._lines[-1]:
                self._lines.append("")
            self._breaks = 0
            if line:
                self._line.append(line)

    def require_breaks(self, count: int) -> None:
        self._breaks = max(self._breaks, count)

    def finish(self) -> list[str]:
        self._end_line()
        non_empty = [i for i, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _end_line(self) -> None:
        self._lines.append("".join(self._line).replace("\xa0", " ").rstrip(" "))
        self._line = []


class _Renderer:
    def __init__(self, stylesheets: list[str]) -> None:
        self._rules: dict[str, dict[tuple[bool, str], tuple[tuple, str]]] = {}
        # Maps each compound selector, such as "li.open", to the prefixes that can precede it.
        self._follows: dict[str, set[str]] = {}
        rules = (
            rule for stylesheet in stylesheets for rule in _top_level_rules(stylesheet)
        )
        for source_order, (selectors, declarations) in enumerate(rules):
            properties = _parse_declarations(declarations)
            for selector in selectors.split(",") if properties else ():
                parts = selector.split()
                if not 0 < len(parts) <= MAX_DEPTH:
                    continue
                n_tags = sum(part[0].isalpha() for part in parts)
                priority = (
                    selector.count("#"),
                    selector.count("."),
                    n_tags,
                    source_order,
                )
                prioritized = {
                    key: (priority, value) for key, value in properties.items()
                }
                self._rules.setdefault(" ".join(parts), {}).update(prioritized)
                for part, scope in zip(
                    parts, accumulate((f"{s} " for s in parts), initial="")
                ):
                    self._follows.setdefault(part, set()).add(scope)
        self._scopes = set().union(*self._follows.values())

    def lines(
        self, nodes: Iterable[Element | str], inherited: _InheritedState
    ) -> list[str]:
        """Render the nodes in a new text flow and return its lines."""
        flow = _TextFlow()
        self._add(nodes, flow, inherited)
        return flow.finish()

    def _add(
        self,
        nodes: Iterable[Element | str],
        flow: _TextFlow,
        inherited: _InheritedState,
    ) -> None:
        for node in nodes:
            if isinstance(node, Element):
                self._add_element(node, flow, inherited)
            elif inherited.visible and inherited.preformatted:
                flow.add_lines(node.split("\n"))
            elif inherited.visible:
                flow.add_words(node)

    def _style(
        self, element: Element, inherited: _InheritedState
    ) -> tuple[str, _InheritedState]:
        """Return the element's CSS ``display`` value and the state its children inherit."""
        tag, attributes = element.tag, element.attributes
        is_closed = tag == "dialog" and "open" not in attributes
        if tag in _NOT_RENDERED or "hidden" in attributes or is_closed:
            return "none", inherited
        style = {"white-space": "pre"} if tag in _PREFORMATTED else {}
        if self._rules or "style" in attributes:
            selectors = [
                scope + part
                for part in self._follows.keys() & _selectors(element)
                for scope in self._follows[part] & inherited.scopes
            ]
            style |= self._cascade(selectors, attributes.get("style", ""))
            if new_scopes := self._scopes.intersection(
                f"{selector} " for selector in selectors
            ):
                inherited = inherited._replace(scopes=inherited.scopes | new_scopes)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            inherited = inherited._replace(visible=style["visibility"] == "visible")
        if "white-space" in style:
            inherited = inherited._replace(
                preformatted=style["white-space"].startswith("pre")
            )
        return (
            style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline"),
            inherited,
        )

    def _cascade(self, selectors: list[str], inline_style: str) -> dict[str, str]:
        """Resolve the CSS cascade: ``!important``, then inline, specificity and source order."""
        candidates = [
            (is_important, False, priority, name, value)
            for selector in selectors
            for (is_important, name), (priority, value) in self._rules.get(
                selector, {}
            ).items()
        ]
        candidates += [
            (is_important, True, (), name, value)
            for (is_important, name), value in _parse_declarations(inline_style).items()
        ]
        return {name: value for *_, name, value in sorted(candidates)}

    def _add_element(
        self, element: Element, flow: _TextFlow, inherited: _InheritedState
    ) -> None:
        display, inherited = self._style(element, inherited)
        if display == "none":
            return
        tag = element.tag
        children = _visible_children(element)
        is_sublist = tag in _LISTS and inherited.markers is not None
        is_inline = display.startswith("inline") or display == "contents"
        breaks = (
            0 if is_inline else 2 if tag in _PARAGRAPH_TAGS and not is_sublist else 1
        )
        if tag in _LISTS:
            inherited = inherited._replace(markers=_ListMarkers(element))

        flow.require_breaks(breaks)
        if tag == "br":
            flow.add_lines(["", ""])
        elif tag == "table":
            flow.add_lines(self._table(element, inherited._replace(markers=None)))
        elif tag == "li" and not is_inline:
            marker = inherited.markers.of(element) if inherited.markers else "- "
            flow.add_lines(_indent_lines(self.lines(children, inherited), marker))
        elif tag in ("blockquote", "dd") and not is_inline:
            flow.add_lines(_indent_lines(self.lines(children, inherited), "  "))
        else:
            self._add(children, flow, inherited)
        flow.require_breaks(breaks)

    def _table(self, table: Element, inherited: _InheritedState) -> list[str]:
        """Render the caption and any other non-cell content, followed by the aligned rows."""
        preamble, rows, span_ends = _TextFlow(), [], {}
        for row, row_state in self._parts(table, tag_set("tr"), preamble, inherited):
            cells, column = [], 0
            for cell, cell_state in self._parts(row, CELLS, preamble, row_state):
                while span_ends.get(column, (0, 0))[0] > len(rows):
                    column = span_ends[column][1]
                end = column + min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
                )
                span_ends[column] = (
                    len(rows) + _get_int_attribute(cell, "rowspan", 1),
                    end,
                )
                cells.append(_Cell(column, end, self.lines(cell.children, cell_state)))
                column = end
            rows.append(cells)
        return preamble.finish() + _format_table(rows)

    def _parts(
        self,
        parent: Element,
        tags: frozenset[str],
        preamble: _TextFlow,
        inherited: _InheritedState,
    ) -> Iterator[tuple[Element, _InheritedState]]:
        """Yield displayed rows or cells with their state; add other content to ``preamble``."""
        for node in sorted(parent.children, key=_row_group_order):
            if isinstance(node, str) or not (
                node.tag in tags or node.tag in ROW_GROUPS
            ):
                self._add([node], preamble, inherited)
                continue
            display, child_state = self._style(node, inherited)
            if display != "none" and node.tag in tags:
                yield node, child_state
            elif display != "none":
                yield from self._parts(node, tags, preamble, child_state)


def _top_level_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of top-level rules, skipping those in media queries."""
    parts = re.split("([{}])", _CSS_COMMENT.sub("", stylesheet))
    depth = 0
    selectors = ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_declarations(declarations: str) -> dict[tuple[bool, str], str]:
    """Parse the supported CSS properties into a dict keyed by ``(is_important, name)``."""
    matches = _DECLARATION.findall(declarations.lower())
    return {(bool(important), name): value for name, value, important in matches}


def _selectors(element: Element) -> set[str]:
    """Return the tag, class, id, ``tag.class`` and ``tag#id`` selectors that match an element."""
    names = [f".{name}" for name in element.attributes.get("class", "").split()]
    names += [f"#{name}" for name in element.attributes.get("id", "").split()[:1]]
    return {element.tag, *names, *(element.tag + name for name in names)}


def _row_group_order(node: Element | str) -> int:
    return _ROW_GROUP_ORDER.get(getattr(node, "tag", ""), 0)


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [node for node in children if getattr(node, "tag", "") == "summary"][:1]
    if element.tag in _PREFORMATTED and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    indent = " " * len(marker)
    return [line and (indent if i else marker) + line for i, line in enumerate(lines)]


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _format_table(rows: list[list[_Cell]]) -> list[str]:
    """Format table rows as lines of text with left-aligned columns."""
    by_first_column: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row if cell.lines):
        by_first_column.setdefault(cell.first_column, []).append(cell)
        by_first_column.setdefault(cell.end_column, [])
    starts, position = {}, 0
    for column, cells in sorted(by_first_column.items()):
        position = starts[column] = min(
            max(position, starts.get(column, 0)), MAX_TABLE_WIDTH
        )
        for cell in cells:
            end = (
                position
                + min(max(map(_width, cell.lines)), MAX_COLUMN_WIDTH)
                + COLUMN_GAP
            )
            starts[cell.end_column] = max(starts.get(cell.end_column, 0), end)

    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for i, line in enumerate(cell.lines):
                min_gap = COLUMN_GAP if line_widths[i] else 0
                padded = (
                    " " * max(starts[cell.first_column] - line_widths[i], min_gap)
                    + line
                )
                parts[i].append(padded)
                line_widths[i] += _width(padded)
        lines += ["".join(line).rstrip(" ") for line in parts]
    return lines
