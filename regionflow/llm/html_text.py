"""Extract the visible text from web pages, formatted as in a text browser.

Block elements start a new line and paragraphs are separated by a blank line. List items get a
bullet or number and a hanging indent, ``pre`` preserves whitespace, and table cells are aligned in
columns. No boilerplate removal is applied, so navigation and footers are retained.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.arrays import slice_batches
from regionflow.llm.columns import text_or_empty
from regionflow.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    build_tree,
)

CELL_GAP = 2
# Longer cells are not truncated, but do not widen the column, since that would pad all other rows.
MAX_COLUMN_WIDTH = 60
# Cap padding and the columns tracked for row spans to keep output size proportional to the input.
_MAX_PADDING = 400
_MAX_COLSPAN = 64

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_END = re.compile(r"\r\n?|\n")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# Roman numeral symbols and their values.
_ROMAN_SIGNS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)


def extract_text(
    pages: DataFrame, keep_cols: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return ``keep_cols`` and the visible ``text`` of each page's ``html``, without a shuffle.

    Null or empty HTML produces an empty string. Page length and nesting depth are unrestricted, and
    malformed markup is repaired. Nulls in ``keep_cols`` and duplicate rows pass through, other
    columns are dropped, and empty input produces an empty result.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [visible_text(html) for html in batch["html"].to_pylist()]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = pages.select(
        *keep_cols, F.make_valid_utf8(text_or_empty("html")).alias("html")
    )
    return html_df.mapInArrow(
        render_batches, html_df.withColumnRenamed("html", "text").schema
    )


def visible_text(html: str) -> str:
    """Render one HTML page as plain text."""
    return "\n".join(_render_lines(build_tree(html).children))


def _render_lines(
    nodes: list, verbatim: bool = False, in_item: bool = False
) -> list[str]:
    flow = _TextFlow(in_item)
    flow.add_nodes(nodes, verbatim)
    return ["".join(parts).rstrip(" ") for parts in flow.lines]


class _Numbering:
    """Label generator for ordered lists, including reversed, alphabetic and Roman numbering."""

    def __init__(self, element: Element) -> None:
        self.style = element.attributes.get("type", "1")
        self.step = -1 if "reversed" in element.attributes else 1
        item_count = sum(
            isinstance(node, Element) and node.tag == "li" for node in element.children
        )
        self.number = _int_attribute(
            element, "start", item_count if self.step < 0 else 1
        )

    def label(self, item: Element) -> str:
        number = _int_attribute(item, "value", self.number)
        symbols = ""
        self.number = number + self.step
        if self.style in ("a", "A"):
            while number > 0:
                number, letter_idx = divmod(number - 1, len(ascii_lowercase))
                symbols = ascii_lowercase[letter_idx] + symbols
        elif self.style in ("i", "I") and 0 < number < 4000:
            for symbol, value in zip(_ROMAN_SIGNS, _ROMAN_VALUES, strict=True):
                count, number = divmod(number, value)
                symbols += symbol * count
        return (symbols.upper() if self.style.isupper() else symbols) or str(number)


class _TextFlow:
    """Line buffer for rendered text.

    Line breaks are deferred until the next write, so margins collapse and the output has no leading
    or trailing breaks.
    """

    def __init__(self, in_item: bool) -> None:
        self.lines: list[list[str]] = []
        self.breaks = 1
        self.in_item = in_item
        self.numbering: _Numbering | None = None

    def add_nodes(self, nodes: list, verbatim: bool) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._add_element(node, verbatim)
            elif verbatim:
                self._add_lines(_LINE_END.split(node))
            else:
                text = _WHITE_SPACE.sub(" ", node)
                follows_space = self.breaks or self.lines[-1][-1].endswith(" ")
                self._write(text.lstrip(" ") if follows_space else text)

    def _add_element(self, element: Element, verbatim: bool) -> None:
        tag = element.tag
        if tag in PARAGRAPHS:
            margin = 1 if self.in_item and tag in LISTS else 2
        else:
            margin = int(tag in BLOCKS or tag in TABLE_PARTS or tag == "option")
        self.breaks = max(self.breaks, margin)
        if tag == "br":
            self.breaks += 1
        elif tag == "table":
            self._add_table(element, verbatim)
        elif tag in LISTS:
            outer, self.numbering = self.numbering, (
                _Numbering(element) if tag == "ol" else None
            )
            self.add_nodes(element.children, verbatim)
            self.numbering = outer
        elif tag in ("li", "dd", "blockquote"):
            self._add_indented(element, verbatim)
        else:
            self.add_nodes(
                element.children, verbatim or tag in ("pre", "textarea", "xmp")
            )
        self.breaks = max(self.breaks, margin)

    def _add_indented(self, element: Element, verbatim: bool) -> None:
        marker = "- " if element.tag == "li" else "  "
        if element.tag == "li" and self.numbering:
            marker = f"{self.numbering.label(element)}. "
        if lines := _render_lines(
            element.children, verbatim, in_item=element.tag == "li"
        ):
            indent = " " * len(marker)
            self._add_lines(
                [marker + lines[0], *[line and indent + line for line in lines[1:]]]
            )

    def _add_table(self, table: Element, verbatim: bool) -> None:
        """Render a table, placing the caption and any other non-cell content above the grid."""
        rows: list[list[Element]] = [[]]
        stack = table.children[::-1]
        while stack:
            node = stack.pop()
            tag = None if isinstance(node, str) else node.tag
            if tag == "tr" or tag in ROW_GROUPS:
                rows.append([])
                stack.extend(reversed(node.children))
            elif tag in CELLS:
                rows[-1].append(node)
            else:
                self.add_nodes([node], verbatim)
        self.breaks = max(self.breaks, 1)
        self._add_lines(list(_grid_lines(_place_cells([row for row in rows if row]))))

    def _add_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            self.breaks += index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if text:
            if self.breaks:
                self.lines.extend([] for _ in range(self.breaks if self.lines else 1))
                self.breaks = 0
            self.lines[-1].append(text)


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _place_cells(rows: list[list[Element]]) -> list[list[tuple[int, int, list[str]]]]:
    """Return each cell's start column, exclusive end column and rendered lines, grouped by row."""
    next_free_row: dict[int, int] = {}
    grid = []
    for index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while next_free_row.get(column, 0) > index:
                column += 1
            end_column = column + max(1, _int_attribute(cell, "colspan", 1))
            for spanned_column in range(column, min(end_column, _MAX_COLSPAN)):
                next_free_row[spanned_column] = index + _int_attribute(
                    cell, "rowspan", 1
                )
            cells.append((column, end_column, _render_lines(cell.children)))
            column = end_column
        grid.append(cells)
    return grid


def _grid_lines(rows: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    """Yield the table's lines, starting each column just past all cells that end before it."""
    ending_at = defaultdict(list)
    for start, end, lines in (cell for row in rows for cell in row):
        width = max(
            (len(line) for line in lines if len(line) <= MAX_COLUMN_WIDTH), default=0
        )
        ending_at[end].append((start, width + CELL_GAP))
    offsets = {0: 0}
    boundaries = sorted(
        {0, *ending_at, *[start for row in rows for start, _, _ in row]}
    )
    for prev, col in pairwise(boundaries):
        offsets[col] = max(
            [offsets[prev], *[offsets[i] + width for i, width in ending_at[col]]]
        )

    for row in rows:
        texts = [""] * max(len(lines) for _, _, lines in row)
        for start, _, lines in row:
            for index, line in enumerate(lines):
                padding = min(offsets[start] - len(texts[index]), _MAX_PADDING)
                texts[index] += (
                    " " * max(padding, CELL_GAP if texts[index] else 0) + line
                )
        yield from texts
