"""Finding the first visible table of an HTML page.

A small event-driven parser (standard-library ``html.parser``) that runs
inside Spark tasks, one page at a time.  Rules:

* tables hidden by ``display:none`` (on the table or an enclosing element)
  and tables without any text are skipped;
* the header is the ``<thead>`` row, or else the leading rows made only of
  ``<th>`` cells;
* ``rowspan`` and ``colspan`` cells are repeated into every cell they cover;
* body rows come in document order and ``<tfoot>`` rows after them;
* cell text has entities decoded, ``<br>`` and runs of white space turned
  into one space, and outer spaces trimmed; an empty cell is ``None``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_SPACE = re.compile(r"\s+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VOID = {"br", "img", "hr", "meta", "link", "input", "wbr", "col", "area", "base", "source"}


class _Table:
    def __init__(self, hidden: bool):
        self.hidden = hidden
        self.rows: list[tuple[str, list[tuple[str, str, int, int]]]] = []  # (section, cells)
        self.section = "body"


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []
        self.outer: list[tuple] = []  # the open row and cell around each table in the stack
        self.open: list[tuple[str, bool]] = []  # open elements: (tag, hidden by itself or an ancestor)
        self.row: list | None = None
        self.cell: list | None = None  # [kind, parts, rowspan, colspan]

    def _hidden_now(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        hidden = self._hidden_now() or bool(_HIDDEN.search(attrs.get("style") or ""))
        if tag not in _VOID:
            self.open.append((tag, hidden))
        if tag == "table":
            self.outer.append((self.row, self.cell))  # a table inside a cell must not end that cell's row
            self.row = self.cell = None
            table = _Table(hidden)
            self.tables.append(table)
            self.stack.append(table)
        elif not self.stack:
            return
        elif tag in ("thead", "tbody", "tfoot"):
            self.stack[-1].section = {"thead": "head", "tbody": "body", "tfoot": "foot"}[tag]
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = [tag, [], _span(attrs.get("rowspan")), _span(attrs.get("colspan"))]
        elif tag == "br" and self.cell is not None:
            self.cell[1].append(" ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _VOID:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
        if not self.stack:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.stack[-1].section = "body"
        elif tag == "table":
            self._close_row()
            self.stack.pop()
            self.row, self.cell = self.outer.pop()

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1].append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            kind, parts, rowspan, colspan = self.cell
            text = _SPACE.sub(" ", "".join(parts)).strip()
            self.row.append((kind, text, rowspan, colspan))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.stack:
            if self.row:
                table = self.stack[-1]
                table.rows.append((table.section, self.row))
        self.row = None


def _span(value: str | None) -> int:
    if not value:  # most cells span nothing, and a failed conversion costs more than the rest of a cell
        return 1
    try:
        return max(1, int(str(value).strip()))
    except (TypeError, ValueError):
        return 1


def _expand(rows: list[list[tuple[str, str, int, int]]]) -> list[list[tuple[str, str]]]:
    """Lay cells out on a grid, repeating rowspan/colspan cells."""
    grid: list[list[tuple[str, str] | None]] = []
    pending: dict[tuple[int, int], tuple[str, str]] = {}
    for r, cells in enumerate(rows):
        line: list[tuple[str, str] | None] = []
        c = 0
        for kind, text, rowspan, colspan in cells:
            while (r, c) in pending:
                line.append(pending.pop((r, c)))
                c += 1
            for dc in range(colspan):
                line.append((kind, text))
                for dr in range(1, rowspan):
                    pending[(r + dr, c + dc)] = (kind, text)
            c += colspan
        while (r, c) in pending:
            line.append(pending.pop((r, c)))
            c += 1
        grid.append(line)
    return grid


def first_visible_table(html: str) -> tuple[list[str], list[list[str | None]]] | None:
    """(header, data rows) of the page's first visible table with text, or None."""
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    for table in parser.tables:
        if table.hidden or not any(text for _, cells in table.rows for _, text, _, _ in cells):
            continue
        ordered = [cells for section, cells in table.rows if section == "head"]
        n_head = len(ordered)
        ordered += [cells for section, cells in table.rows if section == "body"]
        ordered += [cells for section, cells in table.rows if section == "foot"]
        grid = _expand(ordered)
        if n_head == 0:
            while n_head < len(grid) and grid[n_head] and all(kind == "th" for kind, _ in grid[n_head]):
                n_head += 1
        header = [text for _, text in grid[0]] if n_head else []
        body = [[text or None for _, text in line] for line in grid[n_head:]]
        return header, body
    return None
