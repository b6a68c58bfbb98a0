"""Extracts the main text of web pages by comparing each page with its nearest neighbour.

Pages are sorted by host and path, so that a page stands next to the one whose
URL is most like its own.  Their lines are aligned by the longest common
subsequence: lines that both share are the site's, not the page's, and go.
Marked parts come first: menus, forms, adverts and the like always go, and
lines of a marked article stay although a neighbour repeats them, unless they
are nothing but links.
"""

from __future__ import annotations

import bisect
import html
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
UNSEEN = "script|style|template|noscript|svg|math|iframe|object|textarea|select|button|title|head"
#: Elements that hold no article text unless they stand inside an article (header) or ever.
SITE_PARTS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
#: Words in a class, id or role that mark such parts.
SITE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer "
    "footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
LISTS = ("ul", "ol", "menu")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    rf"|<({UNSEEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
CELLS_TOGETHER = 40_000_000
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Line(NamedTuple):
    """A block of text, whether a marked article holds it, and whether all of it is links."""

    text: str
    in_article: bool
    only_links: bool


class Page(NamedTuple):
    """A page in the order of addresses; ``own`` is false where it only serves its neighbour."""

    page_id: int | None
    url: str | None
    address: str
    host: str
    part: int
    own: bool
    lines: list[Line]


PAGE_COLUMNS = ("page_id", "url", "html", "address", "part", "own")


class Part(NamedTuple):
    """An open element: its name, and whether it lies in a part of the site or in an article."""

    name: str
    site: bool
    article: bool


def page_lines(page: str) -> list[Line]:
    """The blocks of a page outside the parts that are marked as the site's."""
    lines: list[Line] = []
    texts: list[str] = []
    open_parts = [Part("", False, False)]
    links, linked, plain = 0, False, False

    def end_block() -> None:
        nonlocal linked, plain
        text = " ".join(html.unescape("".join(texts)).split())
        if text and not open_parts[-1].site:
            lines.append(Line(text, open_parts[-1].article, linked and not plain))
        texts.clear()
        linked = plain = False

    at = 0
    for piece in _PIECES.finditer(page):
        if text := page[at : piece.start()]:
            texts.append(text)
            if not text.isspace():
                linked, plain = linked or links > 0, plain or links == 0
        at = piece.end()
        closing, name, rest = piece.group(2), (piece.group(3) or "").lower(), piece.group(4)
        if name == "br":
            texts.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        if not name or name in INLINE:
            continue
        end_block()
        links = 0
        if name in VOID or name in ("html", "body"):
            continue
        # A paragraph ends where the next block begins, a list item where the next one of its list does.
        if open_parts[-1].name == "p":
            del open_parts[-1]
        if closing or name == "li":
            upwards = range(len(open_parts) - 1, 0, -1)
            opened = next((i for i in upwards if open_parts[i].name == name or not closing and open_parts[i].name in LISTS), 0)
            if opened and open_parts[opened].name == name:
                del open_parts[opened:]
        if not closing and not rest.endswith("/"):
            around = open_parts[-1]
            words = {w for m in _MARKS.findall(rest) for w in re.split(r"[\s_-]+", "".join(m).lower())}
            article = around.article or name in ("article", "main")
            site = around.site or (name in SITE_PARTS and not (name == "header" and around.article))
            open_parts.append(Part(name, site or (bool(words & SITE_WORDS) and name not in ("article", "main")), article))
    if rest := page[at:]:
        texts.append(rest)
        plain = True
    end_block()
    return lines


def _rows(ones: list[str], others: list[str]) -> Iterator[int]:
    """For each beginning of ``ones``, bits that are 0 where a longer beginning of ``others`` shares one line more with it."""
    places: dict[str, int] = {}
    for i, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << i
    row = full = (1 << len(others)) - 1
    for line in ones:
        matching = row & places.get(line, 0)
        row = (row + matching | row - matching) & full
        yield row


def _shared_counts(ones: list[str], others: list[str]) -> np.ndarray:
    """How many lines ``ones`` shares in order with each beginning of ``others``."""
    row = (1 << len(others)) - 1
    for row in _rows(ones, others):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(others) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(others)].astype(np.int64))])


def shared_lines(ones: list[str], others: list[str]) -> set[int]:
    """The places in ``ones`` of a longest common subsequence with ``others``.

    Long pages are halved where their halves share most, so memory grows with
    the number of lines and not with its square.
    """
    most, head = min(len(ones), len(others)), 0
    while head < most and ones[head] == others[head]:
        head += 1
    tail = 0
    while tail < most - head and ones[-1 - tail] == others[-1 - tail]:
        tail += 1
    shared = {*range(head), *range(len(ones) - tail, len(ones))}
    ones, others = ones[head : len(ones) - tail], others[head : len(others) - tail]
    if len(ones) > 1 and len(ones) * len(others) > CELLS_TOGETHER:
        half = len(ones) // 2
        counts = _shared_counts(ones[:half], others) + _shared_counts(ones[:half - 1 : -1], others[::-1])[::-1]
        cut = int(counts.argmax())
        later = shared_lines(ones[half:], others[cut:])
        return shared | {head + i for i in shared_lines(ones[:half], others[:cut])} | {head + half + i for i in later}
    rows = list(_rows(ones, others))
    i, j = len(ones), len(others)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> j - 1 & 1:
                shared.add(head + i)
                j -= 1
    return shared


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The lines that stay, given those of the nearest page; without any, a marked article alone stays."""
    if neighbour:
        shared = shared_lines([x.text for x in lines], [x.text for x in neighbour])
    else:
        marked = any(x.in_article for x in lines)
        shared = {i for i, x in enumerate(lines) if marked and not x.in_article}
    return "\n".join(x.text for i, x in enumerate(lines) if i not in shared or (x.in_article and not x.only_links))


def _dealt(pages: DataFrame) -> DataFrame:
    """``pages`` sorted by ``address, key`` into parts, each with the pages just before and after it.

    ``part`` says where a row lies, and ``own`` is false for those two.  So
    every page meets its neighbours, wherever the table is cut.
    """
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct("address", "key")
    cuts = (
        pages.select("address", "key")
        .repartitionByRange(ranges, "address", "key")
        .groupBy(F.spark_partition_id().alias("part"))
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .collect()
    )
    firsts, lasts = sorted(tuple(r["first"]) for r in cuts), sorted(tuple(r["last"]) for r in cuts)

    @F.pandas_udf("array<int>")
    def parts(address: pd.Series, key: pd.Series) -> pd.Series:
        out = []
        for page in zip(address, key):
            part = bisect.bisect_right(firsts, page) - 1
            out.append([part] + [part - 1] * (part > 0 and page == firsts[part]) + [part + 1] * (part + 1 < len(firsts) and page == lasts[part]))
        return pd.Series(out)

    spread = pages.select("*", F.posexplode(parts("address", "key")).alias("copy", "part")).withColumn("own", F.col("copy") == 0)
    return spread.drop("copy").repartition("part").sortWithinPartitions("part", "address", "key")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row.

    Null and empty pages have an empty text.  Pages with a null URL stand
    together as one host.  A page is compared with the one before or after it
    in the order of addresses, whichever is more alike, if it is of the same
    host and has other lines.  One without such a neighbour keeps its marked
    article, or else all lines outside marked parts.  Repeated rows stay.
    """
    address = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#].*$", "")
    columns = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        address.alias("address"),
        F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("key"),
    )

    def alike(one: Page, other: Page | None) -> int:
        """Characters that two addresses share from the start; -1 for pages that say nothing about each other."""
        if not other or one.part != other.part or one.host != other.host or one.lines == other.lines:
            return -1
        return len(os.path.commonprefix([one.address, other.address]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: Page | None = None
        page: Page | None = None

        def done(after: Page | None) -> list[tuple]:
            if not page or not page.own:
                return []
            near, far = alike(page, before), alike(page, after)
            neighbour = before if near >= far else after
            return [(page.page_id, page.url, main_text(page.lines, neighbour.lines if max(near, far) >= 0 else []))]

        for batch in batches:
            out = []
            for page_id, url, text, address, part, own in zip(*(batch[c] for c in PAGE_COLUMNS), strict=True):
                address = address.as_py()
                lines = page_lines(text.as_py() or "")
                after = Page(page_id.as_py(), url.as_py(), address, address.split("/", 1)[0], part.as_py(), own.as_py(), lines)
                out += done(after)
                before, page = page, after
            yield _table(out)
        yield _table(done(None))

    texts = _dealt(columns).mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string())
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["page_id", "url", "text"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
