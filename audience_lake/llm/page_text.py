"""Main text of web pages by differencing each page with its nearest neighbour on the same host.

Pages are ordered by host and URL path, so the pages next to one another are those a site builds
from the same template. Neighbours with equal text are copies of one page and say nothing about the
template, so each page is compared with the nearest page whose text differs. The lines of the two
are aligned by longest common subsequence, and lines they share are deleted as template. Two things
are known from the markup itself: what stands in an ``article`` or ``main`` element is content even
if another page repeats it, and menus, headers, footers, forms, adverts and the like are not, even
if unique.
"""

from __future__ import annotations

import html
import os.path
import pickle
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from audience_lake.llm.storage import settle, small_batches
from audience_lake.llm.url_rules import url_host, url_path
from audience_lake.sources.tables import read_table

# A comment, an element whose content is no markup, a tag, a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CONTENT = {"article", "main"}
_FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|nav\w*|menu|breadcrumbs?|header|footer|sidebar|comments?|disqus|share|social|related|search)(?:$|[\s_-])", re.I)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_SPACED = {"br", "img", "input"}
_BOXES = _CONTENT | _FURNITURE | {"div", "section", "ul", "ol", "table", "p", "span", "body"}

# Bytes of rows that a task holds while it looks for a page that differs from a run of copies.
WAITING_BYTES = 16 << 20


def page_lines(page: str) -> list[tuple[str, str]]:
    """Text blocks of a page in order, as (text, place); place is ``content``, ``furniture`` or ``open``.

    Character references are decoded and white space within a block becomes one space. Unclosed
    elements end with the element around them. A class, id or role can mark a box as furniture, but not
    the body, an ``article`` or a ``main`` element, nor those of the latter two that stand in such a box.
    Some sites put the whole page into one form. A form is such a plain box if it holds an ``article`` or
    ``main`` element or, on pages without these, most of the text; other forms are furniture.
    """
    lines, parts, boxes, place = [], [], [], "open"
    # Number of the outermost form around the current text, and how many boxes stand around that form.
    form, outside, forms = None, 0, 0

    def flush() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            lines.append((text, "furniture" if place == "named" else place, form))
        parts.clear()

    end = 0
    for found in _MARKUP.finditer(page):
        if found.start() > end:
            parts.append(page[end:found.start()])
        end = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in _INLINE and tag not in _BOXES:
            continue
        if tag in _SPACED:
            parts.append(" ")
            continue
        if tag != "span":
            flush()
        if tag not in _BOXES:
            continue
        if found["close"]:
            for depth in range(len(boxes) - 1, -1, -1):
                if boxes[depth][0] == tag:
                    if place != boxes[depth][1]:
                        flush()
                    place = boxes[depth][1]
                    del boxes[depth:]
                    form = form if depth > outside else None
                    break
            continue
        if tag == "p" and boxes and boxes[-1][0] == "p":
            place = boxes.pop()[1]
        boxes.append((tag, place))
        names = " ".join(filter(None, (n for m in _NAMES.findall(found["attributes"]) for n in m)))
        inside = place
        if tag == "form" and place in ("open", "form"):
            inside = "form"
            if form is None:
                form, outside, forms = forms, len(boxes) - 1, forms + 1
        elif place == "furniture" or tag in _FURNITURE:
            inside = "furniture"
        elif tag in _CONTENT:
            inside = "content"
        elif tag != "body" and names and _FURNITURE_NAMES.search(names):
            inside = "named"
        if inside != place:
            flush()
            place = inside
    parts.append(page[end:])
    flush()
    holding = {number for _, where, number in lines if where == "content"}
    if forms and not holding:
        sizes = Counter()
        for text, _, number in lines:
            sizes[number] += len(text)
        holding = {number for number, size in sizes.items() if 2 * size > sizes.total()}
    return [(text, where if where != "form" else "open" if number in holding else "furniture") for text, where, number in lines]


def shared_lines(lines: list, other: list) -> set[int]:
    """Positions in ``lines`` that a longest common subsequence aligns with ``other``.

    Repeats of a line are told apart by their number, so the n-th only meets the n-th and the
    work stays near-linear for pages that repeat a line thousands of times.
    """
    def numbered(texts: list) -> list[tuple]:
        seen: Counter = Counter()
        out = []
        for text in texts:
            out.append((text, seen[text]))
            seen[text] += 1
        return out

    where = {line: i for i, line in enumerate(numbered(other))}
    matches = [(i, where[line]) for i, line in enumerate(numbered(lines)) if line in where]
    # The longest run of matches that rises on both sides, by patience sorting.
    tops, tails, before = [], [], {}
    for k, (_, at) in enumerate(matches):
        pile = bisect_left(tops, at)
        before[k] = tails[pile - 1] if pile else None
        tops[pile:pile + 1], tails[pile:pile + 1] = [at], [k]
    found, k = set(), tails[-1] if tails else None
    while k is not None:
        found.add(matches[k][0])
        k = before[k]
    return found


class _Page(NamedTuple):
    """What a page's neighbours need of it: its address, and a hash of each line that is no furniture."""

    host: str
    path: str
    marks: tuple[bytes, ...]

    def copies(self, other: _Page) -> bool:
        return self.host == other.host and self.marks == other.marks


def _marks(lines: list[str]) -> tuple[bytes, ...]:
    return tuple(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest() for line in lines)


def _main_text(page: _Page, lines: list[str], content: list[bool], before: _Page | None, after: _Page | None) -> str:
    """Lines of ``page`` that are content or that the nearer of the two pages beside it lacks."""
    def near(other: _Page | None) -> int:
        return -1 if other is None or other.host != page.host else len(os.path.commonprefix([page.path, other.path]))

    neighbour = before if near(before) >= near(after) else after
    template = shared_lines(page.marks, neighbour.marks) if near(neighbour) >= 0 else ()
    return "\n".join(line for i, line in enumerate(lines) if content[i] or i not in template)


def _beside(ends: list[tuple]) -> dict[tuple[int, int], tuple[_Page | None, _Page | None]]:
    """The pages before and after each run of copies, looked up in other ranges where its own has none.

    ``ends`` holds (range, run, first page, last page, page before, page after) in order, with the
    first and the last run of every range among them.
    """
    before, after = [e[4] for e in ends], [e[5] for e in ends]
    for k in range(1, len(ends)):
        if before[k] is None:
            before[k] = before[k - 1] if ends[k - 1][3].copies(ends[k][2]) else ends[k - 1][3]
    for k in range(len(ends) - 2, -1, -1):
        if after[k] is None:
            after[k] = after[k + 1] if ends[k + 1][2].copies(ends[k][3]) else ends[k + 1][2]
    return {end[:2]: pages for end, pages in zip(ends, zip(before, after))}


def extract_text(pages: DataFrame, into: str = "text", keep_html: bool = True) -> DataFrame:
    """Add the main text of ``html`` as ``into``, blocks joined by line feeds; empty where there is none.

    Needs ``url`` and ``html``; null values count as empty. Pages are sorted by host and path across
    the cluster, so a host of any size is spread over many tasks. Runs of copies at the edge of a
    task's range, and those too long to hold, wait for a second pass that knows the pages beside
    them in other ranges. A page without a differing page on its host keeps all lines but furniture.
    A column named ``into`` is replaced; ``html`` is left out unless ``keep_html``.
    """
    columns = pages.drop(into)
    kept = (columns if keep_html else columns.drop("html")).schema
    # Ties are dealt by a hash, so that a host's repeated paths never land in one task.
    keyed = columns.withColumns({"_host": url_host(F.col("url")), "_path": url_path(F.col("url")), "_tie": F.xxhash64("url", "html")})
    order = ["_host", "_path", "_tie"]
    address = [StructField("_host", StringType()), StructField("_path", StringType())]
    waiting_fields = [*address, StructField("_part", IntegerType()), StructField("_run", IntegerType()),
                      StructField("_lines", ArrayType(StringType())), StructField("_content", ArrayType(BooleanType())),
                      StructField("_ends", BinaryType())]
    types = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.binary()]
    names = [into, "_part", "_run", "_lines", "_content", "_ends"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(text, place == "content") for text, place in page_lines(page.as_py() or "") if place != "furniture"]
                     for page in batch.column("html")]
            packed = [zlib.compress(pickle.dumps(([text for text, _ in lines], [inside for _, inside in lines])), 6) for lines in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [*kept.names, *order]), pa.array(packed, pa.binary())],
                                             [*kept.names, *order, "_packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ready, size = [], 0

        def rows() -> Iterator[tuple]:
            for batch in batches:
                slim = batch.select([*kept.names, "_host", "_path"])
                for i in range(batch.num_rows):
                    host, path, packed = (batch.column(c)[i].as_py() for c in ("_host", "_path", "_packed"))
                    lines, content = pickle.loads(zlib.decompress(packed))
                    yield _Page(host, path, _marks(lines)), lines, content, slim.slice(i, 1)

        def done() -> pa.RecordBatch:
            table = pa.Table.from_batches([row for row, *_ in ready])
            for name, type_, values in zip(names, types, list(zip(*ready))[1:]):
                table = table.append_column(name, pa.array(values, type_))
            return table.select([*kept.names, into, "_host", "_path", *names[1:]]).combine_chunks().to_batches()[0]

        def open_(row: tuple, ends: bytes | None = None) -> tuple:
            return row[3], None, part, number, row[1], row[2], ends

        number, before, first, copies, held, long = 0, None, None, [], 0, False
        for following in _then_none(rows()):
            after = following and following[0]
            if copies and not (after and after.copies(first)):
                if number == 0 or after is None or long:
                    ends = pickle.dumps((first, copies[-1][0], before, after))
                    ready += [open_(row) for row in copies[:-1]] + [open_(copies[-1], ends)]
                else:
                    ready += [(row, _main_text(page, lines, content, before, after), *[None] * 5)
                              for page, lines, content, row in copies]
                size += held
                number, before, copies, held, long = number + 1, copies[-1][0], [], 0, False
            elif held > WAITING_BYTES:
                # The last one stays, to carry the ends of the run.
                ready += [open_(row) for row in copies[:-1]]
                size, copies, held, long = size + held, copies[-1:], 0, True
            if len(ready) >= 500 or ready and size > WAITING_BYTES:
                yield done()
                ready, size = [], 0
            if following:
                first = following[0] if not copies else first
                copies.append(following)
                held += following[3].nbytes + sum(map(len, following[1]))
        if ready:
            yield done()

    text = StructField(into, StringType())
    small_batches(pages.sparkSession)
    lines = keyed.mapInArrow(parse, StructType([*kept, *address, StructField("_tie", LongType()), StructField("_packed", BinaryType())]))
    found = settle(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(run, StructType([*kept, text, *waiting_fields])), "pages", "zstd")
    ends = sorted((r[0], r[1], *pickle.loads(r[2])) for r in found.where("_ends is not null").select("_part", "_run", "_ends").collect())
    beside = pages.sparkSession.sparkContext.broadcast(_beside(ends))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for host, path, part, number, lines, content in zip(*(
                    batch.column(c).to_pylist() for c in ("_host", "_path", "_part", "_run", "_lines", "_content"))):
                texts.append(_main_text(_Page(host, path, _marks(lines)), lines, content, *beside.value[part, number]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept.names), pa.array(texts, pa.string())], [*kept.names, into])

    schema = StructType([*kept, text])
    return found.where("_run is null").select(schema.names).unionAll(found.where("_run is not null").mapInArrow(finish, schema))


def _then_none(rows: Iterator[tuple]) -> Iterator[tuple | None]:
    yield from rows
    yield None


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages, keep_html=False).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
