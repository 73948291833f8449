"""Parse the lines of an XML file in blocks, in parallel, as one parser over the whole file would.

What a parser knows at the start of a block is little: the elements that are open, and
whether it stands inside a comment, a CDATA section, a processing instruction or a tag.
So reading takes three steps.

1. Every block is summarised on its own: from each place where it might start, where it
   ends, which elements it closes and which it leaves open.
2. The summaries of a file are put together in order, a few short rows per block, which
   gives the true start of each block.
3. Every block is parsed by a parser that was brought to that start first.

The file is well-formed if no block has an error.  Summaries need to be right only as
long as the text before them is well-formed, because the block with the first error
starts rightly and reports it.  So they look for the ends of markup and check nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby

import pandas as pd
import pyexpat
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_KEY = ["SourceId", "file"]
#: Lines of a file that are read by one parser.
BLOCK_LINES = 1 << 13

PLACEHOLDER_TAG = "dumpforge_run_of_records"
PLACEHOLDER = f"<{PLACEHOLDER_TAG}/>"

PARSED_SCHEMA = ("kind string, SourceId string, file string, line_no bigint, seq int, tag string, attrs map<string,string>, "
                 "well_formed boolean, exotic boolean")

#: Sections by their start, and what ends each. Inside them nothing else is markup.
SECTIONS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
#: All places where a block can start: content, a section, or a tag, outside or inside of either quotes.
STARTS = ("", *SECTIONS, ">", '"', "'")
_TAG_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_NAME = re.compile(r"</?([^\s/>]*)")
_DECLARATION = re.compile(r"""<!DOCTYPE(?:[^\[>"']++|"[^"]*+"|'[^']*+')*+(?:\[(?:<!--.*?-->|<\?.*?\?>|"[^"]*+"|'[^']*+'|[^\]"'])*+\]\s*+)?+>""", re.DOTALL)


@dataclass
class Summary:
    """What a block does to a parser that starts it at one place."""

    place: str = ""  # where the block ends, one of STARTS
    closed: int = 0  # elements that were open before and end here
    opened: list[str] = field(default_factory=list)  # names of elements left open
    elements: bool = False
    declaration: str = ""  # the document type declaration, which defines entities
    tag: str = ""  # the text of a tag left unfinished, and where it starts
    tag_line: int = 0
    tag_column: int = 0
    goes_on: bool = False  # that tag started before the block
    empty_tag: bool = False  # a tag that started before the block ends here with "/>"


def _tag_end(text: str, at: int) -> tuple[int, str]:
    """The end of the tag that ``at`` lies in, outside of quotes; if it has none, -1 and the place in the tag where the text ends."""
    stop = _TAG_REST.match(text, at).end()
    return (stop + 1, "") if text[stop:stop + 1] == ">" else (-1, text[stop:stop + 1] or ">")


def _markup(text: str, at: int) -> Iterator[tuple[int, str, str]]:
    """(place, kind, detail) of all markup from ``at`` on, which lies in content; the last one may be unfinished."""
    while (at := text.find("<", at)) >= 0:
        start = at
        section = next((s for s in SECTIONS if text.startswith(s, at)), None)
        if section:
            stop = text.find(SECTIONS[section], at + len(section))
            if stop < 0:
                yield start, "unfinished", section
                return
            at = stop + len(SECTIONS[section])
            yield start, "section", ""
        elif found := _DECLARATION.match(text, at):
            at = found.end()
            yield start, "declaration", found[0]
        else:
            at, inside = _tag_end(text, at + 1)
            if at < 0:
                yield start, "unfinished", inside
                return
            kind = "close" if text[start + 1] == "/" else "empty" if text[at - 2] == "/" else "open"
            yield start, kind, _NAME.match(text, start)[1]


def _entered(text: str, start: str) -> tuple[int, str]:
    """Where content begins in a text that starts inside ``start``; if it doesn't, -1 and the place where the text ends."""
    if start in SECTIONS:
        stop = text.find(SECTIONS[start])
        return (-1, start) if stop < 0 else (stop + len(SECTIONS[start]), "")
    if start in ('"', "'"):
        stop = text.find(start)
        return (-1, start) if stop < 0 else _tag_end(text, stop + 1)
    return _tag_end(text, 0) if start else (0, "")


def summaries(lines: list[str], line_nos: list[int]) -> dict[str, Summary]:
    """The summary of a block for each of ``STARTS``."""
    text = "\n".join(lines)
    known = list(_markup(text, 0))
    places = {place: i for i, (place, _, _) in enumerate(known)}
    found = {}
    for start in STARTS:
        at, place = _entered(text, start)
        own = found[start] = Summary(place)
        in_tag = start and start not in SECTIONS
        if at < 0:
            own.goes_on, own.tag = bool(in_tag), text if in_tag else ""
            continue
        own.empty_tag = bool(in_tag) and text[max(0, at - 2):at - 1] == "/"
        for place, kind, detail in _joined(text, at, known, places):
            own.elements |= kind in ("empty", "open", "close")
            if kind == "open":
                own.opened.append(detail)
            elif kind == "close" and own.opened:
                own.opened.pop()
            elif kind == "close":
                own.closed += 1
            elif kind == "declaration":
                own.declaration = detail
            elif kind == "unfinished":
                own.place = detail
                if detail not in SECTIONS:
                    own.tag, own.tag_line = text[place:], line_nos[text.count("\n", 0, place)]
                    own.tag_column = place - text.rfind("\n", 0, place) - 1
    return found


def _joined(text: str, at: int, known: list[tuple[int, str, str]], places: dict[int, int]) -> Iterator[tuple[int, str, str]]:
    """The markup from ``at`` on; readings that started at different places soon agree, and then the known one is taken."""
    if at == 0:
        yield from known
        return
    for token in _markup(text, at):
        if token[0] in places:
            yield from known[places[token[0]]:]
            return
        yield token


@dataclass
class Stop:
    """How a block ends if all is well; by itself it is that of a file's last block."""

    rest: str | None = ""  # what the text lacks to be a document, if no element is open
    depth: int = 0
    tag: tuple[int, int] | None = None  # line and column of an unfinished tag, which is left to the next block


@dataclass
class Start:
    """What a parser knows at the start of a block."""

    first: bool = True
    elements: bool = False
    stack: list[str] = field(default_factory=list)
    place: str = ""
    declaration: str = ""
    tag: str = ""
    tag_line: int = 0
    tag_column: int = 0

    def after(self, block: Summary) -> Start:
        """The start of the next block."""
        if block.goes_on:
            return replace(self, first=False, place=block.place, tag=f"{self.tag}\n{block.tag}")
        stack = list(self.stack)
        if self.tag.startswith("</"):
            stack = stack[:-1]
        elif self.tag and not block.empty_tag:
            stack.append(_NAME.match(self.tag)[1])
        stack = stack[:max(0, len(stack) - block.closed)] + block.opened
        return Start(False, self.elements or block.elements or bool(self.tag), stack, block.place,
                     self.declaration or block.declaration, block.tag, block.tag_line, block.tag_column)

    def stop(self) -> Stop:
        """Where the block before ends."""
        rest = None if self.stack else SECTIONS.get(self.place, "") + ("" if self.elements else "<x/>")
        return Stop(rest, len(self.stack), (self.tag_line, self.tag_column) if self.tag else None)


class BlockParse:
    """A parser for the lines of one block."""

    def __init__(self, key: tuple[str, str], start: Start, stop: Stop):
        self.key, self.start, self.stop = key, start, stop
        # The lines are text already, whatever encoding the file names.
        self.parser = pyexpat.ParserCreate("utf-8")
        self.parser.buffer_text = True
        self.parser.SetReparseDeferralEnabled(False)
        self.failed = self.exotic = False
        self.fed = self.seen = 0
        self.line_nos: list[int] = []
        self.found: list[tuple] = []
        if not start.first:
            root = "".join(f"<{name}>" for name in start.stack) or ("<x/>" if start.elements else "<!---->")
            self._parse(root if start.elements and not start.stack else start.declaration + root)
        self.depth = len(start.stack)
        self.parser.StartElementHandler, self.parser.EndElementHandler = self._opens, self._closes
        if not start.first:
            opening = "<?x " if start.place == "<?" else start.place if start.place in SECTIONS else start.tag
            if not start.tag or not self._left(start.tag_line, start.tag_column):
                self._parse(opening)
            self.line_nos = [start.tag_line] * (1 + opening.count("\n"))
        self.before = len(self.line_nos)

    def _left(self, line: int, column: int) -> bool:
        """Whether this place is left to the next block."""
        return self.stop.tag is not None and (line, column) >= tuple(self.stop.tag)

    def _parse(self, text: str, final: bool = False) -> None:
        if not self.failed:
            try:
                self.parser.Parse(text.encode("utf-8", "surrogatepass"), final)
            except (pyexpat.ExpatError, ValueError):
                self.failed = True

    def _opens(self, name: str, attrs: dict[str, str]) -> None:
        if name == PLACEHOLDER_TAG:
            self.seen += self.depth == 1
            self.exotic |= self.depth != 1
        elif self.depth == 1:
            line = self.parser.CurrentLineNumber
            column = self.start.tag_column if line <= self.before else self.parser.CurrentColumnNumber
            self.found.append(("record", *self.key, self.line_nos[line - 1], column, name, dict(attrs), None, None))
        self.depth += 1

    def _closes(self, name: str) -> None:
        self.depth -= 1

    def feed(self, line_no: int, text: str, is_placeholder: bool) -> None:
        self.fed += is_placeholder
        if self._left(line_no, 0):
            return
        break_before = "\n" if self.line_nos else ""
        self.line_nos.append(line_no)
        self._parse(break_before + (text[:self.stop.tag[1]] if self._left(line_no, len(text)) else text))

    def finish(self) -> list[tuple]:
        """The records found, and whether the block is sound.

        What comes next in a well-formed file shows whether something was cut short: a line
        break, and outside of all elements the end of the document.
        """
        if self.stop.tag is None:
            self._parse("\n")
        self.failed |= self.depth != self.stop.depth
        self.parser.StartElementHandler = self.parser.EndElementHandler = None
        if self.stop.rest is not None:
            self._parse(self.stop.rest, True)
        exotic = not self.failed and (self.exotic or self.seen != self.fed)
        return [*self.found, ("status", *self.key, None, None, None, None, not self.failed, exotic)]


def _rows(batches: Iterator[pd.DataFrame], *names: str) -> Iterator[tuple]:
    for frame in batches:
        yield from zip(*(frame[name] for name in names))


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = _rows(batches, *FILE_KEY, "block", "line_no", "text")
    for key, lines in groupby(rows, lambda r: r[:3]):
        *_, line_nos, texts = zip(*lines)
        found = {start: asdict(s) for start, s in summaries(texts, [int(n) for n in line_nos]).items()}
        yield pd.DataFrame([(*key, json.dumps(found))], columns=[*FILE_KEY, "block", "summary"])


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for key, blocks in groupby(_rows(batches, *FILE_KEY, "block", "summary"), lambda r: r[:2]):
        start, (*_, block, summary) = Start(), next(blocks)
        for *_, next_block, next_summary in blocks:
            following = start.after(Summary(**json.loads(summary)[start.place]))
            yield _start_row(key, block, start, following.stop())
            start, block, summary = following, next_block, next_summary
        yield _start_row(key, block, start, Stop())


def _start_row(key: tuple[str, str], block: int, start: Start, stop: Stop) -> pd.DataFrame:
    return pd.DataFrame([(*key, block, None, json.dumps([asdict(start), asdict(stop)]), False)], columns=[*FILE_KEY, "block", "line_no", "text", "is_placeholder"])


def _parse_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = _rows(batches, *FILE_KEY, "block", "line_no", "text", "is_placeholder")
    for key, lines in groupby(rows, lambda r: r[:3]):
        start, stop = json.loads(next(lines)[4])
        parse = BlockParse(key[:2], Start(**start), Stop(**stop))
        for *_, line_no, text, is_placeholder in lines:
            parse.feed(int(line_no), text, bool(is_placeholder))
        yield pd.DataFrame(parse.finish(), columns=["kind", *FILE_KEY, "line_no", "seq", "tag", "attrs", "well_formed", "exotic"])


def parse_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Parse files given as (SourceId, file, line_no, text, is_placeholder).

    Gives a row of kind ``record`` for every child of a root element, with the line and
    column that it starts at, and one of kind ``status`` per block.  A file is well-formed
    if all its blocks are.  A document type declaration must end in the first block.
    """
    rows = lines.select(*FILE_KEY, F.floor(F.col("line_no") / block_lines).alias("block"), "line_no", "text", "is_placeholder")
    block = [*FILE_KEY, "block"]
    found = (rows.repartition(*block).sortWithinPartitions(*block, "line_no")
             .mapInPandas(_summarise, "SourceId string, file string, block bigint, summary string"))
    starts = found.repartition(*FILE_KEY).sortWithinPartitions(*block).mapInPandas(_chain, rows.schema)
    return (rows.unionByName(starts).repartition(*block).sortWithinPartitions(*block, F.col("line_no").asc_nulls_first())
            .mapInPandas(_parse_blocks, PARSED_SCHEMA))
