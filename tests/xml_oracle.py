"""Brute-force reading of dump files with the standard XML parser, file by file.

Used only to check the distributed readers: every file is assembled whole in
memory and parsed in one go, which is what the distributed readers avoid.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyexpat

BLANK = re.compile(r"^\s*$")
PROLOG = re.compile(r"^\s*<\?xml(\s[^>]*)?\?>\s*$")
BARE_TAG = re.compile(r"^\s*</?[A-Za-z_:][-\w:.]*\s*>\s*$")


def _strip(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def judge_line(line: str):
    """('skip'|'record'|'reject', attrs) for one line read alone."""
    s = _strip(line)
    if BLANK.match(s) or PROLOG.match(s) or BARE_TAG.match(s):
        return "skip", None
    p = pyexpat.ParserCreate()
    found = []
    depth = [0]

    def start(name, attrs):
        if depth[0] == 0:
            found.append(dict(attrs))
        else:
            found.append(None)
        depth[0] += 1

    def end(name):
        depth[0] -= 1

    p.StartElementHandler = start
    p.EndElementHandler = end
    try:
        p.Parse(s.encode("utf-8"), True)
    except pyexpat.ExpatError:
        return "reject", None
    if len(found) != 1 or found[0] is None:
        return "reject", None
    return "record", found[0]


def parse_document(lines: list[tuple[int, str]]):
    """(well_formed, [(line_no, tag, attrs)]) for the lines of one file in order."""
    text = "\n".join(t for _, t in lines)
    p = pyexpat.ParserCreate()
    recs = []
    depth = [0]

    def start(name, attrs):
        if depth[0] == 1:
            recs.append((lines[p.CurrentLineNumber - 1][0], name, dict(attrs)))
        depth[0] += 1

    def end(name):
        depth[0] -= 1

    p.StartElementHandler = start
    p.EndElementHandler = end
    try:
        p.Parse(text.encode("utf-8"), True)
    except pyexpat.ExpatError:
        return False, []
    return True, recs


def read_all(rows):
    """rows: iterable of (SourceId, file, line_no, line).

    Returns dict with 'lines', 'rejects', 'document', 'auto', 'modes' result lists.
    """
    files = defaultdict(list)
    for sid, f, n, line in rows:
        files[(sid, f)].append((n, line))
    out = {"lines": [], "rejects": [], "document": [], "auto": [], "status": {}}
    for (sid, f), ls in files.items():
        ls.sort()
        tolerant = []
        for n, line in ls:
            kind, attrs = judge_line(line)
            if kind == "record":
                tolerant.append((n, attrs))
            elif kind == "reject":
                out["rejects"].append((sid, f, n, line))
        for n, attrs in tolerant:
            out["lines"].append((sid, f, n, attrs))
        ok, recs = parse_document(ls)
        out["status"][(sid, f)] = ok
        rows_only = [r for r in recs if r[1] == "row"]
        for i, (n, tag, attrs) in enumerate(rows_only):
            out["document"].append((sid, f, i + 1, n, attrs))
        if ok:
            for i, (n, tag, attrs) in enumerate(recs):
                out["auto"].append((sid, f, i + 1, n, attrs))
        else:
            for i, (n, attrs) in enumerate(tolerant):
                out["auto"].append((sid, f, i + 1, n, attrs))
    return out
