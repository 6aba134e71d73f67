"""Plain-Python statements of the landing CSV rules, for comparison on small tables."""

from __future__ import annotations

import csv
import io
import re

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def lines_of(content: bytes) -> tuple[bool, list[str], list[bool]]:
    bom = content.startswith(b"\xef\xbb\xbf")
    text = (content[3:] if bom else content).decode("utf-8", errors="replace")
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    crlf_flags = [p.endswith("\r") for p in pieces[:-1]] if len(pieces) > 1 else []
    if text.endswith("\n") and pieces:
        crlf_flags = [p.endswith("\r") for p in pieces]
    ended = len(pieces) if text.endswith("\n") else len(pieces) - 1
    lines = [p[:-1] if i < ended and p.endswith("\r") else p for i, p in enumerate(pieces)]
    return bom, lines, crlf_flags


def fields_of(line: str) -> list[str]:
    """Split at commas outside quoted runs; quotes removed and doubled quotes undone."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j >= n:
                k = line.find(",", i)
                k = n if k < 0 else k
                out.append(line[i:k])
                i = k
            else:
                k = line.find(",", j + 1)
                k = n if k < 0 else k
                out.append("".join(buf) + line[j + 1:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append("")
            break
    return out


def read_dimension(path: str, content: bytes) -> list[tuple]:
    _, lines, _ = lines_of(content)
    rows, header_seen = [], False
    for no, line in enumerate(lines, start=1):
        if line == "":
            continue
        if not header_seen:
            header_seen = True
            continue
        f = [v if v != "" else None for v in fields_of(line)]
        f = (f + [None] * 5)[:5]
        rows.append((path, no, *f))
    return rows


def shape(path: str, content: bytes) -> tuple:
    bom, lines, crlf = lines_of(content)
    nonempty = [ln for ln in lines if ln != ""]
    width = len(fields_of(nonempty[0])) if nonempty else None
    body = nonempty[1:]
    ragged = sum(1 for ln in body if len(fields_of(ln)) != width)
    return (path, bom, any(crlf), width, len(body), ragged, sum(1 for ln in lines if ln == ""))


def csv_module_fields(line: str) -> list[str]:
    """Fields as the standard library splits a well-formed line (for lines without stray quotes)."""
    return next(csv.reader(io.StringIO(line)))
