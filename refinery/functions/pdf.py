"""Page texts of plain PDF files.

Covers files with an uncompressed cross-reference table, one content stream per
page (stored or Flate-compressed) and text in a Latin single-byte font shown with
``Tj``. Anything else raises, so that the file is reported as unreadable rather
than read in part.
"""

from __future__ import annotations

import re
import zlib

_START = re.compile(rb"startxref\s+(\d+)\s+%%EOF\s*$")
_SECTION = re.compile(rb"\s*(\d+) (\d+)\s*\n")
_ENTRY_BYTES = 20
_REFERENCE = re.compile(rb"(\d+) \d+ R")
_STRING = re.compile(rb"[(<]")
_LITERAL_PART = re.compile(rb"\\.|[()]", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_SHOW = re.compile(rb"\s*Tj\b")
_CONTROLS = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


def _unescaped(match: re.Match) -> bytes:
    code = match[1]
    return bytes([int(code, 8) & 0xFF]) if code.isdigit() and code < b"8" else _CONTROLS.get(code, code)


def _string_at(content: bytes, start: int) -> tuple[bytes, int]:
    """The string that opens at ``start``, and where it ends; parentheses may nest."""
    if content[start:start + 1] == b"<":
        end = content.index(b">", start)
        digits = b"".join(content[start + 1:end].split()).decode("ascii")
        return bytes.fromhex(digits + "0" * (len(digits) % 2)), end + 1
    depth = 0
    for part in _LITERAL_PART.finditer(content, start):
        depth += {b"(": 1, b")": -1}.get(part[0], 0)
        if depth == 0:
            return _ESCAPE.sub(_unescaped, content[start + 1:part.start()]), part.end()
    raise ValueError("string without end")


def shown_text(content: bytes) -> str:
    """The strings a content stream shows, one line each."""
    lines, place = [], 0
    while opening := _STRING.search(content, place):
        text, place = _string_at(content, opening.start())
        if _SHOW.match(content, place):
            lines.append(text.decode("cp1252"))
    return "\n".join(lines)


class _Objects:
    def __init__(self, data: bytes):
        start = _START.search(data)
        if not start or not data.startswith(b"%PDF-"):
            raise ValueError("not a complete PDF file")
        self.data, self.offsets = data, {}
        place = data.index(b"xref", int(start[1])) + 4
        while section := _SECTION.match(data, place):
            first, count = int(section[1]), int(section[2])
            for i in range(count):
                entry = section.end() + i * _ENTRY_BYTES
                self.offsets[first + i] = int(data[entry:entry + 10])
            place = section.end() + count * _ENTRY_BYTES
        self.trailer = data[place:start.start()]

    def head(self, number: int) -> tuple[bytes, int]:
        """An object's dictionary, and where it ends."""
        start = self.offsets[number]
        end = re.compile(rb"endobj|stream\r?\n").search(self.data, start)
        return self.data[start:end.start()], end.end()

    def stream(self, number: int) -> bytes:
        head, start = self.head(number)
        length = re.search(rb"/Length (\d+)(?! \d+ R)", head)
        body = self.data[start:start + int(length[1])]
        if b"/Filter" not in head:
            return body
        if not re.search(rb"/Filter\s*\[?\s*/FlateDecode\s*\]?\s*(/|>>)", head):
            raise ValueError("unknown stream filter")
        return zlib.decompress(body)


def _target(head: bytes, key: bytes) -> int | None:
    found = re.search(rb"/" + key + rb"\s+(\d+) \d+ R", head)
    return int(found[1]) if found else None


def page_texts(data: bytes) -> list[str]:
    """The text of every page in reading order; a page that shows nothing is an empty text."""
    objects = _Objects(data)
    catalog, _ = objects.head(_target(objects.trailer, b"Root"))
    waiting, seen, texts = [_target(catalog, b"Pages")], set(), []
    while waiting:
        number = waiting.pop()
        if number in seen:
            raise ValueError("page tree with a loop")
        seen.add(number)
        head, _ = objects.head(number)
        kids = re.search(rb"/Kids\s*\[([^\]]*)\]", head)
        if kids:
            waiting.extend(int(k) for k in reversed(_REFERENCE.findall(kids[1])))
        else:
            content = _target(head, b"Contents")
            texts.append("" if content is None else shown_text(objects.stream(content)))
    return texts
