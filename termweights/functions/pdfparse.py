"""Per-record PDF text extraction: a small standard-library helper run inside Spark tasks.

It understands the subset of PDF that text-only documents use: a catalog with a page tree, page
content streams that are unfiltered or Flate-compressed, and the text-showing operators ``Tj``,
``TJ``, ``'`` and ``"`` with literal or hexadecimal strings read as Latin-1. Anything else is a
rejection with a reason, never an exception that fails the task.
"""

from __future__ import annotations

import re
import zlib

# Rejection reasons, one per kind of unreadable record.
EMPTY = "empty record"
NOT_PDF = "not a PDF"
TRUNCATED = "truncated PDF"
ENCRYPTED = "encrypted PDF"
UNDECODABLE = "undecodable content stream"
UNSUPPORTED = "unsupported stream filter"
MALFORMED = "malformed PDF structure"


class Rejected(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


_WS = b" \t\r\n\f\x00"
_OBJ_HDR = re.compile(rb"(\d+)\s+(\d+)\s+obj\b")
_LENGTH = re.compile(rb"/Length\s+(\d+)(?!\s+\d+\s+R)")
_LENGTH_REF = re.compile(rb"/Length\s+(\d+)\s+\d+\s+R")
_NUMBER_OBJ = re.compile(rb"(\d+)\s+\d+\s+obj\s*(\d+)\s*endobj")
_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_KIDS = re.compile(rb"/Kids\s*\[([^\]]*)\]")
_CONTENTS_ARR = re.compile(rb"/Contents\s*\[([^\]]*)\]")
_CONTENTS_REF = re.compile(rb"/Contents\s+(\d+)\s+\d+\s+R")
_PAGES_REF = re.compile(rb"/Pages\s+(\d+)\s+\d+\s+R")
_TYPE = re.compile(rb"/Type\s*/(\w+)")
_FILTER = re.compile(rb"/Filter\s*(\[[^\]]*\]|/\w+)")
_DELIM = b"()<>[]{}/%"
_TOKEN = re.compile(
    rb"[ \t\r\n\f\x00]+|%[^\r\n]*|<<|>>|<[0-9A-Fa-f \t\r\n\f]*>|\[|\]|\(|/[^ \t\r\n\f\x00()<>\[\]{}/%]*"
    rb"|[^ \t\r\n\f\x00()<>\[\]{}/%]+|."
    , re.S)
_LIT_SPECIAL = re.compile(rb"[()\\]")
_ESCAPES = {ord("n"): 10, ord("r"): 13, ord("t"): 9, ord("b"): 8, ord("f"): 12}


def _type(head: bytes) -> bytes:
    """The type of a dictionary itself, whatever dictionaries it holds."""
    own, depth, last = bytearray(), 0, 0
    for m in re.finditer(rb"<<|>>", head):
        if depth == 1:
            own += head[last:m.start()]
        depth += 1 if m.group() == b"<<" else -1
        last = m.end()
    found = _TYPE.search(bytes(own))
    return found.group(1) if found else b""


def _objects(buf: bytes) -> dict[int, tuple[bytes, bytes | None]]:
    """Map object number to (dictionary bytes, raw stream bytes or None)."""
    objs: dict[int, tuple[bytes, bytes | None]] = {}
    numbers: dict[int, int] | None = None
    pos, s = 0, buf.find(b"stream")
    while True:
        m = _OBJ_HDR.search(buf, pos)
        if not m:
            return objs
        num, start = int(m.group(1)), m.end()
        end = buf.find(b"endobj", start)
        if -1 < s < start:
            s = buf.find(b"stream", start)
        if s != -1 and (end == -1 or s < end):
            head = buf[start:s]
            data_start = s + 6
            if buf[data_start:data_start + 2] == b"\r\n":
                data_start += 2
            elif buf[data_start:data_start + 1] in (b"\n", b"\r"):
                data_start += 1
            data = None
            lm, ref = _LENGTH.search(head), _LENGTH_REF.search(head)
            if ref and numbers is None:
                numbers = {int(a): int(b) for a, b in _NUMBER_OBJ.findall(buf)}
            size = numbers.get(int(ref.group(1))) if ref else int(lm.group(1)) if lm else None
            if size is not None:
                stop = data_start + size
                if buf[stop:stop + 12].lstrip(_WS).startswith(b"endstream"):
                    data = buf[data_start:stop]
            es = buf.find(b"endstream", data_start)
            if es == -1:
                raise Rejected(TRUNCATED)
            if data is None:
                # One line end before the keyword is not part of the data.
                data = re.sub(rb"(\r\n|\r|\n)\Z", b"", buf[data_start:es])
            objs[num] = (head, data)
            end = buf.find(b"endobj", es)
            pos = es + 9 if end == -1 else end + 6
        else:
            if end == -1:
                raise Rejected(TRUNCATED)
            objs[num] = (buf[start:end], None)
            pos = end + 6


def _page_order(objs) -> list[int]:
    catalog = next((h for h, d in objs.values() if d is None and _type(h) == b"Catalog"), None)
    pages: list[int] = []
    if catalog is not None and _PAGES_REF.search(catalog):
        stack, seen = [int(_PAGES_REF.search(catalog).group(1))], set()
        while stack:
            n = stack.pop()
            if n in seen or n not in objs:
                continue
            seen.add(n)
            head = objs[n][0]
            kind = _type(head)
            if kind == b"Pages":
                kids = _KIDS.search(head)
                refs = [int(r) for r in _REF.findall(kids.group(1))] if kids else []
                stack.extend(reversed(refs))
            elif kind == b"Page":
                pages.append(n)
        if pages:
            return pages
    return [n for n, (h, d) in sorted(objs.items()) if d is None and _type(h) == b"Page"]


def _decode(head: bytes, data: bytes) -> bytes:
    f = _FILTER.search(head)
    if not f:
        return data
    names = re.findall(rb"/(\w+)", f.group(1))
    if any(n not in (b"FlateDecode", b"Fl") for n in names):
        raise Rejected(UNSUPPORTED)
    out = data
    for _ in names:
        try:
            out = zlib.decompress(out)
        except zlib.error:
            raise Rejected(UNDECODABLE) from None
    return out


def _literal(data: bytes, i: int) -> tuple[bytes, int]:
    """Decode the literal string starting at ``data[i] == '('``; return (bytes, next index)."""
    depth, i, out, n = 1, i + 1, bytearray(), len(data)
    while i < n:
        m = _LIT_SPECIAL.search(data, i)
        if not m:
            break
        j = m.start()
        out += data[i:j]
        ch = data[j]
        if ch == 0x5C:  # backslash
            if j + 1 >= n:
                break
            nx = data[j + 1]
            if nx in _ESCAPES:
                out.append(_ESCAPES[nx])
                i = j + 2
            elif 0x30 <= nx <= 0x37:
                k = j + 1
                while k < n and k < j + 4 and 0x30 <= data[k] <= 0x37:
                    k += 1
                out.append(int(data[j + 1:k], 8) & 0xFF)
                i = k
            elif nx == 0x0D:
                i = j + 3 if data[j + 2:j + 3] == b"\n" else j + 2
            elif nx == 0x0A:
                i = j + 2
            else:
                out.append(nx)
                i = j + 2
        elif ch == 0x28:
            depth += 1
            out.append(ch)
            i = j + 1
        else:
            depth -= 1
            if depth == 0:
                return bytes(out), j + 1
            out.append(ch)
            i = j + 1
    raise Rejected(UNDECODABLE)


def _hex(tok: bytes) -> bytes:
    digits = re.sub(rb"[^0-9A-Fa-f]", b"", tok)
    if len(digits) % 2:
        digits += b"0"
    return bytes.fromhex(digits.decode("ascii"))


def shown_strings(content: bytes) -> list[str]:
    """The strings shown by text operators of one content stream, one entry per operator."""
    shown: list[str] = []
    operands: list = []
    arrays: list[list] = []
    i, n = 0, len(content)
    while i < n:
        c = content[i]
        if c == 0x28:
            s, i = _literal(content, i)
            (arrays[-1] if arrays else operands).append(s)
            continue
        m = _TOKEN.match(content, i)
        tok = m.group(0)
        i = m.end()
        first = tok[0]
        if first in b" \t\r\n\f\x00" or first == 0x25:
            continue
        if tok == b"[":
            arrays.append([])
        elif tok == b"]":
            arr = arrays.pop() if arrays else []
            (arrays[-1] if arrays else operands).append(arr)
        elif first == 0x3C and tok not in (b"<<",):
            (arrays[-1] if arrays else operands).append(_hex(tok[1:-1]))
        elif tok in (b"<<", b">>") or first == 0x2F or tok in (b"{", b"}"):
            (arrays[-1] if arrays else operands).append(None)
        elif arrays:
            arrays[-1].append(None)
        elif tok in (b"Tj", b"'", b'"'):
            if operands and isinstance(operands[-1], bytes):
                shown.append(operands[-1].decode("latin-1"))
            operands = []
        elif tok == b"TJ":
            if operands and isinstance(operands[-1], list):
                shown.append("".join(x.decode("latin-1") for x in operands[-1] if isinstance(x, bytes)))
            operands = []
        elif first in b"+-.0123456789":
            operands.append(None)
        else:
            operands = []
    return shown


def pdf_text(buf: bytes) -> str:
    """Text of a PDF: shown strings, operators separated by a line break, pages in order.

    Raises :class:`Rejected` with a reason for records that cannot be read.
    """
    if not buf:
        raise Rejected(EMPTY)
    if not buf.startswith(b"%PDF-"):
        raise Rejected(NOT_PDF)
    tail = buf.rstrip(_WS)
    if not tail.endswith(b"%%EOF"):
        raise Rejected(TRUNCATED)
    t = tail.rfind(b"trailer")
    if t == -1:
        raise Rejected(TRUNCATED)
    if b"/Encrypt" in tail[t:]:
        raise Rejected(ENCRYPTED)
    objs = _objects(buf)
    pages = _page_order(objs)
    if not pages and not objs:
        raise Rejected(MALFORMED)
    texts = []
    for p in pages:
        head = objs[p][0]
        arr = _CONTENTS_ARR.search(head)
        refs = [int(r) for r in _REF.findall(arr.group(1))] if arr else [int(r) for r in _CONTENTS_REF.findall(head)[:1]]
        content = bytearray()
        for r in refs:
            if r not in objs or objs[r][1] is None:
                raise Rejected(MALFORMED)
            content += _decode(objs[r][0], objs[r][1]) + b"\n"
        texts.append("\n".join(shown_strings(bytes(content))))
    return "\n".join(texts)


def extract(buf: bytes | None, length: int | None) -> tuple[str | None, str | None]:
    """``(text, None)`` for a readable record, ``(None, reason)`` otherwise; never raises."""
    try:
        data = bytes(buf[: max(int(length or 0), 0)]) if buf is not None else b""
        return pdf_text(data), None
    except Rejected as r:
        return None, r.reason
    except Exception:
        return None, MALFORMED
