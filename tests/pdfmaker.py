"""Builds small PDF files for tests (made-up content, not real documents)."""

import zlib


def make_pdf(pages, flate=False, encrypt=False, truncate=False) -> bytes:
    objs = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>"}
    kids, n = [], 4
    for text in pages:
        body = "BT /F1 10 Tf " + " ".join(f"({t}) Tj T*" for t in text.split("\n")) + " ET"
        data = body.encode("latin-1")
        head = b"/Length %d" % len(data)
        if flate:
            data = zlib.compress(data)
            head = b"/Length %d /Filter /FlateDecode" % len(data)
        objs[n] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (n + 1)
        objs[n + 1] = b"<< " + head + b" >>\nstream\n" + data + b"\nendstream"
        kids.append(n)
        n += 2
    objs[2] = b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % k for k in kids) + b"] /Count %d >>" % len(kids)
    out = b"%PDF-1.4\n"
    for k in sorted(objs):
        out += b"%d 0 obj\n" % k + objs[k] + b"\nendobj\n"
    trailer = b"<< /Size %d /Root 1 0 R" % n + (b" /Encrypt 99 0 R" if encrypt else b"") + b" >>"
    out += b"trailer\n" + trailer + b"\nstartxref\n0\n%%EOF\n"
    return out[: len(out) // 2] if truncate else out
