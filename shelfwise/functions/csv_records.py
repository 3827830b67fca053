"""Split the text of one CSV file into records and check its layout.

The export table stores whole files as rows, so the record boundaries
(line ends outside quotes) are found per file with the standard library's
C-implemented ``csv`` reader.  Field texts come back exactly as written,
after unquoting; types and missing values are applied later in Spark.
"""

from __future__ import annotations

import csv
import io
import re
import sys

BOM = "﻿"
# A carriage return that no line feed follows is part of its field.
_LONE_RETURN = re.compile("\r(?!\n)")


def split_records(body: str | None, header: list[str]) -> tuple[bool, str | None, list[list[str]] | None]:
    """(ok, reason, records) for one file body.

    The file is valid when its first record equals ``header`` and every
    other record has as many fields.  A leading byte-order mark is ignored;
    records end at CRLF or LF outside quotes; quoted fields may hold commas,
    line breaks and doubled quotes.
    """
    if body is None:
        return False, "no body", None
    text = body[1:] if body.startswith(BOM) else body
    csv.field_size_limit(sys.maxsize)
    held = None
    if _LONE_RETURN.search(text):
        # The reader would end a record there, so a character that the file
        # doesn't use stands for it meanwhile.
        held = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = _LONE_RETURN.sub(held, text)
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
        if held:
            rows = [[field.replace(held, "\r") for field in row] for row in rows]
    except csv.Error as exc:
        return False, f"malformed csv: {exc}", None
    if not rows:
        return False, "empty file", None
    if rows[0] != header:
        return False, "unexpected header: " + ",".join(rows[0]), None
    for i, r in enumerate(rows[1:], start=1):
        if len(r) != len(header):
            return False, f"record {i} has {len(r)} fields, expected {len(header)}", None
    return True, None, rows[1:]
