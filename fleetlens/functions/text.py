"""String expressions shared by the jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(c: Column) -> Column:
    """True when the string has at least one non-white-space character."""
    return c.isNotNull() & c.rlike(r"(?U)\S")


def trim_ws(c: Column) -> Column:
    """Remove surrounding white space (Unicode aware), not just blanks."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def quote_name(c: Column) -> Column:
    """Bracket-quote an identifier, doubling every closing bracket."""
    return F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))


def html_encode(c: Column) -> Column:
    """Escape the five HTML special characters, ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


# Characters that may not appear in a Windows file name: " < > | : * ? \ /
# and the control characters U+0000-U+001F.
_INVALID_FILE_CHARS = r'["<>|:*?\\/\x00-\x1F]'


def clean_file_name(c: Column) -> Column:
    """Invalid file-name characters to '_', white space collapsed and trimmed,
    and 'untitled' for a blank result."""
    s = F.regexp_replace(c, _INVALID_FILE_CHARS, "_")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    # Every white-space run is now one space and control characters are
    # gone, so a plain trim of spaces finishes the job.
    s = F.trim(s)
    return F.when(s.isNull() | (F.length(s) == 0), F.lit("untitled")).otherwise(s)


def shorten_clean_name(s: Column, limit: int, digest: Column | None = None) -> Column:
    """Shorten an already cleaned name to about ``limit`` characters.

    Longer names keep their first ``max(16, limit - 9)`` characters, trailing
    white space removed, then '-' and the first 8 hex digits of the MD5 of the
    whole cleaned name, so that different long names stay distinct.  ``s``
    should be a plain column or lambda variable: it is referenced several
    times.  ``digest`` may supply the precomputed MD5 hex of ``s``.
    """
    head = F.regexp_replace(F.substring(s, 1, max(16, limit - 9)), r"(?U)\s+$", "")
    md5 = digest if digest is not None else F.md5(s)
    shortened = F.concat(head, F.lit("-"), F.substring(md5, 1, 8))
    return F.when(F.length(s) > limit, shortened).otherwise(s)


def compact_name(c: Column, limit: int) -> Column:
    """Clean a name for use as a file name and shorten it to ``limit``."""
    return shorten_clean_name(clean_file_name(c), limit)


def wildcard_regex(pattern: str) -> str:
    """Anchored, case-insensitive Java regex for a '*' / '?' file wildcard."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?is)^" + "".join(parts) + "$"
