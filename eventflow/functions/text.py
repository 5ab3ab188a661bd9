"""Text column transforms built from Spark's own expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for the Unicode White_Space property: tabs, line breaks, spaces,
# no-break and ideographic spaces. Spark's trim() removes only U+0020.
_WS = r"\p{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(sep: str) -> str:
    """A Java regex matching ``sep`` literally (``split`` takes a pattern)."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep) if sep else sep


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^[{_WS}]+|[{_WS}]+$", "")


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces (also trailing ones)."""
    return F.split(_col(c), literal_pattern(sep), -1)


def tokenize(c: Column | str, sep: str, trim: bool = True, drop_empty: bool = False,
             lower: bool = False) -> Column:
    """Split on a literal separator, then optionally trim, lower-case and drop empties."""
    parts = split_literal(c, sep)
    if trim or lower:
        def step(x: Column) -> Column:
            y = unicode_trim(x) if trim else x
            return F.lower(y) if lower else y
        parts = F.transform(parts, step)
    if drop_empty:
        parts = F.filter(parts, lambda x: F.length(x) > 0)
    return parts


def char_count(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def byte_count(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))


def piece_count(c: Column | str, sep: str = " ") -> Column:
    """Number of pieces when splitting on a literal separator, empty pieces included."""
    return F.size(split_literal(c, sep))


def starts_with(c: Column | str, prefix: str) -> Column:
    return F.startswith(_col(c), F.lit(prefix))


def contains(c: Column | str, part: str) -> Column:
    return F.contains(_col(c), F.lit(part))


def render_fields(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate fields as text; nulls render as ``null``."""
    cols = [F.coalesce(_col(p).cast("string"), F.lit("null")) for p in parts]
    return F.concat_ws(sep, *cols)


def join_list(c: Column | str, sep: str) -> Column:
    """Join a list's elements with ``sep``; null elements are skipped, a null list is ''."""
    return F.coalesce(F.array_join(_col(c), sep), F.lit(""))


def strict_int(c: Column | str) -> Column:
    """The INT value of text that is exactly ``-?digits`` within range, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))

