"""Column expressions that clean and split one log line.

Every function here returns a Spark ``Column`` built from built-in
functions only, so the whole parse runs inside whole-stage code generation
on the executors; no row ever passes through a Python worker.

The rules, which each report combines in its own way:

* a line is split at every comma, quotes are not special, and empty fields
  at the end of the line vanish (Java ``String.split`` semantics);
* fields are "trimmed" of every character from U+0000 to U+0020, which
  includes tabs and other control characters but not U+00A0;
* a duration is valid only when it is an optional sign followed by ASCII
  digits that fit a signed 32-bit integer;
* a timestamp is valid only when it is exactly ``yyyy-MM-dd HH:mm:ss`` and
  names a real date and time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim() strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Byte-order mark that some collectors write at the start of a file.
BYTE_ORDER_MARK = "\ufeff"

# Pattern of a valid duration before range checking: optional sign, ASCII digits.
DURATION_PATTERN = r"\A[+-]?[0-9]+\z"

# Pattern of a valid log timestamp before calendar checking.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(value: Column | str, first_line: Column) -> Column:
    """Remove what is not part of a line: a trailing ``\r`` and, on the first
    line of a file, a leading byte-order mark.

    Plain string functions, not regular expressions: the optimizer inlines
    this expression into every predicate that reads the cleaned line, so it
    has to be cheap to evaluate more than once.
    """
    v = _col(value)
    v = F.when(v.endswith("\r"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)
    bom = first_line & v.startswith(BYTE_ORDER_MARK)
    return F.when(bom, F.substring(v, F.lit(2), F.length(v))).otherwise(v)


def split_fields(value: Column | str) -> Column:
    """Split a line at every comma, dropping trailing empty fields.

    ``a,b,,`` gives two fields, ``,,`` none and a line without a comma one
    (the empty line included), exactly as Java's ``String.split(",")``.
    """
    v = _col(value)
    stripped = F.rtrim(v, F.lit(","))
    return (
        F.when((stripped == "") & v.contains(","), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def field(fields: Column | str, position: int) -> Column:
    """Field at a 1-based position, NULL when the line is shorter."""
    return F.get(_col(fields), position - 1)


def trim_controls(c: Column | str) -> Column:
    """Strip U+0000 to U+0020 from both ends (tabs included, U+00A0 not)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote, not only an enclosing pair."""
    return F.translate(_col(c), '"', "")


def parse_duration(c: Column | str) -> Column:
    """32-bit duration from already trimmed text, NULL when not valid.

    Signs and leading zeros pass; decimals, exponents, quotes, blanks,
    non-ASCII digits and values beyond the signed 32-bit range fail.
    """
    c = _col(c)
    # Removing the ASCII digits must leave nothing but an optional sign; the
    # cast then rejects a misplaced or lone sign and values out of range.
    # (A character map, not a regular expression: it runs on every line.)
    rest = F.translate(c, "0123456789", "")
    return F.when(rest.isin("", "+", "-"), c.try_cast("int"))


def parse_timestamp(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` from already trimmed text in exactly
    ``yyyy-MM-dd HH:mm:ss``; NULL for any other shape or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))
