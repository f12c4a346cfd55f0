"""Column expressions over message payloads.

Every function here returns a JVM-side ``Column`` so that it stays inside
whole-stage codegen; nothing in this module runs Python per row.

The payload conventions follow the device protocol: a payload is UTF-8 text
whose fields are separated by commas, with no quoting, escaping or trimming.
Splitting follows the classic JDK ``String.split(",")`` rule: every comma cuts,
then trailing empty fields are removed, so ``"a,,"`` has one field, ``",,"``
has none and the empty line has one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Regular expressions (Java syntax) shared by the payload parsers.
# An integer field: optional minus sign, then digits, nothing around them.
INTEGER_RE = r"-?[0-9]+"
# A plain decimal field: optional minus, digits, optionally a point and digits.
DECIMAL_RE = r"-?[0-9]+(?:\.[0-9]+)?"
# Trailing commas, anchored at the absolute end of the text (``$`` would also
# match before a final line break).
TRAILING_COMMAS_RE = r",+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(payload: str | Column = "payload") -> Column:
    """Payload bytes as one UTF-8 string; malformed sequences become U+FFFD.

    Valid characters, including line breaks and a leading byte-order mark,
    pass unchanged, and an empty payload gives the empty string.
    """
    return F.make_valid_utf8(_col(payload).cast(T.StringType()))


def only_commas(line: str | Column) -> Column:
    """True for a non-empty line made only of commas (a line with no fields)."""
    c = _col(line)
    return (F.length(c) > 0) & (F.ltrim(c, F.lit(",")) == F.lit(""))


def strip_trailing_commas(line: str | Column) -> Column:
    return F.regexp_replace(_col(line), TRAILING_COMMAS_RE, "")


def split_fields(line: str | Column) -> Column:
    """The line's fields as ``array<string>`` under the JDK split rule."""
    c = _col(line)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return F.when(only_commas(c), empty).otherwise(
        F.split(strip_trailing_commas(c), ",", -1)
    )


def field_count(line: str | Column) -> Column:
    """Number of fields under the JDK split rule, without building an array."""
    c = _col(line)
    stripped = strip_trailing_commas(c)
    commas = F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit("")))
    return F.when(only_commas(c), F.lit(0)).otherwise(commas + 1)


def first_field(line: str | Column) -> Column:
    """The first field as is; null when the line has no fields.

    ``substring_index`` avoids splitting the whole line, which matters for
    multi-kilobyte diagnostic payloads.
    """
    c = _col(line)
    return F.when(only_commas(c), F.lit(None).cast(T.StringType())).otherwise(
        F.substring_index(c, ",", 1)
    )


def field(fields: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a field array, null when absent."""
    return F.get(_col(fields), index)


def clean_device_id(key: str | Column) -> Column:
    """Canonical device id from a raw payload key.

    In this order: drop one leading U+FEFF, trim spaces and tabs at both ends,
    drop one pair of enclosing double quotes, upper-case.
    """
    c = _col(key)
    no_bom = F.regexp_replace(c, "^\ufeff", "")
    trimmed = F.regexp_replace(no_bom, r"^[ \t]+|[ \t]+\z", "")
    unquoted = F.regexp_replace(trimmed, r'(?s)^"(.*)"\z', "$1")
    return F.upper(unquoted)


def is_integer_text(c: str | Column) -> Column:
    return _col(c).rlike(f"^{INTEGER_RE}\\z")


def is_decimal_text(c: str | Column) -> Column:
    return _col(c).rlike(f"^{DECIMAL_RE}\\z")


def epoch_millis_text_to_timestamp(c: str | Column) -> Column:
    """Text of epoch milliseconds as a timestamp; null when not a valid long."""
    return F.timestamp_millis(_col(c).try_cast(T.LongType()))


def stamp_time(template: str | Column, at: Column, token: str = "TIME") -> Column:
    """Replace every literal ``token`` with the epoch milliseconds of ``at``.

    The replacement is literal and global, so it also rewrites words that
    contain the token (``TIMEOUT``). A null template stays null.
    """
    return F.replace(_col(template), F.lit(token), F.unix_millis(at).cast(T.StringType()))


def encode_utf8(line: str | Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(_col(line), "UTF-8")
