"""Column expressions for cleaning, encoding and decoding message text.

Every function here takes and returns a :class:`~pyspark.sql.Column` built
from Spark's own functions, so it runs inside whole-stage code generation and
serves batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a post: Java's \s, every Unicode
# separator (\p{Z}: no-break, ideographic and other spaces) and the control
# characters Python's str.strip() also treats as white space.
TRIM_PATTERN = r"^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+\z"

# Any character outside 7-bit ASCII.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"

# One double quote at the very start or the very end of a string.
UNQUOTE_PATTERN = r'\A"|"\z'

# A whole string that is exactly one JSON string literal (RFC 8259): no raw
# control characters and only the standard escapes. Possessive quantifiers
# keep the regex engine from deep backtracking on long payloads.
JSON_STRING_PATTERN = (
    r'\A"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"\z'
)


def trim_unicode(text: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def strip_non_ascii(text: Column) -> Column:
    """Delete every non-ASCII character, so ``café`` becomes ``caf``."""
    return F.regexp_replace(text, NON_ASCII_PATTERN, "")


def encode_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal in ASCII bytes.

    ``to_json`` over a one-element array quotes and escapes the text; the
    non-ASCII option writes every other character as ``\\uXXXX``. The array
    brackets are then removed and the result cast to binary.
    """
    encoded = F.to_json(
        F.array(text), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    body = F.substring(encoded, 2, F.length(encoded) - 2)
    # The JSON writer leaves DEL (U+007F) raw; the payload format escapes it.
    body = F.regexp_replace(body, "\x7F", "\\\\u007F")
    return F.when(text.isNull(), F.lit(None).cast("binary")).otherwise(
        body.cast("binary")
    )


def decode_utf8(data: Column) -> Column:
    """Read binary payloads as UTF-8, each invalid byte replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def unwrap_quotes(text: Column) -> Column:
    """Strip at most one double quote from each end, independently; no unescaping."""
    return F.regexp_replace(text, UNQUOTE_PATTERN, "")


def unwrap_json(text: Column) -> Column:
    """Decode a text that is exactly one JSON string literal, else strip its quotes."""
    decoded = F.get_json_object(text, "$")
    return F.when(
        text.rlike(JSON_STRING_PATTERN) & decoded.isNotNull(), decoded
    ).otherwise(unwrap_quotes(text))
