"""Byte and URL codecs for landed objects and arrival notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_CHARS = 100
# A number written out in full or with an exponent, and nothing else.
DECIMAL_LITERAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def url_decode_key(key: Column) -> Column:
    """Decode an object key from a notification: ``+`` is a space, ``%XX`` are UTF-8 bytes.

    Invalid byte runs become U+FFFD, and a ``%`` not followed by two hex digits is kept as it is
    (it is escaped to ``%25`` first, because the decoder rejects a bare ``%``).
    """
    escaped = F.regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def utf8_text(content: Column) -> Column:
    """The content bytes as text when they are valid UTF-8, else null."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def preview(text: Column, chars: int = PREVIEW_CHARS) -> Column:
    """The first ``chars`` code points of the text (a byte-order mark and line breaks count)."""
    return F.substring(text, 1, chars)
