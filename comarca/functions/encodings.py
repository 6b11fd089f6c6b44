"""Decode bytes in UTF-8 or a single-byte character set, using Python codec names."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_BYTES = bytes(range(128))
_HIGH_BYTES = bytes(range(128, 256))
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def normalize_encoding_name(name: str) -> str:
    """Return the canonical codec name: `latin1` becomes `iso8859-1`, `utf-8-sig` becomes `utf-8`."""
    return codecs.lookup(name).name.removesuffix("-sig")


def is_natively_decodable(encoding: str) -> bool:
    """Return whether the encoding is UTF-8 or an ASCII-compatible single-byte encoding.

    The expressions in this module support only those. Other files are transcoded first.
    """
    if normalize_encoding_name(encoding) == "utf-8":
        return True
    decoder = codecs.getincrementaldecoder(encoding)
    decoded_chars = [
        decoder("replace").decode(bytes([byte])) for byte in _LOW_BYTES + _HIGH_BYTES
    ]
    return all(decoded_chars) and "".join(decoded_chars).startswith(_LOW_BYTES.decode())


def decode(content: Column, encoding: str) -> Column:
    """Decode a binary column to a string. Invalid bytes are replaced, so this never fails."""
    encoding = normalize_encoding_name(encoding)
    if encoding == "utf-8":
        return F.make_valid_utf8(content.cast("string"))
    as_latin1 = F.decode(content, "ISO-8859-1")
    if encoding == "iso8859-1":
        return as_latin1
    return F.translate(
        as_latin1,
        _HIGH_BYTES.decode("latin-1"),
        _HIGH_BYTES.decode(encoding, errors="replace"),
    )


def is_decodable(content: Column, encoding: str) -> Column:
    """Return whether a binary value is valid in the given encoding."""
    if normalize_encoding_name(encoding) == "utf-8":
        return F.is_valid_utf8(content.cast("string"))
    return ~decode(content, encoding).contains(_REPLACEMENT_CHAR)


def drop_byte_order_mark(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM) from a binary value."""
    bom = codecs.BOM_UTF8
    has_bom = F.substring(content, 1, len(bom)) == F.lit(bom)
    return F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content)
