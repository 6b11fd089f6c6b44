"""A file content digest that is identical whether the file is read whole or in splits.

Each line is hashed with its position under two seeds, and the hashes are combined with XOR, which
is order-independent. The file size is included to cover what the line hashes omit: a byte order
mark and the trailing line feed.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.encodings import drop_byte_order_mark

_LATIN_1 = "ISO-8859-1"


def line_hashes(raw_line: Column) -> list[Column]:
    """Return two differently seeded hashes of a line's bytes."""
    return [F.xxhash64(F.lit(seed), raw_line) for seed in range(2)]


def digest_from_line_hashes(size: Column, xor_hashes: Iterable[Column]) -> Column:
    """Build the digest from the file size and, per seed, the XOR of each line's `positional_hash`.

    The XOR values may be null for a file with no lines, and are then treated as zero.
    """
    return F.concat_ws(
        ":", size, *(F.hex(F.coalesce(value, F.lit(0))) for value in xor_hashes)
    )


def positional_hash(position: Column, line_hash: Column) -> Column:
    """Combine a line's hash with its 1-based position."""
    return F.xxhash64(position.cast("long"), line_hash)


def digest_from_content(content: Column) -> Column:
    """Compute the digest from a file's full binary content."""
    # Latin-1 maps every byte to a character, so splitting the content as text is lossless.
    text = F.decode(drop_byte_order_mark(content), _LATIN_1)
    lines = F.regexp_extract_all(text, F.lit(r"(?!\z)([^\n]*+)\n?"), 1)
    lines = F.transform(lines, lambda line: F.encode(line, _LATIN_1))

    def xor_line_hashes(seed: int) -> Column:
        hashes = F.transform(
            lines, lambda line, i: positional_hash(i + 1, line_hashes(line)[seed])
        )
        return F.aggregate(
            hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    return digest_from_line_hashes(F.length(content), map(xor_line_hashes, range(2)))
