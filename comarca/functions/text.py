"""Clean labels, join keys and session tokens."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.arguments import as_column

# Unicode whitespace, including tab and no-break space, as characters and as a regex class.
WHITESPACE_CHARS = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; Spark's `trim` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalize_key(key: Column | str) -> Column:
    """Normalize a join key of any type by casting it to string and stripping whitespace."""
    return strip(as_column(key).cast("string"))


def strip_label_prefix(label: Column | str, prefix: str) -> Column:
    """Remove a leading `prefix` and the whitespace after it. Other labels are unchanged."""
    return F.regexp_replace(label, f"^{re.escape(prefix)}{WHITESPACE_PATTERN}*", "")


def extract_last_word(text: Column | str) -> Column:
    """Extract the last whitespace-delimited word of an already stripped string."""
    return F.regexp_replace(text, f"(?s)^.*{WHITESPACE_PATTERN}", "")


def clean_session_id(token: Column | str) -> Column:
    """Unwrap a token that was serialized as a bytes literal: `b'QUJD=='` becomes `QUJD`.

    The `b'` prefix, the closing quote and the `=` padding are each removed only if present.
    """
    token = as_column(token)
    prefix_len = F.when(token.startswith("b'") | token.startswith('b"'), 2).otherwise(0)
    suffix_len = (token.endswith("'") | token.endswith('"')).cast("int")
    return F.rtrim(
        F.substring(token, prefix_len + 1, F.length(token) - prefix_len - suffix_len),
        F.lit("="),
    )
