"""Split delimited documents, each with its own header, into header and body.

A document has one of two representations. A small file is a single row and is split without a
shuffle. A large file or a report from the landing zone has one row per line, so it never has to
fit in one task. `Documents` gives the parsers a single interface to both.
"""

import math
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.delimited import split_lines
from comarca.functions.digests import digest_from_content
from comarca.functions.encodings import decode, drop_byte_order_mark, is_decodable
from comarca.operators.columns import with_pushdown_barrier
from comarca.operators.skew import add_salt
from comarca.sources.formats import TextFormat
from comarca.storage.scratch import materialize

# Head rows are nearly identical and compress to a few bytes, but take kilobytes each once parsed.
# The broadcast threshold is therefore a row count rather than a size on disk.
_MAX_BROADCAST_HEADS = 1000
# Parsing a line with many fields costs about as much as processing this many ordinary rows.
_ROWS_PER_LINE = 100


@dataclass(frozen=True)
class BodyLines:
    """The lines of documents stored as one row per line.

    `texts` is the document count and `longest` is an upper bound on the body lines per document.
    """

    rows: DataFrame
    texts: int
    longest: int

    def join(self, heads: DataFrame, key: str) -> DataFrame:
        """Join each document's body lines to its head row, salting the join key if needed."""
        rows = self.rows
        join_keys = [key]
        can_broadcast = self.texts <= _MAX_BROADCAST_HEADS
        max_lines = math.ceil(
            settings.max_group_rows(rows.sparkSession) / _ROWS_PER_LINE
        )
        if not can_broadcast and self.longest > max_lines:
            rows, heads = add_salt(rows, heads, join_keys, max_lines)
            join_keys = [key, "_salt"]
        joined = rows.join(
            heads.hint("broadcast" if can_broadcast else "merge"), join_keys
        ).drop("_salt")
        return joined.filter("line_no >= first_line AND line_no <= last_line")


@dataclass(frozen=True)
class Documents:
    """A collection of delimited text documents.

    Attributes:
        key: The column that identifies a document.
        fmt: The format shared by all documents.
        heads: One metadata row (the head row) per document, with its `header` lines and a `problem`
            that is null if it is readable. If `whole` is true, the row also holds the `body`.
        lines: The body lines of the documents stored as one row per line, if there are any.
    """

    key: str
    fmt: TextFormat
    heads: DataFrame
    lines: BodyLines | None = None

    @classmethod
    def from_contents(cls, files: DataFrame, fmt: TextFormat) -> Self:
        """Build documents from one row per file, with `file_id` and the binary `content`."""
        content_cols, lines, line_cols = _line_split_columns(fmt)
        heads = with_pushdown_barrier(
            files.withColumns(content_cols), _lines=lines
        ).withColumns(line_cols)
        return cls("file_id", fmt, heads.drop("content", "_lines"))

    @classmethod
    def from_lines(
        cls, heads: DataFrame, lines: DataFrame, key: str, fmt: TextFormat
    ) -> Self:
        """Build documents whose body is the `lines` from `first_line` to `last_line` in `heads`."""
        heads = materialize(heads)
        num_documents, max_span = heads.selectExpr(
            "count(*)", "max(double(last_line) - first_line)"
        ).first()
        if num_documents > _MAX_BROADCAST_HEADS:
            heads = heads.repartition(
                settings.shuffle_partitions(heads.sparkSession), key
            )
        body = BodyLines(lines, num_documents, longest=int(max_span or 0) + 1)
        return cls(key, fmt, heads.withColumn("whole", F.lit(False)), body)

    def including(self, other: Self) -> Self:
        """Return the union with `other`, whose documents must each be stored as a single row."""
        return self.with_heads(
            other.heads.unionByName(self.heads, allowMissingColumns=True)
        )

    def with_heads(self, heads: DataFrame) -> Self:
        """Return a copy that uses `heads`, a filtered or enriched version of the head rows."""
        return replace(self, heads=heads)

    def records(
        self, condition: Column | None = None, with_heads: bool = False
    ) -> DataFrame:
        """Return the non-empty body lines of the documents whose head row matches `condition`.

        Each row has its head row's columns plus `line_no`, `record_no` and `text`, so anything
        derived from a header is computed once per document. `with_heads` adds a record 0 without
        text for every document, so a single pass also identifies the files that have no records.
        """
        condition = F.col("problem").isNull() if condition is None else condition
        head_cols = [
            name
            for name in self.heads.columns
            if name not in ("header", "whole", "body")
        ]
        parts = []
        if "body" in self.heads.columns:
            body = F.when(condition, F.col("body")).otherwise(F.array())
            lines = F.array_prepend(body, F.lit(None)) if with_heads else body
            record_no = f"bigint(_index + {int(not with_heads)}) AS record_no"
            parts.append(
                self.heads.filter("whole")
                .select(*head_cols, F.posexplode(lines).alias("_index", "_line"))
                .selectExpr(*head_cols, "_line.line_no", record_no, "_line.text")
            )
        if self.lines is not None:
            heads = self.heads.filter("NOT whole")
            parts.append(
                self.lines.join(heads.filter(condition).select(*head_cols), self.key)
            )
            if with_heads:
                parts.append(heads.selectExpr(*head_cols, "0L AS record_no"))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


@cache
def _line_split_columns(
    fmt: TextFormat,
) -> tuple[dict[str, Column], Column, dict[str, Column]]:
    """Return the columns derived from `content`, the `_lines` array, and those derived from it.

    Cached because building them takes hundreds of JVM calls, which every batch would repeat.
    """
    content = F.col("content")
    problem = F.when(F.length(content) == 0, "empty").when(
        ~is_decodable(content, fmt.encoding), "bad_encoding"
    )
    text = decode(drop_byte_order_mark(content), fmt.encoding)

    first_line = fmt.leading_lines + 1
    num_skipped = fmt.leading_lines + fmt.skip_footer
    numbered_lines = f"""transform(
        slice(_lines, {first_line}, greatest(size(_lines) - {num_skipped}, 0)),
        (line, i) -> struct(bigint(i + {first_line}) AS line_no, line AS text))"""
    records = F.expr(f"filter({numbered_lines}, record -> record.text <> '')")
    if fmt.fixed_header:
        header = F.slice("_lines", fmt.skip_rows + 1, fmt.header_rows)
    else:
        header = F.slice(records, 1, fmt.header_rows)["text"]
    body = F.slice(records, fmt.header_records + 1, F.size("_lines"))
    return (
        {"problem": problem, "digest": digest_from_content(content)},
        split_lines(text, fmt.sep, fmt.multiline),
        {"header": header, "whole": F.lit(True), "body": body},
    )
