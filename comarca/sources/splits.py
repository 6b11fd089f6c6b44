"""Read files that are too large for a single task, with exact line and record numbers.

Spark's text source divides a file into splits and preserves line order within each split. Lines
are counted as they are read, and an offset table with one row per split gives each split's starting
point. The text is therefore materialized once, and shuffled only to merge multiline records.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.delimited import has_unclosed_quote
from comarca.functions.digests import (
    digest_from_line_hashes,
    line_hashes,
    positional_hash,
)
from comarca.functions.encodings import decode, is_decodable
from comarca.operators.ordered import Ordering, running_maxima, running_sums
from comarca.operators.skew import broadcast_if_small
from comarca.sources.documents import Documents
from comarca.sources.formats import TextFormat
from comarca.sources.lines import collect_lines
from comarca.storage.scratch import materialize

_SPLIT_KEY = ["file_id", "split"]
_HASH_COLUMNS = ["_first_hash", "_second_hash"]
_LINE_ORDERING = Ordering(keys=["file_id"], order=["position"], block="split")
# Broadcast the offsets (a few numbers per split) for up to this many splits, over 100 TB of input.
_MAX_BROADCAST_SPLITS = 1_000_000


def documents_from_splits(
    files_df: DataFrame, scan_df: DataFrame, fmt: TextFormat
) -> Documents:
    """Build `Documents` from file metadata and a line scan with `file_id`, `split` and `raw` bytes.

    `files_df` has `path`, `received_at` and `size`; its `problem` and `digest` may already be set.
    """
    # Split boundaries depend on the executors available at the time, so scan the files only once.
    lines_df = _materialize_numbered_lines(_with_line_metadata(scan_df, fmt))
    content_stats_df = lines_df.groupBy("file_id").agg(
        F.bool_and("_decodable").alias("_decodable"),
        *(
            F.bit_xor(positional_hash(F.col("position"), F.col(name))).alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    if fmt.multiline and not lines_df.filter("_opens").isEmpty():
        lines_df = _materialize_numbered_lines(_merge_multiline_records(lines_df))

    lines_df = _number_records(lines_df, fmt)
    after_leading = F.col("position") > fmt.leading_lines
    is_record = (
        after_leading
        & (F.col("position") <= F.col("last_line"))
        & (F.col("line_text") != "")
    )
    in_header = ~after_leading | (is_record & (F.col("record_no") <= 0))
    headers_df = lines_df.filter(
        in_header & (F.col("position") > fmt.skip_rows)
    ).groupBy("file_id")
    headers_df = headers_df.agg(collect_lines(F.lit(True)).alias("header"))
    last_lines_df = lines_df.groupBy("file_id").agg(
        F.max("last_line").alias("last_line")
    )

    problem = F.when(F.col("size") == 0, "empty").when(
        ~F.col("_decodable"), "bad_encoding"
    )
    for per_file_df in (content_stats_df, headers_df, last_lines_df):
        files_df = files_df.join(per_file_df, "file_id", "left")
    metadata_df = files_df.select(
        "file_id",
        "path",
        "received_at",
        F.coalesce("header", F.array()).alias("header"),
        F.coalesce("problem", problem).alias("problem"),
        F.coalesce(
            "digest", digest_from_line_hashes(F.col("size"), map(F.col, _HASH_COLUMNS))
        ).alias("digest"),
        F.lit(fmt.leading_lines + 1).alias("first_line"),
        "last_line",
    )
    body_df = lines_df.filter(is_record & (F.col("record_no") > 0))
    body_df = body_df.selectExpr(
        "file_id", "position AS line_no", "record_no", "line_text AS text"
    )
    return Documents.from_lines(metadata_df, body_df, "file_id", fmt)


def _with_line_metadata(scan_df: DataFrame, fmt: TextFormat) -> DataFrame:
    raw, text = F.col("raw"), F.col("line_text")
    ends_with_cr = raw.cast("string").endswith("\r")
    without_cr = F.substring(raw, 1, F.length(raw) - ends_with_cr.cast("int"))
    lines_df = scan_df.withColumns(
        {
            "line_text": decode(without_cr, fmt.encoding),
            "_decodable": is_decodable(raw, fmt.encoding),
            **dict(zip(_HASH_COLUMNS, line_hashes(raw), strict=True)),
        }
    )
    # `_opens` and `_stays` say whether a line ends inside a quoted field when it starts outside or
    # inside one, respectively. Only an unescaped (not doubled) quote can close a field.
    quote_columns = {
        "_ending": F.when(ends_with_cr, "\r\n").otherwise("\n"),
        "_opens": text.contains('"') & has_unclosed_quote(text, fmt.sep),
        "_stays": ~text.contains('"')
        | has_unclosed_quote(F.concat(F.lit('"'), text), fmt.sep),
        "_closes": F.replace(text, F.lit('""')).contains('"'),
    }
    return lines_df.withColumns(quote_columns if fmt.multiline else {}).drop("raw")


def _materialize_numbered_lines(lines_df: DataFrame) -> DataFrame:
    """Materialize lines and number them per file. The input must be ordered within each split.

    Adds `position`, `filled` (running count of non-empty lines) and `length` (lines in the file).
    """

    def running_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for flags in batches:
            yield pa.array(offset + np.cumsum(flags.to_numpy(zero_copy_only=False)))
            offset += flags.true_count

    has_text = F.col("line_text") != ""
    counter_columns = {
        "_has_text": has_text,
        "_index": F.monotonically_increasing_id(),
        "_count": F.arrow_udf(running_count, "long").asNondeterministic()(has_text),
    }
    materialized_df = materialize(lines_df.withColumns(counter_columns))
    split_stats_df = materialized_df.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if("_has_text").alias("filled"),
        *(F.max(name).alias(name) for name in ("_index", "_count")),
    )
    file_window = Window.partitionBy("file_id")
    offsets_df = split_stats_df.select(
        *_SPLIT_KEY,
        (F.sum("lines").over(file_window.orderBy("split")) - F.col("_index")).alias(
            "position"
        ),
        (F.sum("filled").over(file_window.orderBy("split")) - F.col("_count")).alias(
            "filled"
        ),
        F.sum("lines").over(file_window).alias("length"),
    )
    joined_df = materialized_df.join(
        broadcast_if_small(materialize(offsets_df), _MAX_BROADCAST_SPLITS), _SPLIT_KEY
    )
    numbering_columns = {
        "position": F.expr("position + _index"),
        "filled": F.expr("filled + _count"),
    }
    return joined_df.withColumns(numbering_columns).drop(*counter_columns)


def _number_records(lines_df: DataFrame, fmt: TextFormat) -> DataFrame:
    """Add `record_no` (1 for the first data record) and `last_line` (the line before the footer)."""
    skipped_count = F.lit(fmt.header_records)
    if fmt.leading_lines:
        leading_df = lines_df.filter(F.col("position") <= fmt.leading_lines).groupBy(
            "file_id"
        )
        leading_df = materialize(leading_df.agg(F.max("filled").alias("_on_top")))
        lines_df = lines_df.join(
            broadcast_if_small(leading_df, _MAX_BROADCAST_SPLITS), "file_id"
        )
        skipped_count += F.col("_on_top")
    return lines_df.withColumns(
        {
            "record_no": F.col("filled") - skipped_count,
            "last_line": F.col("length") - fmt.skip_footer,
        }
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each record with quoted newlines into one row, preserving order."""
    line_key = ["file_id", "position"]
    fragments_df = _mark_open_quotes(
        lines_df.select(*line_key, "split", "_opens", "_stays", "_closes")
    )
    fragments_df = running_sums(
        fragments_df, _LINE_ORDERING, ends=(~F.col("_open")).cast("int")
    )
    fragments_df = materialize(
        fragments_df.selectExpr(*line_key, "_open", "ends_before AS _record")
    )
    fragments_df = broadcast_if_small(fragments_df, _MAX_BROADCAST_SPLITS)
    fragment = F.expr(
        "struct(position, split, line_text || if(_open, _ending, '') AS text)"
    )
    multiline_df = (
        lines_df.join(fragments_df, line_key)
        .groupBy("file_id", "_record")
        .agg(F.sort_array(F.collect_list(fragment)).alias("p"))
        .selectExpr("file_id", "p[0].position", "p[0].split", "array_join(p.text, '')")
    )
    single_line_df = lines_df.join(fragments_df, line_key, "left_anti").select(
        *line_key, "split", "line_text"
    )
    return (
        single_line_df.union(multiline_df)
        .repartition(*_SPLIT_KEY)
        .sortWithinPartitions(line_key)
        .drop("position")
    )


def _mark_open_quotes(lines_df: DataFrame) -> DataFrame:
    """Return lines that start or end inside a quoted field, with `_open` set if they end in one.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state before
    a line therefore follows from the last reset (the anchor) and the toggles since. A quote that is
    never closed is treated as literal text; otherwise it would consume the rest of the file.
    """
    toggles = F.expr("int(_opens AND NOT _stays)")
    closes = F.expr("int(_closes)")
    lines_df = running_sums(lines_df, _LINE_ORDERING, flips=toggles, closes=closes)
    # Encode the position so that the latest anchor is the maximum; the lowest bit holds its state.
    anchor = F.expr(
        "if(_opens = _stays, 2 * position + (int(_opens) + flips_before) % 2, NULL)"
    )
    starts_in_quotes = F.expr("(coalesce(anchor_before, 0) + flips_before) % 2 = 1")
    ends_in_quotes = F.when(starts_in_quotes, F.col("_stays")).otherwise(
        F.col("_opens")
    )
    remaining_closes = F.expr("closes_total - closes_before")
    return materialize(
        running_maxima(lines_df, _LINE_ORDERING, anchor=anchor)
        .withColumn("_open", ends_in_quotes & (remaining_closes > closes))
        .filter(F.col("_open") | (starts_in_quotes & (remaining_closes > 0)))
        .select(*_SPLIT_KEY, "position", "_open")
    )
