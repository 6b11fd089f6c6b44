"""Pack documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import as_column
from comarca.llm.rows import number_duplicates
from comarca.operators.columns import quote_identifier
from comarca.storage.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_COLUMNS = ("sequence_id", "position", "capacity", "filled")


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_parity: int = 65536,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in tokens.

    The cost is the sum of a fixed `overhead`, the padded token count and a quadratic attention
    term, which equals the token count at length `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    tokens: Column | str,
    costs: Mapping[int, float] | None = None,
    id_column: str = "doc_id",
    pieces_per_shard: int = 2000,
) -> DataFrame:
    """Pack documents by token count (`tokens`) using best-fit decreasing with variable bin sizes.

    `costs` maps each allowed sequence length to its cost, and defaults to
    `compute_training_costs()`. Only documents over the maximum length are split, into full-length
    pieces and a remainder. Pieces are hash-partitioned into shards of about `pieces_per_shard`,
    each packed independently by `pack_best_fit`, so the result does not depend on the cluster or
    the input order.

    Returns one row per piece: its document's id, `n_tokens` and `copy`, its `start` and `length`
    in the document, its `sequence_id` and `position`, and that sequence's `capacity` and `filled`
    token count.

    A null, zero or negative count produces one row of length 0 with no sequence. Rows with the same
    id and count are all packed, numbered from 0 by `copy`; null ids are treated like any other id.
    Ties in length are broken by hash. Other columns are ignored, and empty input produces no rows.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("sequence lengths and their costs must be positive")
    max_length = max(costs)
    token_count = F.greatest(as_column(tokens).cast("long"), F.lit(0))
    doc_sizes = number_duplicates(
        docs.select(
            F.col(quote_identifier(id_column)).alias("id"), token_count.alias("tokens")
        )
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = materialize(
        doc_sizes.withColumn("start", F.explode(starts)).select(
            "id",
            F.col("tokens").alias("n_tokens"),
            "copy",
            "start",
            F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).alias(
                "length"
            ),
            F.xxhash64("id", "tokens", "copy", "start").alias("draw"),
        )
    )
    num_shards = pieces.count() // pieces_per_shard + 1
    sharded = pieces.filter("length > 0").withColumn(
        "shard", F.pmod("draw", F.lit(num_shards))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        bin_ids, *placement = pack_best_fit(shard["length"].to_pylist(), costs)
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        for name, values in zip(_PLACEMENT_COLUMNS, [sequence_ids, *placement]):
            shard = shard.append_column(name, pa.array(values, pa.int64()))
        return shard

    schema = ", ".join(
        [sharded.schema.toDDL(), *(f"{name} long" for name in _PLACEMENT_COLUMNS)]
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.unionByName(
        pieces.filter("length = 0"), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_column),
        "n_tokens",
        "copy",
        "start",
        "length",
        *_PLACEMENT_COLUMNS,
    )


def assemble_sequences(
    pieces: DataFrame, docs: DataFrame, tokens: Column | str, id_column: str = "doc_id"
) -> DataFrame:
    """Build training sequences from packed `pieces` and their documents' `tokens` arrays.

    Returns each `sequence_id` with its `capacity`, its unpadded `tokens`, and the `lengths` of its
    pieces for the attention mask. Rows with the same id and length are treated as duplicates.
    """
    join_key = F.struct(
        F.col(quote_identifier(id_column)),
        F.array_size(tokens).cast("long").alias("n_tokens"),
    )
    doc_tokens = docs.select(
        join_key.alias("document"), as_column(tokens).alias("tokens")
    )
    keyed_pieces = pieces.withColumn(
        "document", F.struct(quote_identifier(id_column), "n_tokens")
    )
    token_slice = F.expr(
        "struct(position, length, slice(tokens, int(start) + 1, int(length)) AS tokens)"
    )
    return (
        keyed_pieces.filter("length > 0")
        .join(doc_tokens.dropDuplicates(["document"]), "document")
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(token_slice)).alias("p"))
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(p.tokens) AS tokens",
            "p.length AS lengths",
        )
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return each piece's bin id, position, bin capacity and bin load.

    `lengths` must be in descending order. Each piece goes into the open bin that leaves the least
    free space. If none fits, a new bin is opened with the lowest cost per token that the remaining
    pieces can fill. Finally, each bin is shrunk to the cheapest size that holds its contents.
    """

    def choose_capacity(min_size: int, available_tokens: int) -> int:
        candidates = (size for size in costs if size >= min_size)
        return min(
            candidates,
            key=lambda size: (costs[size] / min(size, available_tokens), size),
        )

    open_bins: list[tuple[int, int]] = []
    loads, bin_ids, positions = [], [], []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = choose_capacity(length, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [choose_capacity(load, load) for load in loads]
    return (
        np.array(bin_ids),
        np.array(positions),
        np.take(capacities, bin_ids),
        np.take(loads, bin_ids),
    )
