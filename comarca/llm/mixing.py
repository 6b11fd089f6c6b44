"""Mix sources to target weights in fixed-size token blocks, using only built-in Spark functions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.arguments import as_column
from comarca.llm.apportionment import allocate_capped_shares, allocate_seats_by_tranche
from comarca.llm.rows import document_key, number_duplicates, resample_documents
from comarca.operators.columns import quote_identifier
from comarca.operators.ordered import with_row_number
from comarca.operators.skew import broadcast_if_small, join_null_safe
from comarca.storage.scratch import materialize

_BUCKETS_PER_TASK = 4


def weights_by_name(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by name, nulls last."""
    return F.get(
        F.lit(list(weights)), ((F.col("place") - 1) % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and size limits for a source mix.

    `weight` is an expression over `source`, `source_size` and `place` (the rank by name); null or
    negative weights count as 0. The mix contains `volume` times the corpus token count, with at
    most `max_epochs` passes over any source. It is split into shards of `shard_tokens` and blocks
    of `block_tokens`. The block size is halved until the smallest target spans `min_blocks`
    blocks, which bounds the rounding error for every source.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 2048
    shard_tokens: int = 1 << 24
    min_blocks: int = 200
    seed: int = 0


class SourceMix:
    """Samples tokens according to a `MixConfig`, given each document's token count in `tokens`.

    Sainte-Laguë apportionment allocates each source a whole number of blocks per shard. A
    source's documents are concatenated into a ring in seeded order, and consecutive blocks are
    read from a seeded offset. As a result, no token repeats until the source is exhausted, and at
    most two documents per source are partially sampled. The result is independent of partitioning.

    A null source is treated as its own source, and null or negative counts as 0. Duplicate rows
    and ids, including null ids, are separate documents. Ties between quotients are broken by
    source name. Other columns are ignored, but `corpus` preserves them. Empty input produces
    empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokens: Column | str,
        config: MixConfig,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
    ) -> None:
        self._docs = docs
        self._recipe = config
        self._id_column = id_column
        self._key = document_key(id_column, source_column, text_column)
        size = F.greatest(as_column(tokens).cast("long"), F.lit(0)).alias("size")
        source = F.col(quote_identifier(source_column)).alias("source")
        self._sized = materialize(
            number_duplicates(docs.select(self._key.alias("key"), source, size))
        )

        targets = materialize(self._targets())
        positive_targets = targets.filter("target > 0")
        total_tokens, min_target = (
            positive_targets.agg(F.sum("target"), F.min("target")).fillna(0).first()
        )
        self.block_tokens = config.block_tokens
        while (
            self.block_tokens > 1 and self.block_tokens * config.min_blocks > min_target
        ):
            self.block_tokens //= 2
        self._seats = materialize(self._apportion(positive_targets, total_tokens))
        self._sources = materialize(self._select_blocks(targets))

    def sources(self) -> DataFrame:
        """Return each `source` with its `source_size`, `target` and sampled token count `taken`."""
        return self._sources.select("source", "source_size", "target", "taken")

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`, omitting zero counts."""
        allocations = self._seats.join(broadcast_if_small(self._sources), "party")
        return allocations.selectExpr("tranche AS shard", "source", "seats AS blocks")

    def documents(self) -> DataFrame:
        """Return each row's id, `source`, `size`, `source_size`, `target` and tokens `taken`."""
        doc_id = F.col("key.id").alias(self._id_column)
        sampled_tokens = _sampled_token_count().alias("taken")
        return self._laid_out().select(
            doc_id, "source", "size", "source_size", "target", sampled_tokens
        )

    def pieces(self) -> DataFrame:
        """Return the document spans in each `shard`: id, `source`, `start` and `length`."""
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self._recipe.max_epochs)))
        origin = F.expr("offset + lap * source_size - first_token")
        doc_ranges = (
            self._laid_out().withColumn("lap", epochs).withColumn("origin", origin)
        )
        doc_ranges = doc_ranges.withColumns(
            {
                "low": F.expr("greatest(origin, 0)"),
                "high": F.expr("least(origin + size, taken)"),
            }
        )
        # Bin the ranges by roughly one shard's quota to turn the range join into an equi-join.
        range_bins = F.expr(
            "explode(sequence(low DIV cell_tokens, (high - 1) DIV cell_tokens))"
        )
        quotas = self._seats.join(
            broadcast_if_small(self._sources), "party"
        ).withColumns(
            {
                "low": F.col("earlier_seats") * self.block_tokens,
                "high": F.expr("earlier_seats + seats") * self.block_tokens,
            }
        )
        quota = F.struct("tranche", "low", "high").alias("quota")
        quotas = quotas.select("party", range_bins.alias("cell"), quota)
        doc_ranges = doc_ranges.filter("low < high").withColumn("cell", range_bins)
        overlaps = doc_ranges.join(quotas, ["party", "cell"]).withColumns(
            {
                "low": F.greatest("low", "quota.low"),
                "high": F.least("high", "quota.high"),
            }
        )
        return overlaps.filter("low < high AND low DIV cell_tokens = cell").select(
            F.col("quota.tranche").alias("shard"),
            F.col("key.id").alias(self._id_column),
            "source",
            F.expr("low - origin").alias("start"),
            F.expr("high - low").alias("length"),
        )

    def corpus(self) -> DataFrame:
        """Return the resampled input rows, rounding partial samples to whole documents."""
        sampled = self._laid_out().select(
            "key", "size", _sampled_token_count().alias("taken")
        )
        num_copies = F.sum(F.expr("(2 * taken + size) DIV greatest(2 * size, 1)"))
        return resample_documents(self._docs, self._key, sampled, num_copies)

    def _targets(self) -> DataFrame:
        sizes = materialize(
            self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        total_tokens = self._recipe.volume * (
            sizes.agg(F.sum("source_size")).first()[0] or 0
        )
        sortable = sizes.withColumns(
            {"everyone": F.lit(0), "unnamed": F.isnull("source")}
        )
        sources = with_row_number(sortable, ["everyone"], ["unnamed", "source"]).select(
            F.col("place").alias("party"),
            "source",
            "source_size",
            F.greatest(self._recipe.weight.cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * self._recipe.max_epochs).alias("cap"),
        )
        shares = allocate_capped_shares(sources.filter("weight > 0"), total_tokens)
        zero_shares = sources.filter("weight = 0").withColumn("share", F.lit(0.0))
        return shares.union(zero_shares).withColumnRenamed("share", "target")

    def _apportion(self, targets: DataFrame, total_tokens: float) -> DataFrame:
        max_seats = F.ceil(F.col("cap") / self.block_tokens).alias("max_seats")
        parties = targets.select("party", F.col("target").alias("votes"), max_seats)
        total_blocks = math.floor(total_tokens / self.block_tokens + 0.5)
        return allocate_seats_by_tranche(
            parties, total_blocks, -(-self._recipe.shard_tokens // self.block_tokens)
        )

    def _select_blocks(self, targets: DataFrame) -> DataFrame:
        """Add the start (`first_token`) and length (`taken`) of each source's sampled range."""
        tokens = F.col("seats") * self.block_tokens
        allocated = self._seats.groupBy("party").agg(
            F.sum(tokens).alias("won"), F.max(tokens).alias("cell_tokens")
        )
        num_blocks = F.greatest(
            F.ceil(F.col("source_size") / self.block_tokens), F.lit(1)
        )
        first_block = F.pmod(F.xxhash64(F.lit(self._recipe.seed), "source"), num_blocks)
        sampled_tokens = F.least(F.coalesce("won", F.lit(0)), "cap")
        return targets.join(allocated, "party", "left").withColumns(
            {"first_token": first_block * self.block_tokens, "taken": sampled_tokens}
        )

    def _laid_out(self) -> DataFrame:
        """Return each row with its source's columns and its token `offset` in the source's ring.

        Rows are bucketed by the leading bits of their hash, so the prefix sum for a source of any
        size is distributed across tasks, and the bucket count does not affect the order.
        """
        num_partitions = settings.shuffle_partitions(self._docs.sparkSession)
        bucket_bits = (num_partitions * _BUCKETS_PER_TASK).bit_length()
        row_hash = F.xxhash64(F.lit(self._recipe.seed), "key", "size", "copy")
        bucketed = self._sized.withColumns(
            {"draw": row_hash, "bucket": F.shiftright(row_hash, 64 - bucket_bits)}
        )

        def exclusive_prefix_sum(partition_by: list[str], *order_by: str) -> Column:
            window = Window.partitionBy(partition_by).orderBy(*order_by)
            window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return F.sum("size").over(window) - F.col("size")

        keys = ["source", "bucket"]
        buckets = bucketed.groupBy(keys).agg(F.sum("size").alias("size"))
        buckets = buckets.select(
            *keys, exclusive_prefix_sum(["source"], "bucket").alias("carried")
        )
        buckets = join_null_safe(
            buckets, broadcast_if_small(self._sources), ["source"], "inner"
        )
        offset = F.col("carried") + exclusive_prefix_sum(
            keys, "draw", "key", "size", "copy"
        )
        return join_null_safe(bucketed, buckets, keys, "inner").withColumn(
            "offset", offset
        )


def _sampled_token_count() -> Column:
    """Count a document's tokens in its source's sampled range, including wraparound repeats."""

    def count_tokens_before(position: str) -> Column:
        remainder = f"least(greatest(({position}) % source_size - offset, 0), size)"
        return F.expr(f"(({position}) DIV source_size) * size + {remainder}")

    sampled_tokens = count_tokens_before("first_token + taken") - count_tokens_before(
        "first_token"
    )
    return F.when(F.col("size") > 0, sampled_tokens).otherwise(0)
