"""Capped proportional allocation, and integer seat apportionment by Sainte-Laguë.

Each party is a DataFrame row with a unique numeric `party` ID. The number of parties is unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.rows import replicate_rows
from comarca.operators.ordered import split_into_blocks, running_sums
from comarca.storage.scratch import materialize


def allocate_capped_shares(parties: DataFrame, total: float) -> DataFrame:
    """Add a `share` column that splits `total` in proportion to `weight`, limited by `cap`.

    Any excess is redistributed among the other parties until none exceeds its cap (water-filling).
    Sorting by `cap / weight` puts the capped parties first, so running sums identify them in a
    single pass. Weights must be positive.
    """
    keyed_df = parties.withColumns(
        {"everyone": F.lit(0), "full_at": F.expr("cap / weight")}
    )
    blocks = split_into_blocks(keyed_df, ["everyone"], ["full_at", "party"])
    cumulative_df = materialize(
        running_sums(*blocks, cap=F.col("cap"), weight=F.col("weight"))
    )
    remaining_total = total - F.col("cap_before")
    remaining_weight = F.col("weight_total") - F.col("weight_before")
    uncapped_df = cumulative_df.filter(
        F.col("cap") * remaining_weight > remaining_total * F.col("weight")
    )
    cutoff = (
        uncapped_df.orderBy("full_at", "party")
        .select(remaining_total, remaining_weight)
        .first()
    )
    share = (
        F.least("cap", cutoff[0] * F.col("weight") / cutoff[1])
        if cutoff
        else F.col("cap")
    )
    return cumulative_df.select(*parties.columns, share.cast("double").alias("share"))


def allocate_seats_by_tranche(
    parties: DataFrame, seats: int, tranche_seats: int
) -> DataFrame:
    """Allocate `seats` to the highest quotients `votes` / 1, 3, 5, ..., `tranche_seats` at a time.

    Each party is capped at `max_seats`, and ties go to the lowest party ID. Votes must be positive
    and already consistent with `max_seats`, up to rounding. Returns `tranche`, `party`, `seats` and
    `earlier_seats` for each tranche in which a party wins at least one seat.

    Quotients are not fully enumerated. With h seats among n parties, the rounded quotas for house
    sizes h - n and h + n are lower and upper bounds on a party's seats. Only the few quotients
    between these bounds are ranked, for all tranches at once.
    """
    num_parties, total_votes = parties.agg(F.count("*"), F.sum("votes")).first()
    num_tranches = -(-seats // tranche_seats)
    party_tranches = replicate_rows(
        parties.withColumn("tranches", F.lit(num_tranches)), "tranches", "tranche"
    )
    house_size = F.least((F.col("tranche") + 1) * tranche_seats, F.lit(seats))

    def round_quota(size: Column) -> Column:
        quota = F.floor(F.col("votes") / total_votes * F.greatest(size, F.lit(0)) + 0.5)
        return F.least(quota, "max_seats")

    # A party's first row represents all its guaranteed seats and sorts ahead of every quotient.
    is_guaranteed = F.col("seat") == F.col("sure_seats")
    candidates = party_tranches.withColumn(
        "sure_seats", round_quota(house_size - num_parties)
    )
    candidates = candidates.withColumn(
        "seat",
        F.explode(F.sequence("sure_seats", round_quota(house_size + num_parties))),
    )
    quotient = F.when(is_guaranteed, float("inf")).otherwise(
        F.col("votes") / (2 * F.col("seat") - 1)
    )
    seat_count = F.when(is_guaranteed, F.col("sure_seats")).otherwise(1)
    candidates = candidates.select(
        "tranche", "party", (-quotient).alias("turn"), seat_count.alias("claim")
    )

    blocks = split_into_blocks(materialize(candidates), ["tranche"], ["turn", "party"])
    awarded_df = running_sums(*blocks, claim=F.col("claim")).filter(
        F.col("claim_before") < house_size
    )
    # Seat counts are cumulative: add each to its own tranche and subtract it from the next.
    exploded_df = awarded_df.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    allocations = exploded_df.groupBy(
        F.expr("tranche + later").alias("tranche"), "party"
    ).agg(
        F.sum(F.expr("claim * (1 - 2 * later)")).alias("seats"),
        F.sum(F.expr("claim * later")).alias("earlier_seats"),
    )
    return allocations.filter("seats > 0")
