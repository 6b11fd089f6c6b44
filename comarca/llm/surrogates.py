"""Pseudonymize PII with surrogates that preserve readability and referential integrity."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.entities import PII_PREFILTER_PATTERN, find_mentions
from comarca.llm.names import GENDER_BY_NAME
from comarca.llm.rows import unique_column_name
from comarca.llm.stand_ins import generate_surrogate, format_surrogate
from comarca.llm.texts import map_texts
from comarca.operators.columns import with_pushdown_barrier, quote_identifier
from comarca.operators.skew import salted_join
from comarca.storage.scratch import materialize

_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "value": pa.string(),
        "gender": pa.string(),
    }
)
_ENTITY_KEY = ["kind", "value"]
_MAX_ATTEMPTS = 100


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    text_column: str = "text",
    count_column: str | None = None,
) -> DataFrame:
    """Replace every mention detected by `find_mentions`, writing the count to `count_column`.

    Each entity maps to one surrogate across the corpus regardless of formatting, and distinct
    entities map to distinct surrogates; see `assign_surrogates`. A surrogate preserves the
    original's kind, script, format and, for names, gender, and has valid check digits. Given names
    and surnames are replaced separately, so a full name and the surname alone stay consistent.

    All rows are preserved, including duplicates, and other columns are unchanged; an existing
    `count_column` is overwritten. Texts without mentions, including null and empty ones, are left
    as is. Only texts containing a digit, an `@` or the start of a name are shuffled.
    """
    text = F.col(quote_identifier(text_column))
    key_column = unique_column_name(docs, "text_key")
    edits_column = unique_column_name(docs, "edits")
    digest = F.unhex(F.sha2(text, 256))
    detected = map_texts(_detect_mentions, pa.list_(_MENTION_TYPE), "text")
    texts = with_pushdown_barrier(
        docs.select(digest.alias("digest"), text.alias("text")), found=detected
    )
    texts = texts.filter("found IS NOT NULL").groupBy("digest")
    texts = materialize(
        texts.agg(F.first("found").alias("found"), F.count("*").alias("copies"))
    )

    mentions = texts.select("digest", F.inline("found"))
    replacements = salted_join(
        mentions, assign_surrogates(mentions, secret), _ENTITY_KEY
    )
    edits_by_text = replacements.groupBy(F.col("digest").alias(key_column)).agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "kind", "surrogate"))
        ).alias(edits_column)
    )
    is_candidate = map_texts(_matches_pii_prefilter, pa.bool_(), text)
    max_copies = texts.agg(F.max("copies")).first()[0]
    candidates = docs.filter(is_candidate).withColumn(key_column, digest)
    # A shuffle hash join avoids sorting the texts and separates the two Python UDFs,
    # so each task runs only one.
    lookup = materialize(edits_by_text).hint("shuffle_hash")
    edited = salted_join(
        candidates, lookup, [key_column], "left", largest=max_copies or 0
    )
    edited = edited.withColumn(
        text_column, F.arrow_udf(_apply_edits, "string")(text, edits_column)
    )
    result = edited.unionByName(docs.filter(~is_candidate), allowMissingColumns=True)
    if count_column:
        mention_count = F.coalesce(F.array_size(edits_column), F.lit(0)).cast("long")
        result = result.withColumn(count_column, mention_count)
    return result.drop(key_column, edits_column)


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a `surrogate` to each distinct `kind` and `value`; `mentions` must also have `gender`.

    Surrogates are derived with HMAC-SHA256 keyed by `secret`. A candidate that collides with a real
    value in the corpus, or with the surrogate of a previously assigned or smaller value, is
    regenerated until it is unique. Surrogates get longer when a format's value space is exhausted.
    Listed given names are instead permuted among themselves. The returned mapping can reverse the
    pseudonymization, so it is as sensitive as the secret.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    entities = materialize(
        mentions.groupBy(_ENTITY_KEY).agg(F.min("gender").alias("gender"))
    )
    is_listed = (F.col("kind") == "given_name") & F.col("value").isin(*GENDER_BY_NAME)
    reserved = entities.select("kind", F.col("value").alias("surrogate"))
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        ~is_listed, "value"
    )

    pending, assigned = entities, None
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _generate_candidate(secret.encode(), attempt)
        )
        candidates = candidates.join(
            reserved.withColumn("used", F.lit(True)), ["kind", "surrogate"], "left"
        )
        is_available = (F.row_number().over(collision_window) == 1) & (
            is_listed | F.isnull("used")
        )
        candidates = materialize(candidates.withColumn("free", is_available))
        accepted = candidates.filter("free").select(*_ENTITY_KEY, "surrogate")
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = candidates.filter("NOT free").select(entities.columns)
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(
            candidates.filter("free AND used IS NULL").select("kind", "surrogate")
        )
    raise RuntimeError(f"no free surrogate of kind {pending.first().kind} is left")


def _generate_candidate(secret: bytes, attempt: int) -> Column:
    def generate_batch(
        kinds: pa.Array, values: pa.Array, genders: pa.Array
    ) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), genders.to_pylist())
        return pa.array(
            [generate_surrogate(secret, *entity, attempt) for entity in entities],
            pa.string(),
        )

    return F.arrow_udf(generate_batch, "string")("kind", "value", "gender")


def _matches_pii_prefilter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)


def _detect_mentions(texts: pa.Array) -> pa.Array:
    """Return the mentions in each text, or null if it does not match the PII prefilter."""
    prefilter_mask = _matches_pii_prefilter(texts).to_pylist()
    mentions = [
        find_mentions(text.as_py()) if matched else None
        for text, matched in zip(texts, prefilter_mask)
    ]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite(text: str, text_edits: list[dict] | None) -> str:
        parts, offset = [], 0
        for start, end, kind, surrogate in map(dict.values, text_edits or ()):
            parts += [
                text[offset:start],
                format_surrogate(text[start:end], kind, surrogate),
            ]
            offset = end
        return "".join(parts) + text[offset:]

    rewritten = (
        rewrite(text.as_py(), text_edits.as_py())
        for text, text_edits in zip(texts, edits)
    )
    return pa.array(rewritten, pa.string(), size=len(texts))
