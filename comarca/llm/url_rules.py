"""Allow or block URLs with pattern rules, using only built-in Spark functions.

A pattern is matched against a URL's lowercased host, followed by its unmodified path and query:

    ||    at the start: the beginning of the host or of one of its labels
    |     at the end: the end of the URL
    *     any sequence of characters
    ^     one character other than an ASCII letter or digit, or either end of the URL

All other characters match literally.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm.rows import unique_column_name
from comarca.llm.texts import null_to_empty
from comarca.operators.columns import quote_identifier
from comarca.operators.skew import salted_join
from comarca.storage.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A literal next to a wildcard or an unanchored end may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL's tokens; rules without a whole token are indexed under it.
_CATCH_ALL_TOKEN = ""
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"
_HOST_START_PATTERN = r"\A(?:[^/?]*\.)?"


class Rule(NamedTuple):
    """A URL pattern and its `action` (allow or block). The highest-priority matching rule wins."""

    name: str
    pattern: str
    action: str
    priority: int = 0


def site_rule(action: str, host: str, path: str = "/") -> Rule:
    """Create a rule for a `path` prefix on a host and its subdomains; the longest match wins."""
    if not path.startswith("/") or set(host + path) & set("*^|?#"):
        raise ValueError(f"not a plain host and path: {host!r}, {path!r}")
    return Rule(host + path, f"||{host.lower()}{path}", action, len(host + path))


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Prefer reading long lists from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast(
        "array<struct<name:string, pattern:string, action:string, priority:int>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add `rule` (the winning rule's name, or null) and `verdict` (its action, or `default`).

    `rules` has the columns of `Rule`. Each rule is indexed by its literal token that occurs in the
    fewest pages, and its regex is evaluated only on URLs containing that token. The index is
    broadcast if it fits in `max_broadcast_bytes`; otherwise a salted join is used.

    Priority ties are resolved in favour of block, then the smaller name. A null priority counts as
    0, and a rule with a null pattern or action never matches. A URL that is null or lacks `://` is
    matched as the empty string. All rows are preserved, including duplicates, and each distinct
    URL is evaluated once. Existing `rule` and `verdict` columns are overwritten. If there are no
    rules, every page gets `default`.
    """
    url = F.col(quote_identifier(url_column))
    address = F.concat(
        url_host(url),
        url_path(url),
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3),
    )
    address_counts = materialize(pages.groupBy(address.alias("address")).count())
    tokens = F.array_append(
        _distinct_matches("address", _TOKEN_PATTERN), _CATCH_ALL_TOKEN
    )
    url_tokens = address_counts.withColumn("token", F.explode(tokens))

    rule_index = index_rules(rules, url_tokens, max_broadcast_bytes)
    matches = _join_on_token(url_tokens, rule_index, max_broadcast_bytes).filter(
        F.rlike("address", "regex")
    )
    precedence = F.struct(
        -F.col("priority"), F.col("action") != "block", "name", "action"
    )
    key_column = unique_column_name(pages, "address")
    match_column = unique_column_name(pages, "winner")
    best_matches = matches.groupBy(F.col("address").alias(key_column)).agg(
        F.min(precedence).alias(match_column)
    )

    max_count = address_counts.agg(F.max("count")).first()[0] or 0
    joined = salted_join(
        pages.withColumn(key_column, address),
        materialize(best_matches),
        [key_column],
        "left",
        max_count,
    )
    verdict = F.coalesce(F.col(match_column)["action"], F.lit(default))
    return joined.withColumns(
        {"rule": F.col(match_column)["name"], "verdict": verdict}
    ).drop(key_column, match_column)


def index_rules(
    rules: DataFrame, url_tokens: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return each rule with its `regex` and its rarest `token` by total `count` in `url_tokens`."""
    priority = F.coalesce(F.col("priority").cast("long"), F.lit(0)).alias("priority")
    normalized = rules.select("name", "pattern", "action", priority)
    literals = F.explode_outer(_distinct_matches("pattern", _WHOLE_TOKEN_PATTERN))
    rule_tokens = normalized.dropna(subset=["pattern", "action"]).withColumn(
        "token", literals
    )
    rule_tokens = materialize(rule_tokens.fillna({"token": _CATCH_ALL_TOKEN}))

    matched_tokens = _join_on_token(
        url_tokens, rule_tokens.select("token").distinct(), max_broadcast_bytes
    )
    frequencies = matched_tokens.groupBy("token").agg(F.sum("count").alias("pages"))
    sort_key = F.struct(F.coalesce("pages", F.lit(0)), -F.length("token"), "token")
    grouped_by_rule = salted_join(rule_tokens, frequencies, ["token"], "left").groupBy(
        *Rule._fields
    )
    return grouped_by_rule.agg(F.min(sort_key)["token"].alias("token")).select(
        "token",
        "name",
        "action",
        "priority",
        _pattern_to_regex(F.col("pattern")).alias("regex"),
    )


def _join_on_token(
    url_tokens: DataFrame, lookup: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    lookup = materialize(lookup)
    estimated_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        return url_tokens.join(F.broadcast(lookup), "token")
    return salted_join(url_tokens, lookup, ["token"])


def _distinct_matches(column: str, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(column, F.lit(pattern), 0))


def _pattern_to_regex(pattern: Column) -> Column:
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(
        F.regexp_replace(body, r"\*+", ".*"), F.lit("^"), F.lit(_SEPARATOR_PATTERN)
    )
    start_anchor = F.when(pattern.startswith("||"), _HOST_START_PATTERN)
    return F.concat_ws(
        "", F.lit("(?s)"), start_anchor, body, F.when(pattern.endswith("|"), r"\z")
    )
