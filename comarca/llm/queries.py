"""Queries that run each operator on a full corpus table, as functions of `(spark, data_dir)`."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm.extraction import Extractor
from comarca.llm.inner_products import quantize, find_top_inner_products
from comarca.llm.mixing import SourceMix, MixConfig, round_robin_weights
from comarca.llm.near_duplicates import NearDuplicateDetector
from comarca.llm.packing import pack_sequences
from comarca.llm.secret_scan import KNOWN_SECRET_KINDS, SecretScanner
from comarca.llm.surrogates import replace_personal_data
from comarca.llm.texts import word_count
from comarca.llm.toxicity import ToxicityTrainer
from comarca.llm.url_rules import (
    Rule,
    apply_url_rules,
    create_rules_df,
    site_rule,
    url_host,
    url_path,
)

TOXICITY_THRESHOLD = 0.3
SECRET_ENV_VAR = "COMARCA_SURROGATE_SECRET"

SITE_RULES = (
    site_rule("block", "net"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)
# Fallback when no site rule matches: gambling, pharma spam, adult sites, ads and executables.
TOPIC_RULES = tuple(
    Rule(topic, pattern, "block")
    for topic, patterns in {
        "gambling": ("^casino^", "^poker^", "^bets^", "^betting^"),
        "pills": ("^cheap^pills^", "^viagra^"),
        "adult": ("^porn^", "^xxx^"),
        "adverts": ("||ads^", "||adserver^", "/banners/*^click^"),
        "programs": (".exe|", ".apk|"),
    }.items()
    for pattern in patterns
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_mix_config() -> MixConfig:
    """Return a config with round-robin weights 3, 1, 2, 150% volume and at most two epochs."""
    return MixConfig(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def get_surrogate_secret() -> str:
    """Read the secret from the environment, falling back to a public one meant only for testing."""
    if secret := os.environ.get(SECRET_ENV_VAR):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can test guesses against these surrogates",
        SECRET_ENV_VAR,
    )
    return "public trial secret"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8192 words and return each piece's placement."""
    return pack_sequences(read_table(spark, data_dir, "documents"), word_count("text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantizing to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's personal data with surrogates and count the replaced mentions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_secret(), count_column="n_replaced"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest site `rule`, then by `topic`; allow by default."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, create_rules_df(spark, SITE_RULES + TOPIC_RULES))
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("topic"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with main-content markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", Extractor.fit(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out 25% of ids from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return docs.select("doc_id", model.assess("text").alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "verdict.evidence",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the known kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner(whole_assignments=True)
    return docs.select("doc_id", scanner.find("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix config."""
    mix = SourceMix(
        read_table(spark, data_dir, "documents"),
        word_count("text"),
        default_mix_config(),
    )
    return mix.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return NearDuplicateDetector(threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )
