"""From raw documents to training sequences, in five stages with a stored table after each."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm.mixing import SourceMix
from comarca.llm.near_duplicates import NearDuplicateDetector
from comarca.llm.packing import pack_sequences
from comarca.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    default_mix_config,
    get_surrogate_secret,
)
from comarca.llm.surrogates import replace_personal_data
from comarca.llm.texts import word_count
from comarca.llm.toxicity import ToxicityTrainer
from comarca.session import build_session
from comarca.storage.scratch import cleanup_intermediates, new_scratch_path
from comarca.storage.tables import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled examples and keep documents below the threshold."""
    model = ToxicityTrainer().fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.assess("text")["score"] < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, plus all empty documents.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return NearDuplicateDetector(threshold=0.8).keep_one(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars`."""
    pseudonymized = replace_personal_data(docs, get_surrogate_secret())
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents with the default mix config; each appears zero, one or two times."""
    return SourceMix(docs, word_count("text"), default_mix_config()).corpus()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the placement of each chunk."""
    return pack_sequences(docs, word_count("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, each on the previous stage's output.

    Every stage is written as a Parquet table under `output`, by default a new scratch folder.
    Stages that have already completed there are skipped.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}")
        if not table.exists():
            with cleanup_intermediates():
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the tables of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
