"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from gaugeline.llm import bpe
from gaugeline.llm.decontamination import drop_contaminated
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.pii import SpanModel, redact_personal_data
from gaugeline.llm.pii_examples import generate_examples
from gaugeline.llm.quality import filter_by_quality
from gaugeline.llm.queries import WORD_TOKENIZER
from gaugeline.llm.tables import load_corpus_table
from gaugeline.plans.sizing import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or atypical for its language."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group.

    Identical rows are reduced to one. Documents with blank text are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark.

    Documents with null or empty text are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped; rows without PII are unchanged."""
    return redact_personal_data(docs, SpanModel.fit(generate_examples(spark)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row. Null or empty text yields no tokens."""
    return bpe.encode(docs, WORD_TOKENIZER).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
