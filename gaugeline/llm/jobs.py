"""Job entry points for the corpus operators. Each reads Parquet tables and writes one, failing if the output exists."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from gaugeline.llm import bpe, token_counts
from gaugeline.llm.chat import format_conversations
from gaugeline.llm.chosen_paths import ChosenPaths
from gaugeline.llm.decontamination import MatchRules, drop_contaminated
from gaugeline.llm.html_extraction import extract_main_text
from gaugeline.llm.language_model import PitmanYor, score_texts
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.pii import SpanModel, redact_personal_data
from gaugeline.llm.pii_examples import generate_examples
from gaugeline.llm.quality import QualityRules, filter_by_quality
from gaugeline.llm.url_filter import ALLOW, filter_urls


def judge_urls(
    spark: SparkSession, pages: str, rules: str, output: str, default: str = ALLOW
) -> None:
    """Label each page with the verdict of the longest rule (host, path, verdict) that matches its URL."""
    filter_urls(
        spark.read.parquet(pages), spark.read.parquet(rules), default=default
    ).write.parquet(output)


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of each page (page_id, url, html)."""
    extract_main_text(spark.read.parquet(pages)).write.parquet(output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    rules: QualityRules = QualityRules(),
) -> None:
    """Drop documents (text, lang) that are short, repetitive or atypical of their language."""
    filter_by_quality(spark.read.parquet(documents), rules).write.parquet(output)


def deduplicate(
    spark: SparkSession, documents: str, output: str, link: ChosenPaths = ChosenPaths()
) -> None:
    """Keep one document (doc_id, text) from each cluster of exact or near duplicates."""
    drop_near_duplicates(spark.read.parquet(documents), link).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    match: MatchRules = MatchRules(),
) -> None:
    """Drop documents (doc_id, text) that contain text from a benchmark item (item_id, text)."""
    drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), match
    ).write.parquet(output)


def redact(
    spark: SparkSession, documents: str, output: str, examples: str | None = None
) -> None:
    """Replace PII in each text with placeholders, using a model trained on labelled or synthetic examples."""
    model = SpanModel.fit(
        spark.read.parquet(examples) if examples else generate_examples(spark)
    )
    redact_personal_data(spark.read.parquet(documents), model).write.parquet(output)


def score(
    spark: SparkSession,
    documents: str,
    output: str,
    held_out: str = "false",
    model: PitmanYor = PitmanYor(),
) -> None:
    """Compute the perplexity of each document (doc_id, text).

    Rows that match the ``held_out`` SQL predicate are excluded from training.
    """
    score_texts(spark.read.parquet(documents), expr(held_out), model).write.parquet(
        output
    )


def count_tokens(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> None:
    """Count the bytes and SentencePiece tokens of each document (doc_id, text)."""
    token_counts.count_tokens(spark.read.parquet(documents), tokenizer).write.parquet(
        output
    )


def encode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Encode each document (doc_id, text) as BPE token ids."""
    bpe.encode(spark.read.parquet(documents), tokenizer).write.parquet(output)


def format_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Concatenate turns (conv_id, turn, role, text) into training texts with a loss mask."""
    format_conversations(spark.read.parquet(turns)).write.parquet(output)
