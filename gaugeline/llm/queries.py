"""Queries that run the corpus operators on stored corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gaugeline.llm import bpe
from gaugeline.llm.chosen_paths import ChosenPaths
from gaugeline.llm.decontamination import contamination_report
from gaugeline.llm.html_extraction import extract_main_text
from gaugeline.llm.language_model import score_texts
from gaugeline.llm.near_duplicates import near_duplicate_groups
from gaugeline.llm.pii import SpanModel, find_personal_data
from gaugeline.llm.pii_examples import generate_examples
from gaugeline.llm.quality import assess_quality
from gaugeline.llm.tables import load_corpus_table
from gaugeline.llm.token_counts import count_tokens
from gaugeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_host_block_rules,
    filter_urls,
    create_rule_table,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096

# Site rules as (verdict, host, path), and the host blocklist keywords used when no site rule matches.
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains exact or near matches of benchmark items, and how many."""
    return contamination_report(
        *(
            load_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Pitman-Yor model trained on a 90% split of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_texts(load_corpus_table(spark, data_dir, "documents"), held_out)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents that exceed the context length."""
    counts = count_tokens(load_corpus_table(spark, data_dir, "documents"), PIECE_MODEL)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles, and flag the one to keep in each group."""
    return near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"), ChosenPaths(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site rule, falling back to the host blocklist."""
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    blocklist_results = filter_urls(
        pages, build_host_block_rules(pages, BLOCKED_HOST_WORDS)
    ).withColumnRenamed("verdict", "by_list")
    results = filter_urls(
        blocklist_results, create_rule_table(spark, SITE_RULES), default=col("by_list")
    )
    return results.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, SITE_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
best AS (
    SELECT *, (SELECT arg_max({{'rule': r.host || r.path, 'verdict': r.verdict}}, length(r.host || r.path))
               FROM rules r WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS fit
    FROM parsed p)
SELECT page_id, host, path, fit.rule AS rule,
       coalesce(fit.verdict, if(list_has_any(regexp_split_to_array(host, '[.-]'), {list(BLOCKED_HOST_WORDS)}),
                                'block', 'allow')) AS verdict
FROM best
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length and repetition metrics, distances from its language, and ``kept`` flag."""
    return assess_quality(load_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of the spans flagged ``certain``."""
    model = SpanModel.fit(generate_examples(spark))
    detections = find_personal_data(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.encode(
        load_corpus_table(spark, data_dir, "documents"), WORD_TOKENIZER
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", WORD_TOKENIZER), 256).alias("decoded_sha256"),
    )
