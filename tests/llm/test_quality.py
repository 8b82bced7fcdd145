import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, every, lit

from gaugeline.llm import queries
from gaugeline.llm.quality import (
    MEASURES,
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
)
from gaugeline.llm.tables import load_corpus_table
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

CLEAN = [
    generate_text(n_words, seed)
    for seed, n_words in enumerate([10, 12, 25, 30, 60, 200, 900] * 4)
]
# Deliberately corrupted synthetic texts.
JUNK = [
    generate_text(100, 1).upper(),
    generate_text(100, 2).replace(" ", "### "),
    " ".join(map(str, range(5000, 5100))),
    " ".join(VOCABULARY[100:300]),
]


def expected_base_measures(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_measures_match_reference(spark):
    filler = " ".join(VOCABULARY[:40])
    repetitive_texts = [
        "x x x x x",
        "x x x x x x",
        f"a b c d e {filler} a b c d e",
        f"a b c d e {filler[3:]} a b c d e",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *JUNK,
        *repetitive_texts,
        "#*$%&|<>+=@",
        generate_text(100_000, 1),
        "ho " * 100_000,
    ]
    assessed = assess_quality(documents(spark, texts))
    expected = [
        (doc_id, *expected_base_measures(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(assessed.select("doc_id", *MEASURES, "base_failed"), expected)
    assert not re.search("Python|Arrow", get_physical_plan(assessed))


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_drops_divergent_documents_and_preserves_columns(spark, any_layout):
    docs = with_conflicting_columns(
        documents(spark, [*CLEAN, *JUNK, None, "", "too short"]),
        "kept",
        "words",
        "row",
        "rare",
    )
    docs = docs.union(docs.filter("doc_id = 0"))
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, docs.filter(col("doc_id") < len(CLEAN)))


def test_drops_texts_without_common_words_even_when_corpus_share_is_low(spark):
    # A synthetic language where common words make up 18% of tokens, plus synthetic texts that contain none.
    common, rare = VOCABULARY[:16], VOCABULARY[16:]
    clean = [
        common * 2 + (rare * 2)[start : start + 143] for start in range(0, len(rare), 2)
    ]
    clean += [
        common[: n_words // 8] + rare[: n_words - n_words // 8]
        for n_words in (25, 50, 80, 110)
    ]
    foreign = [
        [f"{word}x" for word in rare[:n_words]] for n_words in range(50, 111, 10)
    ]
    assessed = assess_quality(documents(spark, map(" ".join, clean + foreign)))
    assert_same_rows(
        assessed.select("doc_id", "kept"),
        [(n, n < len(clean)) for n in range(len(clean + foreign))],
    )


def test_keeps_documents_when_distances_cannot_be_computed(spark):
    foreign = " ".join(f"{word}x" for word in generate_text(200, 1).split())
    docs = documents(spark, CLEAN).union(documents(spark, [foreign], "rare"))
    docs = docs.union(documents(spark, [*CLEAN, foreign], None))
    assessed = assess_quality(docs.withColumn("doc_id", col("lang")))
    stats_by_lang = assessed.groupBy("doc_id").agg(
        every("kept"), count("char_distance") > 0, count("word_distance")
    )
    assert_same_rows(
        stats_by_lang,
        [("xx", True, True, 20), ("rare", True, False, 0), (None, True, True, 0)],
    )
    assert filter_by_quality(docs.limit(0)).isEmpty()


def test_stored_document_quality_matches_labels(spark, stored_tables):
    assessed = to_tuples(
        queries.document_quality(spark, stored_tables).drop(
            "char_distance", "word_distance"
        )
    )
    rows = to_tuples(
        load_corpus_table(spark, stored_tables, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        [row[:-1] for row in assessed],
        [(doc_id, *expected_base_measures(text)) for doc_id, text in rows],
    )
    labels = dict(
        to_tuples(
            load_corpus_table(spark, stored_tables, "labels").select(
                "doc_id", "quality"
            )
        )
    )
    confusion_matrix = Counter(
        (labels.get(row[0]), row[-1]) for row in assessed if not row[-2]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
