import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugeline.llm import queries
from gaugeline.llm.language_model import PitmanYor, score_texts
from gaugeline.llm.seating import TableSampler
from gaugeline.llm.tables import load_corpus_table
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_shuffled_df

EOS_TOKEN = None
FAST_SAMPLING_OPTIONS = {"burn_in": 0, "samples": 1}
BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), EOS_TOKEN]


def expected_base_rows(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()

    def build_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )

    return [build_row(doc_id, tokenize(text)) for doc_id, text in rows]


def log_stirling(n_customers, discount):
    """Return log generalized Stirling numbers for 1, 2, ... tables, using the Chinese restaurant process recurrence."""
    row = np.zeros(1)
    for n_seated in range(1, n_customers):
        existing_table_term = row + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        row = np.logaddexp([*existing_table_term, -np.inf], [-np.inf, *row])
    return row


def rising_factorial(start, step, n):
    return math.prod(start + step * k for k in range(n))


def exact_predictions(texts, model, query_bigrams):
    """Return the posterior predictive probabilities of ``query_bigrams``, marginalized over all table counts."""
    bigram_counts = Counter(
        bigram for text in texts for bigram in pairwise([EOS_TOKEN, *tokenize(text)])
    )
    context_counts, weighted_sums, evidence = (
        Counter(context for context, _ in bigram_counts.elements()),
        Counter(),
        0.0,
    )
    for counts in product(*(range(1, n + 1) for n in bigram_counts.values())):
        table_counts = Counter(dict(zip(bigram_counts, counts)))
        by_context, by_word = (
            Counter(bigram[i] for bigram in table_counts.elements()) for i in (0, 1)
        )
        weight = math.exp(
            sum(
                log_stirling(bigram_counts[bigram], model.discount)[n - 1]
                for bigram, n in table_counts.items()
            )
        )
        weight *= math.prod(
            rising_factorial(model.strength, model.discount, n)
            for n in by_context.values()
        )
        weight *= math.prod(
            rising_factorial(1 - model.parent_discount, 1, n - 1)
            for n in by_word.values()
        )
        weight /= rising_factorial(model.parent_strength, 1, table_counts.total())
        evidence += weight
        for context, word in query_bigrams:
            oov_mass = (
                model.parent_strength + model.parent_discount * len(by_word)
            ) / (len(by_word) + 1)
            parent_prob = (
                by_word[word] - model.parent_discount if word in by_word else oov_mass
            )
            parent_prob /= model.parent_strength + table_counts.total()
            backoff_mass = model.strength + model.discount * by_context[context]
            mass = (
                bigram_counts[context, word]
                - model.discount * table_counts[context, word]
                + backoff_mass * parent_prob
            )
            weighted_sums[context, word] += (
                weight * mass / (model.strength + context_counts[context])
            )
    return {bigram: total / evidence for bigram, total in weighted_sums.items()}


@pytest.mark.parametrize(
    ("customers", "weight"),
    [(1, 5), (2, 0.3), (9, 2), (256, 20), (257, 0.2), (900, 30), (900, 3000)],
)
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    counts = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, 0.7) + counts * np.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    samples = TableSampler(0.7).draw(
        np.full(20_000, customers), np.full(20_000, weight), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        np.sqrt(probs @ (counts - mean) ** 2), rel=0.1, abs=1e-9
    )


def test_averaged_predictions_approximate_exact_posterior(spark):
    training = ["a b a b a b", "a b c", "c c c a"]
    held_out = ["b a", "c b new", "a a"]
    model = PitmanYor(discount=0.6, burn_in=1, samples=14, cell_tokens=9)
    scored = score_texts(
        documents(spark, training + held_out), col("doc_id") > 2, model
    )
    scores = dict(to_tuples(scored["doc_id", "score"]))
    doc_bigrams = [
        list(pairwise([EOS_TOKEN, *tokenize(text)])) for text in training + held_out
    ]
    exact = exact_predictions(
        training, model, {bigram for bigrams in doc_bigrams for bigram in bigrams}
    )
    for doc_id, bigrams in enumerate(doc_bigrams):
        assert scores[doc_id] == pytest.approx(
            sum(math.log10(exact[bigram]) for bigram in bigrams),
            abs=0.03 * len(bigrams),
        )


def test_predictions_are_exact_when_training_bigrams_are_unique(spark):
    texts = ["a b c a d", "b a c", "a new c"]
    model = PitmanYor(
        discount=0.8, cell_tokens=2, chunk_bytes=8, **FAST_SAMPLING_OPTIONS
    )
    doc_bigrams = [list(pairwise([EOS_TOKEN, *tokenize(text)])) for text in texts]
    exact = exact_predictions(
        texts[:2], model, {bigram for bigrams in doc_bigrams for bigram in bigrams}
    )
    scores = dict(
        to_tuples(
            score_texts(documents(spark, texts), col("doc_id") == 2, model)[
                "doc_id", "score"
            ]
        )
    )
    assert scores == pytest.approx(
        {
            n: sum(math.log10(exact[bigram]) for bigram in bigrams)
            for n, bigrams in enumerate(doc_bigrams)
        }
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 1), generate_text(300, 2)]),
        (None, "no id"),
        (4, "One two"),
    ]
    docs = with_conflicting_columns(
        make_shuffled_df(spark, rows, "doc_id BIGINT, text STRING"),
        "held_out",
        "score",
        "chunk",
    )
    model = PitmanYor(chunk_bytes=500, cell_tokens=10_000, **FAST_SAMPLING_OPTIONS)
    held_out = col("doc_id") % 4 == 1
    scores = score_texts(docs, held_out, model)
    assert_same_rows(
        scores.select(BASE_COLUMNS),
        expected_base_rows(rows, lambda doc_id: (doc_id or 0) % 4 == 1),
    )
    assert_same_rows(score_texts(docs.repartition(5), held_out, model), scores)


def test_perplexity_is_lowest_for_seen_text_and_highest_for_gibberish(spark):
    held_out = [
        generate_text(300, 5),
        generate_text(300, 99),
        " ".join(f"x{i}" for i in range(300)),
    ]
    docs = documents(
        spark, [*held_out, *(generate_text(300, seed) for seed in range(20))]
    )
    perplexity = dict(
        to_tuples(
            score_texts(docs, col("doc_id") < 3, PitmanYor(**FAST_SAMPLING_OPTIONS))[
                "doc_id", "perplexity"
            ]
        )
    )
    assert perplexity[0] < perplexity[1] < perplexity[2] / 10


def test_all_tokens_are_unknown_without_training_rows(spark):
    scores = score_texts(
        documents(spark, ["a b", None]), lit(True), PitmanYor(**FAST_SAMPLING_OPTIONS)
    )
    assert_same_rows(
        scores, [(0, True, 3, 0, 0, 0.0, 0.0, 1.0), (1, True, 1, 0, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(
        documents(spark, []), lit(False), PitmanYor(**FAST_SAMPLING_OPTIONS)
    ).isEmpty()


def test_model_beats_unigram_baseline_on_stored_held_out_documents(
    spark, stored_tables
):
    rows = to_tuples(
        load_corpus_table(spark, stored_tables, "documents").select("doc_id", "text")
    )
    scores = queries.language_model_scores(spark, stored_tables)
    assert_same_rows(
        scores.select(BASE_COLUMNS),
        expected_base_rows(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0),
    )
    score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
