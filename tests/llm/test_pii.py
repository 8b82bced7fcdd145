"""Tests for PII detection and redaction. All addresses and numbers are synthetic or unassigned published examples."""

import hashlib
import random
import re

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from gaugeline.llm.pii import SpanModel, find_personal_data, redact_personal_data
from gaugeline.llm.pii_examples import generate_examples
from gaugeline.llm.tables import load_corpus_table
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_validated_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.fit(generate_examples(spark))


def test_certain_spans_match_reference_rules(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@.-+_ (\n😀é٣",
        "+49 30",
        *"a b.c a@b.c 1 25 256 007 1.2.3 4111111111111111 0000".split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
    ]
    detections = find_personal_data(documents(spark, texts), model)
    certain_spans = (
        detections.selectExpr("doc_id", "inline(spans)")
        .filter("certain")
        .drop("certain")
    )
    assert_same_rows(
        certain_spans,
        [
            (doc_id, *span)
            for doc_id, text in enumerate(texts)
            for span in find_validated_spans(text)
        ],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(detections))


def test_model_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_examples(spark, 1500, seed=2).withColumnRenamed("spans", "true")
    rows = to_tuples(find_personal_data(examples, model).select("true", "spans"))
    expected, predicted = (
        {(n, s["start"], s["end"]) for n, row in enumerate(rows) for s in row[col_idx]}
        for col_idx in (0, 1)
    )
    assert len(expected & predicted) > 0.96 * max(len(expected), len(predicted))


def test_redacts_based_on_format_and_context(spark, model):
    cases = {
        "😀 Mail jo@mail.example.com\ufeff, or jo [at] example [dot] com.": "😀 Mail [EMAIL]\ufeff, or [EMAIL].",
        "Call (212) 555-0142 about order 2125550142.": "Call [PHONE] about order 2125550142.",
        "My phone is 2125550142": "My phone is [PHONE]",
        "SSN 219-09-9999 and IBAN DE89370400440532013000": "SSN [SSN] and IBAN [IBAN]",
        "4111 1111 1111 1111 but not 4111 1111 1111 1112": "[CARD] but not 4111 1111 1111 1112",
        "From 192.0.2.1 or 2001:db8::8a2e:7334 at 12:30:45": "From [IP] or [IP] at 12:30:45",
        "overlap +1 555 192.0.2.1@example.com end": "overlap [PHONE] end",
        "In 1990-2010 it cost $12345678": "In 1990-2010 it cost $12345678",
        "See it at example.org": "See it at example.org",
    } | dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    docs = with_conflicting_columns(
        documents(spark, [*cases, *cases], None).drop("doc_id"), "spans", "found", "row"
    )
    expected = [(text, None, "own", "own", "own") for text in cases.values()]
    assert_same_rows(redact_personal_data(docs, model), expected * 2)
    assert redact_personal_data(docs.limit(0), model).isEmpty()


def test_updates_n_chars_only_for_redacted_texts(spark, model):
    docs = documents(spark, ["to jo@example.com", "clean", None]).selectExpr(
        "text", "99L AS n_chars"
    )
    assert_same_rows(
        redact_personal_data(docs, model),
        [("to [EMAIL]", 10), ("clean", 99), (None, 99)],
    )


def test_handles_very_long_and_pii_dense_texts(spark, model):
    clean_texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "9" * 400_000,
        "x at y " * 30_000,
        generate_text(100_000, 1),
    ]
    texts = [*clean_texts, "é a@b.co " * 20_000, "a@" + "b." * 100_000 + "c"]
    redacted = redact_personal_data(documents(spark, texts), model).select(
        "doc_id", "text"
    )
    assert dict(to_tuples(redacted)) == dict(
        enumerate([*clean_texts, "é [EMAIL] " * 20_000, "[EMAIL]"])
    )


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(10, size=(600, 3))
    labels = ((features[:, 0] > 6) != (features[:, 1] > 2)).astype(int)
    trees = BoostedTrees.fit(features[:500], labels[:500], n_trees=10)
    assert ((trees.margins(features[500:]) > 0) == labels[500:]).all()
    sql_margins = spark.createDataFrame(
        zip(features[:20].tolist()), "x ARRAY<INT>"
    ).selectExpr(trees.as_sql("x"))
    assert_same_rows(sql_margins, zip(trees.margins(features[:20]).tolist()))


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.5 * margins - 1)).astype(int)
    assert platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_fit_raises_on_too_few_examples(spark):
    with pytest.raises(ValueError, match="too few examples"):
        SpanModel.fit(generate_examples(spark, 0))


def test_stored_document_counts_and_digests_match_reference(spark, stored_tables):
    def expected_row(doc_id, text):
        spans = find_validated_spans(text)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    rows = to_tuples(
        load_corpus_table(spark, stored_tables, "documents").select("doc_id", "text")
    )
    actual = to_tuples(queries.personal_data(spark, stored_tables))
    assert_same_rows([row[:-1] for row in actual], [expected_row(*row) for row in rows])
    assert sum(bool(row[-1]) and not any(row[1:5]) for row in actual) <= 0.003 * len(
        actual
    )
