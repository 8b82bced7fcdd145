import hashlib
import random

import pytest
from pyspark.sql.functions import array, concat, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeline.llm import bpe, queries
from gaugeline.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from gaugeline.llm.tables import load_corpus_table
from gaugeline.llm.token_counts import (
    CountingTransducer,
    count_tokens,
    load_piece_scores,
)
from gaugeline.llm.vocabularies import read_vocabulary
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(
    model_proto=read_vocabulary(PIECE_MODEL)
)
REFERENCE_WORD_TOKENIZER = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))


def random_texts(count):
    rng = random.Random(0)
    unicode_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0x20000), 3000)
        if not 0xD800 <= code_point < 0xE000
    ]
    alphabets = [
        "ab",
        "aeinrst ",
        " \n▁",
        "-=*",
        "'stSLl. ",
        "e\u0301\u0323ΣİK\u1100\u1161",
        unicode_chars,
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(200)))
        for _ in range(count)
    ]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *random_texts(300),
    "a" * 20_001,
    " " * 3000,
    "ab" * 5000,
    generate_text(80_000, 1),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("chunk_chars", "max_transitions"),
    [(1, 1 << 20), (3, 1 << 20), (16, 400), (128, 1 << 20)],
)
def test_counts_are_independent_of_chunk_size_and_transition_limit(
    chunk_chars, max_transitions
):
    texts = [text or "" for text in TEXTS[:-1]]
    counts = CountingTransducer(
        load_piece_scores(PIECE_MODEL), chunk_chars, max_transitions
    ).count(texts)
    assert counts.tolist() == [
        len(ids) for ids in SENTENCEPIECE_PROCESSOR.encode(texts)
    ]


def test_counts_tokens_for_every_row_without_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, TEXTS), "n_tokens", "kept_0")
    counts = count_tokens(docs, PIECE_MODEL, keep=["doc_id", "n_tokens", "kept_0"])
    expected = [
        (
            n,
            "own",
            len((text or "").encode()),
            len(SENTENCEPIECE_PROCESSOR.encode(text or "")),
        )
        for n, text in enumerate(TEXTS)
    ]
    assert_same_rows(counts, expected)
    assert "Exchange" not in get_physical_plan(counts)


def test_applies_merges_by_rank_then_left_to_right():
    merges = {(1, 1): (0, 5), (2, 1): (2, 6), (5, 1): (1, 7), (5, 5): (3, 8)}
    merged = bpe.merge_pairs(
        [[1, 1, 1], [2, 1, 1], [1] * 4, [], [2], [1, 2, 1]], merges
    )
    assert merged.to_pylist() == [[7], [2, 5], [8], [], [2], [1, 6]]


def test_encode_and_decode_match_reference_tokenizer(spark):
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, TEXTS), "ids"), WORD_TOKENIZER
    )
    expected_ids = [
        REFERENCE_WORD_TOKENIZER.encode(text or "", add_special_tokens=False).ids
        for text in TEXTS
    ]
    expected = [
        (n, ids, REFERENCE_WORD_TOKENIZER.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(expected_ids)
    ]
    assert_same_rows(
        encoded.withColumn("decoded", bpe.decode("ids", WORD_TOKENIZER)), expected
    )


def test_readable_decoding_returns_normalized_text(spark):
    encoded = bpe.encode(
        documents(spark, ["Ünbelievable  温度 😀 <|endoftext|> Next", None]),
        WORD_TOKENIZER,
    )
    ids_with_unknown = concat("ids", array(lit(-1), lit(10**6)))
    decoded = encoded.select(
        bpe.decode(ids_with_unknown, WORD_TOKENIZER, readable=True)
    )
    assert_same_rows(decoded, [("ünbelievable 温度 😀 <|endoftext|> next",), ("",)])


def test_empty_tables_null_ids_and_unsupported_tokenizer(spark):
    assert count_tokens(documents(spark, []), PIECE_MODEL).isEmpty()
    assert bpe.encode(documents(spark, []), WORD_TOKENIZER).isEmpty()
    null_id_docs = documents(spark, [""]).withColumn("doc_id", lit(None).cast("long"))
    assert to_tuples(count_tokens(null_id_docs, PIECE_MODEL)) == [(None, 0, 0)]
    assert to_tuples(bpe.encode(null_id_docs, WORD_TOKENIZER)) == [(None, [])]
    with pytest.raises(ValueError, match="word-end marks"):
        bpe.encode(null_id_docs, "byte_bpe_50k.json")


def test_stored_document_tokenization_matches_reference_libraries(spark, stored_tables):
    doc_ids, texts = zip(
        *to_tuples(
            load_corpus_table(spark, stored_tables, "documents").select(
                "doc_id", "text"
            )
        )
    )
    counts = map(len, SENTENCEPIECE_PROCESSOR.encode(list(texts)))
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert_same_rows(queries.token_counts(spark, stored_tables), expected)
    expected = [
        (
            doc_id,
            len(encoding),
            sha256(" ".join(map(str, encoding.ids))),
            sha256(REFERENCE_WORD_TOKENIZER.decode(encoding.ids, False)),
        )
        for doc_id, encoding in zip(
            doc_ids,
            REFERENCE_WORD_TOKENIZER.encode_batch(texts, add_special_tokens=False),
        )
    ]
    assert_same_rows(queries.bpe_round_trip(spark, stored_tables), expected)
