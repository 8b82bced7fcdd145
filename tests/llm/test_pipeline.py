import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeline.llm.queries import WORD_TOKENIZER
from gaugeline.llm.tables import SCHEMAS
from gaugeline.llm.vocabularies import read_vocabulary
from gaugeline.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.made_up import make_arrow_table, make_shuffled_df

QUESTION = "How many brass telescopes did the made-up harbour master lend to the orchestra last winter?"


def write_corpus(data_dir, texts):
    documents = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    for table, rows in (("documents", documents), ("benchmark", [(0, QUESTION)])):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]), table_path(data_dir, table)
        )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(300, seed) for seed in range(12)]
    rejected = [
        generate_text(300, 20).upper(),
        None,
        clean[0],
        clean[1] + " ne ri",
        f"{generate_text(300, 21)} {QUESTION}",
    ]
    # The email address is synthetic.
    data_dir = write_corpus(
        tmp_path, [f"{generate_text(300, 22)} jo@example.com", *clean, *rejected]
    )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [f"{generate_text(300, 22)} [EMAIL]", *clean], add_special_tokens=False
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        [(n, encoding.ids, len(encoding)) for n, encoding in enumerate(encodings)],
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("personal_data", [None, 1, 2, 3, 3, 4]),
        ("tokens", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, kept
):
    texts = {
        None: generate_text(50, 1),
        1: None,
        2: "",
        3: generate_text(50, 2),
        4: generate_text(40_000, 3),
    }
    rows = [(doc_id, texts[doc_id], None, None, None) for doc_id in (*texts, 3)]
    docs = with_conflicting_columns(
        make_shuffled_df(spark, rows, SCHEMAS["documents"]),
        "kept",
        "row",
        "id",
        "ids",
        "spans",
        "a.b",
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path, []))
    assert_same_rows(result.select("doc_id"), zip(kept))
    assert name == "tokens" or result.dtypes == docs.dtypes
