"""Synthetic corpora. All words, addresses, numbers and chat turns in these tests are fictitious."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.made_up import make_shuffled_df

VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product("ta ne ri mo lu sé ko an".split(), repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two",
    "a\xa0b\u2003c \x1c \x85 \x00",
    "ÉCOLE École école e\u0301cole İstanbul ΟΔΟΣ",
    "😀𝔘 温度は二十度です。 \ufeff\ufffd",
    "<s> </s> <unk> <|endoftext|>x<|ENDOFTEXT|> a▁b it's we'LL",
    "  leading and   inner and trailing" + " " * 40,
    "ha " * 50,
    "same line\nsame line\n\n\nsame line\r\nother",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, len(VOCABULARY) + 1)], k=n_words
    )
    sentences = (
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )
    return " ".join(sentences)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "xx"
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    return make_shuffled_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
