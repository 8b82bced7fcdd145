"""Tests for the LLM CLI jobs. All pages, chat turns, addresses and texts are synthetic."""

import shlex

import pyarrow.parquet as pq
import pytest

from gaugeline import cli
from gaugeline.llm import jobs
from gaugeline.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from gaugeline.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text
from tests.made_up import make_arrow_table

TEXTS = [
    generate_text(60, 1),
    f"{generate_text(60, 1)} {generate_text(30, 2)}",
    "to jo@example.com",
]
TABLES = {
    "documents": (
        [(doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(TEXTS)],
        SCHEMAS["documents"],
    ),
    "benchmark": ([(0, generate_text(30, 2))], SCHEMAS["benchmark"]),
    "pages": (
        [
            (0, "http://a.example/x", "<nav>Up</nav><p>One"),
            (1, "http://b.example/", None),
        ],
        SCHEMAS["pages"],
    ),
    "rules": (
        [("a.example", "/", "allow")],
        "host STRING, path STRING, verdict STRING",
    ),
    "turns": (
        [(0, 0, "user", "Hi"), (0, 1, "assistant", "Yes?")],
        SCHEMAS["conversations"],
    ),
}
CASES = {
    "judge-urls --pages {pages} --rules {rules} --default block": (
        "verdict",
        ["allow", "block"],
    ),
    "extract-text --pages {pages}": ("text", ["One", ""]),
    "filter-quality --documents {documents} --rules-min-words 70": ("doc_id", [1]),
    "deduplicate --documents {documents} --link-percent 55": ("doc_id", [0, 2]),
    "decontaminate --documents {documents} --benchmark {benchmark}": ("doc_id", [0, 2]),
    "redact --documents {documents}": ("text", [*TEXTS[:2], "to [EMAIL]"]),
    "score --documents {documents} --held-out 'doc_id > 0' --model-burn-in 0": (
        "train_tokens",
        [61] * 3,
    ),
    "count-tokens --documents {documents} --tokenizer "
    + PIECE_MODEL: ("n_tokens > 60", [True, True, False]),
    "encode --documents {documents} --tokenizer "
    + WORD_TOKENIZER: ("size(ids) > 60", [True, True, False]),
    "format-chats --turns {turns}": ("text", ["<s>[INST]Hi[/INST][ANSWER]Yes?</s>"]),
}


@pytest.mark.parametrize("command", CASES, ids=lambda command: command.split()[0])
def test_command_writes_expected_output(spark, tmp_path, output, command):
    for name, (rows, schema) in TABLES.items():
        pq.write_table(make_arrow_table(rows, schema), tmp_path / name)
    args = [
        arg.format_map({name: tmp_path / name for name in TABLES})
        for arg in shlex.split(command)
    ]
    cli.main([*args, "--output", output], spark, [jobs])
    select_expr, expected = CASES[command]
    assert_same_rows(spark.read.parquet(output).selectExpr(select_expr), zip(expected))


def test_every_command_is_covered():
    assert set(cli.discover_jobs([jobs])) == {command.split()[0] for command in CASES}
