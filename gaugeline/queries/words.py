"""Word count queries over the ``text_lines`` table."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import archive, feeds
from gaugeline.operators import words
from gaugeline.operators.mapping import flat_map_rows
from gaugeline.operators.sketches import approx_frequent_items
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import as_text_files, new_output_dir, replay_table
from gaugeline.sources.lines import LineSource
from gaugeline.sources.sinks import read_output
from gaugeline.sources.tables import load_table

WORD_OCCURRENCE_SCHEMA = "seq BIGINT, pos INT, word STRING"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in a set of text files."""
    output_dir = new_output_dir(spark)
    with as_text_files(spark, data_dir, "text_lines") as text_files:
        archive.count_words(spark, text_files, output_dir)
    return read_output(spark, output_dir, "word STRING, n BIGINT")


BATCH_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {sql.WORDS} GROUP BY word"


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence in ``text_lines`` with the word's running count."""
    return words.running_word_count(
        load_table(spark, data_dir, "text_lines").select("seq", "line"), "seq"
    )


RUNNING_WORD_COUNT_SQL = f"""
    SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
    FROM {sql.WORDS}"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in a stream, emitting the running count at each occurrence."""
    output_dir = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "text_lines"):
        feeds.count_words_live(spark, LineSource(landing.path), output_dir)
    return read_output(spark, output_dir, f"{WORD_OCCURRENCE_SCHEMA}, n BIGINT")


STREAM_WORD_COUNT_SQL = RUNNING_WORD_COUNT_SQL


def stream_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in a stream per 20-second tumbling arrival-time window."""
    output_dir = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "text_lines"):
        feeds.count_words_per_window(
            spark, LineSource(landing.path), output_dir, size=20
        )
    return feeds.window_words_table(spark, output_dir).read()


STREAM_WINDOWED_WORD_COUNT_SQL = f"""
    SELECT window_start, window_end, word, count(*) AS n
    FROM {sql.arrival_windows(sql.WORDS, 20, 20)} GROUP BY ALL"""


def custom_flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per word using a custom Python flat map function."""
    lines = load_table(spark, data_dir, "text_lines").select("seq", "line")
    return flat_map_rows(lines, _tokenize_lines, WORD_OCCURRENCE_SCHEMA)


def _tokenize_lines(lines: pa.RecordBatch) -> pa.RecordBatch:
    lines = lines.filter(pc.invert(pc.match_substring_regex(lines["line"], r"\A +\z")))
    tokens = pc.split_pattern(pc.utf8_rtrim(lines["line"], " "), " ")
    line_indices = pc.list_parent_indices(tokens).to_numpy()
    pos = (
        np.arange(len(line_indices), dtype=np.int32)
        - tokens.offsets.to_numpy()[line_indices]
    )
    return pa.record_batch(
        {"seq": lines["seq"].take(line_indices), "pos": pos, "word": tokens.flatten()}
    )


CUSTOM_FLAT_MAP_TOKENS_SQL = f"SELECT seq, pos, word FROM {sql.WORDS}"


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.2% of occurrences, without storing the full vocabulary."""
    occurrences = words.tokenize(load_table(spark, data_dir, "text_lines"))
    return approx_frequent_items(occurrences, "word", share=0.002)
