"""Word counts. Tokens are split on spaces only and are sensitive to case, punctuation and Unicode form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, posexplode

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.functions.text import split_fields
from gaugeline.operators.rolling import running_count


def tokenize(lines: DataFrame, column: str = "line") -> DataFrame:
    """Explode each line into one row per ``word``, with its zero-based position ``pos``."""
    words = posexplode(split_fields(column, " ")).alias("pos", "word")
    return lines.select("*", words).drop(column)


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return each ``word`` with its number of occurrences ``n``."""
    return tokenize(lines, column).groupBy("word").agg(count("*").alias("n"))


def running_word_count(
    lines: DataFrame, order: ColumnNames, column: str = "line"
) -> DataFrame:
    """Return every occurrence of a word with its running count ``n``."""
    return running_count(tokenize(lines, column), "word", [*as_name_list(order), "pos"])
