"""URL allow/block filtering by host and path rules, using Spark built-in functions and no join.

Each URL is expanded into a few candidate lookup keys, each a host suffix followed by a path prefix.
Bloom filter cascades built over all candidate keys in the corpus then determine exactly which keys
match a rule, and which of those are block rules.
"""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.bloom_cascade import BloomCascade
from gaugeline.llm.expressions import nested_literal, with_columns_no_inline
from gaugeline.plans.sizing import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_SCHEMA = "STRUCT<chars: INT, host_chars: INT, key: STRING, blocks: BOOLEAN>"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str | Column = ALLOW,
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (or null) and the ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule's path is empty or starts with a slash. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest match takes
    precedence, with ties broken by the longer host. Block overrides allow for the same host and path, and
    rules without a host are ignored. A URL that is null or has no ``://`` gets an empty host and path and
    the ``default`` verdict. Duplicate rows are each evaluated. Columns with the same names are overwritten.

    The result is exact for the URLs in ``pages``, which must not change until the result has been read.
    Rule sets larger than ``rules_per_pass`` are applied in multiple passes to bound the Bloom filter size.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    length_columns = size(split(host, r"\.")).alias("labels"), F.length(path).alias(
        "path_chars"
    )
    keyed_rules = materialize(
        rules.filter(host != "").select(
            concat(host, path).alias("key"), "verdict", *length_columns
        )
    )
    n_rules, max_labels, path_lengths = keyed_rules.agg(
        count("*"), F.max("labels"), collect_set("path_chars")
    ).first()
    n_passes = max(-(-n_rules // rules_per_pass), 1)

    result = with_columns_no_inline(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        rule=lit(None).cast(_RULE_MATCH_SCHEMA),
    )
    keys = _lookup_keys(col("host"), col("path"), max_labels or 1, path_lengths)
    universe = result.select(explode(keys).alias("key"))
    for pass_index in range(n_passes):
        best_match = _longest_rule_match(
            keys,
            keyed_rules.filter(pmod(xxhash64("key"), lit(n_passes)) == pass_index),
            universe,
        )
        result = with_columns_no_inline(
            materialize(result) if pass_index else result,
            rule=greatest("rule", best_match),
        )
    verdict = (
        when(col("rule").isNull(), default)
        .when(col("rule.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return result.withColumns({"rule": col("rule.key"), "verdict": verdict})


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_array = nested_literal(
        rows, "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def build_host_block_rules(
    pages: DataFrame, words: Sequence[str], url: str = "url"
) -> DataFrame:
    """Build a block rule for each host in ``pages`` that contains one of ``words`` when split on dots and hyphens."""
    hosts = pages.select(extract_host(url).alias("host"))
    blocked_hosts = hosts.filter(
        arrays_overlap(
            split("host", "[.-]"), nested_literal(list(words), "ARRAY<STRING>")
        )
    ).distinct()
    return blocked_hosts.select(
        lit(BLOCK).alias("verdict"), "host", lit("").alias("path")
    )


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_PATH_PATTERN, 1), lit("")))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_PATH_PATTERN, 2), lit(""))


def _longest_rule_match(
    keys: Column, keyed_rules: DataFrame, universe: DataFrame
) -> Column:
    rule_filter = BloomCascade.build(keyed_rules, universe)
    block_filter = BloomCascade.build(
        keyed_rules.filter(col("verdict") == BLOCK), keyed_rules
    )

    def build_match(key: Column) -> Column:
        host_chars = F.length(substring_index(key, "/", 1))
        return struct(F.length(key), host_chars, key, block_filter.holds(key)).cast(
            _RULE_MATCH_SCHEMA
        )

    return array_max(
        transform(F.filter(keys, lambda key: rule_filter.holds(key)), build_match)
    )


def _lookup_keys(
    host: Column, path: Column, max_labels: int, path_lengths: Sequence[int]
) -> Column:
    """Build candidate keys from host suffixes of up to ``max_labels`` labels and path prefixes of ``path_lengths``."""
    suffixes = array_distinct(
        array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    )
    lengths = F.filter(
        nested_literal(path_lengths, "ARRAY<INT>"),
        lambda length: length <= F.length(path),
    )
    by_suffix = transform(
        suffixes,
        lambda suffix: transform(lengths, lambda n: concat(suffix, left(path, n))),
    )
    return flatten(by_suffix)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
