"""Rejecting documents that are short, repetitive or unlike their language, in built-in functions.

A document's histograms of character classes and of common words are compared with those of its
language by the Jensen-Shannon distance. The references are learnt from the corpus with aggregates
that combine before the shuffle. Each document is then judged within its own row.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gaugeline.llm.expressions import (
    WORD_PATTERN,
    let,
    isolate_columns,
    text_or_empty,
    with_columns_no_inline,
)
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import materialize

# Character classes; whatever fits none is a symbol. Digits count as prose, where figures are no fault.
_PROSE_CHAR_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}]"
_RARE_CHAR_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "punctuation": r"""[.,;:?'"()¿。，、；：？\p{Pd}\p{Pi}\p{Pf}]""",
}
_N_CLASSES = len(_RARE_CHAR_CLASSES) + 2
_BASE_SYMBOL_PATTERN = "[#*$%&|<>]"
_PLAIN_WORD_PATTERN = r"\A[\p{Ll}\p{Lo}\p{M}]+\z"
_REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    It fails the base rules with fewer than ``min_words`` or more than ``max_repeat_percent`` of them
    in repeated passages. A distance is judged only from ``min_chars_compared`` or
    ``min_words_compared`` on, and only against a reference of ``min_reference_docs`` or more. Small
    samples diverge by chance, so a squared limit grows by an allowance over the sample's size. For
    characters that is ``sampling_allowance``. For words it is ``word_sampling_allowance`` times the common
    words' share of the language, since the rarer they are, the less it moves a text to lack them.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.16
    max_word_distance: float = 0.25
    min_chars_compared: int = 50
    min_words_compared: int = 25
    sampling_allowance: float = 4.0
    n_common_words: int = 16
    min_reference_docs: int = 10
    word_sampling_allowance: float = 9.4


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``, ``lang``): its measures, distances and whether it is ``kept``.

    Words lie between ASCII white space. ``word_chars`` are the code points in them, ``n_symbols`` those
    of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one, and ``n_repeat_words``
    the words in five-word windows that occur twice or more. ``char_distance`` and ``word_distance`` are
    null where a guard applies; without a language, words are not compared.

    A null text is empty and so ``base_failed``. Repeated rows are each counted and judged, and other
    columns are ignored. ``references`` default to the :func:`language_references` of ``docs``.
    """
    judged = _apply_quality_rules(
        docs.select("doc_id", "text", "lang"), rules, references
    )
    return judged.select(
        "doc_id", *MEASURES, "base_failed", "kept", "char_distance", "word_distance"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all their columns."""
    rows, given = isolate_columns(docs, col("text"), col("lang"))
    return (
        _apply_quality_rules(rows, rules, references)
        .filter("kept")
        .select(*given.values())
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per ``lang``: ``char_shares``, and the ``common_words`` with their ``word_shares`` (the last for all others).

    Character shares are medians over the documents, so a minority of junk does not move them. Common
    words that tie are taken in alphabetical order. Null is a language, but one without common words.
    """
    texts = docs.select("lang", text_or_empty("text").alias("text"))
    counted = with_columns_no_inline(
        texts,
        chars=let(col("text"), lambda text: _char_counts(text, _rare_characters(text))),
    )
    n_chars = _sum(col("chars"))
    # Rounding bounds the number of distinct values that an exact median has to hold.
    medians = [
        median(floor(1000 * col("chars")[place] / n_chars + 0.5))
        for place in range(_N_CLASSES)
    ]
    by_language = counted.filter(n_chars >= max(rules.min_chars_compared, 1)).groupBy(
        "lang"
    )
    characters = by_language.agg(
        F.count("*").alias("n_docs"), array(*medians).alias("per_mille")
    )
    characters = characters.filter(col("n_docs") >= rules.min_reference_docs)

    words = texts.dropna().select(
        "lang", explode(_split_on_whitespace(col("text"))).alias("word")
    )
    word = col("word")
    # Common words are all small or caseless letters. Those that plainly are not get one count before the shuffle.
    may_be_plain = (word >= "a") & ~word.endswith(".") & ~word.endswith(",")
    counts = words.filter(word != "").groupBy(
        "lang", when(may_be_plain, word).otherwise("").alias("word")
    )
    counts = counts.agg(F.count("*").alias("n"))
    is_plain = word.rlike(_PLAIN_WORD_PATTERN)
    place = row_number().over(
        Window.partitionBy("lang").orderBy(is_plain.desc(), desc("n"), "word")
    )
    commonest = (
        counts.withColumn("place", place)
        .filter(col("place") <= rules.n_common_words)
        .groupBy("lang")
    )
    top = commonest.agg(
        sort_array(collect_list(when(is_plain, struct("place", "word", "n")))).alias(
            "top"
        )
    )
    vocabulary = top.join(
        counts.groupBy("lang").agg(F.sum("n").alias("n_words")), "lang"
    )
    return characters.join(vocabulary, "lang", "left").select(
        "lang",
        _normalize_counts(col("per_mille")).alias("char_shares"),
        col("top.word").alias("common_words"),
        _normalize_counts(_append_remainder(col("top.n"), col("n_words"))).alias(
            "word_shares"
        ),
    )


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """From 0 for equal distributions to 1 for those that have nothing in common."""

    def surprise(own: Column, other: Column) -> Column:
        return when(own > 0, own * log2(2 * own / (own + other))).otherwise(0.0)

    terms = zip_with(
        shares,
        reference,
        lambda own, other: surprise(own, other) + surprise(other, own),
    )
    return sqrt(F.abs(_sum(terms)) / 2)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    """``docs`` with their measures and verdicts."""
    if references is None:
        references = materialize(build_language_references(docs, rules))
    rows = join_lookup(docs, references, "lang", "left")
    text = col("whole")
    words = col("words")
    n_words = col("n_words")
    split = with_columns_no_inline(
        with_columns_no_inline(rows, whole=text_or_empty("text")),
        pieces=_split_on_whitespace(text),
    )
    measured = with_columns_no_inline(
        with_columns_no_inline(
            split, words=array_remove("pieces", ""), rare=_rare_characters(text)
        ),
        n_words=size(words).cast("long"),
        word_chars=(length(text) - (size("pieces") - 1)).cast("long"),
        n_symbols=regexp_count("rare", lit(_BASE_SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(words).cast("long"),
        char_counts=_char_counts(text, col("rare")),
        word_counts=_common_word_counts(words, col("common_words")),
    )

    def compared(
        counts: str, reference: str, least: int, limit: float, allowance: Column
    ) -> tuple[Column, Column]:
        observations = _sum(col(counts))
        distance = jensen_shannon_distance(
            _normalize_counts(col(counts)), col(reference)
        )
        distance = when(observations >= max(least, 1), distance)
        allowed = sqrt(limit**2 + try_divide(allowance, observations))
        return distance, coalesce(distance <= allowed, lit(True))

    char_distance, chars_fit = compared(
        "char_counts",
        "char_shares",
        rules.min_chars_compared,
        rules.max_char_distance,
        lit(rules.sampling_allowance),
    )
    word_allowance = rules.word_sampling_allowance * (1 - element_at("word_shares", -1))
    word_distance, words_fit = compared(
        "word_counts",
        "word_shares",
        rules.min_words_compared,
        rules.max_word_distance,
        word_allowance,
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    verdicts = {
        "base_failed": base_failed,
        "kept": ~base_failed & chars_fit & words_fit,
    }
    return measured.withColumns(
        {"char_distance": char_distance, "word_distance": word_distance, **verdicts}
    )


def _split_on_whitespace(text: Column) -> Column:
    """What lies between ASCII white space, empty pieces too. Splitting at one character needs no pattern matching."""
    for blank in "\t\n\v\f\r":
        text = replace(text, lit(blank), lit(" "))
    return F.split(text, " ")


def _rare_characters(text: Column) -> Column:
    """The text without its prose characters, which makes further counts cheap. Listed letters match quickest."""
    return regexp_replace(
        regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""),
        f"{_PROSE_CHAR_PATTERN}+",
        "",
    )


def _char_counts(text: Column, rare: Column) -> Column:
    def counts(rest: Column) -> Column:
        by_class = array(
            *(
                regexp_count(rest, lit(pattern))
                for pattern in _RARE_CHAR_CLASSES.values()
            )
        )
        return array_prepend(
            _append_remainder(by_class, length(rest)),
            (length(text) - length(rest)).cast("double"),
        )

    return let(rare, counts)


def _common_word_counts(words: Column, common: Column) -> Column:
    def counts(own: Column) -> Column:
        return transform(common, lambda word: size(own) - size(array_remove(own, word)))

    def found(longest: Column) -> Column:
        return F.filter(
            words,
            lambda word: (octet_length(word) <= longest) & array_contains(common, word),
        )

    return _append_remainder(
        let(let(array_max(transform(common, octet_length)), found), counts), size(words)
    )


def _count_duplicate_lines(text: Column) -> Column:
    def count(lines: Column) -> Column:
        with_words = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        return when(
            _count_duplicates(lines) > 0, let(with_words, _count_duplicates)
        ).otherwise(0)

    return let(F.split(text, "\n"), count)


def _count_repeated_words(words: Column) -> Column:
    """Most texts have no two windows with the same hash. In the others, those windows are compared word by word."""
    n_windows = size(words) - _REPEAT_WINDOW + 1

    def confirmed(starts: Column) -> Column:
        windows = transform(
            starts, lambda start: array_join(F.slice(words, start, _REPEAT_WINDOW), " ")
        )
        return _duplicate_key_starts(windows, starts)

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, at: start - get(starts, at - 1))
        return _sum(transform(gaps, lambda gap: F.least(gap, lit(_REPEAT_WINDOW))))

    def count(hashes: Column) -> Column:
        suspects = _duplicate_key_starts(hashes, sequence(lit(1), n_windows))
        return when(
            _count_duplicates(hashes) > 0, let(let(suspects, confirmed), covered)
        )

    return coalesce(
        when(
            n_windows > 1, let(F.slice(_five_gram_hashes(words), 1, n_windows), count)
        ),
        lit(0),
    )


def _five_gram_hashes(words: Column) -> Column:
    """A hash of the words from each place on, built from two and then four of them."""

    def extended(first: Column, second: Column, by: int) -> Column:
        following = F.slice(second, by + 1, size(words))
        return zip_with(
            first,
            following,
            lambda own, later: own.bitwiseXOR(shiftleft(later, 7 * by)),
        )

    def from_singles(ones: Column) -> Column:
        return extended(
            let(extended(ones, ones, 1), lambda twos: extended(twos, twos, 2)), ones, 4
        )

    return let(transform(words, lambda word: xxhash64(word)), from_singles)


def _duplicate_key_starts(keys: Column, starts: Column) -> Column:
    """The sorted ``starts`` whose key occurs more than once."""

    def twins(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return (get(ordered, at - 1)["key"] == own["key"]) | (
                get(ordered, at + 1)["key"] == own["key"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    keyed = zip_with(
        keys, starts, lambda key, start: struct(key.alias("key"), start.alias("start"))
    )
    return let(sort_array(keyed), twins)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<double>"), lambda own: array_append(own, total - _sum(own))
    )


def _normalize_counts(counts: Column) -> Column:
    return let(
        _sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
