"""Finding and redacting personal data with boosted trees over candidate spans, in built-in functions.

Generators propose spans generously. Well-formed e-mail addresses, IPv4 addresses, card numbers and
international phone numbers are certain. All other proposals are scored by gradient-boosted trees
from their format and context, and are taken if their calibrated probability reaches their kind's
threshold. The trees become one SQL expression, so a corpus is handled row by row, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from gaugeline.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from gaugeline.llm.expressions import (
    nested_literal,
    let,
    prefix_scan,
    isolate_columns,
    text_or_empty,
    with_columns_no_inline,
)
from gaugeline.llm.pii_candidates import KINDS, find_candidates

_CALIBRATION_SHARE = 4
_UTF32_BYTES = 4


@dataclass(frozen=True)
class SpanModel:
    """The trees, the line that calibrates their margin, and the probability that each of ``KINDS`` must reach."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Sequence[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
    ) -> "SpanModel":
        """Learn from ``examples``: ``text`` and its true ``spans``, an array of ``kind``, ``start`` and ``end``.

        At most ``max_candidates`` proposals, chosen by hash, are collected. Those of a quarter of the texts
        are held out to calibrate the probabilities and to find the lowest thresholds that give ``precision``.
        """
        proposed = with_columns_no_inline(
            examples.select("text", "spans"),
            found=find_candidates(text_or_empty("text")),
        )
        proposed = proposed.select(
            xxhash64("text").alias("draw"), "spans", inline("found")
        ).filter("NOT certain")

        def is_proposed(true: Column) -> Column:
            same_place = (true["start"] == col("start")) & (true["end"] == col("end"))
            return same_place & (true["kind"] == _kind_name(col("kind")))

        label = exists("spans", is_proposed).eqNullSafe(True).cast("int")
        sample = proposed.orderBy("draw", "kind", "start", "end").limit(max_candidates)
        rows = sample.select(
            pmod("draw", lit(_CALIBRATION_SHARE)) == 0, label, "kind", "features"
        ).collect()
        if len({(row[0], row[1]) for row in rows}) < 4:
            raise ValueError(
                "too few examples: need true and false candidates both to fit and to calibrate"
            )
        held_out, labels, kinds, features = map(np.array, zip(*rows))

        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(features[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        slope, intercept = platt_scaling(margins, labels)
        chances = sigmoid(slope * margins + intercept)
        thresholds = [
            _select_threshold(chances[kinds == n], labels[kinds == n], precision)
            for n in range(len(KINDS))
        ]
        return cls(trees, slope, intercept, thresholds)

    def selection(self, found: str) -> Column:
        """Those of the candidates in the column ``found`` that are certain or likely enough."""
        log_odds = f"{self.slope!r}D * {self.trees.as_sql('span.features')} + {self.intercept!r}D"
        threshold = (
            f"array({', '.join(f'{value!r}D' for value in self.thresholds)})[span.kind]"
        )
        return expr(
            f"filter({found}, span -> span.certain OR 1 / (1 + exp(-({log_odds}))) >= {threshold})"
        )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """``docs`` with ``spans``: an array of ``kind``, ``start``, ``end`` and ``certain``, by kind and then by start.

    Positions count code points, and ``end`` is exclusive. Certain spans are all there, even if they
    overlap. Another is left out if it lies within one that starts earlier, is longer, or ties and is
    certain or of an earlier kind. A null or empty text has no spans, a text of any length is searched
    whole, repeated rows are each searched, and a column named ``spans`` is replaced.
    """
    rows, given = _detect_spans(docs, model, text)
    return rows.select(
        *(column for name, column in given.items() if name.lower() != "spans"), "spans"
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text", length: str = "n_chars"
) -> DataFrame:
    """``docs`` with each span of :func:`find_personal_data` replaced by a mark such as ``[EMAIL]``.

    Overlapping spans become one mark, named after the first. Texts without spans, null included, stay as they are.
    If there is a column ``length``, it is brought up to date for the texts that change.
    """
    rows, given = _detect_spans(docs, model, text)
    rows = with_columns_no_inline(
        rows, redacted=when(size("spans") > 0, _redact_spans(col("text"), col("spans")))
    )
    changes = {text: col("redacted"), length: F.length("redacted")}
    given |= {
        name: coalesce(value, given[name]).alias(name)
        for name, value in changes.items()
        if name in given
    }
    return rows.select(*given.values())


def _detect_spans(
    docs: DataFrame, model: SpanModel, text: str
) -> tuple[DataFrame, dict[str, Column]]:
    rows, given = isolate_columns(docs)
    proposed = with_columns_no_inline(
        with_columns_no_inline(rows, text=text_or_empty(given[text])),
        found=find_candidates(col("text")),
    )
    return (
        with_columns_no_inline(
            proposed, spans=_drop_contained_spans(model.selection("found"))
        ),
        given,
    )


def _drop_contained_spans(selected: Column) -> Column:
    def by_position(span: Column) -> Column:
        longest_first = (-span["end"]).alias("back")
        certain_first = (~span["certain"]).alias("doubt")
        return struct(
            span["start"].alias("start"),
            longest_first,
            certain_first,
            span["kind"].alias("kind"),
        )

    def by_kind(span: Column) -> Column:
        place = span["start"].alias("start"), (-span["back"]).alias("end")
        return struct(
            span["kind"].alias("kind"), *place, (~span["doubt"]).alias("certain")
        )

    def uncontained(ordered: Column) -> Column:
        def beyond(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, at: ~span["doubt"]
                | (span["back"] < _previous_end(reach, at)),
            )

        return let(prefix_scan(ordered["back"], least), beyond)

    kept = sort_array(
        transform(
            let(sort_array(transform(selected, by_position)), uncontained), by_kind
        )
    )
    return transform(
        kept, lambda span: span.withField("kind", _kind_name(span["kind"]))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Cutting UTF-32 takes constant time, where each cut through UTF-8 would scan the text from its start."""

    def rewritten(ordered: Column, reach: Column, encoded: Column) -> Column:
        def between(start: Column, n_bytes: Column) -> Column:
            # A leading space keeps the decoder from taking U+FEFF for a byte order mark.
            cut = concat(
                encode(lit(" "), "UTF-32"),
                encoded.substr(start * _UTF32_BYTES + 1, n_bytes),
            )
            return substr(decode(cut, "UTF-32"), lit(2))

        def up_to_mark(span: Column, at: Column) -> Column:
            done = _previous_end(reach, at)
            mark = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= done,
                concat(between(done, (span["start"] - done) * _UTF32_BYTES), mark),
            )

        rest = between(element_at(reach, -1), F.length(encoded))
        return concat(array_join(transform(ordered, up_to_mark), ""), rest)

    def with_reach(ordered: Column) -> Column:
        def with_encoded(reach: Column) -> Column:
            return let(
                encode(text, "UTF-32"),
                lambda encoded: rewritten(ordered, reach, encoded),
            )

        return let(prefix_scan(ordered["end"], greatest), with_encoded)

    by_position = transform(
        spans,
        lambda span: struct(*(span[f].alias(f) for f in ("start", "end", "kind"))),
    )
    return let(sort_array(by_position), with_reach)


def _previous_end(reach: Column, at: Column) -> Column:
    return coalesce(get(reach, at - 1), lit(0))


def _kind_name(kind: Column) -> Column:
    return nested_literal(KINDS, "ARRAY<STRING>")[kind]


def _select_threshold(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest probability from one half up at which the held-out candidates that reach it are precise enough."""
    for threshold in np.linspace(0.5, 1, 101).tolist():
        taken = labels[chances >= threshold]
        if taken.sum() >= precision * len(taken):
            break
    return threshold
