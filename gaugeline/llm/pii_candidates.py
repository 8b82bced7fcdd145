"""PII candidate span generation, with format and context feature extraction.

Generators run independently, so their spans can overlap. The patterns never backtrack over an
unbounded repetition, which keeps matching linear and avoids stack overflows on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from gaugeline.llm.boosting import FEATURE_LEVELS
from gaugeline.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A regex applied to texts that pass the ``need`` prefilter. If ``certain``, its valid matches bypass the model."""

    kind: str
    certain: bool
    need: str
    pattern: str


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_OBFUSCATED_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_DIGIT = "[0-9]"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        True,
        "@",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator("ip", True, _DIGIT, r"(?<!\d)\d++\.\d++\.\d++\.\d++"),
    CandidateGenerator("card", True, _DIGIT, r"\d(?:[ -]?\d)++"),
    CandidateGenerator("phone", True, _DIGIT, r"\+\d[ ().\d-]+\d"),
    CandidateGenerator(
        "email",
        False,
        "",
        rf"{_EMAIL_LOCAL_PART}{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        False,
        _DIGIT,
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        False,
        _DIGIT,
        r"(?<!\d)(?:\d{13,19}|\d{4}[ .-]\d{6}[ .-]\d{4,5}|\d{4}(?:[ .-]\d{4}){3})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        False,
        _DIGIT,
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidateGenerator("phone", False, _DIGIT, r"(?<!\d)\d\d(?:[ .]\d\d){4}(?!\d)"),
    CandidateGenerator("ssn", False, _DIGIT, r"(?<!\d)\d{3}([ -]?)\d\d\1\d{4}(?!\d)"),
    CandidateGenerator(
        "iban",
        False,
        _DIGIT,
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
)

# Context keywords in English, German, French and Spanish that indicate each PII kind or a non-PII number.
PII_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "ipv6", "address", "host", "client", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "item",
    "part",
    "version",
    "build",
    "ticket",
    "tracking",
    "ref",
    "total",
    "price",
    "population",
    "timestamp",
    "page",
    "rechnung",
    "commande",
    "pedido",
)


def find_candidates(text: Column) -> Column:
    """Return an array of candidate spans: ``kind`` (index in ``KINDS``), ``start``, ``end``, ``certain``, ``features``.

    Offsets are zero-based code points, and ``end`` is exclusive. Matches from ``certain`` generators are dropped
    if they fail validation.
    """

    def extract_matches(has_digit: Column) -> Column:
        def apply_generator(generator: CandidateGenerator) -> Column:
            passes_prefilter = (
                has_digit if generator.need == _DIGIT else text.contains(generator.need)
            )
            return struct(
                lit(KINDS.index(generator.kind)).alias("kind"),
                lit(generator.certain).alias("certain"),
                lit(generator.pattern).alias("pattern"),
                when(
                    passes_prefilter,
                    regexp_extract_all(text, lit(generator.pattern), 0),
                ).alias("values"),
            )

        return F.filter(
            array(*map(apply_generator, CANDIDATE_GENERATORS)),
            lambda matches: size(matches["values"]) > 0,
        )

    def locate_matches(matches: Column) -> Column:
        return let(
            split(text, matches["pattern"]), lambda gaps: _match_spans(matches, gaps)
        )

    return flatten(transform(let(text.rlike(_DIGIT), extract_matches), locate_matches))


def _match_spans(matches: Column, gaps: Column) -> Column:
    """Convert a generator's matches to spans, computing offsets from the cumulative lengths of matches and gaps."""
    values, kind = matches["values"], matches["kind"]
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )

    def build_span(ends: Column, value: Column, index: Column) -> Column:
        def build_struct(is_valid: Column) -> Column:
            before = right(gaps[index], lit(_CONTEXT_CHARS))
            after = left(gaps[index + 1], lit(_CONTEXT_CHARS))
            span = struct(
                kind.alias("kind"),
                (ends[index] - length(value)).alias("start"),
                ends[index].alias("end"),
                matches["certain"].alias("certain"),
                when(
                    ~matches["certain"],
                    _extract_features(kind, value, is_valid, before, after),
                ).alias("features"),
            )
            return when(is_valid | ~matches["certain"], span)

        return let(_is_valid(kind, matches["certain"], value), build_struct)

    def build_spans(ends: Column) -> Column:
        return array_compact(
            transform(values, lambda value, i: build_span(ends, value, i))
        )

    return let(prefix_scan(segment_lengths, lambda acc, x: acc + x), build_spans)


def _extract_features(
    kind: Column, value: Column, is_valid: Column, before: Column, after: Column
) -> Column:
    def count_matches(pattern: str) -> Column:
        return least(regexp_count(value, lit(pattern)), lit(FEATURE_LEVELS - 1))

    def build_features(left_context: Column) -> Column:
        flags = [
            is_valid,
            value.startswith("+"),
            value.rlike(r"^\(?0"),
            value.rlike(r"(?i)\Wdot\W"),
            left_context.rlike(r"(?:[\p{L}\d_#$€£/=]|\d[.,-])\z"),
            left_context.rlike(r"\d \z"),
            after.rlike(r"^(?:[\p{L}\d_/]|[.,-]\d| ?[€%](?![€%]))"),
            after.rlike(r"^ \d"),
            _by_kind(
                kind,
                lambda name: left_context.rlike(_keyword_pattern(PII_KEYWORDS[name])),
            ),
            left_context.rlike(_keyword_pattern(NON_PII_KEYWORDS)),
        ]
        counts = map(
            count_matches,
            ("(?s).", r"\d", r"\d+", "[A-Za-z]", " ", r"\.", "-", ":", r"[\[({@]"),
        )
        first_group_length = least(
            length(regexp_extract(value, r"\d+", 0)), lit(FEATURE_LEVELS - 1)
        )
        return array(
            kind, first_group_length, *counts, *(flag.cast("int") for flag in flags)
        )

    return let(before, build_features)


def _is_valid(kind: Column, certain: Column, value: Column) -> Column:
    """Validate a match against its kind's checksum or range rules. A ``certain`` card needs at least 16 digits."""
    digits = regexp_replace(value, r"\D", "")
    octet = r"0*(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d)"
    checks = {
        "email": value.rlike(r"(?i)^\S+@\S+$|\W(?:com|org|net|edu|gov|info|[a-z]{2})$"),
        "ip": value.rlike(
            rf"^(?>{octet})(?:\.(?>{octet})){{3}}$|^\w{{4}}(?::\w+){{7}}$|^\w{{4}}(?::\w+)*::\w"
        ),
        "card": length(digits).between(when(certain, 16).otherwise(13), 19)
        & _passes_luhn(digits),
        "phone": length(digits).between(8, 15),
        "ssn": ~digits.rlike(r"^(?:000|666|9|...00)|0000$"),
        "iban": (length(value) >= 15) & _passes_mod_97(value),
    }
    return _by_kind(kind, checks.get)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = regexp_extract_all(reverse(digits), lit(r"\d"), 0).cast(
        "array<int>"
    )
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    rotated = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)$", "$2$1"), lit(r"\w"), 0
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
    return remainder == 1


def _by_kind(kind: Column, build_expr: Callable[[str], Column]) -> Column:
    return coalesce(
        *(when(kind == index, build_expr(name)) for index, name in enumerate(KINDS))
    )


def _keyword_pattern(words: tuple[str, ...]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
