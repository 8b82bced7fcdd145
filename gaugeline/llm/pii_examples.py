"""Synthetic training data for the span model, for use when no hand-labelled data is available.

Each text is random filler around one generated value: either PII or a non-PII hard negative. All
values are randomly generated and none come from real people.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from gaugeline.llm.expressions import nested_literal
from gaugeline.llm.pii_candidates import PII_KEYWORDS, NON_PII_KEYWORDS

# Template placeholders: # is a digit, % a digit from 2 to 8, ^ an uppercase letter, * a hex digit and ~ a word.
_PII_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~## at ~ dot net",
        "~ AT ~ DOT de",
        "~.~ @ ~.fr",
        "~[at]~[dot]~[dot]es",
    ),
    "ip": (
        "2***:***:****:*:****:***:****:****",
        "2***:***::****:****",
        "fe80::****:***:****:****",
        "2***:****::*",
    ),
    "card": (
        "%###############",
        "%############",
        "37#############",
        "37## ###### #####",
        "%###.####.####.####",
        "%### #### #### ####",
        "%###-####-####-####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (###) %##-####",
        "+%# ## #### ####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%##/######",
        "(0%#) #### ####",
    ),
    "ssn": ("%##-%#-%###",),
    "iban": (
        "DE####################",
        "GB## ^^^^ #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "ES## #### #### #### #### ####",
        "NL##^^^^##########",
    ),
}
# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~ at ~.com",),
    "phone": ("%#########", "%## ### ###", "%## %## ####", "0%#########"),
    "ssn": ("%########", "%## %# %###"),
}
_NON_PII_TEMPLATES = (
    "########",
    "#########",
    "##########",
    "###########",
    "############",
    "#############",
    "################",
    "##################",
    "#### #### #### ####",
    "####-####-####-####",
    "19## 19## 20## 20##",
    "19##-20##",
    "20##/20##",
    "###.###.###",
    "## ### ###",
    "### ### ###",
    "###.###.###.###",
    "##.######",
    "###.#######",
    "#.#########",
    "## ## ## ## ##",
    "#####-####",
    "##:##:##",
    "#:##:##",
    "**:**:**:**:**:**",
    "$########",
    "######## €",
    "^^-###-###-####",
    "###-##-####-##",
    "^^####################",
    "^^##^^^^######",
    "https://~.com/~/#########",
    "978-##########",
    '"' + "*" * 40 + '"',
    "~=##########",
    "a#############f",
    "e################c",
    "********-****-****-****-************",
    "~ at ~.org",
    "~ at ~.~",
    "~ at ##.##",
    "~ at ~.com/~",
)
_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me on ")
_ENDINGS = (" ", " ", " ", ". ", ", ", ".\n", "!! ", ") ")


def generate_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 1
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``). About half contain no PII."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(n_examples)]
    schema = "ARRAY<STRUCT<text: STRING, spans: ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>>>"
    return spark.range(1, numPartitions=1).select(inline(nested_literal(rows, schema)))


def _generate_example(rng: random.Random) -> dict:
    templates = rng.choices([_PII_TEMPLATES, _AMBIGUOUS_TEMPLATES, None], [4, 2, 5])[0]
    kind = rng.choice(list(templates)) if templates else None
    value = _fill_template(
        rng.choice(templates[kind] if templates else _NON_PII_TEMPLATES), rng
    )
    if templates is _AMBIGUOUS_TEMPLATES and rng.random() < 0.5:
        kind = None
    has_keyword = rng.random() < 0.4 or kind and templates is _AMBIGUOUS_TEMPLATES
    keyword_phrase = rng.choice([str.lower, str.title])(
        rng.choice(PII_KEYWORDS.get(kind, NON_PII_KEYWORDS))
    ) + rng.choice(_CONNECTORS)
    prefix = _fill_template("~ " * rng.randint(0, 5), rng) + (
        keyword_phrase if has_keyword else ""
    )
    suffix = rng.choice(_ENDINGS) + _fill_template("~ " * rng.randint(0, 3), rng)
    value = {"card": _with_luhn_digit, "iban": _with_iban_digits}.get(kind, str)(value)
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return {"text": (prefix + value + suffix).rstrip(), "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "%": "2345678",
        "^": string.ascii_uppercase,
        "*": "0123456789abcdef",
    }

    def fill_placeholder(match: re.Match) -> str:
        length = rng.randint(2, 9) if match[0] == "~" else 1
        return "".join(
            rng.choices(alphabets.get(match[0], string.ascii_lowercase), k=length)
        )

    return re.sub("[#%^*~]", fill_placeholder, template)


def _with_luhn_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number[:-1]))]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{number[:-1]}{-total % 10}"


def _with_iban_digits(iban: str) -> str:
    number = int(
        "".join(
            str(int(character, 36))
            for character in f"{iban[4:]}{iban[:2]}00".replace(" ", "")
        )
    )
    return f"{iban[:2]}{98 - number % 97:02d}{iban[4:]}"
