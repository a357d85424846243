"""Synthetic annotated sentences for training the PII detector when no real training data is available.

Labelled real-world PII is rare. Each sentence contains a random value in a known PII format or a similar-looking
non-PII value (a hard negative), with or without a preceding context cue.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.common import collection_literal
from tillhouse.llm.expressions import let
from tillhouse.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    extract_digits,
    luhn_remainder,
)

# Template placeholders for random characters. A trailing ! becomes a valid Luhn check digit, and ? an invalid one.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~## at ~~~~~ dot net",
        "~~~~~~ AT ~~~~ DOT de",
        "~~~~[at]~~~~~~~[dot]co[dot]uk",
        "~~~~~~~ @ ~~~~~.com",
    ),
    "ip": (
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2###:%%%:%%%%::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37############!",
    ),
    "phone": (
        "(###) ###-####",
        "+1 (###) ###-####",
        "###-###-####",
        "+## ### ### ####",
        "0# ## ## ## ##",
        "(0##) #### ####",
    ),
    "id": (
        "###-##-####",
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
        "^^####################",
    ),
    "secret": ("~~_~~~~_" + "*" * 23 + "#", "~~~_#" + "*" * 35),
}
# Formats that are PII only when preceded by a matching context cue.
_AMBIGUOUS_FORMATS = {
    "card": ("###############?", "#### #### #### ###?", "####-####-####-###?"),
    "phone": ("##########", "###-####", "### ### ###", "0### #######", "###.###.####"),
    "id": ("#########", "^########", "########^", "### ## ####"),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "#" + "*" * 23,
        "#" + "*" * 42 + "=",
        "^^^^#^^#^^^^^#^^^^^^",
    ),
}
# Non-PII formats that the candidate generators also match: dates, times, amounts, versions, codes and paths.
_NON_PII_FORMATS = (
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/19##",
    "19##-20##",
    "19## - 20##",
    "20##-0#-2# 1#",
    "1#:3#:0#",
    "#:0#:4#",
    "# ### ###",
    "##.###.###",
    "#.#######",
    "#.##.###.9###",
    "3##.###.#.##",
    "978-#-###-#####-?",
    "############?",
    "1# 2# 3# 4# 5# 6# 7# 8?",
    "######################",
    "+#.###",
    "+## ###",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~~~~/~~~~~~/20##/~~~~~-~~~~",
    "~~~~~~_~~~~~~~_v#_~~~~~",
    "~~~~~ at ~~~~~.~~~~~~",
    "~~~~ at the dot ~~~~~",
    "~~~~~ at ~~~ dot ~~",
    "^~~~ at ~~~~~ dot ~~~",
)
_PREFIXES = (
    "",
    "Please note ",
    "and then ",
    "As we said.\n",
    "siehe auch ",
    "voir | ",
    "era, ",
    "(",
    "17 or ",
)
_SEPARATORS = (" ", ": ", " is ", " = ", ' = "', "=", " no. ")
_SUFFIXES = (
    "",
    ".",
    " and so on",
    ", thanks",
    '" next',
    "\nMore",
    " | y",
    ")",
    "!! OK",
    "*** de",
    " 192.0.2.130",
)


def generate_synthetic_sentences(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate `num_rows` deterministic rows of `text` and `spans` (the kind, start and end of any PII in the text)."""
    case = _random_choice(
        collection_literal(
            list(_cases()),
            "array<struct<kind string, format string, cues array<string>>>",
        ),
        "case",
    )
    cases_df = spark.range(num_rows).select("id", F.inline(F.array(case)))
    cue_prefix = F.concat(
        _random_choice(F.col("cues"), "cue"),
        _random_choice(F.lit(list(_SEPARATORS)), "joint"),
    )
    parts_df = cases_df.select(
        "kind",
        F.concat_ws(
            "", _random_choice(F.lit(list(_PREFIXES)), "opening"), cue_prefix
        ).alias("before"),
        let(_fill_template(F.col("format")), _with_check_digit).alias("value"),
        _random_choice(F.lit(list(_SUFFIXES)), "ending").alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )


def _cases() -> Iterator[dict]:
    def make_case(
        kind: str | None, fmt: str, cues: Sequence[str | None] = (None,)
    ) -> dict:
        return {"kind": kind, "format": fmt, "cues": cues}

    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        for fmt in formats:
            yield from (make_case(kind, fmt), make_case(kind, fmt, CUES[kind]))
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        for fmt in formats:
            yield from (
                make_case(None, fmt),
                make_case(kind, fmt, CUES[kind]),
                make_case(None, fmt, NON_PII_CUES),
            )
    for fmt in _NON_PII_FORMATS:
        yield from (make_case(None, fmt), make_case(None, fmt, NON_PII_CUES))


def _random_index(num_choices: Column, salt: Column | str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), num_choices).cast("int")


def _random_choice(options: Column, salt: str) -> Column:
    return options[_random_index(F.size(options), salt)]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(
                collection_literal(_ALPHABETS, "map<string, string>"), char
            ),
            char,
        )
        return F.substring(alphabet, _random_index(F.length(alphabet), index) + 1, 1)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    payload = F.regexp_replace(value, "[!?]$", "")
    error_offset = F.when(
        value.endswith("?"), _random_index(F.lit(9), "error") + 1
    ).otherwise(0)
    check_digit = F.pmod(
        error_offset - luhn_remainder(F.concat(extract_digits(payload), F.lit("0"))),
        F.lit(10),
    )
    return F.when(payload == value, value).otherwise(
        F.concat(payload, check_digit.cast("string"))
    )
