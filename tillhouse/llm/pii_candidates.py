"""Candidate span generation and feature extraction for PII detection.

Generators favour recall, and different generators may produce overlapping spans. Their regexes run in linear time and
constant stack space: long repetitions do not backtrack and are not retried from within the same run of characters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.boosting import FEATURE_VALUES
from tillhouse.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "id", "secret")

_CONTEXT_CHARACTERS = 32
_COUNTED_PARTS = ("[0-9]", "[0-9]+", "[a-z]", "[A-Z]", " ", "-", r"\.", ":", "/")

# Context keywords that precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "ip address", "host", "client", "login from"),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "amex",
        "tarjeta",
        "carte",
        "kreditkarte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "whatsapp",
        "teléfono",
        "téléphone",
        "telefon",
    ),
    "id": (
        "ssn",
        "social security",
        "passport",
        "iban",
        "account",
        "tax id",
        "dni",
        "ausweis",
    ),
    "secret": (
        "token",
        "secret",
        "password",
        "api_key",
        "access key",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "ref",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "version",
    "build",
    "commit",
    "sha",
    "checksum",
    "total",
    "price",
    "date",
    "pages",
    "pedido",
    "commande",
    "rechnung",
)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the digit string ends in a valid check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
    )


def _is_ip(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^(?>{octet}\.){{3}}{octet}$")


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost non-overlapping matches of `pattern`.

    It only runs on texts that pass the prefilter named by `needs`. Matches that pass the `confirms` validator are
    confirmed as PII; all others are scored by the model.
    """

    kind: str
    needs: str
    pattern: str
    confirms: Callable[[Column], Column] | None = None


_MAILBOX = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?:dot|DOT) |\.)"
_KEY_CHARACTER = "[A-Za-z0-9_+/-]"

GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        "spelled",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", "digit", r"(?<![0-9+])\(?[0-9][ ()./0-9-]{5,16}[0-9](?![0-9])"
    ),
    CandidateGenerator(
        "id",
        "digit",
        r"(?<![\w-])(?:[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[A-Z]{0,2}[0-9]{7,10}[A-Z]?)(?![\w-])",
    ),
    CandidateGenerator(
        "id",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "digit",
        rf"(?<!{_KEY_CHARACTER})(?=[A-Za-z_+/-]*+[0-9]){_KEY_CHARACTER}{{20,}}+={{0,2}}",
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text as (kind, start, end, confirmed, generator, value, before, after)."""
    prefilters = F.struct(
        text.contains("@").alias("at"),
        text.rlike("[0-9]").alias("digit"),
        (text.rlike("[@\\[(]") | text.contains(" dot ") | text.contains(" DOT ")).alias(
            "spelled"
        ),
    )

    def run_generators(flags: Column) -> Column:
        span_arrays = [
            F.when(flags[generator.needs], _find_candidates(text, generator))
            for generator in GENERATORS
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    return let(prefilters, run_generators)


def features(candidate: Column) -> Column:
    """Build an array<int> feature vector from a candidate's generator, format and context."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = candidate["after"]
    cue_pattern_by_kind = F.create_map(
        *(F.lit(item) for kind in KINDS for item in (kind, _cue_pattern(CUES[kind])))
    )
    counts = [
        F.length(value),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNTED_PARTS),
    ]
    flags = [
        *(candidate["generator"] == index for index in range(len(GENERATORS))),
        _is_card(value),
        value.startswith("+"),
        value.rlike(r"^\(?0"),
        value.rlike(r"\(\w+\)|\[\w+\]"),
        value.rlike("^[0-9a-f-]+$"),
        value.rlike("^(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}$"),
        value.rlike(
            r"(?i)\W(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|nl|ch|ca|au|ar|br|mx|ru|cn|jp)$"
        ),
        F.rlike(before, cue_pattern_by_kind[candidate["kind"]]),
        before.rlike(_cue_pattern([cue for cues in CUES.values() for cue in cues])),
        before.rlike(_cue_pattern(NON_PII_CUES)),
        before.rlike("""[=:] ?["']?$"""),
        before.rlike("[$€£] ?$")
        | after.rlike(r"^ ?(?:€|(?:USD|EUR|km|kg|ms|bytes)\b)"),
        before.rlike(r"(?:[\w/+]|[0-9][.-])\z") | after.rlike(r"^(?:[\w/]|[.-][0-9])"),
    ]
    return F.array(
        *(F.least(count, F.lit(FEATURE_VALUES - 1)) for count in counts),
        *(flag.cast("int") for flag in flags),
    )


def _cue_pattern(cues: tuple[str, ...] | list[str]) -> str:
    """Build a regex that matches any cue with no digits between it and the end of the string."""
    return rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})[^0-9]*$"


def _find_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return the candidate spans for one generator.

    Spark returns regex matches without offsets, so offsets are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_candidate(end: Column, index: Column) -> Column:
            value = values[index]
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                (
                    generator.confirms(value) if generator.confirms else F.lit(False)
                ).alias("confirmed"),
                F.lit(GENERATORS.index(generator)).alias("generator"),
                value.alias("value"),
                F.substring(
                    gaps[index], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS
                ).alias("before"),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_candidate)

    matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return let(
        F.struct(
            matches.alias("values"), F.split(text, generator.pattern).alias("gaps")
        ),
        locate_matches,
    )
