"""Detect personal data (PII) by matching regexes, validating matches and scoring them by context.

Detection uses only row-level built-in expressions, so it needs no Python UDF or shuffle. The
patterns use possessive quantifiers and match only from the start of a character run. This keeps
matching time linear and stack depth constant on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.llm.corpus import text_or_empty
from cutbook.llm.expressions import let
from cutbook.llm.spans import find_matches, mask_spans

CONTEXT_CHARS = 40
CONTEXT_BONUS, DOUBT_PENALTY = 0.3, 0.1
# Words suggesting that a nearby number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "serial",
    "invoice",
    "isbn",
)


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid_card(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & passes_luhn(digits)

    return lambda value: let(extract_digits(value), is_valid_card)


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type. Valid matches get a base `score`, boosted near a `context` word."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] = lambda value: F.lit(True)
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the validated spans and their scores, in text order."""
        candidates = find_matches(text, self.pattern, self.needs)
        valid_matches = F.filter(
            candidates, lambda match: self.confirms(match["value"])
        )
        return F.transform(valid_matches, lambda match: self._scored(match))

    def _scored(self, match: Column) -> Column:
        n_chars = F.lit(CONTEXT_CHARS)
        context_text = F.concat_ws(
            " ", F.right(match["before"], n_chars), F.left(match["after"], n_chars)
        )

        def contains_any(words: Sequence[str]) -> Column:
            return context_text.rlike(
                rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b"
            ).cast("int")

        adjustment = CONTEXT_BONUS * contains_any(
            self.context
        ) - DOUBT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        return F.struct(
            F.lit(self.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.least(self.score + adjustment, F.lit(1.0)), 2).alias("score"),
        )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "tarjeta",
    "karte",
    "carte",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "call",
    "tel",
    "mobile",
    "fax",
    "teléfono",
    "telefon",
    "téléphone",
)

# Reported regardless of context: these score at least 0.5 even after the negative context penalty.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "mail", "contact", "correo", "courriel"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host", "client", "login"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        lambda value: F.length(extract_digits(value)).between(8, 15),
        needs="+",
    ),
)
# Except for IBAN, the additional patterns are prone to false positives and require a context word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        0.7,
        ("iban", "account", "bank", "transfer", "cuenta", "konto", "compte"),
        lambda value: passes_mod97(F.replace(value, F.lit(" "))),
    ),
    Recognizer(
        "short_card",
        r"[34](?<![0-9][ -]?[34])(?:[ -]?[0-9]){12,}+",
        0.3,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security", "taxpayer"),
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+][ (.-]{0,2}[(0-9])[0-9]{2,3}+\)?[ .-][0-9]{3}-[0-9]{4}(?![0-9-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
        needs="-",
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return spans scoring at least `min_score`, ordered by recognizer and then by start offset.

    Spans of the same kind never overlap, and substrings of a match that fails validation are not
    retried. Spans of different kinds may overlap.
    """
    spans = F.concat(*(recognizer.find(text) for recognizer in recognizers))
    return F.filter(spans, lambda span: span["score"] >= min_score)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans` to every row, including duplicates. Null or empty text yields no spans."""
    spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    return docs.drop("spans").withColumn("spans", spans)


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Mask PII in `text` with asterisks, preserving text length and nulls."""
    spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    return docs.withColumn(
        "text", let(spans, lambda pii_spans: mask_spans(F.col("text"), pii_spans))
    )
