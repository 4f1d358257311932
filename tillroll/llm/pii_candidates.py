"""Regex-based PII span matching, candidate generation and feature extraction.

The patterns use possessive quantifiers and match only from the start of a character run, so long runs take linear
time and do not overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.spans import (
    split_into_blocks,
    substring_from_blocks,
    let,
    find_regex_spans,
    spans_when,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate")

# Context keywords for each PII kind in English, German, French and Spanish, followed by those for non-PII numbers.
CONTEXT_KEYWORDS = {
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
    "ip": ("ip", "ipv6", "host", "client", "server", "address", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "serial",
        "isbn",
        "tracking",
        "ticket",
        "sku",
        "id",
        "ref",
        "version",
        "build",
        "install",
    ),
    *(
        "total",
        "price",
        "published",
        "updated",
        "timestamp",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
    ),
)
UNITS = ("usd", "eur", "euros", "dollars", "bytes", "ms", "km", "kg", "people", "views")

CONTEXT_CHARS = 32

_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_LOCAL_PART_PATTERN = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]++"
# Match trailing digit groups, stopping before a subsequent IP address.
_DIGIT_GROUPS_PATTERN = r"(?:(?:[./-]| (?!\d{1,3}(?:\.\d{1,3}){3}))\d{2,8}+(?!\d)){0,4}"
# Each entry is (PII kind, high-recall pattern, minimum digit count).
_EMAIL_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"{_LOCAL_PART_PATTERN} ?(?:@|[\[(](?i:at)[\])]) ?{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(](?i:dot)[\])] ?){_DOMAIN_LABEL_PATTERN})*+",
        0,
    ),
    (
        "email",
        rf"{_LOCAL_PART_PATTERN} (?:at|AT) {_DOMAIN_LABEL_PATTERN}(?: (?:dot|DOT) {_DOMAIN_LABEL_PATTERN})++",
        0,
    ),
)
_NUMERIC_CANDIDATE_PATTERNS = (
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)", 1),
    (
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ .-])\d{6}\2\d{4,5})(?!\d)",
        13,
    ),
    (
        "phone",
        r"(?<![\d+])(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        10,
    ),
    (
        "phone",
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\) ?)?\d{1,12}+(?!\d)"
        + _DIGIT_GROUPS_PATTERN,
        7,
    ),
    ("ssn", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)", 9),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)", 8),
    (
        "birthdate",
        r"(?<!\d)(?:\d{1,2}([./-])\d{1,2}\1\d{4}|\d{4}-\d{2}-\d{2})(?!\d)",
        6,
    ),
)
_EMAIL_MARKERS = ("@", "[at]", "(at)", "[AT]", "(AT)", " dot ", " DOT ")


def has_digit(text: Column) -> Column:
    """Check whether the text contains a digit, as a prefilter for the numeric patterns."""
    return text.rlike("[0-9]")


def find_base_spans(text: Column, contains_digit: Column) -> Column:
    """Find spans whose format is unambiguously PII. `contains_digit` is the result of `has_digit(text)`."""

    def is_valid_ipv4(value: Column) -> Column:
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        )

    def is_valid_card(value: Column) -> Column:
        return F.length(_extract_digits(value)).between(14, 19) & (
            luhn_remainder(value) == 0
        )

    numeric_spans = F.concat(
        find_regex_spans(text, "ip", _IP_PATTERN, is_valid_ipv4),
        find_regex_spans(text, "card", _CARD_PATTERN, is_valid_card),
        find_regex_spans(
            text,
            "phone",
            _PHONE_PATTERN,
            lambda value: F.length(_extract_digits(value)).between(10, 15),
        ),
    )
    return F.concat(
        spans_when(text.contains("@"), find_regex_spans(text, "email", _EMAIL_PATTERN)),
        spans_when(contains_digit, numeric_spans),
    )


def candidates(text: Column, contains_digit: Column) -> Column:
    """Return every span that matches a candidate pattern, with its `features`. Spans may overlap."""

    def match_patterns(specs: tuple) -> Column:
        def match_pattern(kind: str, pattern: str, min_digits: int) -> Column:
            return find_regex_spans(
                text,
                kind,
                pattern,
                lambda value: F.length(_extract_digits(value)) >= min_digits,
            )

        return F.concat(*(match_pattern(*spec) for spec in specs))

    def featurise_span(span: Column, blocks: Column) -> Column:
        before = F.lower(
            substring_from_blocks(blocks, span["start"] - CONTEXT_CHARS, span["start"])
        )
        after = F.lower(
            substring_from_blocks(blocks, span["end"], span["end"] + CONTEXT_CHARS)
        )
        features = let(
            F.array(before, after),
            lambda context: _extract_features(
                span["kind"], span["value"], context[0], context[1]
            ),
        )
        return span.dropFields("value").withField("features", features)

    def with_features(spans: Column) -> Column:
        featurised_spans = let(
            split_into_blocks(text),
            lambda blocks: F.transform(
                spans, lambda span: featurise_span(span, blocks)
            ),
        )
        return spans_when(F.size(spans) > 0, featurised_spans)

    has_email_marker = F.exists(
        F.lit(list(_EMAIL_MARKERS)), lambda marker: text.contains(marker)
    )
    candidate_spans = F.concat(
        spans_when(has_email_marker, match_patterns(_EMAIL_CANDIDATE_PATTERNS)),
        spans_when(contains_digit, match_patterns(_NUMERIC_CANDIDATE_PATTERNS)),
    )
    return let(candidate_spans, with_features)


def luhn_remainder(value: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid payment card number."""
    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    return F.aggregate(
        terms,
        F.lit(0),
        lambda acc, term: (acc + F.when(term > 9, term - 9).otherwise(term)) % 10,
    )


def iban_remainder(value: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    chars = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[0-9A-Z]"),
        0,
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _extract_features(
    kind: Column, value: Column, before: Column, after: Column
) -> Column:
    """Encode a candidate's format and context as a feature array of small integers."""

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")

    format_features = [
        F.least(F.length(value), F.lit(64)),
        F.least(F.length(_extract_digits(value)), F.lit(64)),
        F.least(F.regexp_count(value, F.lit("[0-9]+")), F.lit(16)),
        F.regexp_count(value, F.lit(":")),
        F.least(F.length(F.regexp_extract(value, "[0-9]+", 0)), F.lit(32)),
        F.coalesce(F.regexp_extract(value, "[0-9]", 0).try_cast("int"), F.lit(10)),
        F.when(kind == "card", luhn_remainder(value) == 0).when(
            kind == "iban", iban_remainder(value) == 1
        ),
        *(value.contains(symbol) for symbol in ("+", "(", ".", "-", "/", " ", "::")),
        value.rlike(r"(?i)(?:\.|dot[\]) ]+)[a-z]{2,12}\z"),
        value.rlike(r"(?i)\.(?:png|jpe?g|gif|svg|webp|js|css)\z"),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"(?:[\p{L}\p{N}$€£#]|[\p{L}\p{N}][_/-]|\d\.)\z"),
        before.rlike(r"[a-z]{2}\d{2}(?: \d{4})* \z"),
        after.rlike(r"^(?:[_/-]?[\p{L}\p{N}]|[.,]\d)"),
        after.rlike(rf"^ ?(?:{'|'.join(UNITS)})(?!\p{{L}})"),
    ]
    features = [*(kind == name for name in KINDS), *format_features, *context_features]
    return F.array(*(F.coalesce(feature.cast("int"), F.lit(0)) for feature in features))
