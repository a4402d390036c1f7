"""Generate candidate PII spans and extract the features used to classify them.

All patterns run in linear time and constant stack space, even on megabytes of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    substring,
    transform,
    when,
)

from starsift.llm.matching import bind_once, find_regex_matches


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a string."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether a string has 12 to 19 digits and a valid Luhn checksum."""

    def validate_checksum(digits: Column) -> Column:
        def add_digit(total: Column, position: Column) -> Column:
            digit = (F.ascii(substring(digits, -position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return total + when(digit > 9, digit - 9).otherwise(digit)

        total = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return bind_once(extract_digits(value), validate_checksum)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one `kind` from regex matches that pass an optional `check`."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the valid matches from `find_regex_matches`, each tagged with its ``kind``."""
        matches = find_regex_matches(text, self.pattern)
        if self.check:
            matches = F.filter(matches, lambda match: self.check(match["value"]))
        return transform(matches, lambda match: match.withField("kind", lit(self.kind)))


# Formats distinctive enough that every match is treated as PII, bypassing the model.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: when(length(extract_digits(value)) >= 14, passes_luhn(value)),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(10, 15),
    ),
)

_OBFUSCATED_AT_PATTERN = r"[\[(](?i:at)[\])]"
_DOMAIN_LABEL_PATTERN = r"[\p{L}0-9-]{1,63}+"
# Formats shared by PII and non-PII text. Matches can overlap each other and high-confidence ones.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}+ ?(?:@|{_OBFUSCATED_AT_PATTERN}) ?{_DOMAIN_LABEL_PATTERN}"
        rf"(?:(?:\.| ?[\[(](?i:dot)[\])] ?){_DOMAIN_LABEL_PATTERN})++",
    ),
    CandidateGenerator(
        "device",
        r"(?<![\w:])(?=[A-Fa-f:]{0,39}+[0-9])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?!\w)",
    ),
    CandidateGenerator(
        "account",
        r"(?<!\w)(?:[0-9]{8,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}"
        r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)(?!\w)",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![\w+])(?:0[0-9](?:[ .][0-9]{2}){4}|(?:\+[0-9]{1,3}[ .-]?)?"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4})(?!\w)",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[0-9]{8}[A-Z]|[A-Z]{2}[0-9]{6}[A-D])"
        r"(?![\w-])",
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<!\w)(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?!\w)",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
    ),
)
# Every generator match contains this pattern, so texts without it can be skipped.
_PREFILTER_PATTERN = rf"[0-9@]|{_OBFUSCATED_AT_PATTERN}"

# Keywords that typically precede a value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "mailbox": "email e-mail mail contact write kontakt courriel correo",
    "device": "ip ipv6 mac host client login address adresse dirección",
    "account": "card visa mastercard amex iban account karte konto carte compte tarjeta cuenta",
    "telephone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "national_id": "ssn security passport insurance taxpayer ausweis passeport dni pasaporte",
    "birth_date": "born birth birthday dob geboren geburtsdatum naissance nacimiento",
    "secret": "token password secret key apikey bearer auth passwort passe contraseña clave",
    "trade": "order invoice tracking serial isbn ean sku total rechnung commande facture pedido",
    "technical": "commit sha checksum hash digest uuid version build revision timestamp path",
    "calendar": "date published updated released due time datum publié fecha",
}

# Feature patterns, matched against a span's value or the text before or after it.
_COUNT_FEATURE_PATTERNS = {
    "digits": "[0-9]",
    "small letters": r"\p{Ll}",
    "capitals": r"\p{Lu}",
    "letters beyond hex": r"[\p{L}&&[^A-Fa-f]]",
    "spaces": " ",
    "dashes": "-",
    "dots": r"\.",
    "colons": ":",
    "slashes": "/",
    "underscores": "_",
    "brackets": r"[\[(]",
}
_LENGTH_FEATURE_PATTERNS = {
    "leading digits": ("value", r"\A([0-9]+)"),
    "trailing letters": ("value", r"(?<!\p{L})(\p{L}++)\z"),
    "dialling prefix": ("value", r"\A([+0])"),
    "link": ("before", r"([=:] ?[\"']?)\z"),
    "currency before": ("before", r"([$€£] ?)\z"),
    "number before": ("before", r"([0-9][.,-])\z"),
    "number after": ("after", r"\A([.,-][0-9])"),
} | {
    f"distance from {topic} cue": (
        "before",
        rf"(?isu)\A.*(?<!\p{{L}})((?:{keywords.replace(' ', '|')})(?!\p{{L}}).*)",
    )
    for topic, keywords in CONTEXT_KEYWORDS.items()
}
FEATURES = (
    *(g.kind for g in AMBIGUOUS_GENERATORS),
    "length",
    "check digit",
    *_COUNT_FEATURE_PATTERNS,
    *_LENGTH_FEATURE_PATTERNS,
)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return the candidate spans from all `generators`, or an empty array for a null text."""
    spans = concat(*(generator.spans(text) for generator in generators))
    return when(text.rlike(_PREFILTER_PATTERN), spans).otherwise(array())


def features(span: Column) -> Column:
    """Return a span's format and context features as non-negative integers, in `FEATURES` order."""
    value = span["value"]
    return array(
        *(
            (span["kind"] == generator.kind).cast("int")
            for generator in AMBIGUOUS_GENERATORS
        ),
        length(value),
        passes_luhn(value).cast("int"),
        *(
            length(value) - length(regexp_replace(value, pattern, ""))
            for pattern in _COUNT_FEATURE_PATTERNS.values()
        ),
        *(
            length(regexp_extract(span[field], pattern, 1))
            for field, pattern in _LENGTH_FEATURE_PATTERNS.values()
        ),
    )
