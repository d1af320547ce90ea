"""PII candidate patterns and the labeling functions that vote on matches: 1 for PII, -1 for not PII, 0 to abstain."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names and surnames, well-known email providers, and organization or place keywords.
GIVEN_NAMES = (
    "ahmed alice amanda ana andrea andrew anna antonio barbara bob brian camille carlos carmen carol charles claire "
    "daniel david elena elizabeth emily emma fatima francisco george hans helen isabel ivan james jane javier jean "
    "jennifer jessica john jose joseph juan julia karen kevin klaus laura linda lisa lucia luis lukas manuel maria "
    "marie mark mary matthew michael miguel mohammed monika nancy nicolas olga olivia patricia paul pedro peter petra "
    "pierre priya richard robert sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki"
)
SURNAMES = (
    "anderson becker bernard brown chen clark davis doe dubois dupont durand fernandez fischer garcia gomez gonzalez "
    "harris hernandez hoffmann ivanov jackson johnson jones khan kim kumar laurent lee lewis lopez martin martinez "
    "meyer miller moore moreau mueller müller nguyen patel perez petit robinson rodriguez rossi sanchez schmidt "
    "schneider schulz silva singh smith suzuki tanaka taylor thompson wagner walker wang weber white williams wilson "
    "young zhang"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
ORG_AND_PLACE_WORDS = (
    "agency airport association avenue bank city college commons company corporation council county department "
    "foundation group hospital inc institute lake license ltd museum park public river road school software states "
    "street university"
)
TITLES = "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"

# Context keywords that precede each PII kind, keywords that precede non-PII numbers, and units that follow them.
CUES = {
    "email": "contact e-mail email mail write",
    "ip": "client host ip login",
    "card": "amex card credit debit mastercard visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "mailbox": "contact e-mail email mail write",
    "telephone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "ssn": "security ssn taxpayer",
    "iban": "account iban konto transfer",
    "birthdate": "birth birthday born dob geboren nacido née",
    "address": "address deliver lives living resides ship",
    "name": f"{TITLES} author contact dear name named patient regards signed sincerely",
}
TECHNICAL_CUES = (
    "build doi invoice isbn order part ref release serial sku ticket tracking version"
)
UNITS = "bytes dollars eur euros gb items kg km mb miles ms people units usd"

_LEADING_WORD_PATTERN = "|".join(
    word.capitalize()
    for word in f"{TITLES} ask call contact dear hello mail meet the".split()
)
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,20}+(?:-?\p{Lu}\p{Ll}{1,20}+)?+"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"


class Form(NamedTuple):
    """Regexes for one PII kind. `hint` is a cheap prefilter: text can match `pattern` only if it matches `hint`."""

    hint: str
    pattern: str


# Possessive quantifiers and lookbehinds keep matching linear-time and avoid stack overflows on arbitrarily long runs.
RULE_PATTERNS = {
    "email": Form(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": Form("[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": Form(
        "[0-9]", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
    ),
    "phone": Form("[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
MODEL_PATTERNS = {
    "mailbox": Form(
        r"[\[(]at[\])]",
        rf"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    "telephone": Form(
        "[0-9]",
        r"(?<![\w+(])(?<![\d)][ ./-])\(?\d{2,5}\)?(?:[ ./-]?\d){5,9}+(?![ ./-]?\d|\w)",
    ),
    "ssn": Form("[0-9]", r"(?<![\w-])\d{3}[ -]\d{2}[ -]\d{4}(?![\w-])"),
    "iban": Form(
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    "birthdate": Form(
        "[0-9]", r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)"
    ),
    "address": Form(
        "[0-9]",
        rf"(?<!\w)\d{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{1,3}} "
        r"(?:Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Terrace|Way)(?!\w)",
    ),
    "name": Form(
        "",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_LEADING_WORD_PATTERN}) ){_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN}){{1,2}}+(?!\pL)",
    ),
}


class Mention(NamedTuple):
    """A candidate's PII kind and matched text, with the lowercased context before and after it."""

    kind: Column
    value: Column
    before: Column
    after: Column


def passes_rule(kind: str, value: Column) -> Column:
    """Check whether a match of one of the `RULE_PATTERNS` is valid."""
    octet = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    checks = {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"),
        "card": _passes_luhn(value),
        "phone": F.length(_extract_digits(value)).between(8, 15),
    }
    return checks[kind]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_value)
    return F.aggregate(digits, F.lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _passes_modulo_97(value: Column) -> Column:
    chars = F.split(
        F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1"), ""
    )
    remainder = F.aggregate(
        chars,
        F.lit(0),
        lambda acc, char: F.concat_ws("", acc, F.conv(char, 36, 10)).cast("int") % 97,
    )
    return remainder == 1


def _by_kind(kind: Column, cases: Mapping[str, Column]) -> Column:
    return F.coalesce(*[F.when(kind == name, case) for name, case in cases.items()])


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?<!\pL)(?:{'|'.join(keywords.split())})(?!\pL)"


def _has_word(value: Column, keywords: str) -> Column:
    return F.exists(
        F.split(F.lower(value), r"\PL+"), lambda word: word.isin(keywords.split())
    )


def _vote(is_pii: Column) -> Column:
    return F.coalesce(2 * is_pii.cast("int") - 1, F.lit(0))


def _vote_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def usual_layout(mention: Mention) -> Column:
    format_patterns = {
        "email": r"\.[A-Za-z]{2,24}$",
        "mailbox": r"\W[A-Za-z]{2,24}$",
        "ip": r"^[1-9]\d{0,2}(?:\.(?:0|[1-9]\d{0,2})){3}$",
        "card": r"^[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}",
        "phone": r"^\+[1-9]\d{0,2}[ .(-]",
        "telephone": r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$",
        "ssn": r"^\d{3}-\d\d-\d{4}$",
        "address": r"^[1-9]",
    }
    return _vote_if(
        _by_kind(
            mention.kind,
            {
                kind: mention.value.rlike(pattern)
                for kind, pattern in format_patterns.items()
            },
        )
    )


def validity(mention: Mention) -> Column:
    checks = {kind: passes_rule(kind, mention.value) for kind in RULE_PATTERNS}
    checks["iban"] = _passes_modulo_97(mention.value)
    checks["ssn"] = F.when(mention.value.rlike(r"^(?:000|666|9)|^....00|0000$"), False)
    return _vote(_by_kind(mention.kind, checks))


def repetition(mention: Mention) -> Column:
    return -_vote_if(
        mention.value.rlike(r"^(\S++)(?: \1)++$|^\D*+(\d)(?:\D*+\2){6,}+$")
    )


def date_or_amount(mention: Mention) -> Column:
    pattern = r"^(?:\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4}|[12]\d{3}[ /-][12]\d{3}|\d+\.\d+|\d{1,3}(?:[ .]\d{3})+)$"
    return -_vote_if((mention.kind == "telephone") & mention.value.rlike(pattern))


def given_name(mention: Mention) -> Column:
    return _vote_if(
        mention.kind.isin("name", "email", "mailbox")
        & _has_word(mention.value, GIVEN_NAMES)
    )


def surname(mention: Mention) -> Column:
    return _vote_if(
        mention.kind.isin("name", "email", "mailbox")
        & _has_word(mention.value, SURNAMES)
    )


def mail_provider(mention: Mention) -> Column:
    return _vote_if(
        mention.kind.isin("email", "mailbox") & _has_word(mention.value, MAIL_PROVIDERS)
    )


def body_or_place(mention: Mention) -> Column:
    return -_vote_if(
        (mention.kind == "name") & _has_word(mention.value, ORG_AND_PLACE_WORDS)
    )


def cue_before(mention: Mention) -> Column:
    def has_preceding_cue(kind: str) -> Column:
        gap_pattern = (
            r"(?: is)?[.:,]?\s" if kind == "name" else r"(?:\PL++\pL++){0,3}\W*+"
        )
        return mention.before.rlike(
            rf"{_build_keyword_pattern(CUES[kind])}{gap_pattern}\z"
        )

    return _vote_if(
        _by_kind(mention.kind, {kind: has_preceding_cue(kind) for kind in CUES})
    )


def technical_cue_before(mention: Mention) -> Column:
    has_technical_cue = mention.before.rlike(
        rf"{_build_keyword_pattern(TECHNICAL_CUES)}(?: (?:id|no|number))?\W*+\z"
    )
    return -_vote_if((mention.kind != "name") & has_technical_cue)


def unit_after(mention: Mention) -> Column:
    return -_vote_if(
        (mention.kind != "name")
        & mention.after.rlike(rf"^ ?(?:[%€]|{_build_keyword_pattern(UNITS)})")
    )


REGEX_LABELERS = (usual_layout, validity, repetition, date_or_amount)
GAZETTEER_LABELERS = (given_name, surname, mail_provider, body_or_place)
CONTEXT_LABELERS = (cue_before, technical_cue_before, unit_after)
LABELERS: tuple[Callable[[Mention], Column], ...] = (
    REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS
)
