"""The kinds of personal data, and the labelers that vote on each candidate span.

Patterns repeat possessively and start only where a run starts. That changes no match, but keeps
Java's matcher from recursing or rescanning on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from eventstrata.llm.expressions import build_keyword_pattern

# Common English, German, French and Spanish given names and family names.
GIVEN_NAMES = """
    Alice Andrea Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Lukas Manuel Maria María Marie
    Mary Michael Michel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Peter Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González
    Hoffmann Jackson Johnson Jones Lefebvre Leroy Lopez López Martin Martínez Meyer Miller Moore
    Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Wagner Weber
    Williams Wilson
"""
# Words that address or introduce a person but are not part of the name that follows.
SALUTATIONS = (
    "Ask Call Contact Dear Dr Frau Hello Herr Hi Miss Mme Mr Mrs Ms Prof Señor Señora"
)
# Common sentence starters, and nouns found in the names of non-person entities.
SENTENCE_STARTERS = (
    "A And But Das Der Die El For From If In La Le Les Los On The This To When With"
)
NON_PERSON_NOUNS = """
    Airport Avenue Bank Bridge Church City Company Corporation Foundation Hotel Inc Institute
    Island Ltd Museum Park Prize River Road School Station Street University
"""
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
# Context words indicating that the following number or name does not identify a person.
NON_PII_CUES = (
    "article build chapter invoice isbn item model order release serial sku version"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_MAIL_DOMAINS = r"(?i)\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$"
_ROLE_MAILBOXES = r"(?i)^(?:info|no-?reply|postmaster|sales|support|webmaster)\b"
_MAIL_CUES = "contact correo courriel email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), weight_digit
    )
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class PiiKind:
    """Detection pattern and labeling rules for one kind of PII.

    `is_valid` validates a match's format, returning null if inconclusive. Valid matches of a base
    kind count as PII regardless of the votes. `known` and `harmless` are positive and negative
    gazetteers, given as regexes applied to the match; `cues` are context words that precede one.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    known: str
    harmless: str
    cues: str
    is_base: bool = False
    has_digit: bool = True


PII_KINDS = {
    "email": PiiKind(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        known=_MAIL_DOMAINS,
        harmless=_ROLE_MAILBOXES,
        cues=_MAIL_CUES,
        is_base=True,
        has_digit=False,
    ),
    "ip": PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        known=r"^(?:[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
        harmless=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        cues="address client from host ip login",
        is_base=True,
    ),
    "card": PiiKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        _passes_luhn,
        known="^(?:3[47]|4|5[1-5]|6011|65).{12}",
        harmless=r"^(?:4111[ 1-]+|4242[ 24-]+|[ 0-]+)$",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        is_base=True,
    ),
    "phone": PiiKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        known=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)[ (.-]",
        harmless=r"^\+1\W*8(?:00|66|77|88)",
        cues=_PHONE_CUES,
        is_base=True,
    ),
    "spelled_email": PiiKind(
        r"(?<![\w.-])[\w.-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        lambda value: lit(True),
        known=_MAIL_DOMAINS,
        harmless=_ROLE_MAILBOXES,
        cues=_MAIL_CUES,
        has_digit=False,
    ),
    "local_phone": PiiKind(
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        lambda value: when(
            value.rlike(r"^\(?[2-9][0-9]{2}(?:\) ?|[.-])[2-9][0-9]{2}[.-]"), True
        ),
        known=r"^\(?(?:020|030|089|202|212|305|312|415|617|718)\b",
        harmless=r"^\(?0?8(?:00|66|77|88)\b",
        cues=_PHONE_CUES,
    ),
    "social_security": PiiKind(
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        known="^[0-7]",
        harmless="^(?:078-05-1120|111-11-1111|123-45-6789)$",
        cues="security social ssn taxpayer",
    ),
    "address": PiiKind(
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {build_keyword_pattern(STREET_TYPES)}",
        lambda value: when(value.rlike(rf"^[1-9].* {_CAPITALISED}$"), True),
        known=build_keyword_pattern("Avenue Lane Road Street"),
        harmless=build_keyword_pattern("Downing Pennsylvania Sesame"),
        cues="address deliver home live lives resides ship",
    ),
    "name": PiiKind(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?={_CAPITALISED} \p{{Lu}})"
        rf"(?!{build_keyword_pattern(f'{SALUTATIONS} {SENTENCE_STARTERS}')}){_CAPITALISED}(?: {_CAPITALISED})++",
        lambda value: when(regexp_count(value, lit(" ")) > 3, False),
        known=build_keyword_pattern(GIVEN_NAMES),
        harmless=build_keyword_pattern(NON_PERSON_NOUNS),
        cues=f"{SALUTATIONS} name named patient regards signed sincerely",
        has_digit=False,
    ),
}


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == name, build_expr(kind))
            for name, kind in PII_KINDS.items()
        )
    )


def _vote_if(label: int, condition: Column) -> Column:
    return when(condition, label).otherwise(0)


def build_labelers() -> dict[str, Column]:
    """Build each labeler's vote on a `spans.find_pattern_matches` row: 1 PII, -1 not PII, 0 abstain."""
    value = col("value")
    before = col("before")
    after = col("after")
    is_valid = _dispatch_by_kind(lambda kind: kind.is_valid(value))

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(
            rf"{build_keyword_pattern(cues)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*$"
        )

    return {
        "regex_form": coalesce(2 * is_valid.cast("int") - 1, lit(0)),
        "regex_filler": _vote_if(-1, value.rlike(r"^(\S++)(?: \1)++$")),
        "gazetteer_known": _vote_if(
            1, _dispatch_by_kind(lambda kind: value.rlike(kind.known))
        ),
        "gazetteer_family": _vote_if(
            1, value.rlike(build_keyword_pattern(FAMILY_NAMES))
        ),
        "gazetteer_harmless": _vote_if(
            -1, _dispatch_by_kind(lambda kind: value.rlike(kind.harmless))
        ),
        "context_cue": _vote_if(
            1, _dispatch_by_kind(lambda kind: has_preceding_cue(kind.cues))
        ),
        "context_impersonal": _vote_if(-1, has_preceding_cue(NON_PII_CUES)),
        "context_embedded": _vote_if(
            -1, before.rlike(r"[\w/]\z") | after.rlike(r"^[\w/]")
        ),
    }
