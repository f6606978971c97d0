"""Labeling functions that vote on a span: 1 for PII, -1 for not PII, and 0 to abstain."""

import ipaddress
import re
from typing import NamedTuple

from shiptally.llm.pii.candidates import Candidate, extract_digits, is_valid_number


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Standard formats for each kind.
FORMAT_PATTERNS = {
    "email": re.compile(r"[\w.%+-]{1,64} ?(?:@|[\[(]at[\])]).{1,255}[a-z]{2}", re.I),
    "ip": re.compile(r"(?:\d{1,3}\.){3}\d{1,3}|[\da-f]{4}:[\da-f:]+", re.I),
    "card": re.compile(r"\d{13,19}|\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{1,4})?"),
    "phone": re.compile(r"\+\d[\d ().-]{8,20}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
}

# Published access key prefixes, and issuer prefixes of the major card networks.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
# Common top-level domains.
TOP_LEVEL_DOMAINS = _word_set(
    "com org net edu gov io info de fr es uk eu it nl ch at ca"
)
# Common English, German, French and Spanish names.
GIVEN_NAMES = _word_set("""
    alice ana andrea anna antonio barbara bob carlos carmen charles claire daniel david elizabeth
    emily emma francisco hans james jane javier jean jennifer john josé joseph juan julia karen
    klaus laura linda lisa lucía luis manuel maria maría marie mary michael michel monika nathalie
    patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang
""")
FAMILY_NAMES = _word_set("""
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález johnson jones lefebvre lópez martin martínez meyer miller moreau müller pérez rodríguez
    sánchez schmidt schneider smith taylor wagner weber williams wilson
""")
# Street suffixes, and words that indicate a place or organization name.
STREET_WORDS = _word_set(
    "street st avenue ave road rd lane drive boulevard blvd way court place"
)
NON_NAME_WORDS = STREET_WORDS | _word_set("""
    the new united general public national university institute college company bank city county
    river license version
""")
# Substrings that indicate a placeholder rather than a real value.
PLACEHOLDERS = (
    "changeme",
    "xxxx",
    "****",
    "redacted",
    "your_",
    "your-",
    "${",
    "<",
    "00000000",
)

# Keywords that typically precede each kind, and keywords that precede non-personal identifiers.
CONTEXT_KEYWORDS = {
    "email": _word_set("email mail contact write reach courriel correo kontakt"),
    "ip": _word_set("ip ipv address host client login"),
    "card": _word_set(
        "card visa mastercard amex credit debit carte karte kreditkarte tarjeta"
    ),
    "phone": _word_set(
        "phone tel call mobile cell fax telefon téléphone teléfono móvil handy"
    ),
    "national_id": _word_set("ssn social security taxpayer"),
    "iban": _word_set("iban account transfer konto compte cuenta"),
    "secret": _word_set(
        "password passwd pwd secret token key apikey bearer passwort contraseña"
    ),
    "name": _word_set(
        "mr mrs ms dr prof dear name signed herr frau monsieur madame señor señora"
    ),
    "address": _word_set("address lives live living resides ship deliver"),
    "birth_date": _word_set("born birth birthday dob geboren naissance nacimiento"),
}
NEGATIVE_CONTEXT_KEYWORDS = _word_set("""
    version release build isbn doi order invoice serial sku ticket commit sha checksum hash
""")

CONTEXT_CHARS = 40
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """Labeler input: a candidate with up to three words of left context and one of right."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, candidate: Candidate) -> "Span":
        kind, start, end, _ = candidate
        value = text[start:end]
        before = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())
        after = _WORD.findall(text[end : end + CONTEXT_CHARS].lower())
        return cls(kind, value, _WORD.findall(value.lower()), before[-3:], after[:1])


def usual_form(span: Span) -> int:
    pattern = FORMAT_PATTERNS.get(span.kind)
    if pattern and pattern.fullmatch(span.value):
        return int(valid_value(span) >= 0)
    # Phone number formats vary too much to treat a mismatch as negative evidence.
    return -1 if pattern and span.kind != "phone" else 0


def valid_value(span: Span) -> int:
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        return _to_vote(int(digits) % 97 == 1)
    if span.kind == "ip" and ":" in span.value:
        try:
            return _to_vote(not ipaddress.IPv6Address(span.value).is_loopback)
        except ValueError:
            return -1
    if span.kind == "phone":
        return 0 if is_valid_number("phone", span.value) else -1
    return (
        _to_vote(is_valid_number(span.kind, span.value))
        if span.kind in ("ip", "card")
        else 0
    )


def looks_random(span: Span) -> int:
    if span.kind != "secret":
        return 0
    if not extract_digits(span.value):
        return 0 if span.value.isupper() else -1
    return int(len(span.words) >= 4)


def known_issuer(span: Span) -> int:
    if span.kind == "card":
        return 0 if span.value.startswith(CARD_PREFIXES) else -1
    if span.kind == "email":
        return int(not TOP_LEVEL_DOMAINS.isdisjoint(span.words[-1:]))
    return int(span.kind == "secret" and span.value.startswith(KEY_PREFIXES))


def given_name(span: Span) -> int:
    return int(span.kind == "name" and span.words[0] in GIVEN_NAMES)


def family_name(span: Span) -> int:
    return int(span.kind == "name" and span.words[-1] in FAMILY_NAMES)


def place_word(span: Span) -> int:
    if span.kind == "address":
        return _to_vote(not STREET_WORDS.isdisjoint(span.words[1:]))
    return -int(span.kind == "name" and not NON_NAME_WORDS.isdisjoint(span.words))


def placeholder(span: Span) -> int:
    value = span.value.lower()
    return -int(any(marker in value for marker in PLACEHOLDERS))


def cue_before(span: Span) -> int:
    """Vote PII if a context keyword precedes the span.

    Abstain on placeholders, since they follow the same keywords as real values.
    """
    context_words = span.before[-2:] if span.kind in ("name", "secret") else span.before
    return int(
        not CONTEXT_KEYWORDS[span.kind].isdisjoint(context_words)
        and not placeholder(span)
    )


def counter_cue_before(span: Span) -> int:
    return -int(
        span.kind != "name"
        and not NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.before[-2:])
    )


REGEX_LABELERS = (usual_form, valid_value, looks_random)
GAZETTEER_LABELERS = (known_issuer, given_name, family_name, place_word, placeholder)
CONTEXT_LABELERS = (cue_before, counter_cue_before)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def _to_vote(is_pii: bool) -> int:
    return 1 if is_pii else -1
