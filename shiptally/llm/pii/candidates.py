"""Generate candidate PII spans. All searches run in linear time on any input."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "name", "address", "birth_date")

_LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++", re.I
)
_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
# Match the second word with a lookahead so that it can also start the next pair.
_NAME = re.compile(rf"{_CAPITALIZED}(?=( {_CAPITALIZED})\b)")
_DIGIT = re.compile("[0-9]")

_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]){12,}+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_NUMBER_PATTERNS = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "phone": re.compile(
        r"(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d(?:[ .-]?\d){5,9}\b(?!-)"
    ),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "address": re.compile(rf"\b\d{{1,5}}(?: {_CAPITALIZED}){{2,4}}\b"),
    "birth_date": re.compile(r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"),
}
_SECRET_PATTERNS = (
    re.compile(r"""[=:] ?["']?([^\s"'/=:][^\s"',;]{5,}+)"""),
    re.compile(r"(?<![\w-])([\w-]{20,}+)", re.ASCII),
)


class Candidate(NamedTuple):
    """A candidate span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    is_base: bool = False


def find_candidates(text: str) -> list[Candidate]:
    """Return the candidate spans in a text, deduplicated by kind and offsets."""
    unique_candidates = {}
    for candidate in _iter_candidates(text):
        unique_candidates.setdefault(candidate[:3], candidate)
    return list(unique_candidates.values())


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def is_valid_number(kind: str, value: str) -> bool:
    """Validate an IPv4 address (octet range), phone number (length) or card (length and Luhn)."""
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = extract_digits(value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


def _iter_candidates(text: str) -> Iterator[Candidate]:
    yield from _find_emails(text, _DOMAIN, is_base=True)
    if "[" in text or "(" in text:
        yield from _find_emails(text, _OBFUSCATED_DOMAIN, is_base=False)
    if _DIGIT.search(text):
        for kind, pattern in _NUMBER_PATTERNS.items():
            for match in pattern.finditer(text):
                yield Candidate(kind, *match.span(), is_valid_number(kind, match[0]))
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            yield from (
                Candidate(kind, *match.span()) for match in pattern.finditer(text)
            )
    for pattern in _SECRET_PATTERNS:
        yield from (
            Candidate("secret", *match.span(1)) for match in pattern.finditer(text)
        )
    for match in _NAME.finditer(text):
        if not text[max(0, match.start() - 1) : match.start()].isalnum():
            yield Candidate("name", match.start(), match.end(1))


def _find_emails(
    text: str, domain_pattern: re.Pattern, is_base: bool
) -> Iterator[Candidate]:
    """Find email addresses by matching the domain first, then the local part in reverse.

    A forward search would take quadratic time on long words.
    """
    prev_end = 0
    for domain in domain_pattern.finditer(text):
        end = domain.start()
        if not is_base and text.endswith(" ", prev_end, end):
            end -= 1
        if local_part := _LOCAL_PART.match(text, prev_end, end):
            yield Candidate("email", local_part.start(), domain.end(), is_base)
            prev_end = domain.end()
