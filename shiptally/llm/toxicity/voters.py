"""Lexicon and regex voters (labeling functions) for toxicity, and a scanner that applies them."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping

import ahocorasick

# Abusive words and phrases by category and language. A trailing * matches any suffix, and **
# requires two different suffixes in the same text.
LEXICONS = {
    "insults": "idiot*, moron*, imbecile*, stupid, dumb, dimwit*, loser, losers, clown, jerk",
    "contempt": "pathetic, worthless, disgusting, despicable, repulsive, loathsome",
    "dehumanizing": "scum, scumbag*, trash, vermin, filth, subhuman*, lowlife*, degenerates",
    "profanity": "fuck*, motherfuck*, shit, shitty, bullshit, asshole*, bitch*, bastard*",
    "dismissal": "shut up, get lost, go to hell, drop dead, piss off, screw you, nobody likes you",
    "death_wishes": "kill yourself, go die, hope you die, deserve to die, deserves to die",
    "german": "arschloch, vollidiot*, dummkopf, trottel, abschaum, mistkerl, halt die fresse",
    "french": "connard*, connasse, salaud*, salope, abruti*, crétin*, imbécile*, ta gueule",
    "spanish": "imbécil, estúpido*, estúpida*, gilipollas, cabrón, pendejo*, escoria, hijo de puta",
}

# Each regex has a substring prefilter: it only runs on texts containing one of the substrings, so
# most texts skip the search.
PATTERNS = {
    "personal_attack": (
        ("ou are ", "ou're "),
        re.compile(
            r"[Yy]ou(?: are|'re) (?:such an?|nothing but|an? (?:total|complete|utter)) "
        ),
    ),
    "threat": (
        (" you",),
        re.compile(
            r"(?:will|'ll|gonna|going to) (?:kill|hurt|destroy|beat|hunt) you\b"
        ),
    ),
    "group_hate": (
        ("hate ",),
        re.compile(r"\b(?:I|[Ww]e) hate (?:you|all|those|these)\b"),
    ),
    "masked_profanity": (
        ("f*", "F*", "sh*", "sh1", "b*", "b1", "a$$"),
        re.compile(r"\b(?:f\*{1,2}c?k|sh[*1]t\b|b[*1]tch|a\$\$hole)", re.I),
    ),
    "shouting": (("!!",), re.compile(r"\b[A-Z]{2,}+ [A-Z]{2,}+!!")),
}

STEM_LENGTHS = (4, 6)
_SEPARATOR = re.compile(r"[^\w ]+")


def get_builtin_lexicons() -> dict[str, list[str]]:
    return {name: terms.split(", ") for name, terms in LEXICONS.items()}


def words_of(text: str) -> list[str]:
    return _normalize_text(text).split()


def extract_terms(words: Iterable[str]) -> list[str]:
    """Return the distinct words and their wildcard stems, as candidate lexicon entries."""
    unique_words = set(words)
    stems = Counter(
        [
            f"{word[:n]}*"
            for n in STEM_LENGTHS
            for word in unique_words
            if len(word) >= n
        ]
    )
    return [
        *unique_words,
        *stems,
        *(f"{stem}*" for stem, count in stems.items() if count > 1),
    ]


class VoterScanner:
    """Find the voters that fire on a text and the vocabulary terms it contains, in one pass."""

    def __init__(
        self, lexicons: Mapping[str, Iterable[str]], extra_terms: Iterable[str] = ()
    ):
        self._lexicons = {name: frozenset(terms) for name, terms in lexicons.items()}
        self._known = set(extra_terms).union(*self._lexicons.values())
        self._automaton = ahocorasick.Automaton()
        for term in {term.replace("**", "*") for term in self._known}:
            self._automaton.add_word(
                f" {term[:-1]}" if term.endswith("*") else f" {term} ", term
            )
        self._automaton.make_automaton()
        self.voters = [*self._lexicons, *PATTERNS]

    def votes(self, text: str) -> int:
        """Return a bitmask of the voters that fire, where bit i corresponds to `voters[i]`."""
        fired = self._fired(text, self._terms(text))
        return sum(1 << bit for bit, voter in enumerate(self.voters) if voter in fired)

    def features(self, text: str) -> list[str]:
        terms = self._terms(text)
        return [
            *sorted(terms),
            *(f"voter: {voter}" for voter in self._fired(text, terms)),
        ]

    def _terms(self, text: str) -> set[str]:
        padded = f" {_normalize_text(text)} "
        first_suffixes = {}
        matches = set()
        for end, term in self._automaton.iter(padded) if self._known else ():
            suffix = padded[end : padded.index(" ", end)]
            matches.add(
                term
                if first_suffixes.setdefault(term, suffix) == suffix
                else f"{term}*"
            )
        return matches & self._known

    def _fired(self, text: str, terms: set[str]) -> list[str]:
        fired = [
            name
            for name, lexicon in self._lexicons.items()
            if not lexicon.isdisjoint(terms)
        ]
        for name, (substrings, pattern) in PATTERNS.items():
            if any(substring in text for substring in substrings) and pattern.search(
                text
            ):
                fired.append(name)
        return fired


def _normalize_text(text: str) -> str:
    return _SEPARATOR.sub(" ", text.lower())
