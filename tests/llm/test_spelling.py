"""Spelling variant tests. All words and misspellings in this module are synthetic."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from shiptally.llm.spelling import (
    IndexSettings,
    count_words,
    group_variants,
    near_pairs,
    words_of,
)
from shiptally.llm.spelling.gram_index import GramDictionary, find_frequent_grams
from tests.llm.support import (
    collect_by_id,
    documents,
    make_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import rows

WORD_COUNTS_SCHEMA = "word string, n long"


def is_within_one_edit(a: str, b: str) -> bool:
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected (word, form, root, n, n_near, form_n) rows without the gram index."""
    neighbors = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in counts:
                neighbors[word].add(shorter)
                neighbors[shorter].add(word)
    for matches in words_by_pattern.values():
        for word in matches:
            neighbors[word] |= matches - {word}

    def find_form(word: str) -> str | None:
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        return best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_form(word)) if find_form(word) else word

    return [
        (
            word,
            find_form(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(find_form(word)),
        )
        for word, n in sorted(counts.items())
    ]


def generate_similar_words(
    seed: int, count: int, alphabet: str, lengths: range
) -> set[str]:
    rng = random.Random(seed)
    return {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}


@pytest.mark.parametrize(
    "settings",
    [
        IndexSettings(),
        IndexSettings(shortest=1, longest=9, list_size=1),
        IndexSettings(shortest=3, longest=4, list_size=2),
        IndexSettings(list_size=1, grams_per_length=300),
    ],
)
def test_index_pairs_match_brute_force_without_duplicates(spark, settings):
    words = generate_similar_words(0, 900, "abé ", range(10)) | {
        "ab" * n for n in range(12)
    }
    words |= {"a" * n for n in range(20)} | {"😀", "a😀", "b😀"}
    words |= {
        "samelongbeginning" + "".join(suffix) for suffix in product("xyz", repeat=3)
    }
    pairs_df = near_pairs(
        make_df(spark, [(word,) for word in [*words, None]], "word string"), settings
    )
    actual = sorted(
        tuple(sorted(pair)) for pair in rows(pairs_df, "left.word", "right.word")
    )
    assert actual == [
        pair for pair in combinations(sorted(words), 2) if is_within_one_edit(*pair)
    ]


def test_frequent_grams_are_extended_until_posting_lists_fit_size_limit(spark):
    words = {
        "common" + suffix
        for suffix in generate_similar_words(1, 3000, "abcdefgh", range(4, 5))
    }
    settings = IndexSettings(list_size=8)
    levels = find_frequent_grams(
        make_df(spark, [(word,) for word in words], "word string"), settings, 0
    )
    dictionary = GramDictionary.of(settings, *levels)
    posting_counts = defaultdict(int)
    for word in words:
        for _, gram in dictionary.decompose(word, 10):
            posting_counts[gram] += 1
        grams, num_affected = dictionary.signature(word, 10)
        assert num_affected < len(grams)
    assert (
        max(posting_counts.values()) <= 8
        and len({len(gram) for gram in posting_counts}) > 2
    )
    assert "common" in dictionary.frequent[10]


def test_variant_groups_match_reference(spark):
    rng = random.Random(2)
    words = sorted(generate_similar_words(2, 3000, "abcü", range(4, 9)))
    counts = {word: 5 ** rng.randrange(7) for word in words}
    grouped_df = group_variants(
        with_conflicting_columns(
            make_df(spark, list(counts.items()), WORD_COUNTS_SCHEMA)
        )
    )
    assert rows(grouped_df) == reference_spelling_groups(counts)


def test_form_requires_five_times_the_count_and_ties_break_lexicographically(spark):
    counts = {"station": 625, "statin": 125, "sttin": 25, "stin": 5, "stations": 126}
    counts |= {"färben": 50, "farben": 50, "frben": 10, "fraben": 3}
    grouped_df = group_variants(
        make_df(spark, list(counts.items()), WORD_COUNTS_SCHEMA)
    )
    assert collect_by_id(grouped_df, "form", "root", "n_near", "form_n") == {
        "station": (None, "station", 2, None),
        "stations": (None, "stations", 1, None),
        "statin": ("station", "station", 2, 625),
        "sttin": ("statin", "station", 2, 125),
        "stin": ("sttin", "station", 1, 25),
        "farben": (None, "farben", 2, None),
        "färben": (None, "färben", 2, None),
        "frben": ("farben", "farben", 3, 50),
        "fraben": (None, "fraben", 1, None),
    }


def test_edge_case_texts_are_not_truncated_and_only_ascii_is_lowercased(spark):
    docs = make_edge_case_documents(spark, ["x" * 299_999, "ÜBER Über über uBer4three"])
    word_counts_df = count_words(words_of(docs), min_length=4, min_count=1)
    assert collect_by_id(group_variants(word_counts_df), "n", "n_near") == {
        "x" * 300_000: (1, 1),
        "x" * 299_999: (1, 1),
        **dict.fromkeys(["very", "long"], (50_000, 0)),
        **dict.fromkeys(["words", "naïve", "break", "endoftext", "they"], (1, 0)),
        **{"Über": (4, 2), "über": (2, 2), "uber": (2, 2), "three": (2, 0)},
    }


def test_empty_input_yields_no_words(spark):
    assert group_variants(count_words(words_of(documents(spark, [])), 6, 5)).isEmpty()
