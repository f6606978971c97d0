"""Full-text search over commit messages, with or without a stored inverted index."""

from collections.abc import Mapping, Sequence
from json import dumps

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    forall,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode,
    transform,
)

from shiptally.functions.text import terms
from shiptally.operators.frames import block_filter_pushdown
from shiptally.operators.stemming import with_stem
from shiptally.sources import Commit, Source, Store, open_models, open_store
from shiptally.sources.scratch import cached

INDEX_TABLE = "commit_terms"
STEMS_TABLE = "commit_term_stems"
DEFAULT_SEARCHES = (
    "cache",
    "fix timeout",
    "Session TOKEN retry",
    "größe",
    "qqqq cache",
)
DEFAULT_ENGLISH_SEARCHES = (
    "caching",
    "fixing the timeouts",
    "retries of a session token",
    "migrated",
)

TermsBySearch = Mapping[str, list[str]]


def commit_term_index(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build an inverted index of commit messages, with term frequency and first position.

    The table is sorted by term so lookups can skip unrelated row groups; frequent terms are split
    across files by commit id. Commits are repartitioned before the explode to shuffle fewer rows.
    """
    with open_store(spark, store_dir, start_from=data_dir).commit() as commit:
        # A stems table from a previous index would be missing the new terms.
        commit.drop(STEMS_TABLE)
        return _write_index(commit)


def _write_index(commit: Commit) -> DataFrame:
    index = (
        commit.store["vcs_Commit"]
        .repartition("id")
        .select(
            col("id").alias("commit_id"),
            posexplode(terms("message")).alias("place", "term"),
        )
        .groupBy("term", "commit_id")
        .agg(
            count("*").alias("occurrences"),
            (F.min("place") + 1).alias("first_position"),
        )
    )
    # Cache because a global sort reads its input twice, first to sample range partition bounds.
    with cached(index):
        return commit.replace(INDEX_TABLE, index.orderBy("term", "commit_id"))


def search_index(store: Store, searches: Sequence[str]) -> DataFrame:
    """Return (search, commit_id, hits) from the stored index, reading only the search terms."""
    terms_by_search = get_terms_by_search(store.spark, searches)
    return _match_searches(
        _read_indexed_matches(
            store, {term: term for term in _get_distinct_terms(terms_by_search)}
        ),
        terms_by_search,
    )


def search_english_index(store: Store, searches: Sequence[str]) -> DataFrame:
    """Like `search_index`, but match by stem, reading only the search stems and their terms."""
    stems_by_search = _collect_terms_by_search(
        _stem_terms(_tokenize_searches(store.spark, searches)).select("search", "stem")
    )
    term_stems = store.read(STEMS_TABLE).filter(
        col("stem").isin(_get_distinct_terms(stems_by_search))
    )
    return _match_searches(
        _read_indexed_matches(store, dict(term_stems.collect())), stems_by_search
    )


def commit_search_indexed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    searches: Sequence[str] = DEFAULT_ENGLISH_SEARCHES,
) -> DataFrame:
    """Build the inverted index and its English stems table, then run the searches against them.

    Subsequent searches only need `search_english_index`, which does not scan commit messages.
    """
    store = open_store(spark, store_dir, start_from=data_dir)
    with store.commit() as commit:
        vocabulary = _write_index(commit).select("term").distinct()
        commit.replace(
            STEMS_TABLE, _stem_terms(vocabulary).sortWithinPartitions("stem")
        )
    return search_english_index(store, searches)


def commit_search(
    spark: SparkSession, data: Source, searches: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """For each search, return the commits whose message contains all of its terms.

    Matching is whole-word and case-insensitive, and `hits` counts occurrences of the search terms.
    All searches are evaluated in one scan, without a shuffle.
    """
    terms_by_search = get_terms_by_search(spark, searches)
    commits = open_models(spark, data)["vcs_Commit"]
    return _match_searches(
        _with_matched_terms(
            commits, {term: term for term in _get_distinct_terms(terms_by_search)}
        ),
        terms_by_search,
    )


def commit_search_english(
    spark: SparkSession,
    data: Source,
    searches: Sequence[str] = DEFAULT_ENGLISH_SEARCHES,
) -> DataFrame:
    """Like `commit_search`, but with English stemming and stop word removal.

    Each distinct word is stemmed once, then messages are scanned for the inflected forms of the
    search stems. The suffix rules allow only a few forms per stem. A search that contains only
    stop words returns no results.
    """
    stems_by_search = _collect_terms_by_search(
        _stem_terms(_tokenize_searches(spark, searches)).select("search", "stem")
    )
    commits = open_models(spark, data)["vcs_Commit"]
    vocabulary = commits.select(explode(terms("message")).alias("term")).distinct()
    term_stems = _stem_terms(vocabulary).filter(
        col("stem").isin(_get_distinct_terms(stems_by_search))
    )
    return _match_searches(
        _with_matched_terms(commits, dict(term_stems.collect())), stems_by_search
    )


def get_terms_by_search(spark: SparkSession, searches: Sequence[str]) -> TermsBySearch:
    """Map each search to its terms in order, omitting searches with no terms."""
    return _collect_terms_by_search(_tokenize_searches(spark, searches))


def _stem_terms(terms_df: DataFrame) -> DataFrame:
    is_stop_word = col("term").isin(StopWordsRemover.loadDefaultStopWords("english"))
    return block_filter_pushdown(with_stem(terms_df.filter(~is_stop_word), "term"))


def _read_indexed_matches(store: Store, term_by_word: Mapping[str, str]) -> DataFrame:
    """Like `_with_matched_terms`, but read the stored index and return only commits with a match."""
    search_term = _build_typed_literal(term_by_word, "map<string, string>")[col("term")]
    matched_terms = flatten(
        collect_list(array_repeat(search_term, col("occurrences").cast("int")))
    )
    postings = store.read(INDEX_TABLE).filter(col("term").isin(list(term_by_word)))
    return postings.groupBy("commit_id").agg(matched_terms.alias("found"))


def _tokenize_searches(spark: SparkSession, searches: Sequence[str]) -> DataFrame:
    """Tokenize searches with the same expression used for commit messages."""
    search_column = explode(
        _build_typed_literal(list(searches), "array<string>")
    ).alias("search")
    return (
        spark.range(0, 1, 1, 1)
        .select(search_column)
        .withColumn("term", explode(terms("search")))
    )


def _collect_terms_by_search(search_terms: DataFrame) -> TermsBySearch:
    terms_by_search: dict[str, list[str]] = {}
    for search, term in search_terms.collect():
        terms_by_search.setdefault(search, []).append(term)
    return terms_by_search


def _get_distinct_terms(terms_by_search: TermsBySearch) -> list[str]:
    return sorted(set().union(*terms_by_search.values()))


def _with_matched_terms(
    commits: DataFrame, term_by_word: Mapping[str, str]
) -> DataFrame:
    """Return each commit with `found`: the search term for every message word in `term_by_word`."""
    term_lookup = _build_typed_literal(term_by_word, "map<string, string>")
    matched_words = F.filter(
        terms("message"), lambda word: word.isin(list(term_by_word))
    )
    matched_terms = transform(matched_words, lambda word: term_lookup[word])
    return commits.select(
        col("id").alias("commit_id"), "repository_id", matched_terms.alias("found")
    )


def _match_searches(commits: DataFrame, terms_by_search: TermsBySearch) -> DataFrame:
    searches = map_entries(
        _build_typed_literal(terms_by_search, "map<string, array<string>>")
    )
    matched_searches = F.filter(
        searches, lambda s: forall(s.value, lambda term: array_contains("found", term))
    )
    return commits.select(
        "*", inline(matched_searches).alias("search", "searched")
    ).selectExpr(
        "search",
        *commits.drop("found").columns,
        "bigint(size(filter(found, term -> array_contains(searched, term)))) AS hits",
    )


def _build_typed_literal(value, sql_type: str) -> Column:
    """Build a nested literal of the given type, which `lit` cannot do for a dict or empty list."""
    return from_json(lit(dumps(value)), sql_type)
