from shiptally.operators.stemming import with_stem
from shiptally.plans import search
from shiptally.plans.search.commits import DEFAULT_SEARCHES, search_index
from shiptally.sources import Store
from tests.support import assert_same_rows, rows

# Expected word:stem pairs from the published stemming algorithm.
STEMS = """
    caresses:caress ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi status:status
    agreed:agre feed:feed hopping:hop hoping:hope luxuriated:luxuri sized:size troubled:troubl
    sing:sing caching:cach cached:cach caches:cach cry:cri by:by say:say played:play yelling:yell
    happy:happi relational:relat conditional:condit generously:generous communication:communic
    consistently:consist consolation:consol consolingly:consol conspiracy:conspiraci
    conspicuously:conspicu constable:constabl constancy:constanc knackeries:knackeri knives:knive
    knightly:knight knitting:knit hopefulness:hope formative:format demonstrative:demonstr
    electrical:electr adoption:adopt opinion:opinion controlling:control roll:roll analogy:analog
    replacement:replac possibility:possibl skies:sky dying:die news:news early:earli
    proceeds:proceed innings:inning succeeded:succeed v2:v2
"""


def test_stemming(spark):
    expected = sorted(tuple(pair.split(":")) for pair in STEMS.split())
    words = spark.createDataFrame([pair[:1] for pair in expected], "word string")
    assert rows(with_stem(words, "word")) == expected


def test_english_search_matches_inflected_forms_and_ignores_stop_words(spark, export):
    messages = [
        "Fixed the caches, fixes caching",
        "x " * 20_000 + "FIX cache",
        "prefix cache",
        None,
    ]
    export_dir = export(
        vcs_commits=[{"id": str(n), "message": text} for n, text in enumerate(messages)]
    )
    results = search.commit_search_english(
        spark, export_dir, ["fixing of a cache", "the", ""]
    )
    assert rows(results, "search", "commit_id", "hits") == [
        ("fixing of a cache", "0", 4),
        ("fixing of a cache", "1", 2),
    ]
    assert search.commit_search_english(spark, export_dir, ["the"]).isEmpty()
    assert search.commit_search(spark, export_dir, []).isEmpty()


def test_english_search_returns_superset_of_exact_search(spark, tiny):
    exact_matches, english_matches = (
        set(rows(job(spark, tiny, ["cache", "fix"]), "search", "commit_id"))
        for job in (search.commit_search, search.commit_search_english)
    )
    assert exact_matches < english_matches


def test_term_index_search_matches_full_scan(spark, sample, store_dir):
    queries = [*DEFAULT_SEARCHES, "cache CACHE"]
    search.commit_term_index(spark, sample, store_dir)
    scan_results = search.commit_search(spark, sample, queries).drop("repository_id")
    assert_same_rows(search_index(Store(spark, store_dir), queries), scan_results)


def test_stem_index_search_matches_english_full_scan(spark, tiny):
    scan_results = search.commit_search_english(spark, tiny).drop("repository_id")
    assert not scan_results.isEmpty()
    assert_same_rows(search.commit_search_indexed(spark, tiny), scan_results)
