"""English stemming (Martin Porter's Snowball English, "Porter2") as Spark expressions.

`r1` and `r2` are the start offsets of the algorithm's two regions; a suffix is only changed if it
lies within the region that its step specifies. `Y` marks a `y` that acts as a consonant.
"""

from pyspark.sql import DataFrame

# The algorithm's published word lists and suffix tables.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
} | {word: word for word in "sky news howe atlas cosmos bias andes".split()}
INVARIANT_SINGULARS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
DOUBLE_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
SUFFIX_PRECEDING_PATTERNS = {"ogi": "l", "li": "[cdeghkmnrt]", "ion": "[st]"}

_SYLLABLE = "[^aeiouy]*+[aeiouy]++[^aeiouy]"
_BEFORE_R1 = f"^(?>gener|commun|arsen|{_SYLLABLE})"
_SHORT_SYLLABLE = "([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])"

_STRIP_PLURAL_SQL = """CASE
    WHEN stem RLIKE '(sses|..ie[ds])$' THEN left(stem, length(stem) - 2)
    WHEN stem RLIKE '(ie[ds]|[aeiouy].*[^us]s)$' THEN left(stem, length(stem) - 1)
    ELSE stem END"""
_STRIP_INFLECTION_SQL = f"""CASE
    WHEN startswith(suffix, 'eed') THEN IF(length(base) >= r1, concat(base, 'ee'), stem)
    WHEN suffix = '' OR base NOT RLIKE '[aeiouy]' THEN stem
    WHEN base RLIKE '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$' THEN left(base, length(base) - 1)
    WHEN base RLIKE '(at|bl|iz)$' OR length(base) = r1 AND base RLIKE '{_SHORT_SYLLABLE}$'
        THEN concat(base, 'e')
    ELSE base END"""
_HAS_SILENT_ENDING_SQL = f"""endswith(stem, 'e') AND length(stem) > r1 AND stem NOT RLIKE '{_SHORT_SYLLABLE}e$'
    OR stem RLIKE '(e|ll)$' AND length(stem) > r2"""


def with_stem(words_df: DataFrame, word_col: str) -> DataFrame:
    """Add a `stem` column for the lowercase words in `word_col`.

    Each step is a separate projection, so it references the previous step's result instead of
    duplicating its expression.
    """

    def build_region_start_sql(pattern: str) -> str:
        return f"length(coalesce(regexp_substr(stem, '{pattern}'), stem))"

    def apply_step(df: DataFrame, stem_sql: str, *extra_exprs: str) -> DataFrame:
        passthrough_cols = df.drop("stem", "suffix", "base").columns
        return df.selectExpr(*passthrough_cols, f"{stem_sql} AS stem", *extra_exprs)

    def split_suffix(df: DataFrame, suffixes: list[str]) -> DataFrame:
        pattern = "|".join(
            (
                f"(?<={SUFFIX_PRECEDING_PATTERNS[s]}){s}"
                if s in SUFFIX_PRECEDING_PATTERNS
                else s
            )
            for s in suffixes
        )
        suffix_df = df.selectExpr(
            "*", f"regexp_extract(stem, '({pattern})$', 0) AS suffix"
        )
        return suffix_df.selectExpr(
            "*", "left(stem, length(stem) - length(suffix)) AS base"
        )

    df = apply_step(words_df, f"regexp_replace({word_col}, '(^|[aeiouy])y', '$1Y')")
    region_exprs = [
        f"{build_region_start_sql(_BEFORE_R1)} AS r1",
        f"{build_region_start_sql(_BEFORE_R1 + _SYLLABLE)} AS r2",
    ]
    df = apply_step(df, _STRIP_PLURAL_SQL, *region_exprs).selectExpr(
        "*",
        f"""CASE WHEN length({word_col}) <= 2 THEN {word_col}
                 WHEN stem IN {tuple(INVARIANT_SINGULARS)} THEN stem
                 ELSE {_to_map_sql(IRREGULAR_STEMS)}[{word_col}] END AS exception""",
    )
    df = apply_step(
        split_suffix(df, ["eedly", "eed", "edly", "ed", "ingly", "ing"]),
        _STRIP_INFLECTION_SQL,
    )
    df = apply_step(df, "regexp_replace(stem, '(.[^aeiouy])[yY]$', '$1i')")
    for suffix_map, region in (
        (DOUBLE_SUFFIXES, "r1"),
        (DERIVATIONAL_SUFFIXES, "IF(suffix = 'ative', r2, r1)"),
        (RESIDUAL_SUFFIXES, "r2"),
    ):
        replacement_sql = f"concat(base, {_to_map_sql(suffix_map)}[suffix])"
        condition_sql = f"suffix != '' AND length(base) >= {region}"
        df = apply_step(
            split_suffix(df, list(suffix_map)),
            f"IF({condition_sql}, {replacement_sql}, stem)",
        )
    df = apply_step(
        df, f"IF({_HAS_SILENT_ENDING_SQL}, left(stem, length(stem) - 1), stem)"
    )
    return df.selectExpr(
        *words_df.columns, "coalesce(exception, replace(stem, 'Y', 'y')) AS stem"
    )


def _to_map_sql(mapping: dict[str, str]) -> str:
    return f"map({', '.join(f'{key!r}, {value!r}' for key, value in mapping.items())})"
