"""Group rare spelling variants under a more frequent word at edit distance 1.

Candidate pairs come from the posting lists of a variable-length gram index (Li, Wang and Yang,
2007), which keeps the lists short by extending frequent grams. The search is exact: it finds all
pairs that differ by the insertion, deletion or substitution of one code point.

Null or empty text has no words, and long texts and words are not truncated. When neighbors have
equal counts, the first in code-point order becomes the canonical form. Duplicate rows are counted
separately. Extra columns are ignored, and empty input produces empty output.
"""

from shiptally.llm.spelling.gram_index import IndexSettings, near_pairs
from shiptally.llm.spelling.variants import count_words, group_variants, words_of

__all__ = ["IndexSettings", "count_words", "group_variants", "near_pairs", "words_of"]
