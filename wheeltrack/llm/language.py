"""Language identification using rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile lists the most
frequent n-grams of one to three characters, lowercased and with spaces marking word boundaries.
Each document is assigned the language whose profile has the smallest out-of-place distance.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from wheeltrack.llm.texts import (
    SPACE,
    CharacterLookupTable,
    to_code_points,
    map_texts,
    split_batches_by_bytes,
    sanitize_text,
)

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 1000

# Each n-gram is encoded as a single integer by bit-packing its code points.
_CODE_POINT_BITS = 21
_WINDOW_CHARACTERS = 2**17
_TRAINING_SLICE_BYTES = 2**22

_RESULT_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _letter_or_space(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


_LETTERS = CharacterLookupTable(_letter_or_space)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, sorted by length and code points, and their counts."""
    padded = f"  {text}  "
    window_counts = [
        np.unique(
            _ngrams(padded[start : start + _WINDOW_CHARACTERS + 2]), return_counts=True
        )
        for start in range(0, len(padded) - 2, _WINDOW_CHARACTERS)
    ]
    if len(window_counts) == 1:
        return window_counts[0]
    ngrams, counts = map(np.concatenate, zip(*window_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _ngrams(window: str) -> np.ndarray:
    """Return the n-grams that start before the last two characters of the window."""
    code_points = _LETTERS(to_code_points([window])[0][:-1]).astype(np.int64)
    unigrams = code_points[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | code_points[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
    first_ok = unigrams != SPACE
    second_ok = code_points[1:-1] != SPACE
    return np.concatenate(
        [unigrams[first_ok], bigrams[first_ok | second_ok], trigrams[second_ok]]
    )


class LanguageProfiles:
    """Per-language n-gram profiles, ranked by descending frequency."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int) -> None:
        self.size = size
        self.languages = sorted(profiles)
        self._grams = np.unique(
            [0, *(ngram for ngrams in profiles.values() for ngram in ngrams)]
        )
        # Row 0 is a sentinel for n-grams that do not appear in any profile.
        self._ranks = np.full((len(self._grams), len(profiles)), -size, np.int32)
        for lang_idx, language in enumerate(self.languages):
            rows = np.searchsorted(self._grams, profiles[language])
            self._ranks[rows, lang_idx] = np.arange(len(rows))

    def identify(
        self, text: Column | str = "text", size: int = DOCUMENT_PROFILE_SIZE
    ) -> Column:
        """Return a struct of `lang_pred` and `score`, using the text's top `size` n-grams.

        The score is one minus the out-of-place distance normalized by its maximum possible value.
        Ties go to the language that sorts first. The result is `und` with score 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        return map_texts(
            lambda texts: pa.array(
                [self._closest(doc, size) for doc in texts], _RESULT_TYPE
            ),
            text,
            "lang_pred string, score double",
        )

    def _closest(self, text: str, size: int) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        rows = np.searchsorted(self._grams, profile, "right") - 1
        rows[self._grams[rows] != profile] = 0
        rank_diffs = np.abs(self._ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self.size).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def train_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile for each non-null `lang` by ranking the n-grams of all its texts.

    Frequency ties follow the sort order of `count_ngrams`. To bound the model size, raises
    `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    counts = (
        docs.filter(col("lang").isNotNull())
        .select("lang", sanitize_text())
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked = counts.select("lang", rank.alias("rank"), "gram").filter(
        col("rank") <= size
    )
    profiles = defaultdict(list)
    for language, _, ngram in sorted(ranked.take(MAX_LANGUAGES * size + 1)):
        profiles[language].append(ngram)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(profiles, size)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _TRAINING_SLICE_BYTES):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row; see `LanguageProfiles.identify`.

    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    return docs.select("doc_id", profiles.identify().alias("found")).select(
        "doc_id", "found.*"
    )
