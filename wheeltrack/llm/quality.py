"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines.
A document's score is the expected fraction of its characters that are on good lines.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from wheeltrack.llm.arrays import (
    changes,
    expand_lengths,
    hash_spans,
    hash_windows,
    mix64,
    find_runs,
)
from wheeltrack.llm.crf import LinearChainCRF, fit_crf
from wheeltrack.llm.tables import sample_labelled_documents
from wheeltrack.llm.texts import CharacterLookupTable, to_code_points, map_texts

MIN_QUALITY = 0.5
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 100_000

N_LINE_FEATURES = 13
_MAX_TRAINING_CHAIN_LINES = 64
_SHORT_WORD_LENGTH = 3

_BLANK, _LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
# Punctuation that ends a sentence, and punctuation that normally appears within one.
_TERMINAL_PUNCTUATION = ".?。？…"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»，、"


def _character_class(character: str) -> int:
    if character.isspace():
        return _BLANK
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return (
        _STOP
        if character in _TERMINAL_PUNCTUATION
        else _PAUSE if character in _INNER_PUNCTUATION else _SYMBOL
    )


_CHARACTER_CLASSES = CharacterLookupTable(_character_class, np.uint8)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts.

    `numbers` are 1-based line numbers that also count blank lines.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: Sequence[str]) -> LineFeatures:
    """Compute language-independent character, word and repetition features for each line."""
    code_points, text_starts = to_code_points(texts)
    classes = _CHARACTER_CLASSES(code_points)
    starts, ends = find_runs(classes != _BLANK)
    line_feeds = np.flatnonzero(code_points == ord("\n"))
    line_of_word = np.searchsorted(line_feeds, starts)
    text_of_word = np.searchsorted(text_starts, starts, "right") - 1
    first_words = np.flatnonzero(changes(line_of_word))
    n_words = np.diff(first_words, append=len(starts))
    lengths = np.add.reduceat(ends - starts, first_words)

    def character_fraction(char_class: int) -> np.ndarray:
        return (
            np.add.reduceat(classes == char_class, starts[first_words], dtype=np.int32)
            / lengths
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_words, dtype=np.int32) / n_words

    word_hashes = hash_spans(code_points, starts, ends)
    line_word_hashes = word_hashes + mix64(line_of_word)
    trigram_hashes = hash_windows(np.pad(word_hashes + mix64(text_of_word), (2, 0)), 3)
    features = [
        np.log(n_words) / 4,
        np.log(lengths / n_words) / 2,
        *(
            character_fraction(char_class)
            for char_class in (_CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL)
        ),
        word_fraction(ends - starts <= _SHORT_WORD_LENGTH),
        word_fraction(classes[ends - 1] == _SYMBOL),
        word_fraction(~changes(line_word_hashes)),
        word_fraction(_is_repeat(line_word_hashes)),
        word_fraction(_is_repeat(trigram_hashes)),
        classes[ends[first_words + n_words - 1] - 1] == _STOP,
    ]
    text_of_line = text_of_word[first_words]
    line_numbers = (
        line_of_word[first_words]
        - np.searchsorted(line_feeds, text_starts)[text_of_line]
        + 1
    )
    offsets = np.searchsorted(text_of_line, np.arange(len(texts) + 1))
    return LineFeatures(offsets, line_numbers, lengths, np.column_stack(features))


def _is_repeat(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return ~changes(np.maximum.accumulate(codes))


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Extend each line's features with deltas to the previous and next lines, and a bias term."""
    chain_indices, _ = expand_lengths(np.diff(offsets))
    line_indices = np.arange(len(features))
    prev_features = features[np.maximum(line_indices - 1, offsets[chain_indices])]
    next_features = features[
        np.minimum(line_indices + 1, offsets[chain_indices + 1] - 1)
    ]
    return np.column_stack(
        [
            features,
            prev_features - features,
            next_features - features,
            np.ones(len(line_indices)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    field: LinearChainCRF

    def score(self, text: Column | str = "text") -> Column:
        """Return the mean probability that a line is good, weighted by non-whitespace length.

        Null, empty or blank text has no lines and scores 0.
        """
        return map_texts(self._scores, text, "double")

    def line_labels(self, text: Column | str = "text") -> Column:
        """Return an array with the `line_no` and `p_good` of each non-blank line."""
        return map_texts(
            self._line_labels, text, "array<struct<line_no: long, p_good: double>>"
        )

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        return self.field.marginals(
            _with_neighbour_features(lines.features, lines.offsets), lines.offsets
        )

    def _scores(self, texts: list[str]) -> pa.Array:
        lines = extract_line_features(texts)
        text_of_line, _ = expand_lengths(np.diff(lines.offsets))
        expected_good_chars = np.bincount(
            text_of_line, lines.lengths * self._marginals(lines), len(texts)
        )
        return pa.array(
            expected_good_chars
            / np.maximum(np.bincount(text_of_line, lines.lengths, len(texts)), 1)
        )

    def _line_labels(self, texts: list[str]) -> pa.Array:
        lines = extract_line_features(texts)
        labels = pa.record_batch(
            {"line_no": lines.numbers, "p_good": self._marginals(lines)}
        )
        return pa.ListArray.from_arrays(lines.offsets, labels.to_struct_array())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Fit the CRF on up to `max_lines` lines from up to `max_documents` labelled documents.

    `labels` has `doc_id` and `label` columns, where 1 means good; see `sample_labelled_documents`.
    Lines inherit their document's label. Documents are concatenated so that the CRF also sees
    transitions between good and bad lines. With no training examples, every line is good with
    probability 0.5.
    """
    line_features = map_texts(_feature_lists, "text", "array<array<double>>")
    sample = (
        sample_labelled_documents(docs, labels, max_documents)
        .select("doc_id", "label", line_features.alias("lines"))
        .select("doc_id", "label", posexplode("lines").alias("line", "features"))
        .orderBy(xxhash64("doc_id"), "doc_id", "line")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_LINE_FEATURES)
    )
    chain_offsets = np.append(
        np.arange(0, len(features), _MAX_TRAINING_CHAIN_LINES), len(features)
    )
    context_features = _with_neighbour_features(features, chain_offsets)
    return QualityModel(
        fit_crf(context_features, chain_offsets, sample["label"].to_numpy())
    )


def _feature_lists(texts: list[str]) -> pa.Array:
    lines = extract_line_features(texts)
    row_offsets = np.arange(len(lines.features) + 1) * N_LINE_FEATURES
    rows = pa.ListArray.from_arrays(row_offsets, lines.features.ravel())
    return pa.ListArray.from_arrays(lines.offsets, rows)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the `doc_id` and quality `score` of every row; see `QualityModel.score`.

    Null ids and duplicate rows are kept, other columns are ignored, and empty input produces an
    empty result.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows scoring at least `min_quality`, with all columns. Blank texts are dropped."""
    return docs.filter(model.score() >= min_quality)
