"""Scores toxicity by weighted lexicon matches per word, using Aho-Corasick on folded text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    least,
    lit,
    log,
    size,
    sort_array,
    split,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from wheeltrack.llm.folding import fold_texts
from wheeltrack.llm.tables import sample_labelled_documents, store
from wheeltrack.llm.texts import map_texts
from wheeltrack.storage import release_materialized

# Common English insults, weighted higher when benign use is rare. A trailing `*` marks a stem.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "dumbass*": 1.0,
    "go to hell": 1.0,
    "hate you": 0.7,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "moron*": 1.0,
    "scumbag*": 1.0,
    "shut up": 0.6,
    "stupid": 0.7,
}
# Allowlist of benign phrases. Term matches inside them are ignored.
EXCEPTION_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "not stupid",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

MAX_EXAMPLES = 30_000
MAX_TERMS = 20_000
# Smoothing term added to the word count, so that a single match does not dominate a short text.
LENGTH_PRIOR = 20

_STEM_LENGTHS = range(4, 9)
# Minimum lift (toxic rate over clean rate) and G statistic required of a learned term.
_MIN_LIFT = 6.0
_MIN_EVIDENCE = 16.0
_MAX_WEIGHT_LIFT = 100.0
_SCORE_STEEPNESS = 3


def _build_term_pattern(term: str) -> str:
    """Return the folded, space-padded term. Stems omit the trailing space to match any suffix."""
    folded = fold_texts([term])[0]
    if folded.isspace():
        raise ValueError(f"the term {term!r} has no word")
    return folded.rstrip() if term.endswith("*") else folded


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, stems and phrases. A text with `midpoint` weight per word scores 0.5."""

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    midpoint: float = 0.004

    def match(self, text: Column | str = "text") -> Column:
        """Return a struct column of `score`, `density` (weight per word) and `n_matches`.

        When several terms start at the same word, only the highest-weighted one counts. Matches
        inside an exception phrase are ignored. Null or empty text has no matches and scores 0.
        """
        return map_texts(
            self._match_all, text, "score double, density double, n_matches long"
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        terms_by_weight = sorted(self.terms, key=self.terms.get)
        weights = {
            _build_term_pattern(term): self.terms[term] for term in terms_by_weight
        }
        weights |= dict.fromkeys(map(_build_term_pattern, self.exceptions))
        automaton = ahocorasick.Automaton()
        for pattern, weight in weights.items():
            automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def _weights(self, folded: str) -> list[float]:
        matches, exception_ends = [], {}
        for end, (length, weight) in (
            self._automaton.iter(folded) if len(self._automaton) else ()
        ):
            if weight is None:
                exception_ends |= dict.fromkeys(range(end - length, end), end)
            else:
                matches.append((end - length, end, weight))
        max_weight_by_start = {}
        for start, end, weight in matches:
            if end > exception_ends.get(start, -1):
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return list(max_weight_by_start.values())

    def _match_all(self, texts: list[str]) -> pa.Array:
        folded = fold_texts(texts)
        match_weights = [self._weights(text) for text in folded]
        n_words = np.array([text.count(" ") - 1 for text in folded])
        density = np.array([sum(weights) for weights in match_weights]) / (
            n_words + LENGTH_PRIOR
        )
        odds = (density / self.midpoint) ** _SCORE_STEEPNESS
        columns = {
            "score": odds / (1 + odds),
            "density": density,
            "n_matches": [*map(len, match_weights)],
        }
        return pa.record_batch(columns).to_struct_array()


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend a lexicon with up to `max_terms` words and stems, and calibrate its midpoint.

    `labels` has the columns `doc_id` and `label` (1 for toxic). At most `max_examples` rows are
    used; see `sample_labelled_documents`. If the sample does not contain both classes, the seed
    lexicon is returned unchanged.
    """
    seed_lexicon = seed_lexicon or Lexicon()
    examples = store(
        _deduplicate_examples(sample_labelled_documents(docs, labels, max_examples))
    )
    n_words = dict(
        examples.groupBy("label").agg(F.sum(size(_distinct_words()))).collect()
    )
    lexicon = seed_lexicon
    if len(n_words) == 2:
        learned_terms = _find_discriminative_terms(
            examples, n_words[1], n_words[0]
        ).take(max_terms)
        lexicon = replace(
            seed_lexicon, terms={**seed_lexicon.terms, **dict(learned_terms)}
        )
        scored = examples.select(lexicon.match("folded")["density"], "label").toArrow()
        densities, is_toxic = (column.to_numpy() for column in scored.columns)
        lexicon = replace(
            lexicon,
            midpoint=_calibrate_midpoint(densities, is_toxic, seed_lexicon.midpoint),
        )
    release_materialized(examples)
    return lexicon


def _distinct_words() -> Column:
    return array_distinct(split(trim("folded"), " "))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one `folded` text per near-duplicate group, so its rare words do not look predictive."""
    folded = map_texts(lambda texts: pa.array(fold_texts(texts)), "text", "string")
    min_hashes = F.slice(sort_array(transform(_distinct_words(), _hash_word)), 1, 3)
    return (
        sample.select("label", folded.alias("folded"))
        .groupBy("label", xxhash64(min_hashes).alias("sketch"))
        .agg(F.min("folded").alias("folded"))
    )


def _hash_word(word: Column) -> Column:
    return xxhash64(word)


def _find_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return `term` and `weight` for terms overrepresented in toxic texts, highest G statistic first."""
    word_counts = (
        examples.select("label", explode(_distinct_words()).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .filter(col("word").rlike(r"\A\p{L}+\z"))
    )
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    term_counts = (
        word_counts.withColumn("term", explode(array_compact(array("word", *stems))))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic = col("toxic")
    clean = col("clean") + 0.5
    rate = (toxic + clean) / (n_toxic + n_clean)
    lift = (toxic / n_toxic) / (clean / n_clean)
    g_stat = 2 * (
        toxic * log(toxic / n_toxic / rate) + clean * log(clean / n_clean / rate)
    )
    return (
        term_counts.filter((lift >= _MIN_LIFT) & (g_stat >= _MIN_EVIDENCE))
        .orderBy(g_stat.desc(), "term")
        .select("term", least(log(_MAX_WEIGHT_LIFT, lift), lit(1.0)).alias("weight"))
    )


def _calibrate_midpoint(
    densities: np.ndarray, is_toxic: np.ndarray, baseline: float
) -> float:
    """Grid-search the midpoint that minimizes squared error, within a factor of 16 of `baseline`."""
    candidates = baseline * 2 ** (np.array(sorted(range(-32, 33), key=abs)) / 8)
    odds = (densities / candidates[:, None]) ** _SCORE_STEEPNESS
    return float(
        candidates[np.square(odds / (1 + odds) - is_toxic).sum(axis=1).argmin()]
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, `score`, `density` and `n_matches` for every row; see `Lexicon.match`.

    Null ids and duplicate rows are preserved, extra columns are ignored, and empty input produces
    empty output.
    """
    return docs.select("doc_id", lexicon.match().alias("found")).select(
        "doc_id", "found.*"
    )
