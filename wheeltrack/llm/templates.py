"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

`Tom walks 3 miles` and `Maria walks twelve km` both become `<name> walks <number> <unit>`.
Templates ignore case, whitespace and punctuation.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wheeltrack.llm.arrays import changes, hash_spans, mix64
from wheeltrack.llm.texts import CharacterLookupTable, to_code_points

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# English units of length, area, mass, volume, time, currency, etc. Plurals in "s" also match.
UNIT_WORDS = """
    millimeter millimetre mm centimeter centimetre cm meter metre kilometer kilometre km
    inch inches foot feet ft yard yd mile acre hectare
    milligram mg gram kilogram kilo kg ton tonne ounce oz pound lb
    milliliter millilitre ml liter litre cup pint quart gallon
    second sec minute min hour hr day week month year
    cent dollar euro yen rupee usd eur gbp
    percent degree celsius fahrenheit kelvin mph watt kw kwh volt joule calorie kb mb gb
""".split()
# Letters that count as units only after a number, and symbols that, like currency signs, always do.
UNIT_LETTERS = "g h l m s t".split()
UNIT_SIGNS = "%‰°"

_OTHER, _SEPARATOR, _DIGIT, _LOWER, _UPPER, _UNIT_SIGN, _IDEOGRAPH = range(7)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category[0] == "N":
        return _DIGIT
    if category == "Sc" or character in UNIT_SIGNS:
        return _UNIT_SIGN
    return _SEPARATOR if character in ".,:/" else _OTHER


_CHARACTER_CLASSES = CharacterLookupTable(_character_class, np.uint8)
_CASEFOLD_TABLE = CharacterLookupTable(lambda character: ord(character.casefold()[0]))


def _hashes(words: Sequence[str]) -> np.ndarray:
    code_points, offsets = to_code_points(words)
    return np.sort(hash_spans(code_points, offsets[:-1], offsets[1:] - 1))


def _is_known_hash(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Test membership in `known_hashes`, prefiltering on the low 16 bits to skip most searches."""
    prefilter = np.zeros(2**16, bool)
    prefilter[known_hashes.astype(np.uint16)] = True
    is_match = prefilter[hashes.astype(np.uint16)]
    is_match[is_match] = (
        known_hashes[np.searchsorted(known_hashes, hashes[is_match], "right") - 1]
        == hashes[is_match]
    )
    return is_match


_NUMBER_HASHES = _hashes(NUMBER_WORDS)
_UNIT_HASHES = _hashes([word + suffix for word in UNIT_WORDS for suffix in ("", "s")])
_UNIT_LETTER_HASHES = _hashes(UNIT_LETTERS)
_PLACEHOLDER_HASHES = mix64(np.arange(NAME + 1))


class Tokens(NamedTuple):
    """Tokens of a batch of texts, each with a case-folded hash and a slot type or `LITERAL`."""

    offsets: np.ndarray
    values: np.ndarray
    slots: np.ndarray

    def template(self) -> np.ndarray:
        return np.where(
            self.slots == LITERAL, self.values, _PLACEHOLDER_HASHES[self.slots]
        )

    def with_literal_names(self) -> "Tokens":
        """Treat names as literals, to match copies where case changes make names undetectable."""
        return self._replace(slots=np.where(self.slots == NAME, LITERAL, self.slots))

    def verbatim(self) -> "Tokens":
        """Treat all tokens as literals, so numbers, names and units keep their values."""
        return self._replace(slots=np.full_like(self.slots, LITERAL))


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into words, numbers, unit signs and single ideographs, and assign slot types.

    A title-case word that is not a number or unit is treated as a name, even at the start of a
    sentence.
    """
    # Sharp s uppercases to "SS", so expand it to keep matching case-insensitive.
    normalized = [
        unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
    ]
    code_points, text_starts = to_code_points(normalized)
    classes = _CHARACTER_CLASSES(code_points)
    token_classes = np.where(classes == _UPPER, _LOWER, classes)
    is_digit = token_classes == _DIGIT
    token_classes[1:-1][
        (token_classes[1:-1] == _SEPARATOR) & is_digit[:-2] & is_digit[2:]
    ] = _DIGIT
    boundaries = np.flatnonzero(changes(token_classes) | (token_classes >= _UNIT_SIGN))
    token_indices = np.flatnonzero(token_classes[boundaries] >= _DIGIT)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]

    token_hashes = hash_spans(_CASEFOLD_TABLE(code_points), starts, ends)
    first_char_class = classes[starts]
    is_number = (first_char_class == _DIGIT) | _is_known_hash(
        token_hashes, _NUMBER_HASHES
    )
    offsets = np.searchsorted(starts, text_starts)
    follows_number = np.append(False, is_number)
    follows_number[offsets] = False

    slots = np.full(len(starts), LITERAL, np.uint8)
    slots[(first_char_class == _UPPER) & (classes[starts + 1] == _LOWER)] = NAME
    slots[
        (first_char_class == _UNIT_SIGN) | _is_known_hash(token_hashes, _UNIT_HASHES)
    ] = UNIT
    slots[follows_number[:-1] & _is_known_hash(token_hashes, _UNIT_LETTER_HASHES)] = (
        UNIT
    )
    slots[is_number] = NUMBER
    return Tokens(offsets, token_hashes, slots)
