"""Folds obfuscated spellings, such as `1d10t` or `idiot` in Cyrillic homoglyphs, into one form."""

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from wheeltrack.llm.arrays import find_runs
from wheeltrack.llm.texts import SPACE, CharacterLookupTable, to_code_points

# Cyrillic, Greek and small-capital homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "АаΑαᴀɑ",
    "b": "ВвΒβʙ",
    "c": "Ссϲᴄ",
    "d": "ԁᴅ",
    "e": "ЕеΕεᴇ",
    "g": "ɡɢ",
    "h": "НнһΗʜ",
    "i": "ІіΙιıɪ",
    "j": "Јјᴊ",
    "k": "КкΚκᴋ",
    "l": "Ӏӏʟ",
    "m": "МмΜᴍ",
    "n": "Νηɴ",
    "o": "ОоΟοᴏ",
    "p": "РрΡρᴘ",
    "r": "ʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
DIGIT_SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SIGN_SUBSTITUTES = {"!": "i", "$": "s", "@": "a"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_REPLACEMENTS = _HOMOGLYPH_TO_LATIN | DIGIT_SUBSTITUTES | SIGN_SUBSTITUTES

_INVISIBLE, _SEPARATOR, _SIGN, _DIGIT, _LETTER = range(5)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return _INVISIBLE
    if category[0] in "LM":
        return _LETTER
    return (
        _DIGIT
        if category == "Nd"
        else _SIGN if character in SIGN_SUBSTITUTES else _SEPARATOR
    )


def _skeleton(character: str) -> int:
    letter = _REPLACEMENTS.get(character, character.lower()[0])
    # "1" can stand for either "i" or "l", so both letters fold to "i".
    return ord("i" if letter == "l" else letter)


_CHARACTER_CLASSES = CharacterLookupTable(_character_class, np.uint8)
_SKELETONS = CharacterLookupTable(_skeleton)


def fold_texts(texts: Sequence[str]) -> list[str]:
    """Return each text's folded words, separated and surrounded by single spaces.

    Applies NFKC normalisation, lowercases and removes invisible characters; accented letters are
    preserved. Digits map to letters only in words that contain a letter, and symbols only when
    followed by a letter or digit.
    """
    code_points, offsets = to_code_points(
        [unicodedata.normalize("NFKC", text) for text in texts]
    )
    char_classes = _CHARACTER_CLASSES(code_points)
    invisible = np.flatnonzero(char_classes == _INVISIBLE)
    code_points = np.delete(code_points, invisible)
    char_classes = np.delete(char_classes, invisible)
    offsets -= np.searchsorted(invisible, offsets)

    in_word = char_classes >= _DIGIT
    in_word |= (char_classes == _SIGN) & np.append(in_word[1:], False)
    starts, ends = find_runs(in_word)
    has_letter = np.logical_or.reduceat(char_classes == _LETTER, starts)

    widths = ends - starts + 1
    in_word[ends] = True
    word_chars = code_points[in_word]
    word_chars = np.where(
        np.repeat(has_letter, widths), _SKELETONS(word_chars), word_chars
    )
    word_ends = np.cumsum(widths)
    word_chars[word_ends - 1] = SPACE
    folded = " " + word_chars.tobytes().decode("utf-32-le")
    bounds = np.append(0, word_ends)[np.searchsorted(starts, offsets)]
    return [folded[start : end + 1] for start, end in pairwise(bounds.tolist())]
