"""Text folding that maps obfuscated words, such as "1D10T" or ones with Cyrillic homoglyphs, to their plain form."""

import re
import sys
import unicodedata
from functools import cache

import numpy as np

# Cyrillic, Greek and phonetic homoglyphs, mapped to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip(
            "АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁԛԝһӏ",
            "abekmhopctyxijsabekmhopctyxijsdqwhl",
            strict=True,
        )
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχ", "abezhikmnoptyxabeikvoptux", strict=True)),
    **dict(zip("ıɑɡ", "iag", strict=True)),
}
# Leetspeak digit substitutions.
_DIGIT_TO_LETTER = dict(zip("0134578", "oieastb", strict=True))
# Leetspeak symbol substitutions, applied only when a word character follows.
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_SYMBOLS_IN_WORDS_PATTERN = re.compile(r"[@$!]{1,3}(?=\w)")
_DROPPED, _SPACE = 0, ord(" ")


def fold(text: str) -> str:
    """Lowercase the text, replace homoglyphs and leetspeak, and surround each word with single spaces.

    Invisible characters and uncomposed combining accents are dropped. Accented letters keep their accents.
    """
    text = unicodedata.normalize("NFC", f" {text} ")
    if any(chr(symbol) in text for symbol in _SYMBOL_TO_LETTER):
        text = _SYMBOLS_IN_WORDS_PATTERN.sub(_symbols_to_letters, text)
    code_points = _build_folding_tables()[0].take(_to_code_points(text))
    code_points = code_points[code_points != _DROPPED]
    is_letter = code_points != _SPACE
    return " " + _from_code_points(code_points[1:][is_letter[1:] | is_letter[:-1]])


def to_skeleton(text: str) -> str:
    """Return the form used to compare texts: folded, with "l" mapped to "i" because "1" or "I" can mean either."""
    return fold(text).replace("l", "i")


def strip_accents(folded: str) -> str:
    """Replace each accented letter in folded text with its base letter, preserving character offsets."""
    return (
        folded
        if folded.isascii()
        else _from_code_points(_build_folding_tables()[1].take(_to_code_points(folded)))
    )


def _symbols_to_letters(signs: re.Match) -> str:
    """Convert matched symbols to letters. At the start of a word only "$" is converted, as "@name" is a mention."""
    is_mid_word = signs.string[signs.start() - 1].isalnum()
    return (
        signs[0].translate(_SYMBOL_TO_LETTER)
        if is_mid_word or signs[0] == "$"
        else signs[0]
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _build_folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for folding and accent stripping. Only the first two Unicode planes change."""
    folded, unaccented = np.tile(np.arange(sys.maxunicode + 1, dtype="<u4"), (2, 1))
    characters = [chr(code_point) for code_point in range(0x20000)]
    folded[: len(characters)] = [_fold_character(character) for character in characters]
    unaccented[: len(characters)] = folded[
        [ord(_get_base_letter(character)) for character in characters]
    ]
    return folded, unaccented


def _fold_character(character: str) -> int:
    if unicodedata.category(character) == "Cf" or _is_accent(character):
        return _DROPPED
    nfkc_form = unicodedata.normalize("NFKC", character)
    normalised = nfkc_form if len(nfkc_form) == 1 else character
    if unicodedata.category(normalised)[0] not in "LMN":
        return _SPACE
    letter = _HOMOGLYPHS.get(normalised) or normalised.lower()[0]
    return ord(_DIGIT_TO_LETTER.get(letter, letter))


def _get_base_letter(character: str) -> str:
    decomposed = unicodedata.normalize("NFD", character)
    return decomposed[0] if all(map(_is_accent, decomposed[1:])) else character


def _is_accent(character: str) -> bool:
    return 0x300 <= ord(character) <= 0x36F
