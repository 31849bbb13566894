"""Normalize obfuscated spellings used to evade word filters: homoglyphs, accents, invisible characters and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to the lowercase letters of other scripts and phonetic alphabets that resemble it in either case.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сϲᴄ",
    "d": "ԁđᴅ",
    "e": "еεєᴇ",
    "g": "ɡɢ",
    "h": "һнʜ",
    "i": "іιıɩɪ",
    "j": "јϳ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мμᴍ",
    "n": "пηոɴ",
    "o": "оοσøօᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υսᴜ",
    "v": "νѵ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}

# Leetspeak digits and symbols mapped to letters. A 1 is ambiguous (i or l), so the matcher resolves it.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "1",
}

_HOMOGLYPH_TABLE = {
    ord(homoglyph): latin
    for latin, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_STRIP_ACCENTS_TABLE = [
    unicodedata.normalize("NFD", chr(code_point))[0] for code_point in range(0x250)
]

_IGNORABLE_CHARS = re.compile(
    r"[\u00ad\u0300-\u036f\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+"
)
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(HOMOGLYPHS.values())}]+")
_LEET_PATTERN = re.compile(r"[0-9$@!]+")
_WORD = re.compile(r"[^\W_]+")


def _decode_leet(match: re.Match) -> str:
    """Decode leetspeak next to a letter, and ``@`` and ``!`` only inside a word. Standalone numbers are unchanged."""
    text, (start, end) = match.string, match.span()
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return match[0]
    leet_chars = match[0] if after_letter else match[0].lstrip("@!")
    return (leet_chars if before_letter else leet_chars.rstrip("@!")).translate(
        _LEET_TABLE
    )


def fold(text: str | None) -> str:
    """Normalize a text to deobfuscated lowercase words separated by single spaces. Null is treated as empty.

    Accents are preserved, since they distinguish words in many languages.
    """
    text = text or ""
    if text.isascii():
        text = text.lower()
    else:
        text = _IGNORABLE_CHARS.sub("", unicodedata.normalize("NFKC", text).casefold())
        text = _HOMOGLYPH_PATTERN.sub(
            lambda match: match[0].translate(_HOMOGLYPH_TABLE), text
        )
    return " ".join(_WORD.findall(_LEET_PATTERN.sub(_decode_leet, text)))


def strip_accents(folded_text: str) -> str:
    """Strip accents from the Latin letters of a folded text, preserving character offsets."""
    return (
        folded_text
        if folded_text.isascii()
        else folded_text.translate(_STRIP_ACCENTS_TABLE)
    )
