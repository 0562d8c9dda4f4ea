"""Comparing text as a reader would."""

from __future__ import annotations

import unicodedata

# Letters of the Latin, Greek and Cyrillic blocks that carry an accent, each with its bare letter.
_ACCENT_MAP = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_text(text: str) -> str:
    """In lower case, with single spaces between words; null if nothing is left."""
    return rf"nullif(trim(regexp_replace(lower({text}), r'\s+', ' ')), '')"


def strip_accents(lower_case_text: str) -> str:
    """The same for composed and decomposed Unicode, since both lose their accents."""
    accented = "".join(_ACCENT_MAP)
    bare = "".join(_ACCENT_MAP.values())
    return rf"regexp_replace(translate({lower_case_text}, '{accented}', '{bare}'), r'\p{{Mn}}', '')"
