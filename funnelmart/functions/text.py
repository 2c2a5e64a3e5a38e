"""Normalize manually entered text. Whitespace is Unicode-aware and includes tabs, line breaks and no-break spaces."""

import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from funnelmart.functions.literals import literal

SPACE = r"[\h\v]"
_NOT_SPACE = r"[^\h\v]"


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_extract({text}, r'(?s){_NOT_SPACE}(?:.*{_NOT_SPACE})?', 0)"


def is_filled(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return f"coalesce({text} RLIKE r'{_NOT_SPACE}', false)"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"(NOT {is_filled(text)})"


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace into a single space."""
    # The pattern skips single ASCII spaces, so typical text needs no replacements.
    return f"trim(regexp_replace({text}, r'{SPACE}(?:{SPACE}+|(?<! ))', ' '))"


def label_key(text: str) -> str:
    """Build a match key for a label, normalizing case and whitespace but not accents. Null becomes an empty string."""
    return f"coalesce(upper({normalize_whitespace(text)}), '')"


def name_key(text: str) -> str:
    """Build a match key for a person's name. Blank names become null, so they never match."""
    return f"IF({is_filled(text)}, lower({normalize_whitespace(text)}), NULL)"


def contains_any(upper_text: str, keywords: Iterable[str]) -> str:
    """Check whether already uppercased text contains any of the keywords. Returns false for null."""
    predicate = " OR ".join(
        f"contains({upper_text}, {literal(keyword.upper())})" for keyword in keywords
    )
    return f"coalesce({predicate or 'false'}, false)"


def merge_notes(notes: Mapping[str, str]) -> str:
    """Concatenate non-blank notes as ``label: value | label: value``, or return null if there are none."""
    parts = (
        f"IF({is_filled(text)}, {literal(label + ': ')} || {trimmed(text)}, NULL)"
        for label, text in notes.items()
    )
    return f"nullif(concat_ws(' | ', {', '.join(parts)}), '')"


def slug(text: str) -> str:
    """Convert text to an ASCII identifier of lowercase letters, digits and single underscores."""
    accented, ascii_letters = _accent_table()
    unaccented_text = rf"regexp_replace(translate({text}, '{accented}', '{ascii_letters}'), r'\p{{M}}', '')"
    return f"btrim(regexp_replace(lower({unaccented_text}), '[^a-z0-9]+', '_'), '_')"


@cache
def _accent_table() -> tuple[str, str]:
    """Return accented characters and their ASCII replacements for ``translate``.

    Covers every character that decomposes to an ASCII letter plus combining marks, and d with stroke, which does not.
    """
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x2200)
    }
    table = {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    } | {"đ": "d", "Đ": "d"}
    return "".join(table), "".join(table.values())
