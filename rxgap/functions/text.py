"""Compare, clean and format strings.

Comparisons of names, statuses and categories are case- and accent-insensitive, but whitespace is significant.
Codes are compared exactly.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    decode,
    floor,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from rxgap.functions.columns import ColumnOrName, as_column, built_once

# Placeholders for missing values in exports and staging files.
NULL_TOKENS = ("", "nan", "None", "N/A", "NA", "NULL")

_OUTER_WHITESPACE_PATTERN = r"\A\s+|(?<!\s)\s+\z"

# A Unicode noncharacter reserved for internal use. The sentinel avoids a lambda, which would disable codegen.
_NULL_ITEM_SENTINEL = "\uffff"

# From the Unicode standard: the Hangul syllable range, the first jamo of each position, and the number of vowels
# and trailing consonants (including the case with no trailing consonant).
_HANGUL_SYLLABLE_RANGE = ("\uac00", "\ud7a3")
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_FIRST_TAIL = 0x11A8
_VOWELS, _ENDINGS = 21, 28


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from lowercase precomposed characters to NFD bases, and from final sigma to sigma."""
    base_by_char = {"ς": "σ"}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character == character.lower():
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


@built_once
def fold(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and strip its accents to build a normalized comparison key.

    Unlike a collated string, a plain string key supports hash aggregation and binary comparison.
    ASCII values skip the cost of accent removal.
    """
    lowercased = lower(text)
    unaccented = regexp_replace(
        translate(lowercased, *_build_accent_table()), r"\p{M}", ""
    )
    return when(octet_length(text) == length(text), lowercased).otherwise(unaccented)


def fold_sql(text: str) -> str:
    """Return the Spark SQL equivalent of ``fold``, for definitions stored as SQL text in a catalog."""
    accented, bases = (
        f"decode(X'{chars.encode().hex()}', 'UTF-8')" for chars in _build_accent_table()
    )
    unaccented = rf"regexp_replace(translate(lower({text}), {accented}, {bases}), r'\p{{M}}', '')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {unaccented})"


def decompose_syllables(text: ColumnOrName) -> Column:
    """Decompose Hangul syllables into two or three jamo. After ``fold``, this completes canonical decomposition."""

    def to_char(code: Column) -> Column:
        return decode(unhex(F.hex(code)), "UTF-16BE")

    def decompose_char(character: Column) -> Column:
        index = F.ascii(character) - ord(_HANGUL_SYLLABLE_RANGE[0])
        lead_vowel_index = floor(index / _ENDINGS)
        tail_index = index % _ENDINGS
        lead_index = floor(lead_vowel_index / _VOWELS)
        vowel_index = lead_vowel_index % _VOWELS
        tail = when(tail_index > 0, to_char(_FIRST_TAIL + tail_index - 1))
        jamo = concat_ws(
            "",
            to_char(_FIRST_LEAD + lead_index),
            to_char(_FIRST_VOWEL + vowel_index),
            tail,
        )
        return when(character.between(*_HANGUL_SYLLABLE_RANGE), jamo).otherwise(
            character
        )

    text = as_column(text)
    decomposed = array_join(
        transform(regexp_extract_all(text, lit("(?s)."), 0), decompose_char), ""
    )
    return when(
        text.rlike(f"[{'-'.join(_HANGUL_SYLLABLE_RANGE)}]"), decomposed
    ).otherwise(text)


@built_once
def same_text(text: ColumnOrName, value: str) -> Column:
    """Return whether ``text`` equals ``value``, ignoring case and accents, or null if ``text`` is null."""
    return fold(text) == (lit(value.lower()) if value.isascii() else fold(lit(value)))


@built_once
def is_blank(text: ColumnOrName) -> Column:
    """Return whether the value is null, empty or only spaces. Tabs do not count as blank."""
    return coalesce(trim(text), lit("")) == ""


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs, line breaks and no-break spaces."""
    return _clean_unless_numeric(
        text, regexp_replace(text, f"(?U){_OUTER_WHITESPACE_PATTERN}", "")
    )


@built_once
def null_tokens(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match a placeholder with null, without trimming."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


@built_once
def clean_code(code: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the stripped code, or null if it is empty, a placeholder, or ``nan`` (case-insensitive)."""
    placeholders = "|".join(
        [*(rf"\Q{token}\E" for token in tokens if token), "(?i:nan)"]
    )
    stripped = regexp_replace(
        code, rf"(?U)\A\s*+(?:{placeholders})\s*+\z|{_OUTER_WHITESPACE_PATTERN}", ""
    )
    cleaned = nullif(stripped, lit(""))
    return (
        cleaned
        if any(token[:1].isdigit() for token in tokens)
        else _clean_unless_numeric(code, cleaned)
    )


def _clean_unless_numeric(text: ColumnOrName, cleaned: Column) -> Column:
    """Skip cleaning for values that start and end with a digit. This fast path covers nearly every code."""
    is_numeric = substring(text, 1, 1).between("0", "9") & substring(
        text, -1, 1
    ).between("0", "9")
    return when(is_numeric, as_column(text)).otherwise(cleaned)


@built_once
def list_to_text(items: ColumnOrName) -> Column:
    """Serialize an array in the flat-table format: ``['A', 'B']``, unescaped, with null elements as ``None``."""
    quoted = concat(
        lit("['"), array_join(items, "', '", _NULL_ITEM_SENTINEL), lit("']")
    )
    return when(array_size(items) == 0, "[]").otherwise(
        replace(quoted, lit(f"'{_NULL_ITEM_SENTINEL}'"), lit("None"))
    )


def list_items(serialized_list: ColumnOrName) -> Column:
    """Extract the non-empty items between successive pairs of single quotes in a serialized list."""
    return array_remove(regexp_extract_all(serialized_list, lit("'([^']*)'"), 1), "")


def first_item(serialized_list: ColumnOrName) -> Column:
    """Return the first quoted item of a serialized list in lowercase, or null if it is missing or empty."""
    return nullif(lower(regexp_extract(serialized_list, "'([^']*)'", 1)), lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` into runs of letters after folding case and accents."""
    return regexp_extract_all(fold(text), lit(r"\p{L}+"), 0)
