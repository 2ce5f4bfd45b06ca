"""Pre-tokenization: split texts into pieces that BPE encodes independently, using Unicode 16 character classes.

tiktoken splits using Unicode 16. The ``regex`` module also recognizes newer letters and numbers and would group them
with adjacent characters, producing different token ids.
"""

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points of the letters and numbers assigned after Unicode 16.
_NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NEWER_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_UNICODE_LETTERS + _NEWER_UNICODE_NUMBERS
    )
    + "]"
)
_UNICODE_NONCHARACTER = "\uffff"


def split_texts(texts: pa.Array, pattern: str) -> list[pa.Array]:
    """Return the matches of ``pattern`` in each text. Texts must not be null.

    Letters and numbers newer than Unicode 16 are masked with a noncharacter when finding match boundaries.
    """
    splitter = regex.compile(pattern)

    def split_text(text: pa.Scalar, has_newer_unicode: bool) -> list[str]:
        original = text.as_py()
        if not has_newer_unicode:
            return splitter.findall(original)
        masked = pc.replace_substring_regex(
            text, _NEWER_UNICODE_PATTERN, _UNICODE_NONCHARACTER
        ).as_py()
        return [
            original[match.start() : match.end()] for match in splitter.finditer(masked)
        ]

    newer_unicode_flags = pc.match_substring_regex(
        texts, _NEWER_UNICODE_PATTERN
    ).to_pylist()
    return [
        pa.array(pieces, pa.string())
        for pieces in map(split_text, texts, newer_unicode_flags)
    ]
