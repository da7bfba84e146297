"""Pre-tokenization that matches the public byte-level encoders, which use Unicode 16."""

import re
from collections.abc import Callable

import regex

# Code points assigned as letters or digits after Unicode 16.
_NEWER_CODE_POINTS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in _NEWER_CODE_POINTS.split()
)
# The first character class is a prefilter that skips common scripts without testing every range.
_NEWER_CHAR_PATTERN = re.compile(
    f"[{_NEWER_RANGES[0]}-{_NEWER_RANGES[-1]}](?<=[{_NEWER_RANGES}])"
)
_NONCHARACTER = "\uffff"


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern``, which must have no capturing groups.

    Letters and digits added after Unicode 16 are treated as unassigned, so word boundaries match
    those of the encoder the model was trained with.
    """
    compiled = regex.compile(pattern)

    def split_words(text: str) -> list[str]:
        if text.isascii() or not _NEWER_CHAR_PATTERN.search(text):
            return compiled.findall(text)
        matches = compiled.finditer(_NEWER_CHAR_PATTERN.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    return split_words
