"""Pre-tokenization: split text into separately encoded pre-tokens using Unicode 16 tables.

Production tokenizers treat characters newer than their Unicode tables as unassigned, while the
``regex`` module may already classify them as letters. The same text would then split differently,
producing token IDs that differ from those the model receives later.
"""

import re

import regex

# The letters and numbers that were assigned after Unicode 16, as hexadecimal code point ranges.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NONCHARACTER = 0xFFFF
_CODE_POINT_REPLACEMENTS = {
    code_point: _NONCHARACTER
    for endpoints in (
        hex_range.split("-") for hex_range in _NEWER_UNICODE_RANGES.split()
    )
    for code_point in range(int(endpoints[0], 16), int(endpoints[-1], 16) + 1)
}
_NEWER_UNICODE_PREFILTER = re.compile(
    f"[{chr(min(_CODE_POINT_REPLACEMENTS))}-{chr(max(_CODE_POINT_REPLACEMENTS))}]"
)


class PreTokenizer:
    """Regex-based pre-tokenizer. Text that does not match the pattern is dropped."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)

    def pieces(self, text: str) -> list[str]:
        """Return the full matches of the pattern in ``text``, in order."""
        masked = (
            text.translate(_CODE_POINT_REPLACEMENTS)
            if _NEWER_UNICODE_PREFILTER.search(text)
            else text
        )
        if masked == text and not self._pattern.groups:
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(masked, concurrent=False)
        return [text[match.start() : match.end()] for match in matches]
