"""Classify UTF-8 characters as letters, numbers, whitespace or other, following Unicode 16."""

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)

# Letters and numbers added after Unicode 16. Tokenizer files are interpreted with the Unicode 16 tables, where these
# code points are unassigned; newer tables would move word boundaries and change token ids.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CHAR_CLASS = "".join(
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _POST_UNICODE_16_RANGES.split()
)
_CHAR_CLASS_PATTERN = regex.compile(
    rf"[{_POST_UNICODE_16_CHAR_CLASS}]|(\p{{L}})|(\p{{N}})|(\s)|.", regex.DOTALL
)


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    return np.array(
        [
            _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex or OTHER
            for code_point in code_points
        ],
        np.uint8,
    )


_ASCII_CHAR_CLASSES = _classify_code_points(list(range(128))).tobytes() + bytes(128)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. The input must be valid UTF-8."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes[non_ascii] = _classify_code_points(unique_points.tolist())[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes
