"""Character classes defined by GBK code ranges, as Java regex classes.

A character's class depends on its two-byte GBK code (as Python's standard
``gbk`` codec encodes it). The classes are built once from the codec by rule
and compressed into code-point ranges, so Spark applies them with built-in
regex functions; characters GBK cannot encode belong to no GBK class.
"""

from __future__ import annotations

import string
from functools import lru_cache

# GBK code ranges of Chinese characters.
CHINESE_RANGES = [(0xB0A1, 0xF7FE), (0x8140, 0xA0FE), (0xAA40, 0xFEA0)]
# GBK symbol area; full-width letters and digits inside it are their own classes.
SYMBOL_RANGE = (0xA1A1, 0xA9FE)
WIDE_DIGIT_RANGE = (0xA3B0, 0xA3B9)
WIDE_LETTER_RANGES = [(0xA3C1, 0xA3DA), (0xA3E1, 0xA3FA)]


@lru_cache(maxsize=1)
def _gbk_codes() -> dict[int, int]:
    """Code point -> two-byte GBK code, for every BMP character the codec encodes in two bytes."""
    out = {}
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        try:
            b = chr(cp).encode("gbk")
        except UnicodeEncodeError:
            continue
        if len(b) == 2:
            out[cp] = (b[0] << 8) | b[1]
    return out


def _in(code: int, ranges) -> bool:
    return any(lo <= code <= hi for lo, hi in ranges)


def _points(pred) -> list[int]:
    return sorted(cp for cp, code in _gbk_codes().items() if pred(code))


def _regex_class(points: list[int]) -> str:
    """Compress code points into a Java regex character class."""
    if not points:
        return "[^\\x00-\\x{10FFFF}]"
    parts = []
    start = prev = points[0]
    for cp in points[1:] + [None]:
        if cp is not None and cp == prev + 1:
            prev = cp
            continue
        parts.append(f"\\x{{{start:X}}}" if start == prev else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
        if cp is not None:
            start = prev = cp
    return "[" + "".join(parts) + "]"


def _is_wide_alnum(code: int) -> bool:
    return _in(code, [WIDE_DIGIT_RANGE] + WIDE_LETTER_RANGES)


@lru_cache(maxsize=None)
def gbk_class(name: str) -> str:
    """Regex class for one of: chinese, wide_letter, wide_digit, wide_punct."""
    preds = {
        "chinese": lambda c: _in(c, CHINESE_RANGES),
        "wide_letter": lambda c: _in(c, WIDE_LETTER_RANGES),
        "wide_digit": lambda c: _in(c, [WIDE_DIGIT_RANGE]),
        "wide_punct": lambda c: _in(c, [SYMBOL_RANGE]) and not _is_wide_alnum(c),
    }
    return _regex_class(_points(preds[name]))


ASCII_PUNCT_CLASS = "[" + "".join("\\" + ch for ch in string.punctuation) + "]"
ASCII_LETTER_CLASS = "[A-Za-z]"
ASCII_DIGIT_CLASS = "[0-9]"
ASCII_OTHER_CLASS = "[\\x00-\\x1F\\x20\\x7F]"
