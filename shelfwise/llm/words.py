"""Splitting UTF-8 text into words, on bytes.

Only A-Z is lower-cased, so both tables work byte by byte: every byte of a
character beyond ASCII is 0x80 or more and passes unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Lower-cases A-Z and turns every other ASCII character but a-z into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and characters beyond ASCII; none for null."""
    return text.translate(_ALPHANUMERIC).split() if text else []


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters and characters beyond ASCII; none for null."""
    return text.translate(_LETTERS).split() if text else []


def plain_word_bytes(text: bytes) -> bytes:
    """``text`` with everything but its ``plain_words`` blanked out, byte for byte in place."""
    return text.translate(_ALPHANUMERIC)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs between ASCII white space; none for null."""
    return text.translate(LOWER).split() if text else []


def portions(texts: list[bytes], size: int = 1 << 22) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about ``size`` bytes, one text at least, each with its first one's number."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield start, texts[start:i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
