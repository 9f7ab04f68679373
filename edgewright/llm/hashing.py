"""Vectorised hashing of words and word shingles for whole batches of texts.

Words are runs of ASCII letters, digits and non-ASCII characters other than punctuation and spaces, in
lower case. In scripts that are written without spaces, such as Chinese, Japanese and Thai, each
character is a word, together with its marks. A batch is worked through in blocks of a few
megabytes, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 2_000_000
_RADIX = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_VALUES = np.random.RandomState(7).randint(0, 2**63, sys.maxunicode + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Thai and Lao, Burmese, Khmer, Tai scripts, kana, Han with its iteration marks, half-width kana.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007),
             (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F),
             (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x323AF))
_GAP, _LETTER, _MARK, _ALONE, _ALONE_MARK = range(5)


def _kinds() -> np.ndarray:
    """What each character is to a word; ``_ALONE`` are those of scripts without spaces."""
    kinds = np.full(sys.maxunicode + 1, _LETTER, dtype=np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _ALONE
    for code in range(0x20000):  # no punctuation or space lies beyond
        character = chr(code)
        category = unicodedata.category(character)[0]
        if code < 128 and not character.isalnum() or character.isspace() or code == 0x200B or category in "PZ":
            kinds[code] = _GAP
        elif category == "M":
            kinds[code] = _ALONE_MARK if kinds[code] == _ALONE else _MARK
    return kinds


_KINDS = _kinds()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-case UTF-8 texts in blocks, each with the position of its first text."""
    first, block, size = 0, [], 0
    for at, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        if block and size + len(data) > BLOCK_BYTES:
            yield first, block
            first, block, size = at, [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def word_hashes(block: list[bytes], stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and where each text's words begin.

    The second array has one more entry than the block: the total number of words. With ``stem``,
    only so many leading characters of a word count.
    """
    texts = [text.decode("utf-8") for text in block]
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), dtype=np.uint32)
    kind = _KINDS[data]
    before = np.concatenate(([_GAP], kind[:-1]))
    begins = (kind != _GAP) & ((before == _GAP) | (kind == _ALONE) | (kind == _LETTER) & (before >= _ALONE))
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero((before != _GAP) & (begins | (kind == _GAP)))
    if stem:
        ends = np.minimum(ends, starts + stem)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_RADIX, len(data)), out=sums[1:])
    inverse = _powers(pow(_RADIX, -1, 2**64), len(data))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.concatenate(([0], np.searchsorted(starts, text_ends)))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and where each text's runs begin.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))
    hashes = np.zeros(len(words), dtype=np.uint64)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    for step in range(size):
        part = np.where(left > step, padded[step:step + len(words)], np.uint64(0))
        hashes = hashes * np.uint64(_RADIX) + part
    keep = (left >= size) | ((counts < size)[owner] & (np.arange(len(words)) == offsets[owner]))
    kept = np.bincount(owner[keep], minlength=len(counts))
    return mix(hashes[keep]), np.concatenate(([0], np.cumsum(kept)))
