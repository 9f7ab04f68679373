"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last sixteen bytes decides where a text is cut, so an insertion moves
the cuts around it and leaves all others in place. Cutting is normalised: up to the usual chunk
size a rare hash value is needed, beyond it a common one, which keeps chunk sizes close together.
A fingerprint lists each chunk's digest and length; the likeness of a text to another is the share
of its length that lies in chunks which the other text has too.

NULL counts as the empty text, whose fingerprint is empty. Two empty texts are alike (1), an empty
and a non-empty one are not (0). Texts of any length are processed whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MIN_BYTES, USUAL_BYTES, MAX_BYTES = 16, 32, 160
RARE_BITS, COMMON_BITS = 6, 4
DIGEST_BYTES = 5
_GEAR = np.random.RandomState(11).randint(0, 2**16, 256).astype(np.uint16)

# Cuts are found in a string with one byte per text byte: 2 where the hash has the rare value, 1
# where it has the common one, else 0.
_CHUNK = re.compile(
    rb"(?s).{%d}(?:[^\x02]{0,%d}\x02|.{%d}[^\x01\x02]{0,%d}[\x01\x02]|.{0,%d})|.{1,%d}" % (
        MIN_BYTES - 1, USUAL_BYTES - MIN_BYTES, USUAL_BYTES - MIN_BYTES + 1,
        MAX_BYTES - USUAL_BYTES - 1, MAX_BYTES - MIN_BYTES + 1, MIN_BYTES - 1))


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end."""
    gear = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for shift in (1, 2, 4, 8):
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint16(shift))
    cuts = (gear >> np.uint16(16 - COMMON_BITS) == 0).astype(np.uint8)
    cuts += gear >> np.uint16(16 - RARE_BITS) == 0
    return [match.end() for match in _CHUNK.finditer(cuts.tobytes())]


def chunk_lengths(text: str | None) -> list[tuple[bytes, int]]:
    """Digest and length in bytes of every chunk, in text order."""
    data, start, chunks = (text or "").encode("utf-8", "replace"), 0, []
    for end in chunk_ends(data):
        digest = hashlib.blake2b(data[start:end], digest_size=DIGEST_BYTES).digest()
        chunks.append((digest, end - start))
        start = end
    return chunks


def fingerprint(chunks: list[tuple[bytes, int]]) -> str:
    """Eight base64 characters a chunk: five bytes of digest and one of length."""
    return base64.b64encode(b"".join(digest + bytes((size,)) for digest, size in chunks)).decode()


def likeness(chunks: list[tuple[bytes, int]], other: list[tuple[bytes, int]]) -> float:
    """Share of the first text's distinct chunks, by length, that the other text has too."""
    own, others = dict(chunks), dict(other)
    if not own:
        return float(not others)
    return sum(own[digest] for digest in own.keys() & others.keys()) / sum(own.values())


def compare_versions(texts: DataFrame, key: str, text: str, versions: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and its versions, and measure how much of the text each has.

    ``versions`` maps a label to the column of another version. The result has the key,
    ``fingerprint``, and for each label ``<label>_fingerprint`` and ``near_<label>``.
    """
    kind = texts.schema[key].dataType
    fields = [T.StructField(key, kind), T.StructField("fingerprint", T.StringType())]
    for label in versions:
        fields += [T.StructField(f"{label}_fingerprint", T.StringType()),
                   T.StructField(f"near_{label}", T.DoubleType())]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [chunk_lengths(value) for value in batch[text]]
            columns = {key: batch[key], "fingerprint": [fingerprint(chunks) for chunks in own]}
            for label, column in versions.items():
                others = [chunk_lengths(value) for value in batch[column]]
                columns[f"{label}_fingerprint"] = [fingerprint(chunks) for chunks in others]
                columns[f"near_{label}"] = [likeness(*pair) for pair in zip(own, others)]
            yield pd.DataFrame(columns)

    return texts.select(key, text, *versions.values()).mapInPandas(run, T.StructType(fields))
