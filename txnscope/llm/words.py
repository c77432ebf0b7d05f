"""Words of many texts at a time, as codes of the distinct words among them."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

# A byte that never occurs in UTF-8. As a word of its own, it ends a text or a piece of one.
END = b"\xff"
UPPER, LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
TEXTS = bytes.maketrans(UPPER, LOWER)
# Here, punctuation and line breaks end a piece, too.
MARKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(UPPER + MARKS, LOWER + END * len(MARKS))
MIXERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# Multiplying by these undoes it.
UNMIXERS = np.array([pow(int(mixer), -1, 2**64) for mixer in MIXERS], np.uint64)


def coded_words(texts: list[bytes], table: bytes = TEXTS) -> tuple[np.ndarray, list[bytes], int]:
    """The words of UTF-8 texts in a row, as codes; the distinct words by code; and the code of ``END``.

    A-Z count as a-z. ASCII white space separates words. Each text is followed by an ``END``.
    """
    joined = END.join([*texts, b""]).translate(table)
    words = pa.array(joined.replace(END, b" " + END + b" ").split(), pa.binary()).dictionary_encode()
    distinct = words.dictionary.to_pylist()
    return words.indices.to_numpy(), distinct, distinct.index(END) if texts else -1


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes, in their order."""
    x = (a ^ a >> np.uint64(29)) * MIXERS[0] + b
    x = (x ^ x >> np.uint64(32)) * MIXERS[1]
    return x ^ x >> np.uint64(29)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One evenly spread 64-bit key for each pair of numbers. Pairs below 2**32 have different keys, see ``parted``."""
    return mixed((a << np.uint64(32) | a >> np.uint64(32)) + b, np.uint64(0))


def parted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of numbers below 2**32 for which ``joined`` gave these keys."""
    x = (keys ^ keys >> np.uint64(29) ^ keys >> np.uint64(58)) * UNMIXERS[1]
    x = (x ^ x >> np.uint64(32)) * UNMIXERS[0]
    x = x ^ x >> np.uint64(29) ^ x >> np.uint64(58)
    return x >> np.uint64(32), x & np.uint64(0xFFFFFFFF)


def hash_ranges(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Sorted hashes by their first ``bits`` bits: the range's number, and where its hashes start and end."""
    ranges = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    cuts = [*np.flatnonzero(np.diff(ranges, prepend=-1)).tolist(), len(hashes)]
    return [(int(ranges[a]), a, b) for a, b in zip(cuts, cuts[1:])]


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers in as few bytes each as the largest one needs."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    result = np.zeros((planes.shape[1], 8), np.uint8)
    result[:, : data[0]] = planes.T
    return result.view("<u8")[:, 0]
