"""Token ids of many texts at a time, by a public byte-level BPE vocabulary.

Most words of a batch of texts are repeated. They are cut at single spaces, where this kind of
tokenizer always starts a new token, and each distinct word is encoded once.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

VOCABULARY = "byte_bpe_50k"
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts in which white space runs on, or the marker of a cut or a special token occurs, are encoded whole.
WHOLE = r"\s\s\s|  |\x00|<\|endoftext\|>"
# Characters of text that are encoded at a time.
SLICE_CHARS = 8_000_000


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The vocabulary file ``name`` of a folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return file.read()


class Tokenizer:
    """Encodes texts to the ids of a vocabulary, given as the content of its rank file."""

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {END_OF_TEXT: len(vocabulary)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)
        self.sizes = np.zeros(len(vocabulary) + 1, np.int64)
        for token, rank in vocabulary.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each. A null is an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, SLICE_CHARS)[1:])).tolist()
        parts = [self._encode_slice(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(texts, WHOLE)
        words = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        ids, starts, counts = self._encode_distinct(coded.dictionary)
        index = coded.indices.to_numpy(zero_copy_only=False)
        ids, lengths = _gather(ids, starts[index], counts[index])
        ends = np.cumsum(lengths)[np.cumsum(per_text) - 1] if len(texts) else np.empty(0, np.int64)
        totals = np.diff(ends, prepend=0)
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(odd):  # put in between
            extra = [self.encode(texts[int(i)].as_py()) for i in odd]
            pieces, at = [], 0
            for i, own in zip(odd, extra):
                pieces += [ids[at : ends[i]], own]
                at, totals[i] = ends[i], len(own)
            ids = np.concatenate([*pieces, ids[at:]])
        return ids, totals

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, with the start and number of each word's ids."""
        plain = pc.match_substring_regex(words, r"^ \S")
        joined = words.filter(plain)
        sizes = np.diff(np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1])
        ids = self.encode(str(memoryview(joined.buffers()[2] or b"")[: sizes.sum()], "utf-8"))
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes)) + 1
        rest = [self.encode(word) for word in words.filter(pc.invert(plain)).to_pylist()]
        plain = plain.to_numpy(zero_copy_only=False)
        counts = np.zeros(len(words), np.int64)
        counts[plain], counts[~plain] = np.diff(ends, prepend=0), [len(x) for x in rest]
        starts = np.zeros(len(words), np.int64)
        starts[plain] = ends - counts[plain]
        starts[~plain] = len(ids) + np.cumsum(counts[~plain]) - counts[~plain]
        return np.concatenate([ids, *rest]), starts, counts


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin at ``starts``, in a row."""
    at = np.repeat((starts - (np.cumsum(counts) - counts)).astype(np.int32), counts)
    at += np.arange(len(at), dtype=np.int32)
    return values[at], counts
