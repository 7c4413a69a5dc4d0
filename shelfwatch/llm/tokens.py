"""Token ids of texts, with every distinct word sent through the tokenizer once.

Public tokenizers merge within words only, so a text's ids are those of its
words in order. Words repeat, so looking their ids up is several times faster
than tokenising whole texts, and the ids are the same.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from shelfwatch.llm.words import Texts

#: Distinct words whose ids are kept at once, about 50 bytes each.
MAX_WORDS = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names where the task runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


#: Byte-level vocabularies write these bytes as the characters of the same number, and the others, in order, as those from 256 on.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHER_BYTES = sorted(set(range(256)) - set(PLAIN_BYTES))
#: How the byte-level tokenizer splits texts before it merges.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How the tokenizer with word ends splits texts; white space is dropped.
WORD_END_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
WORD_END = "</w>"
#: Stands for a word's end. Words that hold it take the slow way.
MARK = "\0"


def _vocabulary(path: str) -> dict[str, int]:
    """Every merged or single token of a byte-level vocabulary, without those that were added to it."""
    with open(path) as file:
        content = json.load(file)
    added = {token["content"] for token in content["added_tokens"]}
    return {token: i for token, i in content["model"]["vocab"].items() if token not in added}


def _token_bytes(token: str) -> bytes:
    return bytes(OTHER_BYTES[ord(c) - 256] if ord(c) >= 256 else ord(c) for c in token)


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a JSON file; strings of special tokens are plain text."""
    ranks = {_token_bytes(token): i for token, i in _vocabulary(path).items()}
    return tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def word_end_encode(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Function that maps words to their ids under the lower-casing tokenizer with word ends in a JSON file.

    Words of Latin letters, digits and punctuation are joined and go through
    tiktoken at once, which is several times faster. A mark after each word is
    merged with the last byte first, as the vocabulary has it. Other words go
    through the tokenizer of the file itself.
    """
    slow = Tokenizer.from_file(path)
    latin = regex.compile(r"[\x21-\x7e\u00a1-\u012f\u0131-\u024f]+")
    split = regex.compile(WORD_END_SPLIT)

    def merge_order(item: tuple[bytes, int]) -> tuple[bool, int]:
        return not (len(item[0]) == 2 and item[0].endswith(MARK.encode())), item[1]

    tokens = [(t.removesuffix(WORD_END), t.endswith(WORD_END) and t != WORD_END, i) for t, i in _vocabulary(path).items()]
    ids = {_token_bytes(token) + MARK.encode() * ends: i for token, ends, i in tokens}
    ordered = sorted(ids.items(), key=merge_order)
    fast = tiktoken.Encoding("word ends", pat_str=rf"[^{MARK}\n]+{MARK}|\n", mergeable_ranks={t: rank for rank, (t, _) in enumerate(ordered)}, special_tokens={})
    id_of_rank = np.array([i for _, i in ordered])
    line = fast.encode_ordinary("\n")[0]

    def encode(words: list[str]) -> list[list[int]]:
        is_fast = [latin.fullmatch(w) is not None and "<|" not in w for w in words]
        joined = "".join([w + "\n" for w, f in zip(words, is_fast, strict=True) if f]).lower()
        ranks = np.array(fast.encode_ordinary(split.sub(rf"\g<0>{MARK}", joined)), np.int64)
        ends = np.flatnonzero(ranks == line).tolist()
        found = id_of_rank[ranks].tolist()
        quick = (found[a:b] for a, b in zip([0, *[e + 1 for e in ends]], ends, strict=False))
        others = iter(slow.encode_batch_fast([w for w, f in zip(words, is_fast, strict=True) if not f], add_special_tokens=False))
        return [next(quick) if f else next(others).ids for f in is_fast]

    return encode


class WordEncoder:
    """Looks up the ids of words; words not seen lately go through ``encode``, which maps a list of words to lists of ids.

    Words are told apart by 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_words: int = MAX_WORDS):
        self.encode, self.max_words = encode, max_words
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.sizes = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.starts, starts), (self.sizes, sizes)))

    def __call__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words from ``starts`` to ``ends``, one after the other, and how many each word has."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        keys, example, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, ~keys[-1:])[at] != keys
        if len(self.keys) + new.sum() > self.max_words:
            self._forget()
            new[:] = True
        data = texts.data.tobytes()
        self._learn(keys[new], [data[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)])
        at = np.searchsorted(self.keys, keys)[which]
        return self.ids[ranges(self.starts[at], self.sizes[at])], self.sizes[at]


def per_text(sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each text's ids start, one more than texts: ``sizes`` per word, ``first`` word of each text."""
    total = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=total[1:])
    return total[first]
