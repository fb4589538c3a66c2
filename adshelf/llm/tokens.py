"""Turn texts into token ids with a byte-level BPE vocabulary, word by word.

Corpora repeat their words, and byte-level BPE splits a text in front of every space
that follows a word before it merges anything. So each distinct word is encoded once
and looked up afterwards, with the same ids as for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

CACHED_WORDS = 700_000
MERGED_AT_ONCE = 20_000  # the library takes some 2 KB for each
# Most words consist of runs of Latin letters, digits or signs, perhaps on several lines. A space
# in front belongs to the first run.
DIGITS, SIGNS = "0-9", r"!-&(-/:-@\[-`{-~"
LINE = f"[A-Za-zÀ-ÖØ-öø-ʯ{DIGITS}{SIGNS}]+"
PLAIN = rf"^{LINE}(\n{LINE})*$"
NO_LETTERS = rf"( ?[{DIGITS}]+| ?[{SIGNS}]+|\n)"
CUT = "\x1f"


def _upper_letters(split: Callable[[str], list]) -> dict[int, str]:
    """The letters that byte-level BPE writes for the bytes from 128 on."""
    found = {}
    for character in map(chr, range(0x80, 0x2B0)):
        found |= zip(character.encode(), split(character)[0][0])
    return found


def strings(texts: pa.Array) -> list[str]:
    """``texts`` as Python strings, much faster than with ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def gather(values: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from each ``begin`` on, end to end."""
    where = np.repeat((begin - np.cumsum(lengths) + lengths).astype(np.int32), lengths)
    where += np.arange(len(where), dtype=np.int32)
    return values[where]


class WordTokenizer:
    """Encodes lists of texts; ids are those of the vocabulary file ``path``.

    The name of a special token in a text gives its id, or with ``names_are_text`` the ids
    of its letters.
    """

    def __init__(self, path: str, names_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_are_text
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.names = [] if names_are_text else special
        space = self.tokenizer.id_to_token(self.tokenizer.encode(" ", add_special_tokens=False).ids[0])
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(space)]] = True
        # Plain words need no search for places to split, which takes as long as merging.
        self.merger = None
        before = self.tokenizer.pre_tokenizer
        usual = isinstance(before, ByteLevel) and before.use_regex and self.tokenizer.normalizer is None
        if usual and len(special) == len(self.tokenizer.get_added_tokens_decoder()):
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = WhitespaceSplit()
            split = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self.letter_of = {ord(c): split(c)[0][0] for c in map(chr, range(128))} | _upper_letters(split)
            self.letter_of[ord(CUT)] = " "
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the number of each."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in encoded for i in x], np.int32), np.array([len(x) for x in encoded], np.int64)

    def _encode_spaced(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space in front: as one text, which is faster than one
        by one. Every word begins at a token that begins with a space."""
        ids = self._encode_each(["".join([" " + word for word in strings(words)])])[0]
        return ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that match PLAIN. Each distinct run is merged once."""
        marked = pc.replace_substring_regex(pc.binary_join_element_wise("", words, " "), NO_LETTERS, rf"{CUT}\1{CUT}")
        parts = pc.split_pattern(marked, CUT)
        real = pc.not_equal(parts.flatten(), "")
        word = pc.list_parent_indices(parts).filter(real).to_numpy()
        runs = parts.flatten().filter(real).dictionary_encode()
        # A run without a space follows a lone one, so that every run begins where a token has a space.
        spaced = pc.starts_with(runs.dictionary, " ")
        texts = pc.if_else(spaced, runs.dictionary, pc.binary_join_element_wise(" ", runs.dictionary, CUT))
        blocks = [np.empty(0, np.int32)]
        for a in range(0, len(texts), MERGED_AT_ONCE):
            block = CUT.join(strings(texts.slice(a, MERGED_AT_ONCE)))
            letters = block.encode().decode("latin-1").translate(self.letter_of)
            blocks.append(np.array(self.merger.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.int32))
        ids = np.concatenate(blocks)
        begin = np.flatnonzero(self.opens_word[ids])
        lone = ~spaced.to_numpy(zero_copy_only=False)
        lengths = np.diff(begin, append=len(ids)) - lone
        at = runs.indices.to_numpy()
        return gather(ids, (begin + lone)[at], lengths[at]), np.bincount(word, lengths[at], len(words)).astype(np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode unseen words, each with a space in front."""
        plain = pc.match_substring_regex(words, PLAIN) if self.merger else pc.is_null(words)
        for encode, own in (self._encode_plain, words.filter(plain)), (self._encode_spaced, words.filter(pc.invert(plain))):
            if len(own):
                ids, lengths = encode(own)
                self.words.update(zip(strings(own), range(len(self.words), len(self.words) + len(own))))
                self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: list[str | None] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text begins (NULL: empty)."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        # Between several white spaces the split depends on what follows them.
        whole = pc.or_(pc.match_substring(texts, "  "), pc.utf8_is_space(pc.utf8_slice_codeunits(texts, -1)))
        for name in self.names:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        sizes = pc.list_value_length(parts).to_numpy()
        first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        opens = np.zeros(first[-1], bool)
        opens[first[:-1]] = True
        opening = pc.if_else(whole, texts, parts.flatten().filter(pa.array(opens))).dictionary_encode()
        others = parts.flatten().filter(pa.array(~opens)).dictionary_encode()
        if len(self.words) > CACHED_WORDS:
            self._forget()
        words = strings(others.dictionary)
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        unseen = np.flatnonzero(known < 0)
        if len(unseen):
            self._learn(others.dictionary.take(pa.array(unseen)))
            known[unseen] = np.fromiter(map(self.words.get, [words[i] for i in unseen.tolist()]), np.int64, len(unseen))
        ids, lengths = self._encode_each(strings(opening.dictionary))
        at = np.empty(len(opens), np.int64)
        at[opens] = opening.indices.to_numpy() + len(self.words)
        at[~opens] = known[others.indices.to_numpy()]
        lengths = np.concatenate([self.lengths, lengths])
        begin = np.cumsum(lengths) - lengths
        before = np.concatenate(([0], np.cumsum(lengths[at])))
        return gather(np.concatenate([self.ids, ids]), begin[at], lengths[at]), before[first]


@cache
def word_tokenizer(path: str, names_are_text: bool = False) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from one task to the next."""
    return WordTokenizer(path, names_are_text)
