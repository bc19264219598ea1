"""Token counts of texts from a finite-state transducer compiled from the tokenizer's merges.

The transducer reads the symbols of a word and emits, with each transition, by how much the number of
tokens changes. Its states are compiled when a text first reaches them. Every word starts in the start
state, so the state map of a piece of text is one number, and the maps of all pieces of a batch compose in
one prefix scan.
"""

from __future__ import annotations

import json
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.shared import kept
from tidemark.llm.tokenizing import MARK, Codes, cut, piece

#: Added to a word's last symbol where the tokenizer marks word ends, so that it differs from the same symbol inside.
WORD_END = 0x1000


class Transducer:
    """Deterministic transducer from a word's symbols to its number of byte-pair tokens.

    A state holds the longest read suffix that may still begin a token, and for each place in it where a token
    may still begin, the last token and their count relative to the present place. That is all that later tokens
    depend on: a sequence of tokens is the right one exactly if every neighbouring pair in it is.
    """

    def __init__(self, merges: list[tuple[str, str]], word_ends: str | None):
        self.word_ends = bool(word_ends)

        def symbols(token: str) -> str:
            if word_ends and token.endswith(word_ends):
                token = token.removesuffix(word_ends)
                return token[:-1] + chr(ord(token[-1]) + WORD_END)
            return token

        self.ranks = {}
        for rank, (left, right) in enumerate(merges):
            self.ranks.setdefault((symbols(left), symbols(right)), rank)
        self.tokens = {a + b for a, b in self.ranks}
        self.begins = {t[:k] for t in self.tokens for k in range(1, len(t) + 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, int] = {}
        self.meaning: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self._state(("", (("", 0),)))

    def _state(self, meaning: tuple) -> int:
        state = self.states.setdefault(meaning, len(self.states))
        if state == len(self.meaning):
            self.meaning.append(meaning)
            self.steps.append({})
        return state

    def merged(self, text: str) -> list[str]:
        """The tokens of a short string, by merging the pair of lowest rank until none is left."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(x, len(self.ranks)), i) for i, x in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether `right` can follow `left`, or begin a word if `left` is empty."""
        found = self.pairs.get((left, right))
        if found is None:
            found = self.pairs[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return found

    def _step(self, state: int, symbol: str) -> tuple[int, int]:
        """Compiles the transition: the next state, and the change in the number of tokens."""
        tail, places = self.meaning[state]
        text = tail + symbol
        while len(text) > 1 and text not in self.begins:
            text = text[1:]
        for size in range(len(text), 0, -1):
            token = text[-size:]
            if places[-size] and (size == 1 or token in self.tokens) and self._fits(places[-size][0], token):
                break
        change = places[-size][1] + 1
        if ord(symbol) >= WORD_END:  # the next word begins in the start state
            step = self.steps[state][symbol] = 0, change
            return step
        kept = [(x[0], x[1] - change) if x and text[i:] in self.begins else None for i, x in enumerate(places[-len(text) :])]
        step = self.steps[state][symbol] = self._state((text, (*kept, (token, 0)))), change
        return step

    def count(self, word: str) -> int:
        """The number of tokens of a word given in the tokenizer's symbols."""
        if self.word_ends:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        state = total = 0
        for symbol in word:
            state, change = self.steps[state].get(symbol) or self._step(state, symbol)
            total += change
        return total


class TokenCounter:
    """Counts tokens as the byte-pair tokenizer at `path` does, without adding special tokens."""

    def __init__(self, path: str, limit: int = 700_000, states: int = 200_000):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        model = settings["model"]
        if model["type"] != "BPE":
            raise ValueError(f"a byte-pair tokenizer is needed, not {model['type']}")
        merges = [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        self.transducer = Transducer(merges, model.get("end_of_word_suffix"))
        self.added = [x["content"] for x in settings["added_tokens"]]
        self.limit, self.most_states = limit, states
        self._clear()

    def _clear(self) -> None:
        self.codes = Codes()
        self.counts = np.zeros(0, np.int64)

    def _words(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self) -> None:
        new = [piece(x) for x in islice(self.codes, len(self.counts), None)]
        found = np.zeros(len(new), np.int64)
        mark = self._words(" " + MARK)[-1]
        plain = []
        for i, text in enumerate(new):
            if any(x in text for x in self.added):  # the library takes these strings as tokens wherever they stand
                found[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif MARK in text or not (text[:1].isalnum() or text[:1] in (" ", "\n")):
                found[i] = sum(map(self.transducer.count, self._words(text)))
            else:
                plain.append(i)
        for at in range(0, len(plain), 5000):
            part = iter(plain[at : at + 5000])
            total = 0
            for word in self._words("".join(f"{new[i]} {MARK}" for i in plain[at : at + 5000])):
                if word == mark:
                    found[next(part)] = total
                    total = 0
                else:
                    total += self.transducer.count(word)
            if next(part, None) is not None:
                raise ValueError("the tokenizer joins words across spaces")
            if len(self.transducer.states) > self.most_states:
                self.transducer.clear()
        self.counts = np.concatenate([self.counts, found])

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; 0 for null."""
        if len(self.codes) > self.limit:
            self._clear()
        coded = []
        for text in texts:
            keys = cut(text or "")
            coded.append(np.fromiter(map(self.codes.__getitem__, keys), np.int32, len(keys)))
        if len(self.codes) > len(self.counts):
            self._learn()
        ends = np.cumsum([len(x) for x in coded], dtype=np.int64)
        scan = np.concatenate([[0], np.cumsum(self.counts[np.concatenate([np.zeros(0, np.int32), *coded])])])
        return np.diff(scan[np.concatenate([[0], ends])])


def counter(path: str) -> TokenCounter:
    """One counter for each Python process, so that its states serve all tasks of a job."""
    return kept(("counter", path), lambda: TokenCounter(path))


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of a text column by the tokenizer file at `tokenizer`, which every executor can read.

    Null and empty texts have none. Whole texts are read, of any length, and strings of special tokens inside a
    text count as the library takes them. Rows are independent: nothing is shuffled.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter(tokenizer).count(texts.to_pylist()), pa.int64())

    return count(text)
