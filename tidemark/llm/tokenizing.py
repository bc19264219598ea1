"""Token ids of many texts, each distinct piece of text being encoded once per task."""

from __future__ import annotations

import re
from itertools import compress, islice

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.shared import kept

MARK = "\0"
#: Pieces for texts with runs of white space: all but the last space of a run stay with what stands before.
RUNS = re.compile(r"^ +$|^ +(?= )| ?[^ ]+(?: +$| +(?= ))?")
RUN = re.compile(r"\n\s")


class Codes(dict):
    """Numbers for keys, given in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


def cut(text: str) -> list[str]:
    """Keys of the text's pieces.

    A key stands for itself after a space, for itself if it begins with a line end, and for what follows the
    mark if it begins with one.
    """
    if "  " in text or " \n" in text or MARK in text or RUN.search(text):
        return [MARK + x for x in RUNS.findall(text)]
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = MARK + keys[0]
    return keys


def piece(key: str) -> str:
    """The piece of text that a key stands for."""
    return key[1:] if key[:1] == MARK else key if key[:1] == "\n" else " " + key


class PieceEncoder:
    """Encodes texts as the tokenizer at `path` does, without adding special tokens.

    A text is cut before spaces, where neither a byte-level nor a word-level tokenizer joins tokens.
    The ids of each piece are kept until `limit` pieces are known; then only the half that was used most stays.
    """

    def __init__(self, path: str, limit: int = 1_500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.mark = self._ids(MARK)[-1]
        self.space = [x for x in self._ids(" " + MARK) if x != self.mark]
        self.codes = Codes()
        self.ids = np.zeros(0, np.uint32)
        self.begins = self.lengths = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        keep = np.sort(np.argpartition(-self.uses, self.limit // 2)[: self.limit // 2])
        stays = np.zeros(len(self.uses), bool)
        stays[keep] = True
        self.codes = Codes((key, k) for k, key in enumerate(compress(self.codes, stays.tolist())))
        self.ids, self.lengths = self._joined(keep), self.lengths[keep]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.uses = self.uses[keep] // 2  # what was common long ago counts less

    def _learn(self) -> None:
        """Encodes the new pieces, most of them in one string with marks between."""
        first = len(self.begins)
        new = [*islice(self.codes, first, None)]
        plain = [i for i, key in enumerate(new) if MARK not in key or (key[1:2].isalnum() and key.count(MARK) == 1)]
        ids, begins, lengths, total = [self.ids], np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), len(self.ids)
        for at in range(0, len(plain), 5000):
            part = plain[at : at + 5000]
            found = np.array(self._ids("".join([f"{piece(new[i])} {MARK}" for i in part])), np.uint32)
            ends = np.flatnonzero(found == self.mark)
            if len(ends) != len(part):
                raise ValueError("the tokenizer joins text across spaces")
            begins[part] = total + np.concatenate([[0], ends[:-1] + 1])
            lengths[part] = np.diff(ends, prepend=-1) - 1 - len(self.space)
            ids.append(found)
            total += len(found)
        for i in set(range(len(new))).difference(plain):
            ids.append(np.array(self._ids(piece(new[i])), np.uint32))
            begins[i], lengths[i] = total, len(ids[-1])
            total += len(ids[-1])
        self.ids = np.concatenate(ids)
        self.begins, self.lengths = np.concatenate([self.begins, begins]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        if len(self.codes) > self.limit:
            self._forget()
        coded = []
        for text in texts:
            keys = cut(text or "")
            coded.append(np.fromiter(map(self.codes.__getitem__, keys), np.int64, len(keys)))
        if len(self.codes) > len(self.begins):
            self._learn()
        uses = np.bincount(np.concatenate([np.zeros(0, np.int64), *coded]), minlength=len(self.codes)).astype(np.int32)
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        return [self._joined(x) for x in coded]

    def _joined(self, codes: np.ndarray) -> np.ndarray:
        begin, length = self.begins[codes], self.lengths[codes]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(begin - ends + length, length) + np.arange(total)]


def encoder(path: str, limit: int = 1_500_000) -> PieceEncoder:
    """One encoder for each Python process, so that its memory serves all tasks of a job."""
    return kept(("encoder", path, limit), lambda: PieceEncoder(path, limit))
