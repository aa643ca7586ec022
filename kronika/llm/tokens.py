"""Encode text columns with a tokenizer file, remembering repeated pieces.

Byte-level and word-level BPE tokenizers never merge across the start of a run
of white space that follows a visible character. Text can be cut there, each
distinct piece encoded once, and the token ids of a document put together from
those of its pieces. Tokenizers of another kind encode whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np

from kronika.llm.arrays import NOT_SPACE, Texts, hash_spans

# Pieces that one Python worker remembers before it starts anew.
REMEMBERED = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The definition in a ``tokenizers`` JSON file: a few megabytes of text,
    sent to the tasks so that executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def cuts_at_spaces(definition: str) -> bool:
    """Whether tokens never reach over the start of a run of white space."""
    spec = json.loads(definition)

    def steps(part: dict | None, key: str) -> list[dict]:
        return [] if part is None else part.get(key, [part])

    local = {"NFC", "Lowercase", "Replace"}
    for step in steps(spec.get("normalizer"), "normalizers"):
        if step["type"] not in local or step["type"] == "Replace" and step["pattern"] != {"Regex": r"\s+"}:
            return False
    if any(token["lstrip"] or token["rstrip"] or " " in token["content"] for token in spec.get("added_tokens", [])):
        return False
    first = next(iter(steps(spec.get("pre_tokenizer"), "pretokenizers")), {})
    if first.get("type") == "Split":  # only runs without white space are kept
        pattern = first["pattern"].get("Regex", "")
        return first["behavior"] == "Removed" and first["invert"] and pattern.endswith(r"|[^\s\p{L}\p{N}]+")
    return first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]


def piece_borders(texts: Texts) -> np.ndarray:
    """Byte positions where pieces start: each text's start and each white
    space after a visible character. After a character that may itself be
    white space beyond ASCII there is no border."""
    data = texts.data[:-8]
    visible = NOT_SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = visible[:-1] & ~visible[1:]
    cut[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
    wide = (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & np.isin(data[1:-2], (0x80, 0x81, 0x9A))
    cut[3:] &= ~wide
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Token ids of text columns; equal pieces are encoded once per worker."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = cuts_at_spaces(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known pieces, sorted
        self.places = np.zeros(0, np.int32)  # their numbers
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)  # piece i is ids[ends[i]:ends[i + 1]]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        new = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        ends = self.ends[-1] + np.cumsum(lengths)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[-1] : ends[-1]] = np.fromiter((i for ids in new for i in ids), np.uint32, int(lengths.sum()))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, order + len(self.ends) - 1)
        self.ends = np.concatenate([self.ends, ends])

    def _find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Of each piece its number in the memory, and of each row its first piece."""
        import pandas as pd

        if self.pieces:
            starts = piece_borders(texts)
            ends = np.append(starts[1:], texts.offsets[-1])
        else:
            full = np.diff(texts.offsets) > 0
            starts, ends = texts.offsets[:-1][full], texts.offsets[1:][full]
        if len(self.hashes) > REMEMBERED or len(self.ids) > 16 * REMEMBERED or not self.pieces:
            self._forget()
        codes, hashes = pd.factorize(hash_spans(texts.data, starts, ends))
        which = np.full(len(hashes), -1)
        if len(self.hashes):
            near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            which = np.where(self.hashes[near] == hashes, self.places[near], -1)
        missing = np.flatnonzero(which < 0)
        if len(missing):
            at = np.zeros(len(hashes), np.int64)
            at[codes] = np.arange(len(codes))
            whole = texts.data.tobytes()
            spans = zip(starts[at[missing]].tolist(), ends[at[missing]].tolist())
            first = len(self.ends) - 1
            self._learn(hashes[missing], [whole[a:b].decode("utf-8", "replace") for a, b in spans])
            which[missing] = first + np.arange(len(missing))
        return which[codes], np.searchsorted(starts, texts.offsets)

    def counts(self, texts: Texts) -> np.ndarray:
        """Tokens of each row."""
        which, first = self._find(texts)
        total = np.concatenate([[0], np.cumsum(np.diff(self.ends)[which])])
        return total[first[1:]] - total[first[:-1]]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in row order, and where each row's ids start and end."""
        which, first = self._find(texts)
        lengths = np.diff(self.ends)[which]
        total = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.ends[which] - total[:-1], lengths) + np.arange(total[-1])
        return self.ids[at], total[first]


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer; it lives as long as the worker."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]
