"""Token ids of whole texts under a byte-level BPE vocabulary.

Texts are looked up run by run: a run is a space and what follows up to the next space before
a visible character. No token crosses such a border, so a text's ids are those of its runs
side by side, and frequent runs are encoded once per task instead of once per occurrence.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import tiktoken

#: How the vocabulary's own library splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: Runs a task keeps at most, and the longest run worth keeping.
CACHED_RUNS = 400_000
CACHED_LENGTH = 48


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter standing for each byte in the vocabulary file: printable ones are themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary from its JSON file.

    Raises ValueError for another kind of file, or where ids don't follow the merge order.
    """
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    model, letters = held["model"], byte_letters()
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    if (
        model["type"] != "BPE"
        or held["pre_tokenizer"]["type"] != "ByteLevel"
        or any(vocabulary[m.replace(" ", "")] != 256 + i for i, m in enumerate(merges))
    ):
        raise ValueError(f"{path} is no byte-level BPE vocabulary with ids in merge order")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
    )


class RunCache(dict):
    """Maps a run, without its leading space, to ``measure`` of its ids; encodes what it lacks.

    ``known`` fills the cache at first. A full cache keeps what it has: frequent runs come
    early, and rare ones are encoded each time.
    """

    def __init__(self, path: str, measure: Callable[[list[int]], object], known=()):
        super().__init__(known)
        self.encoding = load_encoding(path)
        self.measure = measure
        self.special = tuple(self.encoding.special_tokens_set)

    def __missing__(self, run: str):
        value = self.measure(self.encoding.encode_ordinary(" " + run))
        if len(run) <= CACHED_LENGTH and len(self) < CACHED_RUNS:
            self[run] = value
        return value

    def of(self, text: str) -> list:
        """The measures of a text's runs, in order."""
        if any(s in text for s in self.special):
            return [self.measure(self.encoding.encode(text, allowed_special="all"))]
        first, *rest = (BORDER.split if LOOSE_SPACE.search(text) else str_runs)(text)
        return [self.measure(self.encoding.encode_ordinary(first)), *map(self.__getitem__, rest)]


def str_runs(text: str) -> list[str]:
    return text.split(" ")
