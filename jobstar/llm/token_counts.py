"""Token counts of whole texts under a byte-level BPE, by merging ragged arrays in step.

All distinct pre-tokens of a block lie one after the other in one array of
symbols. In each round every sequence applies its pair of lowest rank at all
its places at once, left to right; the symbols that survive are counted. That
gives the counts of merging one place at a time because a symbol's own merges
always rank behind the merge that makes it, as they do in a trained merge list.
Only pairs beside a merge are looked up anew, and the arrays are compacted when
half of their places are merged away or belong to finished sequences.

One map over the texts: no shuffle, memory bounded by the block size.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame

from jobstar.llm.blocks import map_texts, ranges
from jobstar.llm.pretokens import NONE, PairTable, split_texts


def read_merges(path: str) -> tuple[dict[str, int], list[tuple[str, str]], list[str]]:
    """Vocabulary, merge list and special tokens of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in told["model"]["merges"]]
    return told["model"]["vocab"], merges, [t["content"] for t in told["added_tokens"]]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class Counter:
    """Counts tokens per text by a merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: list[str]) -> None:
        self.byte = np.array([vocab[c] for c in byte_letters()], np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.made = pairs[:, 2]
        self.pairs = PairTable(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)))
        self.special = special

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols that survive in each piece."""
        counts = np.array([len(p) for p in pieces], np.int64)
        # Each sequence ends with a gap (-1); a place merged away holds -2.
        sizes = counts + 1
        symbols = np.full(sizes.sum(), -1)
        symbols[ranges(np.cumsum(sizes) - sizes, counts)] = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ranks = self._ranks(symbols, np.append(symbols[1:], -1))
        live = 0
        while True:
            if live * 2 <= len(symbols):  # also before the first round
                busy = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes) < NONE
                keep = np.repeat(busy, sizes) & (symbols > -2)
                if not keep.any():
                    return counts
                sizes = np.add.reduceat(keep, np.cumsum(sizes) - sizes, dtype=np.int64)[busy]
                symbols, piece, ranks = symbols[keep], piece[keep], ranks[keep]
                starts, live = np.cumsum(sizes) - sizes, len(symbols)
                before, after = np.arange(-1, live - 1), np.arange(1, live + 1)
                after[-1] = live - 1
                merged = 0
            least = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero((ranks == np.repeat(least, sizes)) & (ranks < NONE))
            if not len(at):
                return counts
            # Places that overlap form runs; every other place of a run merges, from its left end.
            run = np.flatnonzero(np.concatenate([[True], after[at[:-1]] != at[1:]]))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone], ranks[gone] = self.made[ranks[at]], -2, NONE
            after[at] = after[gone]
            before[after[at]] = at
            for first in (before[at], at):  # the pairs that hold a new symbol
                ranks[first] = self._ranks(symbols[first], symbols[after[first]])
            np.subtract.at(counts, piece[at], 1)
            merged += len(at)
            live = sizes[least < NONE].sum() - merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where((left >= 0) & (right >= 0), self.pairs.find(left, right), NONE)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens per text; a special token's string counts as one token."""
        counts = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            own = [text]
            for token in self.special:
                if token in text:
                    own = [x for part in own for x in part.split(token)]
            counts[i] = len(own) - 1
            parts += own
            owner += [i] * len(own)
        pieces, codes, per_part = split_texts(parts)
        if pieces:
            n = self.count_pieces([p.encode("utf-8") for p in pieces])[codes]
            total = np.concatenate([[0], np.cumsum(n)])
            ends = np.cumsum(per_part)
            np.add.at(counts, np.array(owner), total[ends] - total[ends - per_part])
        return counts


def count_tokens(
    docs: DataFrame, path: str, limit: int = 512, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Columns ``keep``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    ``path`` is a byte-level tokenizer's JSON file. A NULL text counts as
    empty: no bytes, no tokens, not over the limit.
    """
    told = read_merges(path)

    def make():
        counter = Counter(*told)

        def compute(texts: list[str]) -> list:
            n = counter.count(texts)
            return [np.array([len(t.encode("utf-8")) for t in texts], np.int64), n, n > limit]

        return compute

    return map_texts(docs, text, make, "n_bytes long, n_tokens long, over_limit boolean", list(keep))
