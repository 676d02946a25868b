"""Byte-level BPE encoding and decoding on length-bucketed, padded numpy matrices.

The distinct pre-tokens of a block are laid out as rows of matrices of similar
width. In each round every row merges its leftmost pair of minimum rank: the
pair's ranks come from a hash table, the merged symbol replaces the pair and
the matrix loses one column; rows with nothing left to merge leave it. A very
long pre-token is folded into a matrix of its own, which keeps the minimum of
each line, so a merge looks at two lines and not at the whole.

The vocabulary is read where the job is planned and sent to the executors,
which need no access to the file. Work is one map over the texts: no shuffle,
memory bounded by the block size.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import DataFrame

from jobstar.llm.blocks import map_texts, ranges
from jobstar.llm.pretokens import NONE, PairTable, split_texts

# Cells of one padded matrix.
MATRIX_CELLS = 1_000_000
# Bytes from which a pre-token is folded, and the width of its lines.
LONG, FOLD = 2048, 256


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class Codec:
    """Encodes texts to token ids and back, by the ranks of ``tokens``."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (left, right, i)
            for i, t in enumerate(tokens)
            for cut in range(1, len(t))
            if (left := self.ids.get(t[:cut])) is not None and (right := self.ids.get(t[cut:])) is not None
        ]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)

    def _merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, symbols and symbol counts of the merged rows, in the order in which they finish."""
        rows = np.arange(len(ids))
        ranks = np.where(ids[:, 1:] >= 0, self.pairs.find(ids[:, :-1], ids[:, 1:]), NONE)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(rows):
            line = np.arange(len(rows))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[line, at] if ranks.shape[1] else np.full(len(rows), NONE)
            if (over := least == NONE).any():
                left = ids[over]
                done.append((rows[over], left[left >= 0], (left >= 0).sum(axis=1)))
                rows, ids, ranks, at, least = rows[~over], ids[~over], ranks[~over], at[~over], least[~over]
                line = np.arange(len(rows))
            if not len(rows):
                break
            ids[line, at] = least
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for first in (at - 1, at):  # the two pairs that hold the new symbol
                ok = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
                a, b = ids[ok, first[ok]], ids[ok, first[ok] + 1]
                ranks[ok, first[ok]] = np.where(b >= 0, self.pairs.find(a, b), NONE)
        return tuple(np.concatenate(x) for x in zip(*done))

    def _merge_folded(self, piece: bytes) -> np.ndarray:
        """Symbols of one long piece after all its merges."""
        ids, n = self.byte[np.frombuffer(piece, np.uint8)], len(piece)
        ranks = np.full(-(-n // FOLD) * FOLD, NONE)
        ranks[: n - 1] = self.pairs.find(ids[:-1], ids[1:])
        lines = ranks.reshape(-1, FOLD)
        lows = lines.min(axis=1)
        symbols, before, after = ids.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))
        while (least := lows[line := int(lows.argmin())]) < NONE:
            at = line * FOLD + int(lines[line].argmin())
            gone = after[at]
            symbols[at], symbols[gone], ranks[gone] = int(least), -1, NONE
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for i in (before[at], at):  # the two pairs that hold the new symbol
                if i >= 0:
                    ranks[i] = self.ids.get(self.tokens[symbols[i]] + self.tokens[symbols[after[i]]], NONE) if after[i] < n else NONE
            for touched in {max(before[at], 0) // FOLD, line, gone // FOLD}:
                lows[touched] = lines[touched].min()
        merged = np.array(symbols, np.int32)
        return merged[merged >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in turn, and their number per piece."""
        # A piece that is itself a token takes no merging.
        whole = np.array([self.ids.get(p, -1) for p in pieces], np.int64)
        counts, parts, order = np.ones(len(pieces), np.int64), [whole[whole >= 0]], [np.flatnonzero(whole >= 0)]
        todo = np.flatnonzero(whole < 0)
        lengths = np.array([len(pieces[i]) for i in todo], np.int64)
        todo = todo[np.argsort(lengths, kind="stable")]
        lengths.sort()
        start = 0
        while start < len(todo):
            # A bucket ends where rows get over a quarter longer, or where the matrix is full.
            end = int(np.searchsorted(lengths, lengths[start] * 5 // 4 + 1, "right"))
            end = max(start + 1, min(end, start + MATRIX_CELLS // int(lengths[end - 1])))
            if lengths[start] >= LONG:
                ids, end = self._merge_folded(pieces[todo[start]]), start + 1
                counts[todo[start]] = len(ids)
                parts.append(ids)
                order.append(todo[start:end])
                start = end
                continue
            some, width = todo[start:end], int(lengths[end - 1])
            data = np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)
            matrix = np.full((len(some), width), -1, np.int32)
            matrix[np.arange(width) < lengths[start:end, None]] = self.byte[data]
            rows, ids, n = self._merge(matrix)
            counts[some[rows]] = n
            parts.append(ids)
            order.append(some[rows])
            start = end
        flat, order = np.concatenate(parts), np.concatenate(order)
        n = counts[order]
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(n) - n
        return flat[ranges(starts, counts)], counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in turn, and their number per text."""
        pieces, codes, per_text = split_texts(texts)
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        ids, counts = self.encode_pieces([p.encode("utf-8") for p in pieces])
        starts = np.cumsum(counts) - counts
        n = counts[codes]
        total = np.concatenate([[0], np.cumsum(n)])
        ends = np.cumsum(per_text)
        return ids[ranges(starts[codes], n)], total[ends] - total[ends - per_text]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, tokens: list[bytes], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, the whole text's ``token_ids`` and whether they decode to the text again (``intact``).

    A NULL or empty text has no ids.
    """

    def make():
        codec = Codec(tokens)

        def compute(texts: list[str]) -> list:
            ids, counts = codec.encode(texts)
            own = [ids[e - n : e].astype(np.int32) for e, n in zip(np.cumsum(counts), counts)]
            return [own, [codec.decode(i.tolist()) == t.encode("utf-8") for i, t in zip(own, texts)]]

        return compute

    return map_texts(docs, text, make, "token_ids array<int>, intact boolean", list(keep))


def round_trip(docs: DataFrame, tokens: list[bytes], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes), which equals the digest of the
    text where the round trip is exact. A NULL text counts as empty.
    """

    def make():
        codec, digits = Codec(tokens), [str(i) for i in range(len(tokens))]
        sha = lambda data: hashlib.sha256(data).hexdigest()

        def compute(texts: list[str]) -> list:
            ids, counts = codec.encode(texts)
            ids, shas, decoded, at = ids.tolist(), [], [], 0
            for n in counts.tolist():
                own = ids[at : at + n]
                at += n
                shas.append(sha(",".join(map(digits.__getitem__, own)).encode()))
                decoded.append(sha(codec.decode(own)))
            return [counts, shas, decoded]

        return compute

    return map_texts(docs, text, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", list(keep))
