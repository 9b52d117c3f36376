"""Unigram models over a subword vocabulary: all ways to cut a word into pieces, weighed together.

A word's lattice has a node between every two characters and an edge for every piece. The forward
recursion adds up, in log space, the probabilities of all paths; many words go through it
together, one node position at a time. The pieces come from an existing vocabulary, and their
probabilities from the corpus by expectation-maximisation over its distinct words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressionist.llm.bpe import BYTE_PIECE, SPACE
from impressionist.llm.texts import built_once

# Bytes of characters that the vocabulary lacks are written as private characters from here on.
FIRST_BYTE = 0x10FF00
# Added to the expected count of every piece.
PRIOR = 0.1
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORDS_TOGETHER = 10_000


def spelled_pieces(pieces: list[tuple[str, float, bool]]) -> list[str]:
    """The usable pieces of a vocabulary and its bytes, as texts that ``speller`` writes."""
    found = []
    for piece, _, usable in pieces:
        byte = BYTE_PIECE.fullmatch(piece)
        if usable or byte:
            found.append(chr(FIRST_BYTE + int(byte[1], 16)) if byte else piece)
    return found


def speller(pieces: list[str]) -> Callable[[str], str]:
    """Writes a text with the characters of the pieces, and any other character as its bytes."""
    letters = "".join(p for p in pieces if len(p) == 1 and ord(p) < FIRST_BYTE)
    unknown = re.compile(f"[^{re.escape(letters)}]")
    spell = lambda m: "".join(chr(FIRST_BYTE + b) for b in m[0].encode("utf-8"))
    return lambda text: unknown.sub(spell, text)


def first_guess(pieces: list[str]) -> np.ndarray:
    """Log-probabilities by Zipf's law in the order of the vocabulary, to start from."""
    share = 1 / np.arange(1.0, len(pieces) + 1)
    return np.log(share / share.sum())


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes.astype(np.uint64) + np.uint64(1)) * FACTOR
    return codes ^ (codes >> np.uint64(29))


class Lattice:
    """The pieces of a vocabulary with their log-probabilities."""

    def __init__(self, model: tuple[list[str], np.ndarray]):
        pieces, self.scores = model
        self.size = len(pieces)
        lengths = np.array([len(p) for p in pieces], np.int64)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        at, hashes, keys, ids = np.cumsum(lengths) - lengths, np.zeros(len(pieces), np.uint64), [], []
        rows = np.arange(len(pieces))
        for k in range(int(lengths.max(initial=0))):
            rows = rows[lengths[rows] > k]
            hashes[rows] = hashes[rows] * FACTOR + _mixed(codes[at[rows] + k])
            keys.append(hashes[rows])
            ids.append(np.where(lengths[rows] == k + 1, rows, -1))
        # Every beginning of a piece by its hash; whole pieces have their number.
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        order = np.lexsort((-ids, keys))
        first = np.append(True, np.diff(keys[order]) != 0) if len(keys) else order
        self.keys, self.ids = keys[order][first], ids[order][first]

    def _edges(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every piece in the text; ``room`` is what is left of each word."""
        active, hashes, k, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0, []
        mixed = _mixed(codes)
        while len(active):
            hashes = hashes * FACTOR + mixed[active + k]
            place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            known = self.keys[place] == hashes
            active, hashes, ids = active[known], hashes[known], self.ids[place[known]]
            k += 1
            whole = ids >= 0
            found.append((active[whole], np.full(whole.sum(), k), ids[whole]))
            longer = room[active] > k
            active, hashes = active[longer], hashes[longer]
        return tuple(np.concatenate(x) for x in zip(*found))

    def forward(self, words: list[str], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each spelled word over all its segmentations.

        With ``counts``, how often each word occurs, also how often each piece is expected.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), lengths)
        begin = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - begin[owner]
        start, length, piece = self._edges(codes, lengths[owner] - place)
        # Word w has the nodes begin[w] + w and following, one more than its characters.
        end_place = place[start] + length
        source, target = start + owner[start], start + owner[start] + length
        order = np.lexsort((target, end_place))
        source, target, piece, end_place = source[order], target[order], piece[order], end_place[order]
        heads = np.flatnonzero(np.append(True, np.diff(target) != 0)) if len(target) else np.empty(0, np.int64)
        layers = np.searchsorted(end_place[heads], np.arange(1, lengths.max(initial=0) + 2))
        alpha = np.zeros(len(codes) + len(words))
        weight = self.scores[piece]
        edges = np.append(heads, len(target))
        for a, b in zip(layers[:-1], layers[1:]):
            low, high = edges[a], edges[b]
            inner, sizes = heads[a:b] - low, np.diff(edges[a : b + 1])
            value = weight[low:high] + alpha[source[low:high]]
            best = np.maximum.reduceat(value, inner)
            total = best + np.log(np.add.reduceat(np.exp(value - np.repeat(best, sizes)), inner))
            alpha[target[heads[a:b]]] = total
            weight[low:high] = value - np.repeat(total, sizes)
        last = begin + np.arange(len(words)) + lengths
        if counts is None:
            return alpha[last], None
        # Going back, each node hands its occurrences to the edges that lead to it.
        passed = np.zeros(len(alpha))
        passed[last] = counts
        share = np.exp(weight)
        for a, b in zip(layers[-2::-1], layers[:0:-1]):
            low, high = edges[a], edges[b]
            share[low:high] *= passed[target[low:high]]
            np.add.at(passed, source[low:high], share[low:high])
        return alpha[last], np.bincount(piece, share, self.size)


def _expected_counts(words: DataFrame, model: tuple[list[str], np.ndarray]) -> np.ndarray:
    """How often each piece is expected in ``words`` (word, n), with the probabilities of ``model``."""
    state = words.sparkSession.sparkContext.broadcast({"from": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = built_once(state, Lattice), 0
        for batch in batches:
            if batch.num_rows:
                total = total + lattice.forward(batch.column(0).to_pylist(), batch.column(1).to_numpy())[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(np.atleast_1d(total)[used])], ["piece", "n"])

    found = words.select("word", F.col("n").cast("double")).mapInArrow(run, "piece bigint, n double")
    counts = np.zeros(len(model[0]))
    for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # at most the vocabulary
        counts[row.piece] = row.n
    return counts


def fit(words: DataFrame, pieces: list[str], rounds: int = 4) -> np.ndarray:
    """Log-probabilities of the pieces, from the distinct spelled words of a corpus (word, n).

    Every word counts in each of the ``rounds``. Without words the first guess stays.
    """
    scores = first_guess(pieces)
    for _ in range(rounds):
        counts = _expected_counts(words, (pieces, scores))
        if not counts.any():
            break
        counts += PRIOR
        scores = np.log(counts / counts.sum())
    return scores
