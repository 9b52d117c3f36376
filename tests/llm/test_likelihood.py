"""Subword lattices and document probabilities against plain Python."""

import os
import random
from collections import Counter
from math import exp, log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from impressionist.llm import bpe, lattice, likelihood


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return lattice.spelled_pieces(bpe.read_pieces(file.read()))


def all_paths(word, scores):
    """Each segmentation as its pieces, with its probability."""
    if not word:
        return [((), 1.0)]
    return [
        ((word[:k], *rest), exp(scores[word[:k]]) * p)
        for k in range(1, len(word) + 1) if word[:k] in scores for rest, p in all_paths(word[k:], scores)
    ]


def test_forward_and_expected_counts_equal_all_segmentations(pieces):
    model = lattice.Lattice((pieces, lattice.first_guess(pieces)))
    scores, spell = dict(zip(pieces, model.scores)), lattice.speller(pieces)
    words = [spell(w) for w in ("▁the", "▁thinking", "▁ë😀x", "▁", "a", "▁an", "▁\x00")]
    times = np.array([1.0, 3, 2, 1, 1, 5, 1])
    found, counts = model.forward(words, times)
    want = Counter()
    for word, n, value in zip(words, times, found):
        paths = all_paths(word, scores)
        total = sum(p for _, p in paths)
        assert value == pytest.approx(log(total), rel=1e-12)
        for path, p in paths:
            for piece in path:
                want[piece] += n * p / total
    assert counts == pytest.approx(np.array([want[p] for p in pieces]))


def test_rounds_raise_the_likelihood(spark, pieces):
    rng = random.Random(4)
    words = Counter("▁" + "".join(rng.choices(["tik", "o", "sare", "no"], k=3)) for _ in range(500))  # made-up language
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    values = []
    for rounds in (0, 1, 3):
        scores = lattice.fit(rows, pieces, rounds)
        values.append(np.dot(lattice.Lattice((pieces, scores)).forward(list(words))[0], list(words.values())))
    assert values[0] < values[1] < values[2]


@pytest.mark.parametrize("common", [likelihood.COMMON, 0.05])
def test_document_scores_equal_plain_python(spark, pieces, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)
    texts = [None, "", "The cat", "the\x0bCAT ▁sat", "a b É 😀", "new words only here", "the " * 3000, "the cat", "word" * 200]
    data = [(i, t, i in (2, 3, 4, 6, 7), "x") for i, t in enumerate(texts)] + [(2, "The cat", True, "x"), (None, "the", None, "x")]
    docs = spark.createDataFrame(data, "doc_id long, text string, learned boolean, word string").repartition(3)
    found = likelihood.score_documents(docs, pieces, docs["learned"]).collect()
    split = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + [None]
    counts = Counter(w for _, t, learned, _ in data if learned for w in split(t))
    total = sum(counts.values())
    base = lambda w: log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    want = sorted(((i, len(split(t)), sum(counts[w] > 0 for w in split(t)), total, sum(map(base, split(t)))) for i, t, *_ in data), key=repr)
    got = sorted((tuple(r) for r in found), key=repr)
    assert [r[:4] for r in got] == [w[:4] for w in want]
    assert [r[4] for r in got] == pytest.approx([w[4] for w in want])
    by_id = {r.doc_id: r.score for r in found}
    assert all(r.score < 0 for r in found) and by_id[0] == by_id[1] > by_id[7] > by_id[5]
    assert by_id[2] == pytest.approx(by_id[7])


def test_nothing_to_learn_from(spark, pieces):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = likelihood.score_documents(docs, pieces, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
    assert likelihood.score_documents(docs.limit(0), pieces, F.lit(True)).count() == 0
