"""Toxic passages as maximum-scoring segments of word log-odds.

Words score by their log-odds between toxic and other documents, with a Dirichlet prior in
proportion to their overall counts. The text's best segments are its toxic passages. Chance
alone gives long texts higher best scores, following an extreme-value law; fitted on clean
documents, it turns the best score into a significance, and labels turn that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.texts import WordCache, about, built_once, held_out, per_document
from impressionist.sources.storage import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
# Every word costs this much, so that neutral text ends a passage.
DRIFT = 0.1
PASSAGES = T.ArrayType(T.StructType().add("start", "long").add("end", "long").add("score", "double"))


def learn_words(labelled: DataFrame, least_z: float = 4.0) -> dict[str, float]:
    """Log-odds of the words that mark one class, from rows of text and toxic.

    A word counts once per document. The prior weighs as much as the toxic documents. Words whose
    log-odds lie within ``least_z`` standard errors of zero are neutral and left out.
    """
    words = labelled.select(
        "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    ).where("word <> ''")
    counts = words.groupBy("word").agg(
        F.sum(F.col("toxic")).alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    total = counts.agg(F.sum("t"), F.sum("c")).first()
    if not total[0] or not total[1]:
        return {}
    t, c = (float(x) for x in total)
    share = (F.col("t") + F.col("c")) * (t / (t + c))
    odds = lambda n, size: F.log((n + share) / (size + t - n - share))
    scored = counts.where("t + c >= 3").select(
        "word",
        (odds(F.col("t"), t) - odds(F.col("c"), c)).alias("odds"),
        F.sqrt(1 / (F.col("t") + share) + 1 / (F.col("c") + share)).alias("error"),
    )
    z = F.abs(F.col("odds") / F.col("error"))
    rows = scored.where(z >= least_z).collect()
    return {r.word: r.odds for r in rows}


def segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring segments (start, end, score) of at least ``least``.

    One pass over the positive runs; a segment absorbs earlier ones when that raises its score.
    """
    stack, total = [], 0.0  # each: start, end, sum before it, sum up to its end
    for i, s in enumerate(scores.tolist()):
        before, total = total, total + s
        if s <= 0:
            continue
        start = (i, before)
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= start[1]:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                stack.append((start[0], i + 1, start[1], total))
                break
            start = (stack[k][0], stack[k][2])
            del stack[k:]
    return [(a, b, high - low) for a, b, low, high in stack if high - low >= least]


class Scorer:
    """Scores texts with learned words, and with a calibration once that is known."""

    def __init__(self, model: dict):
        words, self.fit = model["words"], model.get("fit")
        value = lambda word: max((words.get(w, 0.0) for w in WORD.findall(word.lower())), default=0.0)
        self.values = WordCache(lambda word: value(word) - DRIFT)

    def scores(self, text: str) -> np.ndarray:
        return np.array([self.values[w] for w in text.split()], np.float64)

    def best(self, text: str) -> tuple[float, int]:
        """The best segment's score and the number of words."""
        scores = self.scores(text)
        if not len(scores):
            return 0.0, 0
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        return float(np.max(sums - np.minimum.accumulate(sums))), len(scores)

    def judge(self, text: str) -> tuple[float, int, list[tuple[int, int, float]]]:
        """Probability of a toxic text, the prediction, and the significant passages."""
        best, n = self.best(text)
        score = probability(self.fit, best, n)
        passages = []
        if score >= 0.5:
            # The least score that would make the whole text toxic if it were the best.
            found = segments(self.scores(text), least_score(self.fit, n))
            words = [m.span() for m in re.finditer(r"\S+", text)]
            passages = [(words[a][0], words[b - 1][1], value) for a, b, value in found]
        return score, int(score >= 0.5), passages


def _surprise(fit: dict, best, n):
    """How far the best score lies above what a clean text of ``n`` words reaches by chance."""
    return (best - fit["mode"] - fit["growth"] * np.log(np.maximum(n, 1))) / fit["scale"]


def probability(fit: dict, best: float, n: int) -> float:
    x = fit["slope"] * (float(_surprise(fit, best, n)) - fit["middle"])
    return 1 / (1 + exp(-max(-500.0, min(500.0, x))))


def least_score(fit: dict, n: int) -> float:
    return fit["mode"] + fit["growth"] * log(max(n, 1)) + fit["scale"] * fit["middle"]


def calibrate(best: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> dict:
    """Fit the extreme-value law on clean texts, then the probability on all labels.

    The law is a Gumbel distribution whose mode grows with the logarithm of the length; its
    parameters come from least squares and the residuals' spread.
    """
    clean = toxic == 0
    logs = np.log(np.maximum(n, 1.0))
    design = np.column_stack([np.ones(clean.sum()), logs[clean]])
    (level, growth), *_ = np.linalg.lstsq(design, best[clean], rcond=None)
    spread = float(np.std(best[clean] - design @ [level, growth]))
    scale = max(spread * 6**0.5 / np.pi, 0.1)
    fit = {"mode": float(level) - 0.5772 * scale, "growth": float(growth), "scale": float(scale)}
    x = _surprise(fit, best, n)
    spread_x = max(float(x.std()), 1e-6)
    z, w = (x - x.mean()) / spread_x, np.array([0.0, 1.0])
    for _ in range(50):  # Newton steps for a logistic curve, slightly ridged
        p = 1 / (1 + np.exp(-np.clip(w[0] + w[1] * z, -30, 30)))
        rows = np.column_stack([np.ones_like(z), z])
        gradient = rows.T @ (toxic - p) - 0.01 * w
        w = w + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), gradient)
    slope = max(float(w[1]), 1e-3)
    return fit | {"slope": slope / spread_x, "middle": float(x.mean() - w[0] / slope * spread_x)}


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 30_000
) -> dict:
    """Fit a model on about ``most`` labelled documents; ``labels`` holds doc_id and toxic.

    Only the sample's labels are broadcast, and its texts are written once for the passes of the
    fit. Without labels of both classes no document counts as toxic.
    """
    marks = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    marks = about(marks, "doc_id", most)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    rows = rows.where("text IS NOT NULL").join(F.broadcast(marks), "doc_id").select("toxic", "text")
    rows = cut_lineage(rows)
    words = learn_words(rows)
    work = _method(rows, {"words": words}, "best")
    # Three numbers a document of the sample reach the driver; the label stands in for the id.
    table = per_document(rows, [("best", T.DoubleType()), ("n", T.LongType())], work, id_col="toxic").toPandas()
    toxic = table["doc_id"].to_numpy(float)
    if 0 < toxic.sum() < len(toxic):
        fit = calibrate(table["best"].to_numpy(float), table["n"].to_numpy(float), toxic)
    else:  # one class only: no passage can be told from chance
        fit = {"mode": 0.0, "growth": 0.0, "scale": 1.0, "slope": 1.0, "middle": 5.0}
    return {"words": words, "fit": fit}


def _method(docs: DataFrame, model: dict, name: str) -> Callable[[], Callable]:
    """Makes the scorer's method of that name in a worker."""
    state = docs.sparkSession.sparkContext.broadcast({"from": model})
    return lambda: getattr(built_once(state, Scorer), name)


def score_documents(
    docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.5) and the toxic passages.

    A passage has its start and end in the text, in code points with the end exclusive, and its
    score. Null and empty texts have no passage and get the lowest score of their length.
    """
    columns = [("score", T.DoubleType()), ("predicted", T.IntegerType()), ("passages", PASSAGES)]
    return per_document(docs, columns, _method(docs, model, "judge"), id_col, text_col)


def score_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learned from the labels outside the held-out fifth."""
    model = learn(docs, labels.where(~held_out(labels["doc_id"])))
    found = score_documents(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")
