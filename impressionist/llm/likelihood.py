"""Document probabilities under a subword lattice, and under plain word counts for comparison.

A word's lattice holds all its segmentations into the pieces of a vocabulary, and the whole word as
one more edge, weighed by how often the corpus has it. Summed over all paths this gives every text
a probability, new words included.

Words are counted over the whole corpus. Common words, each with a fixed share of all words, are
few by definition and go to every task; a document's other words meet their counts in a join
whose keys are all rare. So nothing is cut off, and no key is hot.
"""

from __future__ import annotations

from collections import Counter
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.bpe import SPACE
from impressionist.llm.lattice import Lattice, fit, speller
from impressionist.llm.texts import built_once, map_rows, not_null
from impressionist.sources.storage import cut_lineage

# A word is common if it makes up this share of all words, so there are at most 300,000.
COMMON = 1 / 300_000
# Distinct words that a task gathers before it passes their counts on.
WORDS_AT_ONCE = 200_000


def _rows(docs: DataFrame, learn: Column, id_col: str, text_col: str) -> DataFrame:
    text = not_null(docs[text_col])
    return docs.select(
        docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.coalesce(learn, F.lit(False)).alias("learn"), text.cast("binary").alias("text"),
    )


def _word_counts(rows: DataFrame) -> DataFrame:
    """word, n_all and n, its occurrences in the documents to learn from."""

    def run(batches):
        def output():
            words = list(everywhere)
            arrays = [pa.array(words, pa.binary()).cast(pa.string())]
            arrays += [pa.array([c[w] for w in words], pa.int64()) for c in (everywhere, learned)]
            return pa.RecordBatch.from_arrays(arrays, ["word", "n_all", "n"])

        everywhere, learned = Counter(), Counter()
        for batch in batches:
            for learn, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().lower().split()
                everywhere.update(words)
                if learn:
                    learned.update(words)
                if len(everywhere) >= WORDS_AT_ONCE:
                    yield output()
                    everywhere, learned = Counter(), Counter()
        yield output()

    parts = rows.select("learn", "text").mapInArrow(run, "word string, n_all bigint, n bigint")
    return parts.groupBy("word").agg(F.sum("n_all").alias("n_all"), F.sum("n").alias("n"))


def _word_scores(words: DataFrame, model: tuple, spelling: list[str], total: int, kinds: int) -> DataFrame:
    """``words`` with the log10 probability of each, over all its segmentations and as a whole.

    Pieces get as much weight as there are different words: so often a word was new.
    """
    state = words.sparkSession.sparkContext.broadcast({"from": model})

    def run(batches):
        lattice, spell = built_once(state, Lattice), speller(spelling)
        for batch in batches:
            if batch.num_rows:
                cut = lattice.forward([SPACE + spell(w) for w in batch.column(0).to_pylist()])[0]
                whole = np.log(np.maximum(batch.column(2).to_numpy(), 1e-300))
                found = (np.logaddexp(whole, cut + log(kinds + 1)) - log(total + kinds + 1)) / log(10)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "score"])

    return words.mapInArrow(run, "word string, n_all bigint, n bigint, score double")


def score_documents(
    docs: DataFrame,
    pieces: list[str],
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 4,
) -> DataFrame:
    """The log10 probability of every document, learned from the rows where ``learn`` holds.

    ``pieces`` come from ``lattice.spelled_pieces``. Texts are read with A-Z in lower case, as
    words between white space and one end. Returns doc_id, n_tokens, n_known (tokens that occur
    in the learned texts), train_tokens, base_score (a unigram model of whole words with 0.1
    added to every count) and score (the subword lattice). Null texts are empty: just an end. If
    nothing is learned, all tokens are unknown and pieces keep their first guess.
    """
    pieces = [p for p in pieces if p == p.encode().lower().decode()]
    spelling = [p for p in pieces if p != SPACE]
    rows = _rows(docs, learn, id_col, text_col)
    words = cut_lineage(_word_counts(rows))
    ends = rows.where("learn").count()
    total, kinds, n_all = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n_all"), F.lit(0))
    ).first()
    scores = fit(_spelled(words.where("n > 0"), spelling), pieces, rounds)
    words = cut_lineage(_word_scores(words, (pieces, scores), spelling, total, kinds))
    total, kinds = total + ends, kinds + (ends > 0)
    stop = (ends + 0.1) / (total + 0.2)
    common = words.where(F.col("n_all") >= COMMON * n_all)
    base = lambda n: log10((n + 0.1) / (total + 0.1 * (kinds + 1)))
    table = {r.word.encode(): (r.n > 0, base(r.n), r.score) for r in common.collect()}
    state = docs.sparkSession.sparkContext.broadcast(table)
    end, further = (int(ends > 0), base(ends), log10(stop)), log10(1 - stop)

    def make_worker():
        table, turn = state.value, 0

        def look_up(text: bytes):
            nonlocal turn
            found, known, plain, score = Counter(text.lower().split()), *end
            tokens = 1
            for word, n in found.items():
                tokens += n
                score += n * further
                value = table.get(word)
                if value is None:
                    yield word.decode(), n, 0, 0, 0.0, 0.0, 0
                else:
                    known += n * value[0]
                    plain += n * value[1]
                    score += n * value[2]
            # No word holds a space: this row joins nothing, and the number spreads such rows.
            turn += 1
            yield f" {turn}", 0, tokens, known, plain, score, 1

        return look_up

    columns = [("word", T.StringType())] + [(c, T.LongType()) for c in ("times", "tokens", "known")]
    columns += [("plain", T.DoubleType()), ("lattice", T.DoubleType()), ("copies", T.LongType())]
    found = map_rows(rows.select("doc_id", "text_hash", "text"), columns, make_worker)
    rare = words.where(F.col("n_all") < COMMON * n_all).select("word", "n", "score")
    base_of = F.log10((F.col("n") + 0.1) / (total + 0.1 * (kinds + 1)))
    sums = found.join(rare, "word", "left").groupBy("doc_id", "text_hash").agg(
        F.sum("copies").alias("copies"),
        F.sum("tokens").alias("tokens"),
        F.sum(F.col("known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("plain") + F.coalesce(F.col("times") * base_of, F.lit(0.0))).alias("plain"),
        F.sum(F.col("lattice") + F.coalesce(F.col("times") * F.col("score"), F.lit(0.0))).alias("lattice"),
    )
    # Rows with the same id and text were summed together; each gets its part again.
    each = sums.withColumn("copy", F.explode(F.expr("array_repeat(0, int(copies))")))
    return each.select(
        "doc_id",
        F.expr("tokens div copies").alias("n_tokens"),
        F.expr("known div copies").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("plain") / F.col("copies")).alias("base_score"),
        (F.col("lattice") / F.col("copies")).alias("score"),
    )


def _spelled(words: DataFrame, spelling: list[str]) -> DataFrame:
    """The words as the lattice reads them."""

    def run(batches):
        spell = speller(spelling)
        for batch in batches:
            found = [SPACE + spell(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), batch.column(1)], ["word", "n"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint")
