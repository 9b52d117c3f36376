"""Language identification by cross-parsing with suffix automata.

Words of an unknown text are cut, from left to right, into the longest strings that occur in a
language's labelled words. The language that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.texts import WordCache, built_once, free_name, held_out, per_document, with_columns

UNDETERMINED = "und"
# Bits for each language's phrase count when the counts of all languages are summed as one integer.
FIELD = 40


class SuffixAutomaton:
    """Recognises every substring of the words it was built from."""

    def __init__(self, words: list[str]):
        self.next, link, length, last = [{}], [-1], [0], 0
        for c in "\n".join(words):
            if c == "\n":
                last = 0  # no string spans two words
                continue
            last = self._add(c, last, link, length)

    def _add(self, c: str, last: int, link: list[int], length: list[int]) -> int:
        step = self.next
        known = step[last].get(c)
        if known is not None and length[known] == length[last] + 1:
            return known
        state = None
        if known is None:
            state = len(step)
            step.append({})
            link.append(0)
            length.append(length[last] + 1)
        p = last
        while p != -1 and c not in step[p]:
            step[p][c] = state
            p = link[p]
        if p == -1:
            return state
        q = step[p][c]
        if length[q] != length[p] + 1:
            copy = len(step)
            step.append(dict(step[q]))
            link.append(link[q])
            length.append(length[p] + 1)
            link[q] = copy
            while p != -1 and step[p].get(c) == q:
                step[p][c] = copy
                p = link[p]
            q = copy
        if state is None:
            return q
        link[state] = q
        return state

    def phrases(self, word: str) -> int:
        """The number of longest matches that spell the word; an unknown letter is one phrase."""
        step, count, state = self.next, 0, 0
        for c in word:
            after = step[state].get(c)
            if after is None:
                count += state != 0
                after = step[0].get(c)
                if after is None:
                    count += 1
                    after = 0
            state = after
        return count + (state != 0)


def learn(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_documents: int = 400,
) -> dict[str, list[str]]:
    """The labelled texts of each language as their distinct words.

    Every label is learned. The languages share a sample of about ``most_documents`` documents,
    chosen by a hash of their ids, and all words of those count; rows without a label or text
    teach nothing. Without labels the result is empty.
    """
    labelled = docs.select(
        docs[id_col].alias("doc_id"), docs[lang_col].alias("lang"), docs[text_col].alias("text")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    each = max(most_documents / len(counts), 3)
    shares = docs.sparkSession.createDataFrame(
        [(lang, each / n) for lang, n in counts.items()], "lang string, share double"
    )
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    words = (
        labelled.join(F.broadcast(shares), "lang").where(place < F.col("share"))
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word <> ''").distinct()
    )
    vocabulary = {lang: [] for lang in counts}
    for r in words.orderBy("lang", "word").collect():
        vocabulary[r.lang].append(r.word)
    return vocabulary


class Identifier:
    """Counts phrases in every language at once."""

    def __init__(self, vocabulary: dict[str, list[str]]):
        self.languages = sorted(vocabulary)
        self.automata = [SuffixAutomaton(vocabulary[lang]) for lang in self.languages]
        self.words = WordCache(self._word)

    def _word(self, word: str) -> int:
        letters = "".join(filter(str.isalpha, word)).lower()
        packed = len(letters)
        for k, automaton in enumerate(self.automata, 1):
            packed |= automaton.phrases(letters) << (FIELD * k)
        return packed

    def identify(self, text: str) -> tuple[str | None, float]:
        """The language and a score from 0 to 1: how much fewer phrases it needs than the next."""
        total = sum(map(self.words.__getitem__, text.split()))
        mask = (1 << FIELD) - 1
        if not total & mask:
            return UNDETERMINED, 0.0
        if not self.languages:
            return None, 0.0
        phrases = [total >> (FIELD * k) & mask for k in range(1, len(self.languages) + 1)]
        best = min(range(len(phrases)), key=phrases.__getitem__)
        others = phrases[:best] + phrases[best + 1 :]
        return self.languages[best], 1 - phrases[best] / min(others) if others else 1.0


def identify_languages(
    docs: DataFrame, vocabulary: dict[str, list[str]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    Texts without a letter, null ones included, are ``und`` with score 0. Of languages that need
    equally many phrases the first in alphabetical order is given, with score 0. With an empty
    ``vocabulary`` the language of a text with letters is null.
    """
    state = docs.sparkSession.sparkContext.broadcast({"from": vocabulary})

    def make_worker():
        return built_once(state, Identifier).identify

    columns = [("lang_pred", T.StringType()), ("score", T.DoubleType())]
    return per_document(docs, columns, make_worker, id_col, text_col)


def identify_with_own_labels(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict every document's language from the labels of four fifths of the same table.

    The fold comes from the id alone; held_out marks the documents that taught nothing. In a table
    without labels every text with letters gets a null language.
    """
    vocabulary = learn(docs.where(~held_out(docs[id_col])), id_col, text_col, lang_col)
    found = identify_languages(docs, vocabulary, id_col, text_col)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_languages(
    docs: DataFrame,
    wanted: list[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``docs`` with the predicted language in ``lang_col``, learned from the labels there.

    Texts in which no language can be told are dropped, and with ``wanted`` those in any other
    language. A table without labels keeps its null languages and all texts with letters, unless
    ``wanted`` rules them out.
    """
    vocabulary = learn(docs, id_col, text_col, lang_col)
    state = docs.sparkSession.sparkContext.broadcast({"from": vocabulary})

    def make_worker():
        identify = built_once(state, Identifier).identify
        return lambda text: identify(text)[:1]

    found = free_name("lang_pred", docs.columns)
    told = with_columns(docs, [(found, T.StringType())], make_worker, text_col)
    right = F.col(found).isin(wanted) if wanted else F.coalesce(F.col(found) != UNDETERMINED, F.lit(True))
    return told.where(right).select(*[F.col(found).alias(c) if c == lang_col else c for c in docs.columns])
