"""Token counts under a unigram vocabulary, by dynamic programming on a trie.

The pieces' probabilities are estimated from the distinct pre-tokens of the whole corpus. To count
tokens, pre-tokens are put into a trie. The best segmentation of a prefix doesn't depend on what
follows, so each trie node is scored once for all pre-tokens that share it.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.bpe import SPACE, read_pieces
from impressionist.llm.lattice import fit, speller, spelled_pieces
from impressionist.llm.texts import LONGEST_CACHED_WORD, WordCache, built_once, not_null, per_document
from impressionist.sources.storage import cut_lineage

# Distinct pre-tokens whose counts a worker remembers, about 150 bytes each.
MOST_WORDS = 1_000_000
# Distinct pre-tokens that a task gathers before it passes their counts on.
WORDS_AT_ONCE = 200_000
LOWEST = float("-inf")


def make_splitter(pieces: Iterable[str]) -> Callable[[str], list[str]]:
    """A function that cuts a text into pre-tokens, which together spell all of it.

    As in the vocabulary, spaces are written as ``SPACE`` and one is put before the text. Cuts are
    made where no piece reaches across: before spaces, and around line breaks and tabs unless
    pieces hold them.
    """
    alone = "".join(c for c in "\n\t" if not any(c in piece for piece in pieces))
    pattern = f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")
    find = re.compile(pattern).findall
    return lambda text: find(SPACE + text.replace(" ", SPACE)) if text else []


class PieceEndings:
    """Aho-Corasick automaton: which pieces end at each character of a word."""

    def __init__(self, scores: dict[str, float]):
        self.next, self.fail, self.pieces = [{}], [0], [()]
        for piece, score in scores.items():
            state = 0
            for char in piece:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.fail.append(0)
                    self.pieces.append(())
                state = self.next[state][char]
            self.pieces[state] = ((len(piece), score),)
        level = list(self.next[0].values())
        while level:
            deeper = []
            for state in level:
                self.pieces[state] += self.pieces[self.fail[state]]
                for char, child in self.next[state].items():
                    self.fail[child] = self.after(self.fail[state], char)
                    deeper.append(child)
            level = deeper

    def after(self, state: int, char: str) -> int:
        """The state that follows; ``pieces`` holds the length and score of what ends there."""
        while state and char not in self.next[state]:
            state = self.fail[state]
        return self.next[state].get(char, 0)


class TokenTrie:
    """Counts tokens of spelled pre-tokens; forward scores live at the trie's nodes.

    A node holds the best score of its prefix, minus its number of tokens and the automaton's state.
    All nodes are in one table by their prefix, since millions of linked ones would keep Python's
    garbage collector busy.
    """

    ROOT = (0.0, 0, 0)

    def __init__(self, scores: dict[str, float], most_nodes: int = 400_000):
        self.endings = PieceEndings(scores)
        self.reach = max(map(len, scores), default=1)
        self.most_nodes = most_nodes
        self.nodes: dict[str, tuple[float, int, int]] = {}
        self.counts = WordCache(self.count, MOST_WORDS)

    def count(self, word: str) -> int:
        """The number of tokens in the most probable segmentation, the shortest one at ties."""
        if len(self.nodes) > self.most_nodes:
            self.nodes.clear()
        nodes, following, fail, pieces = self.nodes, self.endings.next, self.endings.fail, self.endings.pieces
        keep = len(word) <= LONGEST_CACHED_WORD
        node = self.ROOT
        # The path needs to reach back only as far as the longest piece.
        path = [node] if keep else deque([node], self.reach)
        for end, char in enumerate(word, 1):
            prefix = word[:end] if keep else None
            known = nodes.get(prefix)
            if known is None:
                state = node[2]
                after = following[state].get(char)
                while after is None and state:
                    state = fail[state]
                    after = following[state].get(char)
                state, top, fewest = after or 0, LOWEST, 0
                for length, score in pieces[state]:
                    before = path[-length]
                    score += before[0]
                    if score > top or (score == top and before[1] - 1 > fewest):
                        top, fewest = score, before[1] - 1
                known = (top, fewest, state)
                if keep:
                    nodes[prefix] = known
            node = known
            path.append(node)
        return -node[1]


def pre_token_counts(docs: DataFrame, pieces: list[str], text_col: str = "text") -> DataFrame:
    """The distinct spelled pre-tokens of all texts (word) and how often each occurs (n)."""

    def run(batches):
        def output():
            spell = speller(pieces)
            words = [pa.array([spell(w) for w in found], pa.string()), pa.array(found.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(words, ["word", "n"])

        split, found = make_splitter(pieces), Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(split(text.as_py()))
                if len(found) >= WORDS_AT_ONCE:
                    yield output()
                    found = Counter()
        yield output()

    parts = docs.select(not_null(docs[text_col])).mapInArrow(run, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def estimate_scores(docs: DataFrame, model_file: str, text_col: str = "text", rounds: int = 2) -> dict[str, float]:
    """Log-probability of each piece of the vocabulary in the texts of ``docs``."""
    with open(model_file, "rb") as file:
        pieces = spelled_pieces(read_pieces(file.read()))
    words = cut_lineage(pre_token_counts(docs, pieces, text_col))
    return dict(zip(pieces, fit(words, pieces, rounds).tolist()))


def count_tokens(
    docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_tokens and n_words of every document; null and empty texts have none.

    ``scores`` come from ``estimate_scores``. Tokens cover the whole text, white space included, and a
    character that the vocabulary lacks takes one for each byte; words are the stretches between
    white space.
    """
    state = docs.sparkSession.sparkContext.broadcast({"from": scores})

    def make_worker():
        trie, pieces = built_once(state, TokenTrie), list(state.value["from"])
        spell, split = speller(pieces), make_splitter(pieces)
        counts = trie.counts
        counts.function = lambda word: trie.count(spell(word))

        def count(text: str):
            return sum([counts[word] for word in split(text)]), len(text.split())

        return count

    columns = [("n_tokens", T.LongType()), ("n_words", T.LongType())]
    return per_document(docs, columns, make_worker, id_col, text_col)
