"""Finds benchmark items in documents, with other numbers, names or units filled in as well.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of five
template words are joined by hash. What fills the slots must agree: along one copy of an item,
the same original value always stands for the same value in the document. A capitalised word that
starts a sentence may be a name or not, so its windows are hashed both ways. All capitalised words
of an item are, so that copies in lower case, capitals or title case are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.texts import WordCache, drop_documents, rows_per_document
from impressionist.sources.storage import cut_lineage

WINDOW = 5
# Windows whose bit is not set here are in no item. The table's size is fixed, whatever the
# number of items; a fuller table only lets more windows through to the join.
SKETCH_BITS = 1 << 23
# Words hashed at a time, so that memory doesn't grow with the length of a text.
BLOCK = 100_000

NUMBER = re.compile(r"[+-]?\d+(?:[.,:/]\d+)*")
UNITS = frozenset(
    "% $ € £ mm cm m km g kg mg t l ml s ms min h hr hrs kb mb gb w kw v hz mph kmh "
    "inch inches foot feet yard yards mile miles ounce ounces pound pounds gram grams liter liters "
    "meter meters metre metres second seconds minute minutes hour hours day days week weeks month "
    "months year years dollar dollars euro euros cent cents degree degrees percent".split()
)
# Words that often start a sentence and are no names, wherever they stand.
ORDINARY = frozenset(
    "what which who whom whose when where why how if the this that these those there then he she it we you they "
    "his her its our your their in on at of for from to with by as and or but so is are was were do does did has "
    "have had not no all each every some any one two after before while during".split()
)
EDGE = re.compile(r"^[^\w%$€£+-]+|[^\w%$€£]+$")


# What a word is, in the low bits of its code; the rest is a hash of its lower case.
KIND, DIGITS, UNIT, NOTHING, CAPITAL, ENDS = 3, 1, 2, 3, 4, 8
FLAGS = np.uint64(15)


def _bare(raw: str) -> str:
    return EDGE.sub("", raw)


def make_coder() -> Callable[[str], int]:
    """Gives a word's hash, its kind, whether it may be a name, and whether a sentence ends after it.

    A single character, such as a list mark, ends one too.
    """
    from xxhash import xxh3_64_intdigest as digest

    def code(raw: str) -> int:
        if raw.isalpha():
            word, lower, number, ends = raw, raw.lower(), False, len(raw) == 1
        else:
            word = _bare(raw)
            lower, number = word.lower(), NUMBER.fullmatch(word)
            ends = len(raw) == 1 or raw[-1] in ".!?:;\"'»”" or raw[-2] in ".!?"
        kind = (DIGITS if number else UNIT if lower in UNITS else 0) if word else NOTHING
        capital = word[:1].isupper() and not (lower in ORDINARY and word[1:] == lower[1:])
        return digest(lower) & ~15 | kind | capital * CAPITAL | ends * ENDS

    return code


def make_windower(wanted: bytes | None = None, either_way: bool = False):
    """A function that gives (hash, position, slot values, possible names) for a text's windows.

    A capitalised word inside a sentence is a name, unless its whole line is in capitals or title
    case. One that starts a sentence is a possible name: its windows are given once for every
    choice, and the last value has a bit for each place that was chosen. With ``either_way``
    names inside a sentence are given as words too, for copies in another case. Windows of
    nothing but placeholders say nothing and are left out. With the sketch ``wanted`` only
    windows that it may hold are given.
    """
    from xxhash import xxh3_64_intdigest

    codes = WordCache(make_coder(), 300_000)
    number, unit, name = (np.uint64(xxh3_64_intdigest(f"<{x}>") & ~15) for x in ("number", "unit", "name"))
    factors = np.array([xxh3_64_intdigest(str(i)) | 1 for i in range(WINDOW)], np.uint64)
    table = None if wanted is None else np.frombuffer(wanted, np.uint8)

    def windows(text: str):
        raws, starts, plain = [], [], []
        for line in text.split("\n"):
            starts.append(len(raws))
            raws += line.split()
            if line.isupper() or line.istitle():
                plain.append((starts[-1], len(raws)))
        if len(raws) < WINDOW:
            return
        found = np.fromiter(map(codes.__getitem__, raws), np.uint64, len(raws))
        flags = (found & FLAGS).astype(np.int8)
        for first, end in plain:
            flags[first:end] &= ~CAPITAL
        first = np.append(True, flags[:-1] & ENDS != 0)
        first[[s for s in starts if s < len(raws)]] = True
        words = np.flatnonzero(flags & KIND != NOTHING)
        n = len(words) - WINDOW + 1
        if n <= 0:
            return
        code, flags, first = found[words] & ~FLAGS, flags[words], first[words]
        digits = flags & KIND == DIGITS
        units = (flags & KIND == UNIT) & np.append(False, digits[:-1])
        capital = (flags & CAPITAL != 0) & ~digits & ~units
        slots, optional = digits | units, capital
        code[digits], code[units] = number, unit
        if not either_way:
            inside = capital & ~first
            code[inside] = name
            slots, optional = slots | inside, capital & first
        change = np.where(optional, name - code, np.uint64(0))
        for begin in range(0, n, BLOCK):
            at = np.arange(begin, min(begin + BLOCK, n))
            hashes = sum(code[at[0] + i : at[-1] + 1 + i] * factors[i] for i in range(WINDOW))
            chosen = np.zeros(len(at), np.int64)
            for i in range(WINDOW if optional.any() else 0):
                more = np.flatnonzero(optional[at + i])
                hashes = np.concatenate((hashes, hashes[more] + change[at[more] + i] * factors[i]))
                chosen = np.concatenate((chosen, chosen[more] | 1 << i))
                at = np.concatenate((at, at[more]))
            hashes ^= hashes >> np.uint64(31)
            if table is not None:
                bits = hashes % np.uint64(SKETCH_BITS)
                kept = (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, hashes, chosen = at[kept], hashes[kept], chosen[kept]
            for i, value, names in zip(at.tolist(), hashes.astype(np.int64).tolist(), chosen.tolist()):
                filled = [_bare(raws[words[i + k]]) if slots[i + k] or names >> k & 1 else None for k in range(WINDOW)]
                if None in filled:
                    yield value, i, filled, sum(1 << k for k in range(WINDOW) if names >> k & 1 and first[i + k])

    return windows


COLUMNS = [
    ("window", T.LongType()),
    ("at", T.LongType()),
    ("slots", T.ArrayType(T.StringType())),
    ("possible", T.LongType()),
]


def _sketch(items: DataFrame) -> bytes:
    """The bits of all item windows, gathered as set bit positions (at most SKETCH_BITS)."""
    bits = np.zeros(SKETCH_BITS, np.uint8)
    place = F.expr(f"CAST(conv(hex(`window`), 16, 10) AS DECIMAL(20, 0)) % {SKETCH_BITS}")
    for row in items.select(place.cast("int").alias("bit")).distinct().toLocalIterator():
        bits[row.bit] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, in the original or refilled.

    An item counts as held if at least ``least`` of its template windows stand in the document with
    consistent slots, whichever way possible names are read. Returns doc_id, item_id and the share
    found; clean documents, null texts and items under five words give no rows.
    """
    items = cut_lineage(
        rows_per_document(benchmark, COLUMNS, lambda: make_windower(either_way=True), "item_id", "text").withColumnRenamed(
            "doc_id", "item_id"
        )
    )
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(items))
    found = rows_per_document(docs, COLUMNS, lambda: make_windower(sketch.value), id_col, text_col)
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("size"))
    pairs = cut_lineage(
        found.join(
            items.select(
                "window",
                "item_id",
                F.col("at").alias("item_at"),
                F.col("slots").alias("item_slots"),
                F.col("possible").alias("item_possible"),
            ),
            "window",
        )
        .withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn("possible", F.col("possible").bitwiseOR(F.col("item_possible")))
    )
    # One shift is one copy of the item. Within it, two values for one original contradict. If one
    # of them is only a possible name, it was no name: just the windows that change it are wrong.
    copy = ["doc_id", "item_id", "shift"]
    refilled = pairs.where(F.exists("item_slots", lambda x: x.isNotNull())).select(
        *copy, "possible", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("place", "slot")
    )
    sure = F.when(F.expr("shiftright(possible, place) & 1 = 0"), F.col("slot.slots"))
    contradictions = (
        refilled.where("slot.item_slots IS NOT NULL")
        .groupBy(*copy, F.col("slot.item_slots").alias("original"))
        .agg(
            F.min("slot.slots").alias("a"), F.max("slot.slots").alias("b"),
            F.coalesce(F.min(sure) != F.max(sure), F.lit(False)).alias("wrong"),
        )
        .where("a <> b")
        .groupBy(*copy).agg(F.max("wrong").alias("wrong"), F.collect_list("original").alias("no_names"))
    )
    changed = F.expr(
        f"""exists(sequence(0, {WINDOW - 1}), k -> shiftright(possible, k) & 1 = 1
        AND item_slots[k] <> slots[k] AND array_contains(no_names, item_slots[k]))"""
    )
    return (
        pairs.join(contradictions, copy, "left")
        .where(~F.coalesce(F.col("wrong") | changed, F.lit(False)))
        .groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("n"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("n") / F.col("size")).alias("share"))
        .where(F.col("share") >= least)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return drop_documents(docs, contaminated(docs, benchmark, id_col, text_col), id_col)
