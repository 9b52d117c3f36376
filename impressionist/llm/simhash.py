"""SimHash near-duplicates with a pigeonring filter before the Hamming check.

The 64 bits lie on a ring of three segments. If two fingerprints differ in at most two bits,
some chain of two neighbouring segments keeps the proportional budgets: no difference in the
first, at most one in both. Fingerprints without such a partner are dropped by hash joins; the
rest are compared in full through shared neighbours: two fingerprints are at most two bits
apart exactly if some 64-bit value is at most one bit from both. A value has 65 such
neighbours, so the work grows with the number of fingerprints, never with pairs in a group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.components import connected_components
from impressionist.llm.texts import drop_documents, per_document
from impressionist.sources.storage import cut_lineage

SEGMENTS = ((0, 21), (21, 42), (42, 64))
# Parts of a chain's second segment: at most one of them holds its one difference.
PARTS = 4
SHINGLES_AT_ONCE = 1 << 16
LINKED_BITS = 2


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The SimHash of UTF-8 text as a signed 64-bit integer.

    Shingles are runs of ``words`` words, repeats included, with A-Z lower-cased; a shorter text
    is one shingle and a text without words gives 0. A bit is set if it is set in over half of
    the shingles' XXH64 values.
    """
    from itertools import repeat

    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return int(np.array(xxh64_intdigest(b" ".join(found), seed), np.uint64).astype(np.int64))
    total, ones = len(found) - words + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = found[start : start + SHINGLES_AT_ONCE + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3
) -> DataFrame:
    """doc_id and fingerprint (bigint) of every document."""
    return per_document(
        docs,
        [("fingerprint", T.LongType())],
        lambda: lambda text: (fingerprint(text, words),),
        id_col,
        text_col,
        as_bytes=True,
    )


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def chain_masks() -> list[int]:
    """The bits that must be equal for each chain start and each place of the one difference."""
    masks = []
    for k, first in enumerate(SEGMENTS):
        second = range(*SEGMENTS[(k + 1) % len(SEGMENTS)])
        size = -(-len(second) // PARTS)
        for part in range(PARTS):
            skipped = second[part * size : (part + 1) * size]
            masks.append(_mask([*range(*first), *(b for b in second if b not in skipped)]))
    return masks


def with_chain_partner(distinct: DataFrame) -> DataFrame:
    """The fingerprints that keep the chain budgets with at least one other fingerprint."""
    masks = F.array(*[F.lit(m) for m in chain_masks()])
    keys = distinct.select("fingerprint", F.posexplode(masks).alias("chain", "mask")).select(
        "fingerprint", "chain", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = keys.groupBy("chain", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(shared, ["chain", "key"], "left_semi").select("fingerprint").distinct()


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most two bits apart, directly or in steps."""
    flips = F.array(F.lit(0), *[F.lit(_mask([b])) for b in range(64)])
    around = with_chain_partner(distinct).select("fingerprint", F.explode(flips).alias("flip"))
    meeting = (
        around.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
        .agg(F.collect_set("fingerprint").alias("near"))
        .where(F.size("near") > 1)
    )
    return meeting.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their fingerprints differ in at most two bits; a group is what links
    connect. Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest id of
    the group, itself included (null if the group has no other id). Null and empty texts have
    fingerprint 0 and are linked like any other.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, words))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_fingerprints(distinct))
    member = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of every near-duplicate group.

    Rows that share an id stay if that id represents any group.
    """
    groups = near_duplicates(docs, id_col, text_col)
    stays = F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")
    return drop_documents(docs, groups.groupBy("doc_id").agg(stays).where("NOT stays"), id_col)
