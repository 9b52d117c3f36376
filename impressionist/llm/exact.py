"""Exact deduplication by 128-bit content hash, with a comparison of bytes inside each group.

Texts are grouped by hash and by their bytes together, so a hash collision makes two groups.
Spark combines equal texts in every task before the shuffle: a text that makes up a third of a
corpus crosses the network once per task, and no task gathers its copies. When every copy is
then told its group, adaptive query execution (on by default) splits the join of a hot text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressionist.llm.texts import not_null


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = not_null(docs[text_col])
    return docs.select(
        docs[id_col].alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("hash")
    )


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """For every row the id that represents its text, the number of copies and whether it stays.

    ``keep`` says whether the ``smallest`` or the ``largest`` id of equal texts stays. Null texts
    equal the empty text. Null ids never represent a group that has another id; in a group
    without one they all stay. Rows with the same id and text stay or go together. Returns
    doc_id, keep_id, group_size, kept and text_sha256; an empty table gives no rows.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rows = _hashed(docs, id_col, text_col)
    groups = (
        rows.groupBy("hash", "text")
        .agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # The second digest tells apart the groups of texts that share a hash.
    narrow = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return narrow.join(groups, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row for each distinct text, with all its columns, in a single shuffle.

    The row with the smallest (or ``largest``) id stays; among rows with equal ids a hash of all
    columns decides. Null texts equal the empty text.
    """
    others = [c for c in docs.columns if c != text_col]
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    text = not_null(docs[text_col])
    row = F.struct(docs[text_col].isNull().alias("null_text"), F.struct(*[docs[c] for c in others]).alias("others"))
    rank = F.struct(docs[id_col].isNull() == (keep == "smallest"), docs[id_col], F.xxhash64(row))
    best = (
        docs.select(F.unhex(F.md5(text)).alias("hash"), text.alias("text"), row.alias("row"), rank.alias("rank"))
        .groupBy("hash", "text")
        .agg(pick("row", "rank").alias("row"))
    )
    kept = {c: F.col("row.others")[c] for c in others}
    kept[text_col] = F.when(~F.col("row.null_text"), F.col("text"))
    return best.select(*[kept[c].alias(c) for c in docs.columns])
