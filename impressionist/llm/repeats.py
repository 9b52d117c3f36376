"""Removes strings of a given length that occur more than once, anywhere in a corpus.

Every window of ``length`` bytes is filed under the least hash of the short strings within it,
so equal windows share a file wherever they stand. Neighbouring windows mostly have the same
least hash; they form one span. A span that occurs twice as a whole needs no further look. For
the other spans of a shared file a task sorts their suffixes and extends strings backwards on
the Burrows-Wheeler transform, breadth first, which yields common prefix lengths in rising
order; it stops at ``length``, and suffixes still not told apart begin with a repeated string.

A passage that stands in very many texts gives its file too many different spans for one task.
Such a file is divided: the same steps run over its spans with longer short strings, which fewer
windows have in common. At ``length`` only equal windows still share a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.llm.hot_keys import hot_keys, join_spread
from impressionist.llm.texts import map_rows, not_null
from impressionist.sources.storage import cut_lineage

GRAM = 32
# Bytes of spans that a task sorts at once. A single file may be larger than that, up to
# MOST_BYTES; still larger files are divided.
BLOCK_BYTES = 1 << 17
MOST_BYTES = 6 << 20
# Long texts are read in blocks of so many windows.
WINDOWS_AT_ONCE = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


def _window_keys(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each string of ``gram`` bytes, and the least of them in each window."""
    odd = np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER)
    value, size = (odd ^ (odd >> np.uint64(29)))[data], 1
    while size < gram:
        step = min(size, gram - size)
        factor = np.uint64(pow(MULTIPLIER, size, 1 << 64))
        value = value[:-step] * factor + value[step:]
        size += step
    value ^= value >> np.uint64(32)
    value *= np.uint64(MULTIPLIER)
    value ^= value >> np.uint64(29)
    least, wide, size = value, length - gram + 1, 1
    while size * 2 <= wide:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return value, np.minimum(least[: len(least) - (wide - size)], least[wide - size :])


def spans(text: bytes, length: int, gram: int = GRAM) -> Iterator[tuple[int, int, int, int, int]]:
    """(file, hash of the bytes, start, end, times) of each run of windows with the same file.

    ``times`` says how often the string with the least hash occurs in the run: only if that is
    more than once can the run repeat a part of itself.
    """
    from xxhash import xxh3_64_intdigest

    view = memoryview(text)
    for first in range(0, len(text) - length + 1, WINDOWS_AT_ONCE):
        block = view[first : first + WINDOWS_AT_ONCE + length - 1]
        grams, keys = _window_keys(np.frombuffer(block, np.uint8), length, gram)
        edges = np.arange(1, len(keys)) if gram == length else np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = np.concatenate(([0], edges))
        ends = np.concatenate((edges, [len(keys)])) + (length - 1)
        files = keys[starts].astype(np.int64).tolist()
        for file, start, end in zip(files, starts.tolist(), ends.tolist()):
            times = int(np.count_nonzero(grams[start : end - gram + 1] == keys[start]))
            yield file, xxh3_64_intdigest(block[start:end]) - (1 << 63), first + start, first + end, times


def _suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Suffix positions in the order of at least their first ``length`` symbols."""
    n, size = len(text), 7
    rank = np.zeros(n, np.int64)
    for k in range(min(size, n)):
        rank[: n - k] += text[k:].astype(np.int64) << (8 * (size - 1 - k))
    rank = np.unique(rank, return_inverse=True)[1]
    while True:
        after = np.zeros_like(rank)
        after[: max(0, n - size)] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
        rank = np.empty_like(rank)
        rank[order] = new
        size *= 2
        if size >= length or new[-1] == n - 1:
            return order


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start elsewhere in ``text``.

    Symbol 0 ends a string: nothing that holds it counts as repeated.
    """
    n = len(text)
    order = _suffixes(text, length)
    last = text[order - 1]  # the transform: the symbol before each suffix
    by_symbol = np.argsort(last, kind="stable")
    target = np.empty(n, np.int64)
    target[by_symbol] = np.arange(n)
    # Where the same symbol stands before and after each place of the transform.
    same = last[by_symbol][1:] == last[by_symbol][:-1]
    before, after = np.full(n, -1), np.full(n, n)
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]

    told_apart = np.zeros(n + 1, bool)
    told_apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        usable = last[at] != 0
        first = usable & (before[at] < low[owner])
        final = usable & (after[at] >= high[owner])
        pair = lambda mask: at[mask][np.lexsort((last[at[mask]], owner[mask]))]
        new_low, new_high = target[pair(first)], target[pair(final)] + 1
        fresh = ~(told_apart[new_high] & told_apart[new_low])
        told_apart[new_high] = told_apart[new_low] = True
        low, high = new_low[fresh], new_high[fresh]
        if not len(low):
            break
    alike = ~told_apart[1:n]
    out = np.zeros(n, bool)
    out[order[1:][alike]] = True
    out[order[:-1][alike]] = True
    ends = np.concatenate((np.flatnonzero(text == 0), [n]))
    return out & (ends[np.searchsorted(ends, np.arange(n))] - np.arange(n) >= length)


def _repeats_in_block(block: list[tuple[int, int, bytes]], length: int):
    """(file, content, start, end) of the repeated bytes of each span in the block."""
    # Zero ends a span, so bytes of value zero take the place of one that UTF-8 never uses.
    text = b"\0".join(b.replace(b"\0", b"\xff") for _, _, b in block) + b"\0"
    repeated, at = repeated_starts(np.frombuffer(text, np.uint8), length), 0
    for file, content, span in block:
        edges = np.flatnonzero(np.diff(repeated[at : at + len(span)], prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            yield file, content, start, end + length - 1
        at += len(span) + 1


def _sorted_repeats(files: DataFrame, length: int) -> DataFrame:
    """Compare the spans (file, content, bytes) of each file by sorting their suffixes."""

    def run(batches):
        def output(block):
            columns = list(zip(*_repeats_in_block(block, length))) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["file", "content", "start", "end"]
            )

        block, size = [], 0
        for batch in batches:
            for file, content, span in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size >= BLOCK_BYTES and file != block[-1][0]:
                    yield output(block)
                    block, size = [], 0
                block.append((file, content, span))
                size += len(span)
        if block:
            yield output(block)

    rows = files.select("file", "content", "bytes").repartition("file").sortWithinPartitions("file")
    return rows.mapInArrow(run, "file bigint, content bigint, start bigint, end bigint")


KEY = ["doc_id", "text_hash"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = not_null(docs[text_col])
    return docs.select(
        docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text")
    )


def repeated_bytes(rows: DataFrame, length: int, most_bytes: int = MOST_BYTES, gram: int = GRAM) -> DataFrame:
    """The repeated byte ranges of each text: doc_id, text_hash and an array of (start, end)."""
    gram = min(gram, length)
    columns = [(c, T.LongType()) for c in ("file", "content", "start", "end", "times")]
    found = map_rows(rows, columns, lambda: lambda text: spans(text, length, gram))
    shared = cut_lineage(found.groupBy("file").agg(F.sum("times").alias("n")).where("n > 1"))
    found = cut_lineage(join_spread(found, shared.select("file"), ["file"], hot_keys(shared, ["file"]), "left_semi"))
    place = F.struct(*KEY, "start", "end")
    kinds = cut_lineage(
        found.groupBy("file", "content").agg(F.count("*").alias("n"), F.max("times").alias("times"), F.min(place).alias("place"))
    )
    size = F.col("place.end") - F.col("place.start")
    whole = kinds.where("n > 1").select("file", "content", F.lit(0).cast("bigint").alias("start"), size.alias("end"))
    # Files with a span that occurs once as a whole, and something to compare it with.
    open_files = kinds.groupBy("file").agg(
        F.sum("times").alias("times"), F.min("n").alias("least"), F.sum(size).alias("size")
    ).where("times > 1 AND least = 1")
    large = (F.col("size") > most_bytes) & F.lit(gram < length)
    wanted = kinds.join(open_files.select("file", large.alias("large")), "file").select("file", "content", "large", "place.*")
    wanted = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("file", "content", "large", "start", "end")).alias("s"))
    cut = _same_text(rows, wanted, "inner").select("text", F.explode("s").alias("s")).select(
        "s.file", "s.content", "s.large", F.expr("substring(text, int(s.start) + 1, int(s.end - s.start))").alias("bytes")
    )
    cut = cut_lineage(cut)
    partly = _sorted_repeats(cut.where("NOT large"), length)
    if gram < length and not cut.where("large").isEmpty():
        parts = cut.where("large").select(F.col("file").alias("doc_id"), F.col("content").alias("text_hash"), F.col("bytes").alias("text"))
        longer = gram + -(-(length - gram) * 3 // 4)
        divided = repeated_bytes(parts, length, most_bytes, longer).select(*KEY, F.inline("ranges"))
        partly = partly.unionByName(divided.withColumnsRenamed({"doc_id": "file", "text_hash": "content"}))
    repeats = whole.unionByName(partly.join(whole, ["file", "content"], "left_anti"))
    repeats = repeats.withColumnsRenamed({"start": "from", "end": "to"})
    start = F.col("start")
    # A span that stands in very many texts is repeated as a whole, so it has one row in ``repeats``.
    return (
        join_spread(found, repeats, ["file", "content"], hot_keys(kinds, ["file", "content"]), "inner")
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct((start + F.col("from")).alias("start"), (start + F.col("to")).alias("end"))).alias("ranges"))
    )


def _same_text(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnsRenamed({k: f"other_{k}" for k in KEY})
    same = [rows[k].eqNullSafe(other[f"other_{k}"]) for k in KEY]
    return rows.join(other, same, how).drop(*(f"other_{k}" for k in KEY))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted disjoint ranges that cover the same bytes; ranges that touch become one."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    most_bytes: int = MOST_BYTES,
) -> DataFrame:
    """Cut from every text the bytes covered by a string of ``length`` bytes that starts elsewhere too.

    Texts are UTF-8 bytes and repeats are judged before anything is cut, so every occurrence
    goes. Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans, the number
    of maximal removed runs. Null texts count as empty; texts shorter than ``length`` stay whole.
    """
    rows = _keyed(docs, id_col, text_col)
    marked = _same_text(rows, repeated_bytes(rows, length, most_bytes), "left")

    def run(batches):
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                text, at, parts = text.as_py(), 0, []
                merged = merge_ranges([tuple(r.values()) for r in ranges.as_py() or []])
                for start, end in merged:
                    parts.append(text[at:start])
                    at = end
                parts.append(text[at:])
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(merged))
            numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *numbers],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    schema = T.StructType(
        [rows.schema["doc_id"], T.StructField("kept", T.BinaryType())]
        + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    )
    return marked.select("doc_id", "text", "ranges").mapInArrow(run, schema)
