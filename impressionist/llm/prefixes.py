"""The prefix trie of a table of conversations: who shares which opening turns, and what that saves.

Conversations are sorted by their turns and dealt out in ranges. The paths at the borders of the
ranges, the splitters, form a small trie, the skeleton. A trie node off the skeleton has all its
conversations in one range, so one pass over the sorted range finishes it. Only skeleton nodes
reach over borders; every range adds its part to them, and a reduction joins the parts.

Within a sorted order the skeleton is fully given by how many turns neighbouring splitters share,
so two integers a range are all that is broadcast.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressionist.llm.texts import not_null, sha256_hex
from impressionist.sources.storage import cut_lineage

# A range holds about so many turns; its nodes take some 100 bytes each.
TURNS_PER_RANGE = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = sha256_hex(b"")


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row a conversation: conv_id and turns, an array of (digest, words) in order.

    ``turns`` has conv_id, turn, role and text. Turns go by number, null first; turns with equal
    numbers go by their digest, and repeated rows all count. A null role or text is empty. Rows without a
    conv_id are left out. A turn takes about 20 bytes, however long its text.
    """
    role, text = not_null(turns["role"]), not_null(turns["text"])
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    short = turns.where(turns["conv_id"].isNotNull()).select(
        "conv_id",
        F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"),
    )
    ordered = F.sort_array(F.collect_list("t"))
    return short.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns")
    )


def shared(a: list, b: list) -> int:
    """The number of turns with which both paths begin."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class Skeleton:
    """Which nodes reach over the borders of ranges.

    ``before[i]`` is the number of turns that the first path of range i shares with the last one
    of the range before (-1: there is none); ``across[i]`` the number that its own first and last
    path share. A node on the skeleton is named by its depth and the range where it begins.
    """

    def __init__(self, borders: Iterator[tuple[int, list, list]]):
        self.ranks, self.before, self.across, last = {}, [], [], None
        for number, first, final in borders:
            self.ranks[number] = len(self.before)
            self.before.append(-1 if last is None else shared(last, first))
            self.across.append(shared(first, final))
            last = final
        self.before.append(-1)

    def begins(self, rank: int, depth: int) -> int:
        """The range where the node begins that holds the first path of ``rank`` at ``depth``."""
        while self.before[rank] >= depth:
            rank -= 1
            if self.across[rank] < depth:
                break
        return rank


NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, begins int, parent_begins int, words bigint, part int, ends string"
)
NODE_TYPES = [pa.int64()] * 7 + [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string()]


def nodes_of_range(rank: int, skeleton: Skeleton, rows: Iterator[tuple[int, list, list]]) -> Iterator[tuple]:
    """The trie nodes of one sorted range of (conv_id, path, words), as tuples of ``NODE``.

    Nodes off the skeleton are final. A skeleton node has ``begins`` and only this range's part:
    its leaves and savings leave out those of skeleton nodes, itself included.
    """
    depth, parent, least, members, children, words = (array("q") for _ in range(6))
    ends: dict[int, list[str]] = {}
    before, after = skeleton.before[rank], skeleton.before[rank + 1]
    stack, path_before, first = [], [], None

    def add(above: int, size: int) -> None:
        stack.append(len(depth))
        for column, value in zip((depth, parent, least, members, children, words), (len(stack) - 1, above, -1, 0, 0, size)):
            column.append(value)

    add(-1, 0)
    for conv_id, path, sizes in rows:
        same = shared(path_before, path)
        del stack[same + 1 :]
        for size in sizes[same:]:
            above = stack[-1]
            # What began in an earlier range was counted there.
            children[above] += first is not None or len(stack) > before
            add(above, size)
        end = stack[-1]
        least[end] = min(least[end], conv_id) if members[end] else conv_id
        members[end] += 1
        ends.setdefault(end, []).append(str(conv_id))
        path_before, first = path, first or list(stack)

    begins = {first[d]: skeleton.begins(rank, d) for d in range(min(before, len(first) - 1) + 1)}
    for node in stack[: after + 1]:
        begins.setdefault(node, rank)
    leaves, saved = array("q", bytes(8 * len(depth))), array("q", bytes(8 * len(depth)))
    for node in range(len(depth) - 1, -1, -1):
        above = parent[node]
        if node not in begins:
            leaves[node] += children[node] == 0
            saved[node] += (members[node] - 1) * words[node]
            if above >= 0:
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        if above >= 0:
            least[above] = min(least[above], least[node]) if members[above] else least[node]
            members[above] += members[node]
    for node in range(len(depth)):
        above, here = parent[node], begins.get(node)
        ids = ",".join(ends.pop(node, ()))
        yield (
            least[node], depth[node], None if above < 0 or above in begins else least[above], members[node],
            children[node], leaves[node], saved[node], None if node in begins else sha256_hex(ids.encode()) if ids else NOTHING,
            here, begins.get(above), words[node], rank, ids if node in begins else None,
        )


def _batches(rows: Iterator[tuple], kinds: list[pa.DataType], names: list[str], size: int = 10_000):
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)


def _joined_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ``ends`` of each skeleton node, joined over its ranges in order.

    The digest of a long list can only be taken in sequence, so one task streams a node's parts,
    one row a range, and never holds them together.
    """

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(3)))

        def digests():
            for (begins, depth), group in groupby(rows(), key=lambda r: r[:2]):
                digest, comma = hashlib.sha256(), b""
                for _, _, ends in group:
                    digest.update(comma + ends.encode())
                    comma = b","
                yield begins, depth, digest.hexdigest()

        yield from _batches(digests(), [pa.int32(), pa.int64(), pa.string()], ["begins", "depth", "ends_sha256"])

    rows = parts.where("ends <> ''").repartition("begins", "depth").sortWithinPartitions("begins", "depth", "part")
    return rows.select("begins", "depth", "ends").mapInArrow(run, "begins int, depth bigint, ends_sha256 string")


def _join_parts(parts: DataFrame) -> DataFrame:
    """The finished skeleton nodes. There are at most as many as splitters times their longest path."""
    sums = parts.groupBy("begins", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_begins").alias("parent_begins"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    nodes = {(r.begins, r.depth): r.asDict() for r in sums.collect()}
    for (_, depth), node in sorted(nodes.items(), key=lambda x: -x[0][1]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        above = nodes.get((node["parent_begins"], depth - 1))
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    columns = ["begins", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    schema = "begins int, " + ", ".join(f"{c} bigint" for c in columns[1:])
    return parts.sparkSession.createDataFrame([tuple(n[c] for c in columns) for n in nodes.values()], schema)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_trie(conversations: DataFrame, turns_per_range: int = TURNS_PER_RANGE) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` comes from ``gather_turns``: a unique conv_id and turns, which may be empty.
    Returns conv_id, the smallest conversation that begins so; depth, the number of turns;
    parent_conv_id, the conv_id of the beginning one turn shorter (null for the root); n_convs, the
    conversations that begin so; n_children, the beginnings one turn longer; n_leaves, those below or here that
    nothing continues; saved_tokens, the words below or here that a cache of prefixes need not
    read again; and ends_sha256, a digest of the ids of the conversations that end here. No conversations give
    no rows.
    """
    paths = conversations.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))
    paths = cut_lineage(paths)
    size = paths.agg(F.coalesce(F.sum(F.size("path") + 1), F.lit(0))).first()[0]
    ranges = max(paths.sparkSession.sparkContext.defaultParallelism, -(-size // turns_per_range))
    order = ["path", "conv_id"]
    ordered = cut_lineage(paths.repartitionByRange(ranges, *order).sortWithinPartitions(*order))
    ordered = ordered.select(F.spark_partition_id().alias("number"), "conv_id", "path", "words")
    borders = ordered.groupBy("number").agg(F.min("path"), F.max("path")).orderBy("number")
    skeleton = Skeleton(map(tuple, borders.toLocalIterator()))
    state = paths.sparkSession.sparkContext.broadcast(skeleton)

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(4)))

        for number, group in groupby(rows(), key=lambda r: r[0]):
            found = nodes_of_range(state.value.ranks[number], state.value, (r[1:] for r in group))
            yield from _batches(found, NODE_TYPES, [c.split()[0] for c in NODE.split(", ")])

    found = cut_lineage(ordered.mapInArrow(run, NODE))
    parts = found.where("begins IS NOT NULL")
    joined = _join_parts(parts)
    above = joined.select(F.col("begins").alias("b"), (F.col("depth") + 1).alias("d"), F.col("conv_id").alias("above"))
    whole = found.where("begins IS NULL").join(
        F.broadcast(above), (F.col("parent_begins") == F.col("b")) & (F.col("depth") == F.col("d")), "left"
    )
    whole = whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    joined = joined.join(_joined_digests(parts), ["begins", "depth"], "left").fillna(NOTHING, ["ends_sha256"])
    return whole.select(*COLUMNS).unionByName(joined.select(*COLUMNS))
