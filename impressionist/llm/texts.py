"""Helpers to run per-document work over a text column in Arrow batches."""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.sources.storage import cut_lineage

# Longer words are worked out each time: they rarely repeat and would fill a cache.
LONGEST_CACHED_WORD = 64


class WordCache(dict):
    """Remembers a function of a word; emptied when it holds ``limit`` words."""

    def __init__(self, function: Callable, limit: int = 150_000):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, word):
        value = self.function(word)
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def built_once(state: Broadcast, build: Callable):
    """``build`` applied to the broadcast ``{"from": data}``, once per Python worker process.

    Tasks that follow in the same process use the same object, with its caches.
    """
    held = state.value
    if "built" not in held:
        gc.collect()  # what earlier jobs built holds itself in cycles
        held["built"] = build(held["from"])
    return held["built"]


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def not_null(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


Columns = Sequence[tuple[str, T.DataType]]


def per_document(
    docs: DataFrame,
    columns: Columns,
    make_worker: Callable[[], Callable],
    id_col: str = "doc_id",
    text_col: str = "text",
    as_bytes: bool = False,
) -> DataFrame:
    """One output row per document: its id, then the tuple that the worker returns for its text.

    ``make_worker`` runs once per task and returns the function of one text, so caches and
    models live as long as the task. A null text reaches the worker as the empty text. With
    ``as_bytes`` the worker gets UTF-8 bytes. Only the two named columns are read.
    """
    ids = docs.select(docs[id_col].alias("doc_id"), _text(docs, text_col, as_bytes))
    return map_rows(ids, columns, _single(make_worker))


def rows_per_document(
    docs: DataFrame,
    columns: Columns,
    make_worker: Callable[[], Callable],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Like ``per_document`` for a worker that yields any number of tuples per text."""
    ids = docs.select(docs[id_col].alias("doc_id"), _text(docs, text_col))
    return map_rows(ids, columns, make_worker)


def with_columns(
    docs: DataFrame, columns: Columns, make_worker: Callable[[], Callable], text_col: str = "text"
) -> DataFrame:
    """``docs`` with the worker's columns added; they replace columns of the same names."""
    names = [name for name, _ in columns]
    rest = [c for c in docs.columns if c not in names]
    if text_col not in rest or not isinstance(docs.schema[text_col].dataType, T.StringType):
        return map_rows(docs.select(*rest, _text(docs, text_col)), columns, _single(make_worker))
    # The text goes to the workers once, to be read and to be carried.
    rows = docs.select(*[c for c in rest if c != text_col], text_col)
    return map_rows(rows, columns, _single(make_worker), carry_text=True).select(*rest, *names)


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def _text(docs: DataFrame, text_col: str, as_bytes: bool = False) -> Column:
    text = not_null(docs[text_col].cast("string"))
    return (text.cast("binary") if as_bytes else text).alias(free_name("text", ["doc_id", *docs.columns]))


def _single(make_worker: Callable[[], Callable]) -> Callable[[], Callable]:
    def make():
        work = make_worker()
        return lambda text: (work(text),)

    return make


# Output rows gathered, or texts read, before a batch is passed on. Rows may hold whole texts.
ROWS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 1_000


def map_rows(rows: DataFrame, columns: Columns, make_worker, carry_text: bool = False) -> DataFrame:
    """Carry all columns but the last, which holds the text, and add the worker's columns.

    The worker yields one tuple for each output row. ``carry_text`` carries the text as well; it may then be null.
    """
    carried = rows.schema.fields if carry_text else rows.schema.fields[:-1]
    schema = T.StructType(carried + [T.StructField(name, kind) for name, kind in columns])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        work = make_worker()

        def output(batch: pa.RecordBatch, at: list[int], found: list[tuple]) -> pa.RecordBatch:
            index = pa.array(at, pa.int64())
            arrays = [batch.column(i).take(index).cast(arrow.field(i).type) for i in range(len(carried))]
            values = zip(*found) if found else [()] * len(columns)
            new = [arrow.field(i) for i in range(len(carried), len(arrow))]
            arrays += [pa.array(v, type=f.type) for v, f in zip(values, new)]
            return pa.RecordBatch.from_arrays(arrays, schema=arrow)

        for batch in batches:
            at, found = [], []
            for i, value in enumerate(batch.column(batch.num_columns - 1)):
                text = value.as_py()
                for row in work("" if text is None else text):
                    at.append(i)
                    found.append(row)
                if len(found) >= ROWS_AT_ONCE or (found and i % TEXTS_AT_ONCE == TEXTS_AT_ONCE - 1):
                    yield output(batch, at, found)
                    at, found = [], []
            yield output(batch, at, found)
        pa.default_memory_pool().release_unused()  # the worker process stays for later tasks

    return rows.mapInArrow(run, schema)


# So many ids take a few megabytes and go to every task, which spares a shuffle of all texts.
FEW_IDS = 500_000


def drop_documents(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the ids in ``dropped`` (column doc_id); a null id equals null."""
    ids = cut_lineage(dropped.select(F.col("doc_id").alias("dropped_id")).distinct())
    if ids.count() <= FEW_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[id_col].eqNullSafe(ids["dropped_id"]), "left_anti")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the evaluation fold, which no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def about(rows: DataFrame, id_col: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` of the rows (all, if there are fewer), chosen by a hash of their id.

    For fitting models on a bounded sample; the choice depends only on the ids.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(total)) < most)
