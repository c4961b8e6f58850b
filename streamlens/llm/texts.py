"""Texts of an Arrow batch as one run of bytes: even slices, words and pieces.

Words and pieces of a whole slice are cut with NumPy and given to Arrow as one
binary array over the same bytes, so no Python object is made for each word.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Called once a task; gives the function that turns a slice into result rows.
Kernel = Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]
#: Bytes of text handled at a time; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 50_000
#: Words end at these bytes: space, and tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins, with
    the end of the last one; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit * batch.num_rows + np.arange(batch.num_rows) // SLICE_ROWS
    starts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield batch.slice(start, end - start)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """``data`` cut at ``offsets``, without a copy of the bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(data)])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> tuple[pa.Array, np.ndarray]:
    """All words (runs of bytes outside ``breaks``) of the texts in order,
    and the index of each text's first word, with the number of all words.
    ``lower`` puts A to Z in lower case."""
    data, offsets = text_buffer(texts)
    if lower:
        data = lower_ascii(data)
    solid = ~breaks[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[offsets < len(data)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    # Positions once the white space is taken out.
    packed = np.flatnonzero(begins[solid])
    words = binary_array(data[solid], np.append(packed, np.count_nonzero(solid)))
    return words, np.searchsorted(starts, offsets)


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system. Python workers
    serve many tasks, and each kind of work would else add to what they hold."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)


def map_texts(docs: DataFrame, text: str, kernel: Kernel,
              schema: str, columns: dict[str, str]) -> DataFrame:
    """Run a kernel over byte-balanced slices of the documents.

    ``columns`` maps the names that the kernel sees to those of ``docs``; other
    columns never leave the JVM. ``kernel`` is called once a task and returns
    the function that turns a slice into the result's rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = kernel()
        for batch in batches:
            for part in slices(batch, text):
                yield work(part)
        release_memory()

    return docs.select(*(F.col(f"`{old}`").alias(new) for new, old in columns.items())).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text_col: str, kernel: Kernel,
               verdict: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass a verdict on what
    ``kernel`` finds in their texts. Rows are judged where they lie, one by one,
    so repeated rows and null ids need no key to be joined by."""
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = kernel()
        for batch in batches:
            text = batch.column(position)
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(text))), text], ["id", "text"])
            for part in slices(rows, "text"):
                yield batch.slice(part.column("id")[0].as_py(), part.num_rows).filter(verdict(work(part)))
        release_memory()

    return docs.mapInArrow(run, docs.schema)


def process_store(name: str) -> dict:
    """A dictionary that outlives a task: later tasks of the same Python worker
    find in it what earlier ones put there."""
    module = sys.modules.setdefault("streamlens_process_store", ModuleType("streamlens_process_store"))
    return module.__dict__.setdefault(name, {})
