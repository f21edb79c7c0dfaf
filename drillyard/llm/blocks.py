"""Texts packed into compressed blocks, for operators that go over a corpus more than
once. A block moves through a shuffle at a third of its size, and tasks work on it with
array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from drillyard.llm.textbytes import slices
from drillyard.session import save_table


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    packer = zstandard.ZstdCompressor(level=3)
    for rows, data, offsets in slices(batches, "text"):
        ids = rows.column("id").to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_pylist([{"block": block, "size": len(data), "ids": ids.tobytes(), "offsets": offsets.astype(np.int64).tobytes(), "data": packer.compress(data.tobytes())}])
        block += 1


def packed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts in blocks of about two megabytes: a number, the size, and the packed ids,
    offsets and bytes. Ids are integers; rows without one are left out. Numbers only stay
    the same once the blocks are stored."""
    texts = documents.filter(documents[id_col].isNotNull()).select(documents[id_col].cast("long").alias("id"), documents[text_col].alias("text"))
    return texts.mapInArrow(_pack, "block bigint, size bigint, ids binary, offsets binary, data binary")


def text_blocks(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``packed_texts``, stored."""
    return save_table(packed_texts(documents, id_col, text_col), "text_blocks")


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, offsets, ids) of a block."""
    return (
        np.frombuffer(zstandard.decompress(row["data"]), np.uint8),
        np.frombuffer(row["offsets"], np.int64),
        np.frombuffer(row["ids"], np.int64),
    )
