"""Token-id files: flat unsigned integers with 64-bit document offsets, read through memory maps."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.encoding import held_encoder
from candela.llm.words import slices
from candela.session import local_path

INDEX = "index.json"


def _mounted(folder: str) -> str:
    path = local_path(folder)
    if "://" in path:
        raise ValueError(f"{folder}: token files are memory-mapped, so they need a folder that all executors mount")
    return path


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Encode every document and write its ids to ``folder`` in ascending ``doc_id`` order.

    Each file ``<k>.ids`` holds the ids of a range of documents without gaps,
    as uint16 where the vocabulary allows and uint32 otherwise. ``<k>.docs``
    holds pairs of int64: a document's id and where its ids end in the file.
    ``index.json`` lists the files in order with their first global position,
    the running sum of the earlier files' lengths. Each document ends with
    ``end_id``; a null text is written as an empty one.

    A task writes under a name of its own and renames at the end, so a
    repeated task replaces a file by its equal.
    """
    path = _mounted(folder)
    os.makedirs(path, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), held_encoder(tokenizer, end_id)
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        own, total, rows = f"{path}/.{part}-{uuid.uuid4().hex}", 0, 0
        with open(f"{own}.ids", "wb") as ids_file, open(f"{own}.docs", "wb") as docs_file:
            for batch in batches:
                names = batch.column(0).to_numpy()
                for text in slices(batch.column(1)):
                    ids, ends = encoder.encode(text)
                    ids_file.write(ids.astype(width).tobytes())
                    pairs = np.stack([names[text.first:text.first + len(text)], ends[1:] + total], axis=1)
                    docs_file.write(pairs.astype("<i8").tobytes())
                    total, rows = total + len(ids), rows + len(text)
        for kind in ("ids", "docs"):
            os.replace(f"{own}.{kind}", f"{path}/{part}.{kind}")
        yield pa.RecordBatch.from_pylist([{"part": part, "n_ids": total, "n_docs": rows, "width": width}])

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = picked.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part long, n_ids long, n_docs long, width string").collect()
    base, index = 0, []
    for f in sorted(files, key=lambda f: f.part):
        if f.n_docs:
            index.append(f.asDict() | {"base": base})
            base += f.n_ids
    with open(f"{path}/{INDEX}", "w") as out:
        json.dump(index, out)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in ``folder``.

    ``start`` is the number of ids before the document over all files and
    ``ids`` its ids as little-endian unsigned 32-bit integers.
    """
    path = _mounted(folder)
    with open(f"{path}/{INDEX}") as held:
        index = json.load(held)
    schema = "doc_id long, start long, ids binary"
    if not index:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                ids = np.memmap(f"{path}/{f['part']}.ids", f["width"], "r")
                rows = np.memmap(f"{path}/{f['part']}.docs", "<i8", "r").reshape(-1, 2)
                begin = np.concatenate([[0], rows[:-1, 1]])
                for lo in range(0, len(rows), 256):
                    some = slice(lo, lo + 256)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[some, 0]), pa.array(begin[some] + f["base"]),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(begin[some], rows[some, 1])], pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    files = spark.createDataFrame(index, "part long, n_ids long, n_docs long, width string, base long")
    return files.repartition(len(index), "part").mapInArrow(read, schema)
