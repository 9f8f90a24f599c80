"""Write large numbers of small files to a disk mounted on all executors.

Without its native library, Hadoop spawns a process for every file and folder it creates on such a
disk, and the Spark driver then commits them sequentially. To avoid this, tasks write files directly.
"""

import hashlib
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import map_in_small_batches, materialize

FILES_PER_BATCH = 1024


def write_lines(lines: DataFrame, folder: str, **sum_columns: Column) -> DataFrame:
    """Write (path, line) rows under a new ``folder`` and return each file's (path, length, sha256).

    A file's lines must be contiguous within one partition. Files are renamed into place only once
    complete, so writes are idempotent under task retries and speculative execution. Each of
    ``sum_columns`` is a per-line integer expression that is summed per file and also returned.
    """
    sum_names = list(sum_columns)

    def split_by_file(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Return a (path, text, *totals) chunk per file, without converting lines to Python objects."""
        path_runs = pc.run_end_encode(batch["path"])
        offsets = [0, *path_runs.run_ends.to_pylist()]
        lines_by_file = pa.ListArray.from_arrays(offsets, batch["line"])
        texts = pc.binary_join(lines_by_file, pa.scalar(b"", batch["line"].type))
        totals = (
            np.add.reduceat(batch[name].to_numpy(), offsets[:-1]).tolist()
            for name in sum_names
        )
        return zip(
            path_runs.values.to_pylist(), (text.as_buffer() for text in texts), *totals
        )

    def write_file(path: str, chunks: Iterable[tuple]) -> dict:
        target_path = os.path.join(folder, path)
        digest = hashlib.sha256()
        totals = Counter()
        os.makedirs(os.path.dirname(target_path), exist_ok=True)
        temp_path = os.path.join(
            os.path.dirname(target_path), f".draft-{uuid.uuid4().hex}"
        )
        with open(temp_path, "xb", buffering=1 << 16) as file:
            for _, text, *subtotals in chunks:
                totals.update(dict(zip(sum_names, subtotals), length=file.write(text)))
                digest.update(text)
        os.replace(temp_path, target_path)
        return {
            "path": path,
            "length": totals.pop("length"),
            "sha256": digest.hexdigest(),
        } | totals

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in filter(len, batches) for chunk in split_by_file(batch)
        )
        file_stats = (write_file(*group) for group in groupby(chunks, itemgetter(0)))
        while stats_batch := list(islice(file_stats, FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(stats_batch)

    os.makedirs(folder)
    encoded_df = lines.select(
        "path",
        F.concat(F.make_valid_utf8("line"), F.lit("\n")).cast("binary").alias("line"),
        *(column.cast("bigint").alias(name) for name, column in sum_columns.items()),
    )
    schema = "path string, length bigint, sha256 string" + "".join(
        f", {n} bigint" for n in sum_names
    )
    return materialize(map_in_small_batches(encoded_df, write_files, schema))
