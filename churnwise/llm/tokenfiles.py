"""Token ids as Arrow files of fixed-size-list batches.

The corpus becomes one long run of token ids in ascending document id order,
every document closed by id 0, cut into rows of ``ROW`` ids.  Each task writes
one part of it as two Arrow files:

* ``*.tokens.arrow``: columns ``ids`` and ``mask`` (fixed-size lists); the mask is
  false on the padding of a part's last row.  Rows have equal length and are not
  compressed, so a reader maps the file and reaches any row without decoding.
* ``*.documents.arrow``: id and token count of the part's documents.

A manifest lists the parts in order with their first token position.  A task that
runs twice writes under another name, and the manifest names only the parts of
the attempts that counted.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.sources.staging import stage
from churnwise.llm.tokens import blocks_of, encoder, texts_of

ROW = 1024
BATCH_ROWS = 1024


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _schema(dtype: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(dtype, ROW)), ("mask", pa.list_(pa.bool_(), ROW))])


def _batch(schema: pa.Schema, ids: np.ndarray) -> pa.RecordBatch:
    """Full rows of ids; a last partial row is padded with id 0 under a false mask."""
    padded = np.zeros(-(-len(ids) // ROW) * ROW, dtype=ids.dtype)
    padded[:len(ids)] = ids
    mask = pa.array(np.arange(len(padded)) < len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), ROW),
         pa.FixedSizeListArray.from_arrays(mask, ROW)], schema=schema)


def write_token_files(docs: DataFrame, definition: str, folder: str, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write all documents and return the manifest: part, name, n_tokens, first_token.

    Null texts are written as empty ones.  A null id comes first; rows that share
    an id follow each other in the order of their texts' hashes.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = encoder(definition), TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        dtype = np.uint16 if len(code._width) <= 1 << 16 else np.uint32
        schema = _schema(pa.from_numpy_dtype(dtype))
        ids_seen, counts, rest = [], [], np.zeros(0, dtype)
        with (store.open_output_stream(f"{path}/{name}.tokens.arrow") as out,
              pa.ipc.new_file(out, schema) as writer):
            for batch in batches:
                data, offsets = texts_of(batch.column(1))
                for a, b in blocks_of(offsets):
                    ids, lengths = code.encode(data[offsets[a]:offsets[b]],
                                               offsets[a:b + 1] - offsets[a])
                    ids_seen.append(batch.column(0).slice(a, b - a))
                    counts.append(lengths)
                    rest = np.concatenate((rest, ids.astype(dtype)))
                    while len(rest) >= ROW * BATCH_ROWS:
                        writer.write_batch(_batch(schema, rest[:ROW * BATCH_ROWS]))
                        rest = rest[ROW * BATCH_ROWS:]
            if len(rest):
                writer.write_batch(_batch(schema, rest))
        if not counts:
            store.delete_file(f"{path}/{name}.tokens.arrow")
            return
        table = pa.table({"doc_id": pa.chunked_array(ids_seen), "n_tokens": np.concatenate(counts)})
        with (store.open_output_stream(f"{path}/{name}.documents.arrow") as out,
              pa.ipc.new_file(out, table.schema) as writer):
            writer.write_table(table)
        yield pa.RecordBatch.from_pydict({
            "part": [part], "name": [name], "n_tokens": [int(sum(c.sum() for c in counts))]})

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    written = (chosen.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .mapInArrow(write, "part long, name string, n_tokens long"))
    # One row per part from here on.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stage(written, "token-parts").withColumn(
        "first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for part in (row for b in batches for row in b.to_pylist()):
            with store.open_input_file(f"{path}/{part['name']}.documents.arrow") as f:
                docs = pa.ipc.open_file(f).read_all()
            n = docs["n_tokens"].to_numpy()
            ends = np.cumsum(n)
            crc, done, rest = np.zeros(len(n), np.int64), 0, 0
            with store.open_input_file(f"{path}/{part['name']}.tokens.arrow") as f:
                reader = pa.ipc.open_file(f)
                for k in range(reader.num_record_batches):
                    rows = reader.get_batch(k)
                    real = int(np.count_nonzero(rows["mask"].flatten().to_numpy(
                        zero_copy_only=False)))
                    ids = rows["ids"].flatten().to_numpy()[:real].astype("<u4")
                    at = 0
                    while at < real:  # a document can run over several batches
                        take = min(int(ends[done]) - rest, real - at)
                        crc[done] = zlib.crc32(ids[at:at + take], int(crc[done]))
                        at, rest = at + take, rest + take
                        done += rest == ends[done]
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs["doc_id"].combine_chunks(),
                "start": part["first_token"] + ends - n, "n_tokens": n, "ids_crc32": crc})

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.select("part", "name", "first_token").repartition(parts, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
