"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Each shard stores a range of documents in three headerless files of little-endian integers:

* ``NAME.bin``: the concatenated token ids, as uint16 if they fit and uint32 otherwise
* ``NAME.idx``: each document's start offset, followed by the final end offset, as uint64
* ``NAME.doc``: each document's ``doc_id``, as int64

The Parquet table ``manifest`` lists the shards with their ``base``, the total token count of all
preceding shards. It is written last. Each task attempt writes to unique file names, so files from
failed attempts are not listed in the manifest and are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.llm.arrays import pack_binary_column, slice_by_budget
from reknock.llm.text import sanitize_text
from reknock.llm.tokens import TokenEncoder
from reknock.sources.files import Location

_TOKEN_BATCH_SIZE = 2**20


def write_token_files(documents: DataFrame, folder: str, encoder: TokenEncoder) -> None:
    """Tokenize every ``text`` and write the token ids to a new ``folder``, sorted by ``doc_id``.

    The folder must be on a file system that Arrow can access from every executor. A null or empty
    text encodes to just the end-of-text token. Rows with a null id come first, and rows with
    duplicate ids are all written, ordered by a hash of the text. Other columns are ignored. Empty
    input produces no shards.
    """
    target = Location(documents.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{target} holds token files already")
    target.make_folder()
    # An unpartitioned window is safe here because it receives only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = (
        documents.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(
            partial(_write_shard, target.uri, encoder),
            "shard bigint, name string, id_bytes bigint, n_unnamed bigint, n_tokens bigint",
        )
        .withColumn("base", F.zeroifnull(F.sum("n_tokens").over(preceding_shards)))
    )
    (target / "manifest").write_rows(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` is a binary column of
    little-endian unsigned 32-bit integers.
    """
    source = Location(spark, folder)
    manifest = spark.read.parquet((source / "manifest").path)
    n_shards = max(1, manifest.count())
    return manifest.repartitionById(n_shards, F.col("shard").cast("int")).mapInArrow(
        partial(_read_shards, source.uri),
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _write_shard(
    folder: str, encoder: TokenEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, path = fs.FileSystem.from_uri(folder)
    shard_id = TaskContext.get().partitionId()
    shard_name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    bytes_per_token = 2 if encoder.max_id() < 2**16 else 4
    n_tokens = n_null_ids = 0
    with (
        filesystem.open_output_stream(f"{path}/{shard_name}.bin") as token_file,
        filesystem.open_output_stream(f"{path}/{shard_name}.idx") as offset_file,
        filesystem.open_output_stream(f"{path}/{shard_name}.doc") as doc_id_file,
    ):
        offset_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            n_null_ids += batch["doc_id"].null_count
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            for token_ids, lengths in encoder.encode(batch["text"]):
                token_file.write(token_ids.astype(f"<u{bytes_per_token}"))
                offset_file.write((n_tokens + lengths.cumsum()).astype("<u8"))
                n_tokens += len(token_ids)
    shard_stats = {
        "id_bytes": bytes_per_token,
        "n_unnamed": n_null_ids,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard_id, "name": shard_name, **shard_stats}]
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    # Memory-map local or mounted files. Use range reads on other file systems.
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with (
            open_file(f"{path}/{shard['name']}.bin") as token_file,
            open_file(f"{path}/{shard['name']}.idx") as offset_file,
            open_file(f"{path}/{shard['name']}.doc") as doc_id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
            doc_ids = pa.array(
                doc_ids, mask=np.arange(len(doc_ids)) < shard["n_unnamed"]
            )
            if token_file.size() != shard["n_tokens"] * shard["id_bytes"]:
                raise OSError(
                    f"{shard['name']}.bin does not have the size in the manifest"
                )
            for row_slice in slice_by_budget(np.diff(offsets), _TOKEN_BATCH_SIZE):
                batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
                buffer = token_file.read_buffer(
                    (batch_offsets[-1] - batch_offsets[0]) * shard["id_bytes"]
                )
                token_ids = np.frombuffer(buffer, f"<u{shard['id_bytes']}")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": shard["base"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "token_ids": pack_binary_column(
                            token_ids.astype("<u4"), batch_offsets - batch_offsets[0]
                        ),
                    }
                )
