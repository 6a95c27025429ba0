"""Read and write token ids as flat binary files with Elias-Fano encoded document boundaries.

An output directory contains shards of consecutive documents and a Parquet manifest listing them::

    shards/<name>.ids       concatenated token ids, as little-endian 16-bit or 32-bit integers
    shards/<name>.bounds    each document's start offset, plus the end offset of the last one
    shards/<name>.docs      document ids relative to the shard's first, also Elias-Fano encoded
    manifest/               one row per shard, with its offset in the global token stream

Each task writes its shards under unique names, and Spark commits only the manifest, so files left
by failed or duplicate task attempts are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, monotonically_increasing_id

from graphgauge.llm.arrays import (
    lengths_to_offsets,
    iter_batch_ranges,
    to_binary,
    to_lists,
    from_lists,
)
from graphgauge.llm.documents import KEY_COLUMNS, key_columns
from graphgauge.llm.elias_fano import EliasFano
from graphgauge.llm.tasks import map_batches, iter_text_slices
from graphgauge.llm.tokenizing import ENCODING_BYTES, TextEncoder
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import materialize
from graphgauge.plans.skew import shuffle_partitions
from graphgauge.sources.files import Folder, new_output

_MANIFEST_SCHEMA = (
    "name string, id_bytes int, n_docs long, n_tokens long, first_id long, last_id long"
)
_DOCS_PER_READ = 1 << 14
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int = 1 << 26,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` come last, and
    duplicate rows are all written. Other columns are ignored, and empty input produces an empty
    manifest. A shard is closed once it reaches ``shard_tokens``; documents never span shards. The
    output directory must be empty and on a file system accessible to both Spark and PyArrow.
    """
    if not 0 <= end_id < 1 << 31 or shard_tokens < 1:
        raise ValueError("end_id must fit 31 bits, and shard_tokens must be positive")
    spark = docs.sparkSession
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    with new_output(spark, path) as output:
        (output / "shards").create()
        shards_uri = (output / "shards").uri()

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            writer = None
            for batch in batches:
                for chunk in iter_text_slices(
                    batch["text"], min(ENCODING_BYTES, shard_tokens)
                ):
                    ids, offsets = from_lists(
                        broadcast_encoder.value.encode(batch["text"][chunk])
                    )
                    writer = writer or _ShardWriter(shards_uri, id_bytes)
                    ids_with_eos = np.insert(ids, offsets[1:], end_id)
                    writer.append(
                        batch["doc_id"][chunk], ids_with_eos, np.diff(offsets) + 1
                    )
                    if writer.n_tokens >= shard_tokens:
                        yield writer.close()
                        writer = None
            if writer:
                yield writer.close()

        sort_keys = [isnull("doc_id"), *KEY_COLUMNS]
        sorted_docs = (
            docs.select(col("doc_id").cast("long"), "text", *key_columns())
            .repartitionByRange(shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop(*KEY_COLUMNS)
        )
        shards = map_batches(sorted_docs, write_shards, _MANIFEST_SCHEMA)
        manifest = materialize(
            shards.withColumn("serial", monotonically_increasing_id())
        )
        start_offset = F.sum("n_tokens").over(global_cumulative_window("serial")) - col(
            "n_tokens"
        )
        manifest.withColumn("start", start_offset).drop("serial").write.parquet(
            (output / "manifest").path
        )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a completed output directory, with one row per shard."""
    output = Folder(spark, path)
    if not output.is_complete():
        raise FileNotFoundError(f"{path} holds no finished token files")
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        (output / "manifest").path
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    shards_uri = (Folder(spark, path) / "shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_entry in batch.to_pylist():
                yield from ShardReader(shards_uri, manifest_entry).batches(packed)

    shards = read_manifest(spark, path).repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        shards, read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _resolve_path(base_uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{re.sub('^s3a:', 's3:', base_uri)}/{name}")


class _ShardWriter:
    """Streams token ids to a file, keeping only document ids and lengths in memory."""

    def __init__(self, shards_uri: str, id_bytes: int):
        self.n_tokens = 0
        self._name = uuid.uuid4().hex
        self._id_bytes = id_bytes
        self._system, self._stem = _resolve_path(shards_uri, self._name)
        self._ids = self._system.open_output_stream(f"{self._stem}.ids")
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._ids.write(token_ids.astype(f"<u{self._id_bytes}"))
        self._doc_ids.append(np.array(doc_ids.drop_null()))
        self._lengths.append(lengths)
        self.n_tokens += len(token_ids)

    def close(self) -> pa.RecordBatch:
        """Finalize the shard's files and return its manifest row."""
        self._ids.close()
        lengths = np.concatenate(self._lengths)
        doc_ids = np.concatenate(self._doc_ids)
        for suffix, values in (
            ("bounds", lengths_to_offsets(lengths)),
            ("docs", doc_ids - doc_ids[:1]),
        ):
            with self._system.open_output_stream(f"{self._stem}.{suffix}") as stream:
                stream.write(EliasFano.encode(values).to_bytes())
        first_id, last_id = doc_ids[[0, -1]] if len(doc_ids) else (None, None)
        return pa.record_batch(
            {
                "name": [self._name],
                "id_bytes": pa.array([self._id_bytes], pa.int32()),
                "n_docs": [len(lengths)],
                "n_tokens": [self.n_tokens],
                "first_id": pa.array([first_id], pa.int64()),
                "last_id": pa.array([last_id], pa.int64()),
            }
        )


class ShardReader:
    """Random-access reader for one shard, given the ``shards/`` URI and the shard's manifest row."""

    def __init__(self, shards_uri: str, manifest_entry: dict):
        self._entry = manifest_entry
        self._system, self._stem = _resolve_path(shards_uri, manifest_entry["name"])

    def _sequence(self, suffix: str) -> EliasFano:
        with self._system.open_input_stream(f"{self._stem}.{suffix}") as stream:
            return EliasFano.from_bytes(stream.read())

    @cached_property
    def _bounds(self) -> EliasFano:
        return self._sequence("bounds")

    def _read(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._entry["id_bytes"]
        n_ids = int(end - start)
        with self._system.open_input_file(f"{self._stem}.ids") as file:
            content = file.read_at(id_bytes * n_ids, id_bytes * int(start))
        return np.frombuffer(content, f"<u{id_bytes}", n_ids)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` within the shard."""
        return self._read(*self._bounds.take([index, index + 1]))

    def batches(self, packed: bool) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, as record batches with the ``read_token_files`` schema."""
        relative_doc_ids = self._sequence("docs")
        n_docs = self._entry["n_docs"]
        for chunk_start in range(0, n_docs, _DOCS_PER_READ):
            indices = np.arange(
                chunk_start, min(chunk_start + _DOCS_PER_READ, n_docs) + 1
            )
            bounds = self._bounds.take(indices).astype(np.int64)
            has_id = indices[:-1] < relative_doc_ids.size
            doc_ids = np.full(len(has_id), self._entry["first_id"] or 0, np.int64)
            doc_ids[has_id] += relative_doc_ids.take(indices[:-1][has_id]).astype(
                np.int64
            )
            for start, end in iter_batch_ranges(bounds, _TOKENS_PER_READ):
                ids = self._read(bounds[start], bounds[end]).astype("<i4")
                offsets = bounds[start : end + 1] - bounds[start]
                ids_column = (
                    to_binary(ids.view(np.uint8), 4 * offsets)
                    if packed
                    else to_lists(ids, offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids[start:end], mask=~has_id[start:end]),
                        "start": self._entry["start"] + bounds[start:end],
                        "n_tokens": np.diff(offsets),
                        "ids": ids_column,
                    }
                )
