"""A sharded binary store of token ids, with Elias-Fano encoded document boundaries.

A store is a directory of shard files plus a Parquet ``manifest``. The manifest is written last and
lists each shard with its global token offset. A shard contains, in order:

* the concatenated token ids of its documents, as little-endian uint16 if the vocabulary fits and
  uint32 otherwise, so that the file can be memory-mapped as an array;
* the Elias-Fano encoded document boundaries, from 0 to the token count;
* the Elias-Fano encoded document ids, relative to the first; documents with a null id come last;
* a fixed-size footer.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col
from tokenizers import Tokenizer

from scorekit.llm import files
from scorekit.llm.arrays import RaggedArray, iter_batch_ranges, sizes_to_bounds
from scorekit.llm.elias_fano import EliasFano
from scorekit.llm.tasks import SLICE_BYTES, Columns, map_batches, to_utf8_bytes
from scorekit.llm.tokens import TOKEN_ID, Encoding
from scorekit.operators.ordering import with_running_totals
from scorekit.runtime import checkpoint_dataframe
from scorekit.sources.tables import write_table

MAGIC = b"EFTOKEN1"
# Byte lengths of the three sections, first document id, bytes per token id, and MAGIC.
_FOOTER = struct.Struct("<QQQqB8s")
_DOCUMENTS_PER_READ = 2**12
_MANIFEST_SCHEMA = (
    "file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


class Shard:
    """Random-access reader for one shard file. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER.size)
        )
        *section_sizes, self._first_doc_id, self._width, magic = _FOOTER.unpack(footer)
        if magic != MAGIC or sum(section_sizes) != footer_offset:
            raise ValueError("This is not a complete shard of token ids")
        token_bytes, bounds_bytes, doc_id_bytes = section_sizes
        self._file = file
        self.bounds = EliasFano.from_bytes(file.read_at(bounds_bytes, token_bytes))
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + bounds_bytes)
        )

    def __len__(self) -> int:
        return self.bounds.size - 1

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of the documents at indices ``[start, stop)``."""
        relative_ids = self._doc_ids.at(np.arange(start, min(stop, self._doc_ids.size)))
        null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
        return pa.concat_arrays(
            [pa.array(relative_ids.view(np.int64) + self._first_doc_id), null_ids]
        )

    def token_ids(self, start: int, stop: int) -> RaggedArray:
        """Load the token ids of the documents at indices ``[start, stop)`` in a single read."""
        bounds = self.bounds.at(np.arange(start, stop + 1)).view(np.int64)
        data = self._file.read_at(
            (bounds[-1] - bounds[0]) * self._width, bounds[0] * self._width
        )
        return RaggedArray(
            np.frombuffer(data, f"<u{self._width}").astype(TOKEN_ID), bounds - bounds[0]
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into a new store, sorted by ascending id, and return its manifest.

    Null text is treated as empty and yields only the end-of-document token. Long texts are not
    truncated. Every row is written: duplicate ids are ordered by text, and null ids come last.
    Other columns are ignored, and empty input produces a store with no shards.
    """
    folder = files.require_empty_dir(docs.sparkSession, path)
    max_token_id = max(
        encoding.end_id, *Tokenizer.from_str(encoding.definition).get_vocab().values()
    )
    write_partition = partial(
        _write_shard, folder, encoding, 2 if max_token_id < 2**16 else 4
    )
    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    sort_key = asc_nulls_last("doc_id")
    sorted_df = texts_df.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    manifest_df = checkpoint_dataframe(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
    )
    return write_table(
        with_running_totals(manifest_df, [], "file", {"n_tokens": "start"}),
        f"{path}/manifest",
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, token_ids`` for every document in a store.

    ``start`` is the document's global token offset. ``token_ids`` holds little-endian unsigned
    32-bit integers. A truncated shard raises an error.
    """
    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        repartitioned_df,
        partial(_read_shards, files.qualify_path(spark, path)),
        _DOCUMENT_SCHEMA,
    )


def _write_shard(
    folder: str, encoding: Encoding, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = files.task_file_name("tokens")
    token_counts = []
    doc_ids = []
    with files.published(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            doc_ids.append(np.array(batch["doc_id"].drop_null()))
            for texts in RaggedArray.of_bytes(batch["text"]).slices(2 * SLICE_BYTES):
                token_ids = encoding.encode(texts)
                file.write(token_ids.values.astype(f"<u{width}"))
                token_counts.append(token_ids.sizes)
        bounds = sizes_to_bounds(np.concatenate(token_counts))
        non_null_ids = np.concatenate(doc_ids)
        first_doc_id, last_doc_id = (
            non_null_ids[[0, -1]].tolist() if len(non_null_ids) else (None, None)
        )
        index = (
            EliasFano.of(bounds).to_bytes(),
            EliasFano.of(non_null_ids - non_null_ids[:1]).to_bytes(),
        )
        footer = _FOOTER.pack(
            bounds[-1] * width, *map(len, index), first_doc_id or 0, width, MAGIC
        )
        file.write(b"".join([*index, footer]))
    yield {
        "file": [file_name],
        "n_documents": [len(bounds) - 1],
        "n_tokens": bounds[-1:],
        "first_doc_id": [first_doc_id],
        "last_doc_id": [last_doc_id],
    }


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(f"{folder}/{entry['file']}") as file:
            yield from _iter_document_batches(Shard(file), entry["start"])


def _iter_document_batches(shard: Shard, token_offset: int) -> Iterator[Columns]:
    for doc_offset in range(0, len(shard), _DOCUMENTS_PER_READ):
        indices = np.arange(
            doc_offset, min(doc_offset + _DOCUMENTS_PER_READ, len(shard)) + 1
        )
        bounds = shard.bounds.at(indices).view(np.int64)
        for start, stop in iter_batch_ranges(bounds, SLICE_BYTES // TOKEN_ID.itemsize):
            token_ids = shard.token_ids(doc_offset + start, doc_offset + stop)
            yield {
                "doc_id": shard.doc_ids(doc_offset + start, doc_offset + stop),
                "start": token_offset + bounds[start:stop],
                "n_tokens": token_ids.sizes,
                "token_ids": token_ids.as_bytes(),
            }
