"""Writes encoded documents as flat token files, and reads them back.

A dataset is a folder of shards in ascending document order. Each shard has

- ``<shard>.tokens``: the ids of all its documents, one after the other, as
  little-endian unsigned integers of 16 bits where the vocabulary allows, else 32;
- ``<shard>.index``: little-endian signed 64-bit integers: the number n of documents,
  their n ids, and the n + 1 offsets of their first tokens and of the end, counted
  from the start of the shard.

A shard's base, the number of tokens before it, is the sum of the sizes of the
shards before it; base plus offset is a token's place in the whole dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.bpe import default_tokenizer, share_definition
from crawlframe.llm.tables import read_table
from crawlframe.llm.words import TextEncoder, WordSplitter
from crawlframe.session import checkpoint_dir, stash

# The id written for a document whose own id is null.
NULL_ID = -(2**63)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


@lru_cache(2)
def _library_encoder(definition: str) -> TextEncoder:
    """Encodes with the tokenizers library, each distinct word once; one for each worker and definition."""
    splitter = WordSplitter(definition)
    tokenize = splitter.tokenizer.model.tokenize
    return TextEncoder(splitter, lambda word: [token.id for token in tokenize(word)])


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files in ``folder``; returns one row per shard.

    Documents are written in ascending ``doc_id`` order, null ids first, each
    followed by ``end_id``. Null texts count as empty. Repeated rows are written as
    often as they occur. A repeated task writes the same file again under its
    final name, so a lost executor leaves no half shard behind. The rows
    returned are ``shard``, ``n_docs``, ``n_tokens`` and ``base``.
    """
    definition = share_definition(docs.sparkSession, tokenizer_file)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _library_encoder(definition.value)
        wide = max([end_id, *encoder.chunks.splitter.vocabulary.values(), *encoder.chunks.splitter.specials.values()])
        kind, end = ("<u2" if wide < 2**16 else "<u4"), np.asarray([end_id], "<u4").tobytes()
        store, path = open_folder(folder)
        shard, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        name, ids, offsets = f"{path}/{shard:06d}", [], [0]
        with store.open_output_stream(f"{name}.{own}") as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    tokens = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                    out.write(tokens.astype(kind).tobytes())
                    ids.append(NULL_ID if doc_id is None else doc_id)
                    offsets.append(offsets[-1] + len(tokens))
        with store.open_output_stream(f"{name}.{own}-index") as out:
            out.write(np.asarray([len(ids), *ids, *offsets], "<i8").tobytes())
        store.move(f"{name}.{own}", f"{name}.tokens")
        store.move(f"{name}.{own}-index", f"{name}.index")
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "n_docs": [len(ids)], "n_tokens": [offsets[-1]], "token_bytes": [int(kind[-1])]}
        )

    store, path = open_folder(folder)
    store.create_dir(path)
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stash(
        in_order.mapInArrow(write_shard, "shard long, n_docs long, n_tokens long, token_bytes long"), "token-shards"
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """The documents in the token files of ``folder``: ``doc_id``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` is the document's place in the whole dataset; ``token_ids`` are its ids
    as little-endian unsigned 32-bit integers. Local files are mapped into
    memory, so only the pages in use are loaded.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        def load(name: str, kind: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", kind, "r")
            with store.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.readall(), kind)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            index = load(f"{shard['shard']:06d}.index", "<i8")
            n = int(index[0])
            ids, offsets = index[1 : n + 1], index[n + 1 :]
            tokens = load(f"{shard['shard']:06d}.tokens", f"<u{shard['token_bytes']}")
            for at in range(0, n, 256):
                to = min(at + 256, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[at:to], mask=ids[at:to] == NULL_ID),
                        pa.array(offsets[at:to] + shard["base"]),
                        pa.array(np.diff(offsets[at : to + 1])),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1 : to + 1])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    spread = shards.repartition(max(1, shards.sparkSession.sparkContext.defaultParallelism * 4), "shard")
    return spread.mapInArrow(read_shards, "doc_id long, start long, n_tokens long, token_ids binary")


def token_file_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and return each document's place, size and checksum in them."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex[:12]}"
    shards = write_token_files(docs, tokenizer_file or default_tokenizer(), end_id, target)
    return read_token_files(shards, target).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
