"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints are linked when at most a few of their 64 bits differ. To find all such pairs, the bits are cut into
more bands than bits may differ, so a linked pair agrees fully on at least two bands: its distance over
these two bands is zero, and both fingerprints lie on the same vantage pattern there. Each pair of bands and
pattern is a shard. Within a shard a vantage-point tree splits the fingerprints by their distance from one of
them; by the triangle inequality only those close to the split can have links across it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.components import connected_components
from crawlframe.llm.tables import read_table
from crawlframe.session import stash

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
# Shingles whose bits are counted at a time, which bounds the memory for long texts.
BLOCK = 50_000
# Shards up to this size are compared directly, by vectorized shifts.
SMALL_SHARD = 16
LEAF = 128


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a whole text, repeats included; 0 for a text without words.

    A bit is 1 if it is set in more than half of the shingles' hashes.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans, hash_of, counts = list(zip(starts[:n].tolist(), ends[-n:].tolist())), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in spans[at : at + BLOCK]], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long; an existing column of that name is replaced."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprints("text"))


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def vantage_blocks(points: np.ndarray, members: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of index sets that together hold every pair of ``members`` at distance ``most`` or less."""
    if len(members) <= LEAF:
        yield members, members
        return
    distance = _differ(points[members], points[members[0]]).astype(int)
    middle = int(np.median(distance))
    if middle == distance.max():
        middle -= 1
    inner, outer = distance <= middle, distance > middle
    yield members[inner & (distance > middle - most)], members[outer & (distance <= middle + most)]
    if not inner.any():  # all at one distance: no split can separate them
        yield members, members
        return
    yield from vantage_blocks(points, members[inner], most)
    yield from vantage_blocks(points, members[outer], most)


def shard_links(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``most`` bits do, but one per fingerprint at most."""
    root = np.arange(len(points))
    for rows, columns in vantage_blocks(points, root.copy(), most):
        for at in range(0, len(rows), LEAF):
            near = _differ(points[rows[at : at + LEAF], None], points[columns][None]) <= most
            a, b = np.nonzero(near)
            a, b = rows[at + a], columns[b]
            while len(a):
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                apart = low != high
                a, b = a[apart], b[apart]
                np.minimum.at(root, high[apart], low[apart])
                while (root[root] != root).any():
                    root = root[root]
    moved = np.flatnonzero(root != np.arange(len(points)))
    return points[moved], points[root[moved]]


def find_links(fingerprints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all pairs within ``most`` bits."""
    edges = [round(64 * i / (most + 2)) for i in range(most + 3)]
    bands = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << hi - lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    shards = [F.struct(F.lit(i).alias("bands"), bands[x].alias("one"), bands[y].alias("two")) for i, (x, y) in enumerate(combinations(range(len(bands)), 2))]
    placed = fingerprints.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
    placed = placed.select(F.xxhash64("shard").alias("shard"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, points = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                shard = np.concatenate([shard, batch.column(0).to_numpy()])
                points = np.concatenate([points, batch.column(1).to_numpy()])
            whole = len(shard) if batch is None else int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            a, b = _links_of_shards(shard[:whole], points[:whole], most)
            shard, points = shard[whole:], points[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return placed.repartition("shard").sortWithinPartitions("shard").mapInArrow(compare, "a long, b long")


def _links_of_shards(shard: np.ndarray, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each shard; ``shard`` is sorted."""
    starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(shard)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat(sizes <= SMALL_SHARD, sizes)
    for shift in range(1, min(SMALL_SHARD, int(sizes.max(initial=1)))):
        near = (shard[shift:] == shard[:-shift]) & small[shift:] & (_differ(points[shift:], points[:-shift]) <= most)
        left.append(points[shift:][near])
        right.append(points[:-shift][near])
    for at, size in zip(starts[sizes > SMALL_SHARD], sizes[sizes > SMALL_SHARD]):
        a, b = shard_links(points[at : at + size], most)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def group_near_duplicates(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``fingerprint`` and ``component_id`` for each distinct fingerprint of ``prints`` (doc_id, fingerprint).

    ``component_id`` is the smallest document id that can be reached over links; null ids count only where a
    whole component has no other. Copies share a fingerprint and are compared once.
    """
    distinct = stash(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = connected_components(find_links(distinct.select("fingerprint"), most)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    return rooted.join(firsts, "component").select("fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, most: int = MOST_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays, once."""
    # Rows are packed into one column, so that theirs may have any names.
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    marked = stash(add_fingerprints(packed, shingle_words).select("row", "doc_id", "fingerprint"), "marked-documents")
    groups = group_near_duplicates(marked.select("doc_id", "fingerprint"), most).withColumnRenamed("fingerprint", "group_print")
    first = (F.col("fingerprint") == F.col("group_print")) & F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = marked.join(groups, first, "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    prints = stash(add_fingerprints(docs).select("doc_id", "fingerprint"), "document-fingerprints")
    grouped = prints.join(group_near_duplicates(prints), "fingerprint")
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
