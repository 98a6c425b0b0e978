"""Aligns the tokens that two tokenizers make of the same texts, and counts which tokens go together.

One side is a byte-level BPE file of the ``tokenizers`` library, the other a ``sentencepiece`` model. Both cover
the same bytes: a space and the text. For each batch of documents, an as-of join keyed by document finds the token of the
other side that covers each token's start, in both directions. Two tokens overlap if and only if one of them
covers the other's start, so the union of both directions holds all overlaps. Where starts are equal, the tokens before them
ended together, and a new group begins.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crawlframe.llm.tables import read_table
from crawlframe.llm.words import byte_letters
from crawlframe.session import stash

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Neither tokenizer merges across a space that follows another character, so each stretch is encoded once and remembered.
STRETCHES = re.compile(r"(?<=\S) ")
REMEMBERED_STRETCHES = 200_000
REMEMBERED_LETTERS = 20_000_000
STRETCHES_TOGETHER = 2000
# Letters of text that are aligned at a time.
BATCH_LETTERS = 2_000_000
# Token pairs of which every executor gets a copy, at most.
SHARED_PAIRS = 1_000_000

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
ARROW = pa.schema(
    [(name, pa.int64()) for name in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)


class TokenPairs:
    """Both tokenizers, the bytes of their entries, and the stretches of text that they have encoded."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        entries = {i: bytes(map(to_byte.__getitem__, t)) for t, i in json.loads(byte_definition)["model"]["vocab"].items()}
        self.a_bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.lone_space = [self.b.piece_to_id(SPACE)]
        self.cuts = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        n = max(len(self.a_bytes), len(self.b_bytes))
        # An id inside a group, at its start, and at the start of its second half.
        self.texts = [mark + str(i) for mark in ",;|" for i in range(n)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.letters = 0

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches, each of which follows a space; None where a side does not give back the text.

        Many are encoded as one text and cut apart again. Those that do not fit in, such as blank ones, go one by one.
        """
        blocks, alone = [[]], []
        for stretch in stretches:
            (blocks[-1] if stretch and not stretch[-1].isspace() and self.cuts else alone).append(stretch)
            if len(blocks[-1]) == STRETCHES_TOGETHER:
                blocks.append([])
        alone += self._learn_blocks([block for block in blocks if block])
        for stretch in alone:
            if self._learn_blocks([[stretch]]):
                self.known[stretch] = None

    def _learn_blocks(self, blocks: list[list[str]]) -> list[str]:
        """Encode the stretches of each block together; returns those of blocks that a side did not give back."""
        failed: list[str] = []
        texts = [" ".join(block) for block in blocks]
        ours = self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        theirs = self.b.encode(texts, num_threads=1)
        for block, text, one, b in zip(blocks, texts, ours, theirs):
            raw, ends = b" " + text.encode(), np.cumsum([len(stretch.encode()) + 1 for stretch in block])
            sides = _cut(one.ids, self.a_bytes, self.a_lengths, raw, ends), _cut(b or self.lone_space, self.b_bytes, self.b_lengths, raw, ends)
            self.letters += len(text)
            if None in sides:
                failed += block
            else:
                self.known.update(zip(block, zip(*sides)))
        return failed

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """The ids of both sides for each text, as 32-bit integers; none where a side does not give back the text."""
        if len(self.known) > REMEMBERED_STRETCHES or self.letters > REMEMBERED_LETTERS:
            self.known, self.letters = {}, 0
        cut = [(STRETCHES.split(t) if self.cuts else [t]) if t else [] for t in texts]
        self._learn(list({s for stretches in cut for s in stretches if s not in self.known}))
        out = []
        for stretches in cut:
            found = [self.known[s] for s in stretches]
            out.append((b"", b"") if None in found else (b"".join([a for a, _ in found]), b"".join([b for _, b in found])))
        return out


def _cut(ids: list[int], entries: list[bytes], lengths: np.ndarray, raw: bytes, ends: np.ndarray) -> list[bytes] | None:
    """The ids up to each of the byte positions ``ends``, as 32-bit integers; None if they do not give back ``raw``."""
    if b"".join(map(entries.__getitem__, ids)) != raw:
        return None
    reached = np.cumsum(lengths[ids])
    last = np.searchsorted(reached, ends)
    if (reached[last] != ends).any():
        return None
    packed, cuts = array("i", ids).tobytes(), ((last + 1) * 4).tolist()
    return [packed[start:end] for start, end in zip([0, *cuts], cuts)]


def _side(ids: list[bytes], lengths: np.ndarray) -> pd.DataFrame:
    """All tokens of one side: their document, the byte at which they start, id and position."""
    token = np.frombuffer(b"".join(ids), np.int32)
    ends = np.cumsum(lengths[token])
    doc = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in ids])
    return pd.DataFrame({"doc": doc, "at": ends - lengths[token], "start": ends - lengths[token], "id": token, "n": np.arange(len(token))})


def align_batch(coder: TokenPairs, texts: list[str | None]) -> dict[str, object]:
    """Counts, groups and overlapping token pairs of each text."""
    docs, coded = len(texts), coder.encode(texts)
    a, b = _side([x for x, _ in coded], coder.a_lengths), _side([x for _, x in coded], coder.b_lengths)
    # Both sides of a document have the same bytes, so places in the batch are in order on either side.
    over_a = pd.merge_asof(a, b.drop(columns="at").assign(at=b["start"]), on="at", by="doc", suffixes=("", "_other"))
    over_b = pd.merge_asof(b, a.drop(columns="at").assign(at=a["start"]), on="at", by="doc", suffixes=("", "_other"))
    opens_a = (over_a["start"] == over_a["start_other"]).to_numpy()
    opens_b = (over_b["start"] == over_b["start_other"]).to_numpy()
    new = over_b[~opens_b]  # equal starts are in the first direction already
    size = len(coder.b_bytes)
    code = np.concatenate([over_a["id"].to_numpy(np.int64) * size + over_a["id_other"].to_numpy(np.int64), new["id_other"].to_numpy(np.int64) * size + new["id"].to_numpy(np.int64)])
    doc = np.concatenate([over_a["doc"].to_numpy(), new["doc"].to_numpy()])
    n_links = np.bincount(doc, minlength=docs)

    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    first = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])][: len(code)])
    times = np.diff(np.r_[first, len(code)]).astype(np.int32)
    offsets = np.r_[0, np.cumsum(np.bincount(doc[first], minlength=docs))].astype(np.int32)

    # Group by group, first one side and then the other.
    place = np.argsort(np.concatenate([np.cumsum(opens_a) * 2, np.cumsum(opens_b) * 2 + 1]), kind="stable")
    n = len(coder.texts) // 3
    marked = np.concatenate([a["id"].to_numpy() + n * opens_a, b["id"].to_numpy() + 2 * n * opens_b])[place]
    written = list(map(coder.texts.__getitem__, marked.tolist()))
    n_a, n_b = (np.bincount(side["doc"], minlength=docs) for side in (a, b))
    ends = np.cumsum(n_a + n_b).tolist()
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(a["doc"].to_numpy()[opens_a], minlength=docs),
        "n_links": n_links,
        "groups": ["".join(written[start:end])[1:] for start, end in zip([0, *ends], ends)],
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(code[first])),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
    }


@lru_cache(1)
def _coder(byte_definition: str, piece_model: bytes) -> TokenPairs:
    """One pair of tokenizers for each worker, which has one core and so no use for threads of their own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenPairs(byte_definition, piece_model)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each document's tokens on both sides, cut into groups where both end, with all overlapping pairs.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the distinct overlaps, as the id on the first side times
    the size of the other vocabulary plus the id there, and ``times`` how often each occurs in the document. Texts that are null or
    empty, and those that a tokenizer does not give back byte by byte, have no tokens. There is one row for each row
    of ``docs``, numbered by ``row``; its columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(byte_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(*files.value)
        row = TaskContext.get().partitionId() << 40
        ids, texts, letters = [], [], 0

        def flush() -> pa.RecordBatch:
            found = {"row": np.arange(row, row + len(ids)), "doc_id": ids} | align_batch(coder, texts)
            return pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in ARROW], schema=ARROW)

        for batch in batches:
            for doc_id, text in zip(*[column.to_pylist() for column in batch.columns]):
                ids.append(doc_id)
                texts.append(text)
                letters += len(text or "")
                if letters >= BATCH_LETTERS:
                    yield flush()
                    row += len(ids)
                    ids, texts, letters = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, piece_vocabulary: int) -> DataFrame:
    """How often each token pair is linked in the corpus, and whether that is the most for its id on the second side."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = stash(links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count")), "pair-counts")
    other = (F.col("pair") % piece_vocabulary).alias("other")
    highest = counts.groupBy(other).agg(F.max("count").alias("highest"))
    return counts.withColumn("other", other).join(F.broadcast(highest), "other").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))


def link_totals(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row`` with links: ``n_best``, links that are the best of their second id, and ``count_sum`` over all links.

    The most frequent pairs, up to ``SHARED_PAIRS``, are sent to every executor. They make up nearly all links; only links
    of rare pairs are shuffled to meet their counts.
    """
    sizes = counts.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("pairs")).orderBy(F.desc("power")).collect()
    least, shared = 2**63 - 1, 0
    for size in sizes:
        shared += size["pairs"]
        if shared > SHARED_PAIRS:
            break
        least = 2 ** size["power"]
    common = F.broadcast(counts.filter(F.col("count") >= least))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts.filter(F.col("count") < least), "pair")
    parts = [part.select("row", "times", "count", "best") for part in (links.join(common, "pair"), rare)]
    summed = [p.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")) for p in parts]
    return summed[0].union(summed[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, folder: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual these pairs are in the corpus."""
    home = os.environ.get("TOKENIZER_DIR", "")
    piece_file = piece_file or os.path.join(home, "piece_bpe_32k.model")
    aligned = align_tokens(read_table(spark, folder, "documents"), byte_file or os.path.join(home, "byte_bpe_50k.json"), piece_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stash(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned")
    totals = link_totals(aligned, pair_counts(aligned, SentencePieceProcessor(model_file=piece_file).vocab_size()))
    return aligned.drop("pairs", "times").join(totals, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
