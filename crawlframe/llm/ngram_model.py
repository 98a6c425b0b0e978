"""Scores texts with a word-pair model kept in an Elias-Fano trie.

The trie has two levels, each a folder of files that workers map into memory:

- words: their hashes in ascending order, their letters and counts. A word's place over all files is its id.
- successors: for each word, the words seen after it, as ascending ids on top of the last value of the word
  before. Pointers to each word's range and the ids themselves are Elias-Fano sequences, and each successor has its
  probability in one byte.

A pair is looked up by searching its second word within the range of the first. Probabilities are discounted by a
fixed amount; what this frees in a context goes to all words by their own counts, and there in turn to unseen words.

Files hold a bounded number of entries each, split by word and successor, so a very common word
spreads over several. Workers map the files from the shared folder and read only the parts they search.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.elias_fano import EliasFano
from crawlframe.llm.tables import id_remainder, read_table
from crawlframe.llm.token_files import open_folder
from crawlframe.session import checkpoint_dir, stash

# Ends each text and stands before its first word. No word holds a space.
END = " "
DISCOUNT = 0.75
# A probability's byte counts steps of this many decimal orders.
STEP = 1 / 24
WORDS_PER_FILE = 500_000
PAIRS_PER_FILE = 1_000_000
# Letters of text that are handled at a time.
BATCH_LETTERS = 4_000_000


class Tokens:
    """The words of some texts, each distinct one kept once, with ``END`` after each text."""

    def __init__(self, texts: list[str | None]):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([t or "" for t in texts], pa.large_string())))
        words, doc = lists.flatten(), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(real).dictionary_encode()
        self.words = pa.concat_arrays([coded.dictionary.cast(pa.large_string()), pa.array([END], pa.large_string())])
        self.end = len(self.words) - 1
        self.sizes = np.bincount(doc.filter(real).to_numpy(zero_copy_only=False), minlength=len(texts)) + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.full(self.sizes.sum(), self.end)
        inner = np.ones(len(self.codes), bool)
        inner[self.starts + self.sizes - 1] = False
        self.codes[inner] = coded.indices.to_numpy(zero_copy_only=False)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's predecessor, and the token."""
        return np.r_[self.end, self.codes[:-1]], self.codes


def _by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Document ids and texts, gathered until they have enough letters."""
    ids, texts, letters = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*[column.to_pylist() for column in batch.columns]):
            ids.append(doc_id)
            texts.append(text)
            letters += len(text or "")
            if letters >= BATCH_LETTERS:
                yield ids, texts
                ids, texts, letters = [], [], 0
    if ids:
        yield ids, texts


def _save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file. A repeated task writes the same file again under its final name."""
    store, path = open_folder(folder)
    row = pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.large_binary()) for a in arrays.values()], list(arrays))
    own = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out, pa.ipc.new_file(out, row.schema) as file:
        file.write(row)
    store.move(own, f"{path}/{name}")


KINDS = {"letters": np.uint8, "code": np.uint8, "ids_low": np.uint64, "ids_high": np.uint64, "at_low": np.uint64, "at_high": np.uint64}


@lru_cache(8)
def _load(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the folder allows. Only a few files stay mapped at a time."""
    store, path = open_folder(folder)
    source = pa.memory_map(f"{path}/{name}") if isinstance(store, fs.LocalFileSystem) else store.open_input_file(f"{path}/{name}")
    row = pa.ipc.open_file(source).get_batch(0)
    return {c: np.frombuffer(row.column(c)[0].as_buffer(), KINDS.get(c, np.int64)) for c in row.schema.names}


@dataclass
class NgramModel:
    """Where the model's files are and what they begin with: a few numbers for each file."""

    folder: str
    tokens: int = 0
    vocabulary: int = 0
    word_files: list[tuple[int, int, int]] = field(default_factory=list)  # file, first hash, first id
    pair_files: list[tuple[int, int, int]] = field(default_factory=list)  # file, first word, first successor

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of each word; -1 and 0 for unknown ones. Letters are compared, not only hashes."""
        # Arrow makes an array of strings several times faster than a list.
        hashes = np.array([xxhash.xxh64_intdigest(w.encode(), 42) for w in words.to_numpy(zero_copy_only=False)], np.uint64).view(np.int64)
        ids, counts = np.full(len(words), -1), np.zeros(len(words), np.int64)
        order = np.argsort(hashes)
        cuts = [*np.searchsorted(hashes[order], [first for _, first, _ in self.word_files]), len(words)]
        for (file, _, first_id), start, end in zip(self.word_files, cuts, cuts[1:]):
            if start < end:
                level, left = _load(self.folder, f"words-{file:06d}"), order[start:end]
                n = len(level["hash"])
                text = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(level["offsets"]), pa.py_buffer(level["letters"])])
                at = np.searchsorted(level["hash"], hashes[left])
                while len(left):  # more than once only where hashes collide
                    inside = at < n
                    left, at = left[inside], at[inside]
                    alike = level["hash"][at] == hashes[left]
                    left, at = left[alike], at[alike]
                    equal = pc.equal(text.take(pa.array(at)), words.take(pa.array(left))).to_numpy(zero_copy_only=False).astype(bool)
                    ids[left[equal]], counts[left[equal]] = at[equal] + first_id, level["count"][at[equal]]
                    left, at = left[~equal], at[~equal] + 1
        return ids, counts

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """The counts of ids in ascending order."""
        cuts = [*np.searchsorted(ids, [first for *_, first in self.word_files]), len(ids)]
        parts = [
            _load(self.folder, f"words-{file:06d}")["count"][ids[start:end] - first]
            for (file, _, first), start, end in zip(self.word_files, cuts, cuts[1:])
            if start < end
        ]
        return np.concatenate(parts)

    def successors(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For id pairs in ascending order: the discounted probability of the second after the first, 0 if never seen
        there, and how many different words follow the first."""
        chance, followers = np.zeros(len(word)), np.zeros(len(word), np.int64)
        for i, (file, low, low_word) in enumerate(self.pair_files):
            most = self.pair_files[i + 1][1] if i + 1 < len(self.pair_files) else self.vocabulary
            start, end = np.searchsorted(before, [low, most + 1])
            if start == end:
                continue
            level = _load(self.folder, f"pairs-{file:06d}")
            at, ids = EliasFano(level, "at"), EliasFano(level, "ids")
            new = np.r_[True, before[start + 1 : end] != before[start : end - 1]]
            context, back = before[start:end][new], np.cumsum(new) - 1
            here = np.minimum(context - low, at.n - 1)
            first, last = np.split(at.get(np.r_[here, np.minimum(here + 1, at.n - 1)]), 2)
            followers[start:end] += (last - first)[back]
            base = np.where(first > 0, ids.get(np.maximum(first - 1, 0)), 0)
            found = ids.find(base[back] + word[start:end], first[back], last[back])
            seen = np.flatnonzero(found >= 0)
            chance[start + seen] = 10 ** (-STEP * level["code"][found[seen]])
        return chance, followers

    def score(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Tokens, known tokens and log10 probabilities of each text, by word counts alone and by the model."""
        tokens = Tokens(texts)
        ids, counts = self.look_up(tokens.words)
        plain = np.log10((counts + 1) / (self.tokens + self.vocabulary + 1))
        free = DISCOUNT * self.vocabulary / self.tokens if self.tokens else 1.0
        alone = np.maximum(counts - DISCOUNT, 0) / max(self.tokens, 1) + free / (self.vocabulary + 1)

        by_rank = np.argsort(ids, kind="stable")
        rank = np.argsort(by_rank)
        before, word = tokens.pairs()
        pairs, back = np.unique(rank[before] * len(ids) + rank[word], return_inverse=True)
        before, word = by_rank[pairs // len(ids)], by_rank[pairs % len(ids)]
        chance, followers = np.zeros(len(pairs)), np.zeros(len(pairs), np.int64)
        known = np.searchsorted(ids[before], 0)  # unknown contexts come first
        chance[known:], followers[known:] = self.successors(ids[before[known:]], ids[word[known:]])
        rest = np.where(counts[before] > 0, DISCOUNT * followers / np.maximum(counts[before], 1), 1.0)
        model = np.log10(np.minimum(chance + rest * alone[word], 1.0))
        return {
            "n_tokens": tokens.sizes,
            "n_known": np.add.reduceat((counts > 0)[tokens.codes].astype(np.int64), tokens.starts),
            "base_score": np.add.reduceat(plain[tokens.codes], tokens.starts),
            "score": np.add.reduceat(model[back], tokens.starts),
        }


def add_up_pairs(before: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, with their summed counts, from rows in any order."""
    # One number for each pair: every id has successors, so a file with n rows spans n first words at most.
    order = np.argsort((before - before.min()) * (word.max() + 1) + word)
    before, word, count = before[order], word[order], count[order]
    new = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])])
    return before[new], word[new], np.add.reduceat(count, new)


def _write(rows: DataFrame, write: Callable[[int, pa.Table], dict[str, int]], schema: str) -> list[tuple]:
    """Let each partition that has rows write one file; returns what ``write`` says about each, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            file = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"file": file} | write(file, pa.Table.from_batches(held))])

    return sorted(map(tuple, rows.mapInArrow(run, f"file long, {schema}").collect()))


def fit_ngram_model(docs: DataFrame, folder: str) -> NgramModel:
    """Count all words and word pairs of ``docs`` (doc_id, text) and write the trie to ``folder``.

    Null texts count as empty; an empty text is an end after an end. Repeated rows count as often as they occur.
    """
    store, path = open_folder(folder)
    store.create_dir(path)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in _by_batch(batches):
            tokens = Tokens(some)
            yield pa.RecordBatch.from_arrays([tokens.words.cast(pa.string()), pa.array(np.bincount(tokens.codes, minlength=len(tokens.words)))], ["word", "count"])

    words = texts.mapInArrow(count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
    words = stash(words.withColumn("hash", F.xxhash64("word")), "word-counts")
    vocabulary, total = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()

    def write_words(file: int, rows: pa.Table) -> dict[str, int]:
        text = pa.concat_arrays(rows["word"].cast(pa.large_string()).chunks)
        _, offsets, letters = text.buffers()
        arrays = {
            "hash": rows["hash"].to_numpy(),
            "count": rows["count"].to_numpy(),
            "offsets": np.frombuffer(offsets, np.int64)[: len(text) + 1],
            "letters": np.frombuffer(letters or b"", np.uint8),
        }
        _save(folder, f"words-{file:06d}", arrays)
        return {"first": int(arrays["hash"][0]), "n": len(text)}

    in_order = words.repartitionByRange(vocabulary // WORDS_PER_FILE + 1, "hash").sortWithinPartitions("hash", "word")
    model = NgramModel(folder, total, vocabulary)
    ids = 0
    for file, first, n in _write(in_order, write_words, "first long, n long"):
        model.word_files.append((file, first, ids))
        ids += n
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in _by_batch(batches):
            tokens = Tokens(some)
            ids, _ = shared.value.look_up(tokens.words)
            order = np.argsort(ids)
            rank = np.argsort(order)
            before, word = tokens.pairs()
            pairs, times = np.unique(rank[before] * len(ids) + rank[word], return_counts=True)
            columns = (ids[order[pairs // len(ids)]], ids[order[pairs % len(ids)]], times)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["before", "word", "count"])

    pairs = stash(texts.mapInArrow(count_pairs, "before long, word long, count long"), "word-pairs")

    def write_pairs(file: int, rows: pa.Table) -> dict[str, int]:
        before, word, count = add_up_pairs(*(rows[c].to_numpy() for c in ("before", "word", "count")))
        low, most = int(before[0]), int(before[-1])
        starts = np.searchsorted(before, np.arange(low, most + 2))
        # Each range goes on from the last value of the one before, so all ids together ascend.
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        base = np.r_[0, np.cumsum(word[np.r_[heads[1:], len(word)] - 1])[:-1]]
        ids = word + np.repeat(base, np.diff(np.r_[heads, len(word)]))
        share = (count - DISCOUNT) / shared.value.counts_of(before)
        code = np.clip(np.rint(-np.log10(share) / STEP), 0, 255).astype(np.uint8)
        _save(folder, f"pairs-{file:06d}", {**EliasFano.build(starts, "at"), **EliasFano.build(ids, "ids"), "code": code})
        return {"low": low, "low_word": int(word[0])}

    files = pairs.count() // PAIRS_PER_FILE + 1
    # Each file's rows are sorted where it is written, as numbers in arrays.
    model.pair_files = _write(pairs.repartitionByRange(files, "before", "word"), write_pairs, "low long, low_word long")
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Null texts count as empty and have one token, their end. Columns other than ``doc_id`` are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _by_batch(batches):
            found = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, found.values())], ["doc_id", *found])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a model of those outside the held-out seventh."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(7) == 2
    model = fit_ngram_model(docs.filter(~held_out), f"{checkpoint_dir(spark).rstrip('/')}/ngram-model-{uuid.uuid4().hex[:12]}")
    return score_texts(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
