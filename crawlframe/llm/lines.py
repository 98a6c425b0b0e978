"""Removes lines that occur elsewhere, exactly or nearly.

Two lines are near if they are within ``most_edits`` edits of letters, or if at most one word in ten differs. So the
edits allowed grow with the line's length.

Letters: a line within ``most_edits`` edits of another keeps at least one of the other's ``most_edits`` + 1 segments
whole. So each distinct line is filed under its segments and looked up by those that a near line could have. Pairs found
this way are compared by their letters' parities in the join itself, then by edit distance on the texts. Long lines need
no such keys, as the words allowed to differ cover these edits.

Words: each line is filed under a few of its runs of words, the rarest, of which near lines share one. First each line is compared with the earliest line under
each of its keys, which settles large groups of near copies. Only lines that stay unsettled are compared with all others.

Lines are compared without regard to case and to blanks at their ends. The first occurrence of a line stays, in order of document id and place; later ones go, and so do
lines with a near line that occurs earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.llm.edits import MARKS, WORDS_PER_EDIT, count_runs, own_keys, probe_keys, within, word_keys, word_marks, words_within
from crawlframe.llm.tables import read_table
from crawlframe.session import passing_tables, stash

MOST_EDITS = 1
# Shorter lines go only if they repeat exactly: an edit may well give them another meaning.
FEWEST_LETTERS = 20
BLANKS = " \t\r"
LINE_HASH_SEED = 42

# Letters of text that are indexed by words at a time.
CHUNK = 300_000

# What is known of a line under one of its word keys. ``places`` packs its words and the key's first and last place.
KEYED = ["line", "places", "parities"]
WORD_KEYS = "doc_id long, line long, key long, places long, parities long"
PLACE_BITS = 21
# Documents in which common runs of words are counted. They decide only which keys a line gets, not which lines are found.
COUNTED_DOCS = 10_000
MOST_COMMON = 100_000
LINES = "doc_id long, copy long, place int, line long, letters long, own array<long>, probes array<long>"


def _text() -> Column:
    return F.lower(F.coalesce("text", F.lit("")))


def _copy() -> Column:
    """Tells apart rows that share a document id."""
    return F.xxhash64(_text())


def letter_parities(text: str, starts: np.ndarray) -> np.ndarray:
    """For each line, 64 bits that say whether it has an odd number of the letters of each of 64 classes.

    An edit changes two bits at most. Blanks do not count.
    """
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    bits = np.where(codes > 32, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_xor.reduceat(bits, starts).view(np.int64)


def line_hash(line: str) -> int:
    """Equal to Spark's ``xxhash64`` of the line."""
    number = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), LINE_HASH_SEED)
    return number - 2**64 * (number >= 2**63)


def list_lines(docs: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """One row for each line that is not blank: where it is, its hash and parities, and index keys from ``FEWEST_LETTERS`` on."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in range(7)]
            for doc_id, copy, text in zip(*[column.to_pylist() for column in batch.columns]):
                lines = text.split("\n")
                starts = np.cumsum([0, *[len(line) + 1 for line in lines[:-1]]])
                for place, (line, letters) in enumerate(zip(lines, letter_parities(text, starts).tolist())):
                    line = line.strip(BLANKS)
                    if line:
                        # An edit of a letter edits three words at most.
                        keyed = len(line) >= FEWEST_LETTERS and len(line.split()) < 3 * most_edits * WORDS_PER_EDIT
                        keys = (own_keys(line, most_edits), probe_keys(line, most_edits)) if keyed else ([], [])
                        values = (doc_id, copy, place, line_hash(line), letters, *keys)
                        for column, value in zip(rows, values):
                            column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["doc_id", "copy", "place", "line", "letters", "own", "probes"]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(rows, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), _copy().alias("copy"), _text().alias("text")).mapInArrow(split, LINES)


def _indexed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[int], str]]:
    """The distinct lines of a task that are long enough for word keys, some at a time: document ids, hashes, joined texts."""
    seen: set[int] = set()
    ids: list[int | None] = []
    hashes: list[int] = []
    lines: list[str] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(*[column.to_pylist() for column in batch.columns]):
            for line in text.split("\n"):
                line = line.strip(BLANKS)
                if len(line) >= FEWEST_LETTERS and (number := line_hash(line)) not in seen:
                    seen.add(number)
                    ids.append(doc_id)
                    hashes.append(number)
                    lines.append(line)
                    size += len(line)
                    if size >= CHUNK:
                        yield ids, hashes, "\n".join(lines)
                        ids, hashes, lines, size = [], [], [], 0
    if lines:
        yield ids, hashes, "\n".join(lines)


def common_runs(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words that several lines have, ascending, and a rank that grows with their number, from about ``COUNTED_DOCS`` documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, text in _indexed_lines(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in count_runs(text)], ["run", "lines"])

    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count() // COUNTED_DOCS, 1))) == 0)
    counted = some.select(F.col("doc_id").cast("long"), _text().alias("text")).mapInArrow(count, "run long, lines long")
    common = counted.groupBy("run").agg(F.sum("lines").alias("lines")).filter("lines > 2").orderBy(F.desc("lines"), "run").limit(MOST_COMMON).toPandas().sort_values("run")
    return common["run"].to_numpy(np.int64), np.minimum(np.log2(common["lines"].to_numpy(float)), 31).astype(np.int64)


def list_word_keys(docs: DataFrame) -> DataFrame:
    """The word keys of each line of ``FEWEST_LETTERS`` or more; each task lists a line once."""
    common = common_runs(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, text in _indexed_lines(batches):
            line, key, words, first, last, parities = word_keys(text, common)
            # Where the numbers do not fit, the places rule no line out.
            top = 2**PLACE_BITS - 1
            first, last, words = np.where(words > top, 0, first), np.where(words > top, top, last), np.minimum(words, top)
            columns = [pa.array(x, pa.int64()).take(pa.array(line)) for x in (ids, hashes)]
            columns += [pa.array(key), pa.array((words << PLACE_BITS | first) << PLACE_BITS | last), pa.array(parities)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "key", "places", "parities"])

    return docs.select(F.col("doc_id").cast("long"), _text().alias("text")).mapInArrow(index, WORD_KEYS)


def _letter_pairs(lines: DataFrame, most_edits: int) -> DataFrame:
    """Pairs (a, b) of lines that may be within ``most_edits`` edits of letters."""
    distinct = lines.filter(F.size("own") > 0).groupBy("line", "letters").agg(F.first("own").alias("own"), F.first("probes").alias("probes"))
    distinct = stash(distinct, "distinct-lines")
    filed = distinct.select(F.explode("own").alias("key"), F.col("line").alias("a"), F.col("letters").alias("a_letters"))
    sought = distinct.select(F.explode("probes").alias("key"), F.col("line").alias("b"), F.col("letters").alias("b_letters"))
    alike = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2 * most_edits
    return filed.join(sought, "key").filter((F.col("a") != F.col("b")) & alike).select("a", "b")


def _shared_word_keys(docs: DataFrame) -> DataFrame:
    """Word keys that several lines have, with the number of their rows, and ``near``: the key's earliest line, if it may be near."""
    one_key = Window.partitionBy("key")
    early = F.min(F.struct("doc_id", *KEYED)).over(one_key)
    found = list_word_keys(docs).withColumns({"early": early, "least": F.min("line").over(one_key), "most": F.max("line").over(one_key), "rows": F.count("*").over(one_key)})
    found = found.filter("least != most").withColumn("own", F.struct(*KEYED))
    near = F.when((F.col("line") != F.col("early.line")) & _close("own", "early"), F.col("early.line"))
    # Where a key has two rows, the comparison with the earliest is the only one.
    return stash(found.select("key", "own", "rows", near.alias("near")).filter("rows > 2 or near is not null"), "shared-word-keys")


def _close(one: str, other: str) -> Column:
    """Whether few enough word edits can bring the lines to one length, the key to one place and the parities together."""

    def numbers(side: str) -> list[Column]:
        places = F.col(f"{side}.places")
        return [F.shiftright(places, PLACE_BITS * i).bitwiseAND(F.lit(2**PLACE_BITS - 1)) for i in (2, 1, 0)]

    (words, first, last), (other_words, other_first, other_last) = numbers(one), numbers(other)
    most = F.floor(F.greatest(words, other_words) / WORDS_PER_EDIT)
    apart = F.bit_count(F.col(f"{one}.parities").bitwiseXOR(F.col(f"{other}.parities")))
    return (F.abs(words - other_words) <= most) & (first - other_last <= most) & (other_first - last <= most) & (apart <= 2 * most)


def near_lines(docs: DataFrame, pairs: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Those of the ``pairs`` (a, b) of line hashes whose lines are near each other, each once with a < b."""
    with passing_tables(docs.sparkSession, "near-lines"):
        return _near_lines(docs, pairs, most_edits)


def _each_once(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


@F.pandas_udf(T.StructType([T.StructField("words", T.IntegerType()), *[T.StructField(f"m{i}", T.LongType()) for i in range(MARKS)]]))
def _marks(texts: pd.Series) -> pd.DataFrame:
    words, marks = word_marks(texts.tolist())
    return pd.DataFrame({"words": words.astype(np.int32), **{f"m{i}": marks[:, i] for i in range(MARKS)}})


def _near_lines(docs: DataFrame, pairs: DataFrame, most_edits: int) -> DataFrame:
    pairs = stash(_each_once(pairs), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = docs.select(F.explode(F.split(_text(), "\n")).alias("text")).select(F.btrim("text", F.lit(BLANKS)).alias("text"))
    texts = texts.filter(F.length("text") >= FEWEST_LETTERS).withColumn("line", F.xxhash64("text"))
    found = stash(texts.join(wanted, "line", "left_semi").dropDuplicates(["line"]).withColumn("marks", _marks("text")), "line-texts")

    # Most pairs that are not near differ in their marks, which are much smaller than the texts. An edit of a letter edits three words at most.
    one, other = (found.select(F.col("line").alias(x), F.col("marks").alias(f"{x}_marks")) for x in "ab")
    edits = F.greatest(F.floor(F.greatest("a_marks.words", "b_marks.words") / WORDS_PER_EDIT), F.lit(3 * most_edits))
    apart = sum((F.bit_count(F.col(f"a_marks.m{i}").bitwiseXOR(F.col(f"b_marks.m{i}"))) for i in range(MARKS)), F.lit(0))
    alike = stash(pairs.join(one, "a").join(other, "b").filter(apart <= 2 * edits).select("a", "b"), "alike-lines")

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within(x, y, most_edits) or words_within(x, y) for x, y in zip(a, b)], dtype=bool)

    one, other = (found.select(F.col("line").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    return stash(alike.join(one, "a").join(other, "b").filter(near("a_text", "b_text")).select("a", "b"), "near-lines")


def _earlier_near(links: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each line with a near line that occurs earlier, where the earliest of these in ``links`` stands."""
    both = links.union(links.select("b", "a")).toDF("line", "other")
    found = both.join(firsts.select(F.col("line").alias("other"), F.col("first").alias("near_first")), "other")
    return found.join(firsts, "line").filter("near_first < first").groupBy("line").agg(F.min("near_first").alias("near_first"))


def repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """For each document with lines to remove: ``doc_id``, ``copy``, ``removed`` (places from 0), ``copied_from``.

    ``copied_from`` lists the documents where the lines, or lines near them, occur earlier. Null and empty texts have no lines. Rows that are equal
    in id and text count as one document.
    """
    with passing_tables(docs.sparkSession, "lines", "line-sources"):
        lines, sources = _line_sources(docs, most_edits)
    late = lines.select("line", "doc_id", "copy", "place").join(sources, "line").filter(F.struct("doc_id", "copy", "place") != F.col("source"))
    return late.groupBy("doc_id", "copy").agg(
        F.sort_array(F.collect_set("place")).alias("removed"), F.sort_array(F.collect_set("source.doc_id")).alias("copied_from")
    )


def _line_sources(docs: DataFrame, most_edits: int) -> tuple[DataFrame, DataFrame]:
    """All lines, and where each line that repeats, exactly or nearly, occurs first (``source``)."""
    # The word keys take most disk while they are sorted, so they come before all other tables.
    keys = _shared_word_keys(docs)
    lines = stash(list_lines(docs.select("doc_id", "text"), most_edits), "lines")
    here = F.struct("doc_id", "copy", "place")
    firsts = stash(lines.groupBy("line").agg(F.min(here).alias("first"), F.count("*").alias("times")), "first-lines")
    pairs = _letter_pairs(lines, most_edits).union(keys.filter("near is not null").select(F.col("own.line").alias("a"), F.col("near").alias("b")))
    pairs = stash(_each_once(pairs), "first-pairs")
    settled = stash(_earlier_near(near_lines(docs, pairs, most_edits), firsts), "settled-lines")
    rest = keys.filter("rows > 2").select("key", F.col("own").alias("x"))
    unsettled = rest.withColumn("line", F.col("x.line")).join(settled, "line", "left_anti").select("key", "x")
    others = unsettled.join(rest.withColumnRenamed("x", "y"), "key").filter((F.col("x.line") != F.col("y.line")) & _close("x", "y"))
    others = _each_once(others.select(F.col("x.line").alias("a"), F.col("y.line").alias("b"))).join(pairs, ["a", "b"], "left_anti")
    late_found = _earlier_near(near_lines(docs, others, most_edits), firsts)
    earlier = settled.union(late_found).groupBy("line").agg(F.min("near_first").alias("near_first"))
    sources = firsts.join(earlier, "line", "left").filter("times > 1 or near_first is not null")
    # Written down, so that the join below stands alone and Spark can split the rows of a very common line.
    return lines, stash(sources.select("line", F.least("first", "near_first").alias("source")), "line-sources")


def _with_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``copy`` and others) with ``removed`` and ``copied_from`` as ``repeated_lines`` found them."""
    found = removed.withColumnsRenamed({"doc_id": "found_id", "copy": "found_copy"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("copy") == F.col("found_copy"))
    return rows.join(found, same, "left").drop("found_id", "found_copy")


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Texts without the lines at the given places."""
    out = []
    for text, places in zip(texts, removed):
        if places is not None and text is not None:
            gone, lines = set(places.tolist()), text.split("\n")
            text = "\n".join([line for i, line in enumerate(lines) if i not in gone])
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``. All rows stay, if need be with an empty text; null stays null."""
    # Rows are packed into one column, so that theirs may have any names.
    packed = docs.select(F.struct("*").alias("row"), "doc_id", _copy().alias("copy"))
    marked = _with_removed(packed, repeated_lines(docs, most_edits))
    return marked.select(*[_without("row.text", "removed").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many lines it has, which of them occur earlier, and in which documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", _copy().alias("copy"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = F.array()
    return _with_removed(counted, repeated_lines(docs)).select(
        "doc_id",
        F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_repeated"),
        F.coalesce("removed", none.cast("array<int>")).alias("repeated_lines"),
        F.coalesce("copied_from", none.cast("array<bigint>")).alias("copied_from"),
    )
