"""Merkle-tree fingerprints of documents: equal texts share a root, and branches locate edits.

A text is cut into sections at blank lines, a section into paragraphs at line ends, and a
paragraph into pieces of at most eight words that also end with each sentence. The
pieces cover the text without gaps. Their hashes are the leaves; a paragraph hashes its
leaves, a section its paragraphs, and the root its sections. Everything is
built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.tables import read_table

SECTION_ENDS = r"(?<=\n\s{0,20}\n)(?=\S)"
PARAGRAPH_ENDS = r"(?<=\n)"
SENTENCE_ENDS = r"(?<=[.!?。！？]\s)"
EIGHT_WORDS = r"\s*+(?:\S++\s*+){1,8}+|\s++"
# Hex digits of each leaf's hash in a fingerprint's list, which serves likeness only; the tree is built from all 64.
LEAF_DIGITS = 8
# Ranges of document ids for each shuffle partition, so that partitions fill evenly.
RANGES_PER_PARTITION = 4


def _leaves(paragraph: Column) -> Column:
    pieces = F.flatten(
        F.transform(F.split(paragraph, SENTENCE_ENDS), lambda s: F.regexp_extract_all(s, F.lit(EIGHT_WORDS), F.lit(0)))
    )
    return F.transform(pieces, lambda piece: F.sha2(piece, 256))


def merkle_tree(text: Column) -> Column:
    """The tree of a text: an array of sections, each an array of paragraphs, each an array of leaf hashes.

    A null text has the tree of an empty text.
    """
    sections = F.split(F.coalesce(text, F.lit("")), SECTION_ENDS)
    return F.transform(sections, lambda s: F.transform(F.split(s, PARAGRAPH_ENDS), _leaves))


def paragraph_hashes(tree: Column) -> Column:
    """Sections as arrays of paragraph hashes."""
    return F.transform(tree, lambda s: F.transform(s, lambda p: F.sha2(F.array_join(p, ""), 256)))


def section_hashes(tree: Column) -> Column:
    return F.transform(paragraph_hashes(tree), lambda s: F.sha2(F.array_join(s, ""), 256))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root's hash, a colon, and the shortened leaf hashes in order."""
    leaves = F.array_join(F.transform(F.flatten(F.flatten(tree)), lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), "")
    return F.concat(F.sha2(F.array_join(section_hashes(tree), ""), 256), F.lit(":"), leaves)


def leaf_set(print_: Column) -> Column:
    """The distinct shortened leaf hashes in a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """Share of leaves that two leaf sets have in common, from 0 to 1; two empty sets are alike."""
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) * 2.0 / both)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where ``after`` differs: (section, paragraph) numbers from 0 whose hash ``before`` lacks.

    Sections with a known hash are skipped whole; only differing branches are opened.
    """
    old_sections, old_paragraphs = section_hashes(before), F.flatten(paragraph_hashes(before))
    new = F.arrays_zip(section_hashes(after).alias("hash"), paragraph_hashes(after).alias("paragraphs"))

    def changed(section: Column, s: Column) -> Column:
        places = F.transform(
            section["paragraphs"],
            lambda h, p: F.when(~F.array_contains(old_paragraphs, h), F.struct(s.alias("section"), p.alias("paragraph"))),
        )
        none = F.filter(places, lambda x: F.lit(False))
        return F.when(F.array_contains(old_sections, section["hash"]), none).otherwise(F.filter(places, F.isnotnull))

    return F.flatten(F.transform(new, changed))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the next document in descending ``doc_id`` order.

    After the last document comes the first; null ids come last; equal ids follow the order
    of the given columns. Documents are dealt into id ranges of like size, and the
    first document of each range is also shown to the range before it, so each range finds
    all its successors alone.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    n = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(n)]
    found = docs.select(F.percentile_approx(key, F.array(*map(F.lit, shares)), 100 * n), F.max(key)).first()
    starts = sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])}, reverse=True)
    cuts = F.array(*map(F.lit, starts)).cast("array<bigint>")
    # The number of cuts at or above the id; ids equal to a cut open a range.
    ranges = F.size(F.filter(cuts, lambda cut: cut >= F.col("_key")))
    before = F.when(F.col("_range") == 1, len(starts)).otherwise(F.col("_range") - 1)
    shown_in = F.when(F.array_contains(cuts, F.col("_key")), F.array("_range", before)).otherwise(F.array("_range"))
    dealt = docs.withColumn("_key", key).withColumn("_range", ranges)
    dealt = dealt.select("*", F.posexplode(shown_in).alias("_guest", "_in"))
    order = Window.partitionBy("_in").orderBy("_guest", F.desc("_key"), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).filter("_guest = 0").drop("_key", "_range", "_in", "_guest")


def add_fingerprints(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of the column ``text`` as ``name``; the tree is built once for each row."""
    return docs.withColumn("_tree", merkle_tree(F.col(text))).withColumn(name, fingerprint(F.col("_tree"))).drop("_tree")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of the same documents with their second half replaced.

    The replacement is the beginning of the next document in descending id order. The result shows
    how far the fingerprints tell an edited copy from an unrelated neighbour.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next_document(add_fingerprints(docs, "text", "fingerprint"), ["text", "fingerprint"])
    marked = marked.withColumn("n_chars", F.length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced)
    edited = marked.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), replaced)))
    printed = add_fingerprints(edited, "edited", "edited_fingerprint").withColumn("edited_sha256", F.sha2("edited", 256))
    leaves = printed.withColumns({f"_{c}": leaf_set(F.col(c)) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")})
    return leaves.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("_fingerprint"), F.col("_edited_fingerprint")).alias("near_edited"),
        likeness(F.col("_fingerprint"), F.col("_next_fingerprint")).alias("near_next"),
    )
