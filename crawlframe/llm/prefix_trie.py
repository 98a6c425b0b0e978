"""A prefix trie over conversations that share their beginnings, built from fingerprints alone.

Each turn is the affine map x -> B x + t, where t hashes its role and text. A run of turns is the product of
their maps, kept as its length and one number per lane, so the fingerprint of a head and that of a suffix
combine by arithmetic: no rebuilt conversation is ever written out. Conversations with equal fingerprints at a
depth meet in one node.

Equal fingerprints are then verified. Every turn keeps a reference to its content, the SHA-256 of role and text.
If all members of every node have the same reference there and the same parent, then by induction they
agree turn by turn. Should two different sequences ever share a fingerprint, the trie is built again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.tables import read_table
from crawlframe.session import stash

# Each lane works modulo this prime, so that products fit into 64 bits. Three lanes make 93 bits.
PRIME = 2**31 - 1
LANES = ("x", "y", "z")
BASES = ((1_103_515_245, 741_103_597, 1_583_458_089), (1_220_703_125, 630_360_016, 950_706_376), (397_204_094, 1_343_714_438, 62_089_911))
# A conversation takes over at most this many turns from its base conversation.
LONGEST_HEAD = 3
GROUP = 20
# Conversation ids joined into one piece of text at a time.
IDS_PER_PIECE = 4096
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", *LANES]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a non-negative power modulo the prime, by squaring."""
    squares = F.array(*[F.lit(pow(base, 2**i, PRIME)).cast("long") for i in range(31)])
    bits = F.filter(squares, lambda _, i: F.call_function("shiftright", exponent, i).bitwiseAND(F.lit(1)) == 1)
    return F.aggregate(bits, F.lit(1).cast("long"), lambda product, x: product * x % PRIME)


def number_turns(conversations: DataFrame, bases: tuple[int, ...] = BASES[0]) -> DataFrame:
    """Each turn's place in its conversation (from 1), content reference, words and fingerprint up to it.

    Turns go by ``turn``, null first; equal ones by role and text. Null roles and texts count as empty.
    """
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)).alias("content"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    terms = {lane: F.pmod(F.xxhash64("content", F.lit(i)), F.lit(PRIME)) * _power(b, F.col("place")) % PRIME for i, (lane, b) in enumerate(zip(LANES, bases))}
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({f"{lane}_own": term for lane, term in terms.items()})
    return summed.withColumns({lane: F.sum(f"{lane}_own").over(so_far) % PRIME for lane in LANES})


def rebuilt_paths(turns: DataFrame, bases: tuple[int, ...] = BASES[0]) -> DataFrame:
    """A row for each prefix of each rebuilt conversation: its fingerprint, its parent's, and its last turn.

    Conversation c takes its first turns from conversation c - c % 20 and goes on with its own. Only fingerprints
    and references travel. ``ends`` marks the whole conversation; depth 0 is the prefix without turns.
    """
    taken = (F.crc32(F.col("conv_id").cast("string")) % (LONGEST_HEAD + 1)).cast("int")
    values = [*LANES, *[f"{lane}_own" for lane in LANES], "content", "words"]
    own = turns.groupBy("conv_id").agg(
        F.count("*").cast("int").alias("turns"), *[F.sum(F.when(F.col("place") == taken, F.col(lane))).alias(f"{lane}_cut") for lane in LANES]
    )
    heads = turns.filter((F.pmod("conv_id", F.lit(GROUP)) == 0) & (F.col("place") <= LONGEST_HEAD)).groupBy("conv_id")
    heads = heads.agg(F.sort_array(F.collect_list(F.struct("place", *values))).alias("head"))
    heads = heads.withColumnRenamed("conv_id", "base")
    plans = own.withColumns({"taken": taken, "base": F.col("conv_id") - F.pmod("conv_id", F.lit(GROUP))}).join(heads, "base", "left")
    plans = plans.withColumn("head", F.coalesce(F.filter("head", lambda t: t["place"] <= F.col("taken")), F.array()))
    plans = plans.withColumns({"k": F.size("head"), "length": F.size("head") + F.greatest(F.col("turns") - F.col("taken"), F.lit(0))})
    plans = stash(plans.drop("base", "turns"), "rebuild-plans")

    parent = {f"{lane}_up": F.pmod(F.col(lane) - F.col(f"{lane}_own"), F.lit(PRIME)) for lane in LANES}
    columns = ["conv_id", *NODE, *parent, "content", "words", (F.col("depth") == F.col("length")).alias("ends")]
    root = {lane: F.lit(0).cast("long") for lane in ("depth", *LANES, *[f"{lane}_own" for lane in LANES], "words")}
    roots = plans.withColumns({**root, "content": F.lit(b"")})
    from_base = plans.select("conv_id", "length", F.explode("head").alias("t")).select("conv_id", "length", F.col("t.place").alias("depth"), "t.*")

    # A suffix moves from place j to place j - taken + k: its sum is multiplied by that power of the base.
    kept = turns.join(plans, "conv_id").filter("place > taken")
    moved = {}
    for lane, base in zip(LANES, bases):
        shifts = F.array(*[F.lit(pow(pow(base, -1, PRIME), i, PRIME)).cast("long") for i in range(LONGEST_HEAD + 1)])
        shift = F.get(shifts, F.col("taken") - F.col("k"))
        suffix = F.pmod(F.col(lane) - F.coalesce(f"{lane}_cut", F.lit(0)), F.lit(PRIME)) * shift
        moved[lane] = (F.coalesce(F.get("head", F.col("k") - 1)[lane], F.lit(0)) + suffix) % PRIME
        moved[f"{lane}_own"] = F.col(f"{lane}_own") * shift % PRIME
    after = kept.withColumns({**moved, "depth": F.col("place") - F.col("taken") + F.col("k")})

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.withColumns(parent).select(*columns)

    return tidy(roots).union(tidy(from_base)).union(tidy(after))


def _same(name: str) -> Column:
    return F.min(name) == F.max(name)


def _ends_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in pieces of bounded length, and a node's pieces pass through its hash one after the other.
    """
    pieces = paths.filter("ends").groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
    pieces = pieces.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if key != node:
                    if running:
                        done.append([*node, running.hexdigest()])
                    node, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if running:
            yield pa.RecordBatch.from_pylist([dict(zip(names, [*node, running.hexdigest()]))], schema)

    names = [*NODE, "ends_sha256"]
    schema = pa.schema([(name, pa.int64()) for name in NODE] + [("ends_sha256", pa.string())])
    in_order = pieces.select(*[F.col(c).cast("long") for c in (*NODE, "piece")], "ids").repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return in_order.mapInArrow(digest, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def build_trie(paths: DataFrame) -> DataFrame | None:
    """The trie's nodes with their members and subtree totals; None if a fingerprint stands for two sequences.

    A node belongs to its smallest member. The nodes of a subtree therefore belong to members of its top, and each
    member's nodes lie at the end of its own path. So a subtree's total is a sum over members of what
    each of them owns from that depth on, and needs no walk through the tree.
    """
    up = [f"{lane}_up" for lane in LANES]
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n_convs"),
        F.min("words").alias("words"),
        *[F.min(c).alias(c) for c in up],
        (_same("content") & _same("x_up") & _same("y_up") & _same("z_up")).alias("verified"),
    )
    nodes = stash(nodes, "trie-nodes")
    if nodes.filter("not verified").limit(1).count():
        return None
    parent = [(F.col("depth") - 1).alias("depth"), *[F.col(f"{lane}_up").alias(lane) for lane in LANES]]
    children = nodes.filter("depth > 0").select(*parent).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = stash(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-families")

    worth = nodes.select(
        F.col("owner").alias("conv_id"),
        "depth",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    from_here = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    below = paths.select("conv_id", *NODE).join(worth, ["conv_id", "depth"], "left")
    below = below.withColumns({c: F.sum(c).over(from_here) for c in ("leaf", "saved")})
    totals = below.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    owners = nodes.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), *[F.col(lane).alias(f"{lane}_up") for lane in LANES])
    named = nodes.join(owners, ["depth", *up], "left")
    return named.join(totals, NODE).join(_ends_digests(paths), NODE, "left")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie over all rebuilt ``conversations`` (conv_id, turn, role, text), one row for each distinct prefix.

    An empty table has no conversations and so no nodes. Repeated rows are repeated turns. Other columns are ignored.
    """
    for bases in BASES:
        turns = stash(number_turns(conversations, bases), "turns")
        trie = build_trie(stash(rebuilt_paths(turns, bases), "paths"))
        if trie is not None:
            return trie.select(
                F.col("owner").alias("conv_id"),
                F.col("depth").cast("long").alias("depth"),
                F.when(F.col("depth") > 0, F.col("parent_owner")).alias("parent_conv_id"),
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
            )
    raise RuntimeError("different conversations share a fingerprint under every base")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefixes that the rebuilt conversations share, and the words that storing each prefix once saves."""
    return conversation_trie(read_table(spark, folder, "conversations"))
