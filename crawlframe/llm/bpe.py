"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Any valid BPE encoding consists of neighbours that BPE itself would leave apart,
and each prefix of a word has exactly one valid last token. So one pass over a
word suffices: an automaton lists the vocabulary entries that end at each
position, the one that is compatible with the last token of the prefix before it
is stored, and the stored tokens lead back from the end of the word to its start.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.tables import read_table
from crawlframe.llm.words import TextEncoder, WordSplitter

# Stands for the end-of-word suffix, which is no byte letter.
END = "\0"
# Token pairs a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 300_000


class PrefixBpe:
    """Encodes single words of a vocabulary with merge ranks."""

    def __init__(self, splitter: WordSplitter):
        self.suffix = splitter.end_of_word
        self.ids = {self._own(t): i for t, i in splitter.vocabulary.items()}
        self.ranks = {(self._own(a), self._own(b)): r for r, (a, b) in reversed(list(enumerate(splitter.merges)))}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, (token, len(token)))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}

    def _own(self, token: str) -> str:
        return token[: -len(self.suffix)] + END if self.suffix and token.endswith(self.suffix) else token

    def _merge(self, text: str) -> list[str]:
        """Plain BPE: join the neighbours of lowest rank until none can be joined."""
        parts = [*text[:-2], text[-2:]] if text.endswith(END) else [*text]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, before: str, token: str) -> bool:
        """Whether BPE leaves ``before`` and ``token`` as they are when they stand side by side."""
        if len(self.compatible) > REMEMBERED_PAIRS:
            self.compatible.clear()
        pair = (before, token)
        self.compatible[pair] = fits = self._merge(before + token) == [part for part in pair if part]
        return fits

    def encode_word(self, letters: str) -> list[int]:
        """Token ids of one word given in byte letters."""
        word = letters + END if self.suffix else letters
        last: list[str | None] = [""] + [None] * len(word)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(word):
            if last[end + 1] is not None or (before := last[end + 1 - length]) is None:
                continue
            fits = compatible.get((before, token))
            if self._fits(before, token) if fits is None else fits:
                last[end + 1] = token
        out, at = [], len(word)
        while at:
            out.append(self.ids[last[at]])
            at -= len(last[at])
        return out[::-1]


class Codec:
    """Text to ids and back for one tokenizer definition."""

    def __init__(self, definition: str):
        splitter = WordSplitter(definition)
        encoder = TextEncoder(splitter, PrefixBpe(splitter).encode_word)
        self.encode, self.forget = encoder.encode, encoder.forget
        self.tokens = {i: t for t, i in [*splitter.vocabulary.items(), *splitter.specials.items()]}

    def decode(self, ids: bytes) -> str:
        """Token texts joined by spaces, as a tokenizer without a decoder step gives them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def _codec(definition: str) -> Codec:
    """One codec for each worker process and definition."""
    return Codec(definition)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def share_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Send the tokenizer definition, a file of a few MB that the client reads, to the workers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded``.

    ``decoded`` is what the ids decode to. Null and empty texts have no ids and
    decode to an empty text. Columns that already have these names are replaced;
    all others stay. Rows are handled one by one, so repeated rows stay repeated.
    """
    definition = share_definition(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("token_ids binary, decoded string")
    def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition.value)
        for batch in texts:
            ids = [codec.encode(text) for text in batch]
            yield pd.DataFrame({"token_ids": ids, "decoded": [codec.decode(x) for x in ids]})
        codec.forget()

    coded = docs.withColumn("decoded", round_trip("text"))
    return coded.withColumns(
        {
            "token_ids": F.col("decoded.token_ids"),
            "n_tokens": (F.octet_length("decoded.token_ids") / 4).cast("long"),
            "decoded": F.col("decoded.decoded"),
        }
    )


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document, the number of tokens and the SHA-256 of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer_file or default_tokenizer())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
