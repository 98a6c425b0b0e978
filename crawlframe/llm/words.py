"""Cuts texts into the words that a word-level BPE tokenizer file encodes one by one.

Such a tokenizer never merges across words, so a word has the same ids in every
text. Encoders therefore work on each distinct word once and look the rest up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from struct import pack

import regex
from tokenizers import Tokenizer

# Distinct words and stretches of text a worker remembers, and their letters: about 250 MB together.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHUNKS = 600_000
REMEMBERED_LETTERS = 12_000_000
# From here on, libraries differ in which characters they know as letters.
FIRST_DISPUTED = "\u0530"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Bytes that print in Latin-1 stand for themselves; the others take the
    letters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {b: chr(b) if b in own else chr(next(spare)) for b in range(256)}


class WordSplitter:
    """Text to normalized words, in byte letters, with special tokens kept apart."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.end_of_word: str = spec["model"]["end_of_word_suffix"] or ""
        self.specials: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.find_words = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.split_specials = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")").split
        self.letters = byte_letters()

    def to_letters(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return word.encode().decode("latin-1").translate(self.letters)

    def words(self, chunk: str) -> Iterator[str | int]:
        """The words of a stretch of text in byte letters, and the ids of special tokens."""
        for i, part in enumerate(self.split_specials(chunk)):
            if i % 2:
                yield self.specials[part]
            elif part:
                plain = part.lower() if part.isascii() else self.normalize(part)
                if plain and max(plain) >= FIRST_DISPUTED:
                    yield from (word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
                else:
                    yield from map(self.to_letters, [plain] if plain.isalpha() else self.find_words(plain))


class ChunkIds(dict):
    """Token ids of each stretch without spaces, found on first use."""

    def __init__(self, splitter: WordSplitter, encode_word: Callable[[str], list[int]]):
        super().__init__()
        self.splitter = splitter
        self.encode_word = encode_word
        self.known_words: dict[str | int, bytes] = {}
        self.letters = 0

    def word_ids(self, word: str | int) -> bytes:
        if word not in self.known_words:
            if len(self.known_words) > REMEMBERED_WORDS:
                self.known_words.clear()
            found = [word] if isinstance(word, int) else self.encode_word(word)
            self.known_words[word] = pack(f"<{len(found)}I", *found)
        return self.known_words[word]

    def __missing__(self, chunk: str) -> bytes:
        self.letters += len(chunk)
        self[chunk] = found = b"".join(map(self.word_ids, self.splitter.words(chunk)))
        return found


class TextEncoder:
    """Encodes whole texts stretch by stretch: neither words nor special tokens reach across a space."""

    def __init__(self, splitter: WordSplitter, encode_word: Callable[[str], list[int]]):
        self.chunks = ChunkIds(splitter, encode_word)

    def forget(self) -> None:
        """Free what is remembered: workers outlive their tasks, and later stages need the memory."""
        self.chunks.clear()
        self.chunks.known_words.clear()
        self.chunks.letters = 0

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; null encodes like an empty text."""
        if len(self.chunks) > REMEMBERED_CHUNKS or self.chunks.letters > REMEMBERED_LETTERS:
            self.forget()
        return b"".join(map(self.chunks.__getitem__, (text or "").replace("\n", " ").split(" ")))
