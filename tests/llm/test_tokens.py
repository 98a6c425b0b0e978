"""Token ids, files and decoded texts against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from crawlframe.llm.bpe import Codec, default_tokenizer, encode_documents
from crawlframe.llm.token_files import read_token_files, write_token_files


def library_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_random_texts_encode_and_decode_as_the_library_does():
    library = Tokenizer.from_file(default_tokenizer())
    with open(default_tokenizer(), encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(5)
    letters = [*"abcdefgh THE'sd.,!?\n\t éèǺßΣσ漢字0123½Ⅷ\x1c\x85​İǅ🙂<|>", "<|endoftext|>", "'ll", " the", "J̌"]
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids, text
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False), text


def test_every_character_is_split_as_the_library_does():
    library = Tokenizer.from_file(default_tokenizer())
    with open(default_tokenizer(), encoding="utf-8") as file:
        codec = Codec(file.read())
    texts = [f"a{chr(c)}b {chr(c)}1" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for text, coded in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == coded.ids, ascii(text)


def test_odd_documents_keep_their_rows_and_columns(odd_docs, no_docs):
    rows = encode_documents(odd_docs, default_tokenizer()).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library_ids(row.text)
        assert row.n_tokens == len(row.token_ids) // 4 and row.size == "extra"
    assert encode_documents(no_docs, default_tokenizer()).count() == 0


def test_token_files_return_what_was_written(odd_docs, no_docs, out_dir):
    shards = write_token_files(odd_docs, default_tokenizer(), 2, f"{out_dir}/tokens")
    rows = sorted(read_token_files(shards, f"{out_dir}/tokens").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    start = 0
    for row in rows:
        expected = [*library_ids(texts[row.doc_id]), 2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)
    assert read_token_files(write_token_files(no_docs, default_tokenizer(), 2, f"{out_dir}/none"), f"{out_dir}/none").count() == 0
