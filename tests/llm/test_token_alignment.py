"""Token alignment against a comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from crawlframe.llm import token_alignment
from crawlframe.llm.words import byte_letters

BYTE_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def plain_alignment(texts: dict[int, str | None]) -> set[tuple]:
    """Tokens of whole texts, every pair of them compared."""
    ours, theirs = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    ours.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    found, counts = {}, Counter()
    for doc_id, text in texts.items():
        a = ours.encode(" " + text, add_special_tokens=False).ids if text else []
        b = theirs.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in ours.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(theirs.id_to_piece(i)[3:5], 16)]) if theirs.is_byte(i) else theirs.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a = b = a_bytes = b_bytes = []
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        counts.update(links)
        cuts = [0, *sorted({e for _, e in a_spans} & {e for _, e in b_spans})]
        sides = [[",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high) for ids, at in ((a, a_spans), (b, b_spans))] for low, high in zip(cuts, cuts[1:])]
        found[doc_id] = (len(a), len(b), len(cuts) - 1, links, ";".join(map("|".join, sides)))
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    return {
        (doc, n_a, n_b, n_groups, len(links), hashlib.sha256(groups.encode()).hexdigest() if n_a else "", sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        for doc, (n_a, n_b, n_groups, links, groups) in found.items()
    }


def test_random_texts_align_as_all_pairs_do(spark, out_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", 20)  # so that rare pairs take the other way
    rng = random.Random(8)
    parts = ["the", " ", "  ", "\n", "\t", "　", " ", "\u0085", "\x1c", "Ünï", "漢字かな", "🙂", "<|endoftext|>", "<s>", "<0x41>", "'ll", "12½", "౜", "ing ", "tokenization", ". ", "​", "é", "\0"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for i in range(400)}
    texts |= {500: None, 501: "", 502: " ", 503: "a▁b", 504: "word " * 200, 505: "\n ", 506: " a ", 507: "▁"}
    spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, row string, pairs int").write.parquet(f"{out_dir}/documents.parquet")
    found = token_alignment.document_alignments(spark, out_dir, BYTE_FILE, PIECE_FILE)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert set(map(tuple, found.select(*columns).collect())) == plain_alignment(texts)


def test_odd_documents_keep_their_rows(odd_docs, no_docs):
    rows = token_alignment.align_tokens(odd_docs, BYTE_FILE, PIECE_FILE).collect()
    assert len(rows) == odd_docs.count() == len({r.row for r in rows})
    assert sum(r.n_links for r in rows if r.doc_id == 4) == 0
    assert token_alignment.align_tokens(no_docs, BYTE_FILE, PIECE_FILE).count() == 0
