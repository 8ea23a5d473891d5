"""Token alignment against a plain version that walks through the tokens one by one."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from chatsieve.llm import alignment

SCHEMA = "doc_id long, text string, id long, row string, pairs string"
TEXTS = [None, "", " ", "a", "Hello, world! It's 2024.", "naïve café — Привіт, світе 中文 😀", "one ▁ mark", "x\x00y\n\n  z\t", "<|endoftext|> <s> </s>"]
TEXTS += ["ab" * 5000, " " * 3000, "the cat and the dog and the cat " * 200, "Hello, world! It's 2024.", "the cat"]


def plain_alignment(texts):
    home = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{home}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{home}/piece_bpe_32k.model")
    known = alignment.tokenizer_pair(*alignment.tokenizer_files())
    rows, documents = [], Counter()
    for text in texts:
        sides = []
        for ids, content in ((first.encode(" " + (text or ""), add_special_tokens=False).ids, known.first_bytes), (second.encode(text or ""), known.second_bytes)):
            spans, at = [], 0
            for i in ids:
                spans.append((i, at, at + len(content[i])))
                at += len(content[i])
            sides.append((spans, b"".join(content[i] for i in ids)))
        (a, a_bytes), (b, b_bytes) = sides
        if not text or {a_bytes, b_bytes} != {b" " + text.encode()}:
            a, b = [], []
        links, low = [], 0
        for i, start, end in a:
            while b[low][2] <= start:
                low += 1
            at = low
            while at < len(b) and b[at][1] < end:
                links.append((i, b[at][0]))
                at += 1
        groups, start = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        documents.update(set(links))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    return [(*r[:3], len(r[3]), sum(documents[x] == most[x[0]] for x in r[3]), sum(documents[x] for x in r[3]), r[4]) for r in rows]


def test_alignment_matches_a_plain_walk(spark, monkeypatch):
    texts = [t for t in TEXTS if not t or len(t) < 5000]
    docs = spark.createDataFrame([(i, t, 7, "x", None) for i, t in enumerate(texts)], SCHEMA)
    expected = plain_alignment(texts)
    # Small bounds cut the counts and the links into many parts.
    for bounds in ({}, {"LOOKUP_BYTES": 64, "COUNTED_PAIRS": 5}):
        for name, value in bounds.items():
            monkeypatch.setattr(alignment, name, value)
        found = alignment.align_tokens(docs, alignment.tokenizer_files()).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == expected
    assert expected[TEXTS.index("one ▁ mark")] == (0, 0, 0, 0, 0, 0, "")


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, 7, "x", None) for i, t in enumerate(TEXTS)], SCHEMA)
    found = alignment.align_tokens(docs, alignment.tokenizer_files()).orderBy("doc_id").collect()
    assert [r.n_a > 0 for r in found] == [bool(t) and "▁" not in t for t in TEXTS]
    assert alignment.align_tokens(docs.limit(0), alignment.tokenizer_files()).collect() == []
