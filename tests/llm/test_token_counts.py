"""Token counts against the tokenizer library, whichever way the words are counted."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatsieve.llm import token_counts
from chatsieve.llm.encoding import tokenizer_definition


@pytest.mark.parametrize("frequent, moved", [(4 << 20, 256), (40, 256), (0, 6)])
def test_counts_match_the_library(spark, monkeypatch, frequent, moved):
    monkeypatch.setattr(token_counts, "FREQUENT_BYTES", frequent)
    monkeypatch.setattr(token_counts, "LONGEST_MOVED", moved)
    rng = np.random.default_rng(5)
    words = ["hello", "World,", "it's", "3.14", "中文", "ﬁne", "é", "<|endoftext|>", "😀", "x" * 300, "unusual-" * 3]
    texts = [None, "", " \n", *(" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(60)), "hello hello", "hello hello"]
    rows = [(i // 2, text, "x", 1) for i, text in enumerate(texts)]
    definition = tokenizer_definition()
    library = Tokenizer.from_str(definition)
    expected = sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _, _ in rows)
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string, row long").repartition(3)
    assert sorted(map(tuple, token_counts.count_tokens(docs, definition).collect())) == expected
    assert token_counts.count_tokens(docs.where("false"), definition).collect() == []
