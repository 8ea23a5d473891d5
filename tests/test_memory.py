"""A translator is asked once for every text that the memory lacks."""

import os
from collections import Counter

from chatsieve.operators.memory import extend_memory, with_answers


def test_stopped_runs_pay_nothing_twice(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def translate(language, texts):
        assert len(texts) <= 3
        with open(calls / f"{os.getpid()}", "a") as log:
            log.writelines(f"{language} {t}\n" for t in texts)
        return [None if t.endswith("7") else t.upper() for t in texts]

    pairs = [(lang, f"t{i}") for lang in ("uk", "de") for i in range(20)] + [("en", "x"), ("uk", None), ("uk", "t1"), ("uk", "T1")]
    pairs = spark.createDataFrame(pairs, "language string, text string")
    memory = spark.createDataFrame([("uk", "t0", "known", None)], "language string, text string, translation string, translated_at timestamp")
    path = f"{tmp_path}/answers"
    first = extend_memory(pairs, memory, translate, path, step_texts=10, call_texts=3, most_steps=2).count()
    assert 0 < first < 40
    answers = extend_memory(pairs, memory, translate, path, step_texts=10, call_texts=3)
    expected = {("uk", "T1"): "T1"} | {(lang, f"t{i}"): None if i % 10 == 7 else f"T{i}" for lang in ("uk", "de") for i in range(20)}
    del expected["uk", "t0"]
    assert sorted((r.language, r.text) for r in answers.collect()) == sorted(expected)
    assert {(r.language, r.text): r.translation for r in answers.collect()} == expected
    assert extend_memory(pairs, memory, translate, path).count() == len(expected)
    asked = Counter(line for log in calls.iterdir() for line in log.read_text().splitlines())
    assert set(asked) == {" ".join(p) for p in expected} and set(asked.values()) == {1}
    assert with_answers(memory, answers).count() == 1 + sum(t is not None for t in expected.values())
