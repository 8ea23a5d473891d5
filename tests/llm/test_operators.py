"""Each operator against a plain version of itself, on small tables with odd rows."""

import base64
import json
import math
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from chatsieve.llm.bpe import WordTokenizer
from chatsieve.llm.chat import render_conversations
from chatsieve.llm.decontamination import drop_contaminated, find_benchmark_items
from chatsieve.llm.encoding import encode_and_decode, tokenizer_definition
from chatsieve.llm.graph import connected_components
from chatsieve.llm.jaccard import similar_texts
from chatsieve.llm.language_id import LanguageModel, fit_languages, identify_languages
from chatsieve.llm.quality import BUCKETS, kth_highest, resample
from chatsieve.llm.secret_scan import find_secrets, redact_secrets
from chatsieve.llm.token_counts import count_tokens
from chatsieve.llm.toxicity import fit_severity, grade_toxicity
from chatsieve.llm.vector_search import top_matches

SCHEMA = "doc_id long, text string, lang string, id string, c0 long"
WORDS = [a + b for a in ("ka", "mo", "ti", "zu", "re", "la", "so") for b in ("ne", "da", "ri", "wo", "xi", "pe", "gu")]


def table(spark, texts, langs=None):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "x", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    out = [None, "", " \t\n", "...", "a", "A b", "a<|endoftext|>b", "ΑΣ ﬁ é \x1c x\x85y 中文 😀's", "ab" * 3000, "x" * 2000]
    out += [" ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(40)]
    return out + out[10:14]


def test_encoding_and_counts_match_the_library(spark, texts):
    definition = tokenizer_definition()
    library = Tokenizer.from_str(definition)
    found = {r.doc_id: r for r in encode_and_decode(table(spark, texts), definition).collect()}
    counts = {r.doc_id: r for r in count_tokens(table(spark, texts), definition).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(found[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert (counts[i].n_bytes, counts[i].n_tokens) == (len((text or "").encode()), len(ids))
    assert encode_and_decode(table(spark, []), definition).count() == 0


def test_long_and_short_words_merge_alike():
    tokenizer = WordTokenizer(tokenizer_definition())
    words = [b"thththeanin" * n for n in (1, 3, 9)]
    assert [tokenizer._merge_long(w, 128) for w in words] == tokenizer.encode_words(words)


def test_secrets(spark):
    # Credentials and keys made up for this test.
    head, body = (base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": 1}))
    numbers = b"".join(b"\x02\x04" + bytes([1, 2, 3, i]) for i in range(8))
    inner = b"\x02\x01\x00" + numbers
    key = base64.b64encode(b"\x30" + bytes([len(inner)]) + inner).decode()
    texts = ["PassWord = 'abcdef' token: abc", "AKIA" + "Z" * 16, "ü" + "0a" * 12, f"x {head}.{body}.c2ln y", f"k {key} z", f"k {key[:-8]} z", None, ""]
    found = [[(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert found[:3] == [[("assign", 0, 18)], [("access", 0, 20)], [("hex", 1, 25)]]
    assert [[k for k, _, _ in f] for f in found[3:]] == [["token"], ["key"], [], [], []]
    masked = redact_secrets(table(spark, texts)).orderBy("doc_id").collect()
    assert masked[0].text == "[secret]' token: abc" and masked[6].text is None and masked[4].text == "k [secret] z"


def test_deeply_nested_tokens_are_no_secrets(spark):
    # A token header made up for this test: valid JSON, nested far too deeply.
    nested = base64.urlsafe_b64encode(b'{"a":' + b"[" * 100_000 + b"]" * 100_000 + b"}").decode().rstrip("=")
    assert nested.startswith("eyJ")
    (row,) = find_secrets(table(spark, [f"password=abcdef {nested}.{nested}.c2ln"])).collect()
    assert [(s.kind, s.start, s.end) for s in row.secrets] == [("assign", 0, 15)]


def test_escaped_and_encrypted_private_keys(spark):
    # Keys made up for this test: their structure is real, their content is not.
    def element(tag, value):
        return bytes([tag, 0x82, *len(value).to_bytes(2, "big")]) + value

    def armoured(name, data, headers="", end="\n"):
        body = base64.b64encode(data).decode()
        lines = [f"-----BEGIN {name}-----", *headers.splitlines(), *(body[i : i + 64] for i in range(0, len(body), 64)), f"-----END {name}-----"]
        return end.join(lines)

    filler = bytes(range(256))
    algorithm = element(0x30, bytes.fromhex("06092a864886f70d010101") + b"\x05\x00")
    plain = element(0x30, b"\x02\x01\x00" + algorithm + element(0x04, filler))
    cipher = element(0x30, bytes.fromhex("06092a864886f70d01050d") + element(0x30, b"\x05\x00"))
    encrypted = element(0x30, cipher + element(0x04, filler))
    digest = element(0x30, algorithm + element(0x04, filler))
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    keys = [
        json.dumps(armoured("PRIVATE KEY", plain) + "\n")[1:-3],
        json.dumps(json.dumps(armoured("PRIVATE KEY", plain)))[3:-3].replace("/", "\\/"),
        armoured("ENCRYPTED PRIVATE KEY", encrypted),
        armoured("RSA PRIVATE KEY", filler, headers),
        armoured("RSA PRIVATE KEY", filler, headers, "\\n"),
    ]
    others = [armoured("PRIVATE KEY", digest), armoured("RSA PRIVATE KEY", filler), armoured("RSA PRIVATE KEY", b"", headers)]
    masked = redact_secrets(table(spark, [f'"k": "{k}" z' for k in keys + others])).orderBy("doc_id").collect()
    assert [r.text for r in masked[:5]] == ['"k": "[secret]" z'] * 5
    assert all("PRIVATE KEY" in r.text for r in masked[5:])


def test_similar_texts_match_all_pairs(spark, texts):
    rng = np.random.default_rng(2)
    base = list(rng.choice(WORDS, 120))
    near = [" ".join(w if rng.random() > 0.01 * (i % 4) else "edit%d" % i for w in base) for i in range(60)]
    texts = texts + near
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and root[i] != root[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(table(spark, texts), 3, 90).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert similar_texts(table(spark, [])).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 70), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "test").collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 60: 50, 70: 50}


def test_edited_benchmark_items_are_found(spark):
    rng = np.random.default_rng(3)
    items = [" ".join(rng.choice(WORDS, 30)) for _ in range(20)]
    other = [" ".join(rng.choice(WORDS, 80)) for _ in range(20)]
    edited = [" ".join(w for i, w in enumerate(x.split()) if i not in (7, 19)) for x in items]
    docs = table(spark, [f"Ünd {a}. {b}! {a}" for a, b in zip(other, edited, strict=True)] + other + [None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(i, i, 2) for i in range(20)}
    text = docs.where("doc_id = 0").first().text
    place = next(r for r in found if r.doc_id == 0)
    assert text[place.start : place.end] == edited[0]
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(range(20, 42))


def test_no_copy_within_the_allowed_edits_is_lost(spark):
    # Passages made up for this test, with a fifth of their words replaced, left out or added.
    rng = np.random.default_rng(6)
    sizes = [10, 11, 14, 15, 16, 20, 25, 35, 59] * 4
    items = [list(rng.choice(WORDS, n)) for n in sizes]
    copies = []
    for i, words in enumerate(items):
        edits = len(words) // 5
        changed = [(j + 1) * (len(words) + 1) // (edits + 1) - 1 for j in range(edits)]
        kinds = {j: ["new"] if i % 4 == 0 or (i % 4 == 3 and j % 2) else [] if i % 4 == 1 else [words[j], "new"] for j in changed}
        copies.append(" ".join(w for j, word in enumerate(words) for w in kinds.get(j, [word])))
    docs = table(spark, [f"before it {c} after it" for c in copies])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_short_items_and_texts_without_spaces(spark):
    # Questions made up for this test.
    items = ["Who wrote Faust?", "Why", "中国的首都是哪里？", "เมืองหลวงของไทย", "日本で一番高い山は何という名前の山ですか。"]
    texts = ["Then: «who wrote FAUST» he said", "who never wrote Faust", "问题：“中国的首都是哪里”答", "中国的首都在哪里", "ถามเมืองหลวงของไทยตอบ"]
    texts += ["さて日本で一番高い川は何という名前の川ですか？はい", "who wrote", "Faust?", "tell me why", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits): texts[r.doc_id][r.start : r.end] for r in find_benchmark_items(table(spark, texts), benchmark).collect()}
    assert found == {
        (0, 0, 0): "who wrote FAUST",
        (2, 2, 0): "中国的首都是哪里",
        (4, 3, 0): "เมืองหลวงของไทย",
        (5, 4, 2): "日本で一番高い川は何という名前の川ですか",
        (8, 1, 0): "why",
    }


def test_longest_conversations_are_kept(spark):
    # Chat turns made up for this test.
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "bye")]
    log = [(c, i, *t) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, t in enumerate(turns[:n])]
    log += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost")]
    log += [(c, i, "user", str(i)) for c, n in ((6, 600), (7, 300)) for i in range(n)]
    rows = render_conversations(spark.createDataFrame(log, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in rows] == [(2, 0, 4), (5, 0, 1), (6, 0, 256), (6, 1, 256), (6, 2, 88)]
    assert rows[0].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <| im_end |><|im_end|>\n")
    assert rows[0].text.endswith("<|im_start|>unknown\nbye<|im_end|>\n")


def test_top_matches(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 8).tolist(), 0) for i in range(60)] + [(i, [0.5] * 8, 0) for i in range(60, 90)]
    rows += [(100, None, 0), (101, [0.1, None], 0), (102, [float("nan")] * 8, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows[:90]}
    want = []
    for q in range(0, 90, 7):
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = top_matches(vectors, vectors.where("vec_id % 7 = 0"), 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found if r.query_id < 90) == want


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL")
    model = fit_languages(docs.where("doc_id % 3 != 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    assert {r.lang_pred for r in identify_languages(table(spark, [None, "", "12 !"]), model).collect()} == {"und"}


def test_languages_of_many_scripts():
    # Pairs of languages that share a script, with words made up for this test.
    rng = np.random.default_rng(8)
    letters = {"latin": 0x61, "greek": 0x3B1, "cyrillic": 0x430, "georgian": 0x10D0, "thai": 0xE01, "han": 0x4E00, "emoji": 0x1F600}
    samples, held_out = {}, {}
    for script, first in letters.items():
        for language in ("a", "b"):
            words = ["".join(chr(first + i) for i in rng.integers(0, 23, 4)) for _ in range(60)]
            lines = [" ".join(rng.choice(words, 12)) for _ in range(40)]
            samples[f"{script} {language}"], held_out[f"{script} {language}"] = lines[:30], lines[30:]
    model = LanguageModel.fit(samples)
    # Emoji are no letters, so these texts say nothing of a language; they must only do no harm.
    for language, lines in held_out.items():
        want = "und" if "emoji" in language else language
        assert [k for k, _ in model.predict(lines)] == [want] * len(lines)


def test_numbers_are_no_language():
    model = LanguageModel.fit({"en": ["some words ½ ² of text"], "de": ["ein paar Worte"]})
    assert [k for k, _ in model.predict(["½ ² ③", "12", None, "words"])] == ["und", "und", "und", "en"]


def test_toxicity_of_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit_severity(docs, labels.where("doc_id % 3 != 0"))
    found = defaultdict(int)
    for r in grade_toxicity(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").select(labels.toxic.alias("is"), "severity").collect():
        found[r["is"], r.severity > 0.5] += 1
    assert found[1, True] >= 4 * found[1, False] and found[0, True] <= 0.01 * found[0, False]
    assert all(r.severity < 0.5 for r in grade_toxicity(table(spark, [None, ""]), model).collect())


def test_resampling_prefers_the_target(spark):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(WORDS[:25], 50)) for _ in range(50)]
    bad = [" ".join(rng.choice(WORDS[25:], 50)) for _ in range(50)]
    found = resample(table(spark, [*good, *bad, None, ""]), table(spark, good), 0.5).collect()
    assert {r.doc_id for r in found if r.selected} == set(range(50))
    assert [r.log_weight for r in found if r.doc_id >= 100] == [None, None]
    assert kth_highest(spark.range(50_000).selectExpr("double(id % 7) AS x"), 20_000) == 4.0


def test_weights_are_log_ratios_of_whole_texts(spark):
    texts, good = ["kane", "kane mora kane", "tida", None], ["kane mora", "kane kane"]

    def counted(texts):
        words = [(t or "").split() for t in texts]
        return Counter(f for w in words for f in [*w, *zip(w, w[1:])])

    raw, target = counted(texts), counted(good)
    log_share = {id(c): {f: math.log((c[f] + 1) / (c.total() + BUCKETS)) for f in raw} for c in (raw, target)}
    expected = [sum(n * (log_share[id(target)][f] - log_share[id(raw)][f]) for f, n in counted([t]).items()) for t in texts[:3]]
    found = [r.log_weight for r in resample(table(spark, texts), table(spark, good), 0.5).orderBy("doc_id").collect()]
    assert found[:3] == pytest.approx(expected) and found[3] is None
