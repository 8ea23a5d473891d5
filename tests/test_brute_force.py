"""Jobs without a SQL statement of their result, checked against plain-Python
versions of the same rules on the sf0.01 tables."""

import collections
import csv
import io
import math
import os

import numpy as np
import pandas as pd
import pytest
import regex

from chatsieve.functions.text import normalize_message_text, split_words
from chatsieve.plans import corpus_jobs, message_jobs, model_jobs
from oracle import duck

L2_PENALTY = 0.01


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _csv_records(data_dir):
    """(file, record_no, text) of the CSV corpora, parsed by Python's csv module."""
    corpora = pd.read_parquet(f"{data_dir}/corpora.parquet")
    lines = pd.read_parquet(f"{data_dir}/corpus_lines.parquet")
    wanted = set(corpora[corpora.format == "csv"].corpus)
    out = []
    for file, part in lines[lines.corpus.isin(wanted)].groupby("file"):
        content = "\n".join(part.drop_duplicates(["file", "line_no"]).sort_values("line_no").line)
        # QUOTE_NOTNULL reads an unquoted empty field as None, a quoted one as ''.
        rows = list(csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL))
        pos = rows[0].index("text")
        out += [(file, i, row[pos] if pos < len(row) else None) for i, row in enumerate(rows[1:], 1)]
    return out


def _k2(x):
    """D'Agostino-Pearson omnibus statistic and p-value, step by step."""
    n = len(x)
    m = x.mean()
    m2, m3, m4 = (((x - m) ** k).mean() for k in (2, 3, 4))
    g, b = m3 / m2**1.5, m4 / m2**2
    y = g * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(0.5 * math.log(w2))
    e = 3.0 * (n - 1) / (n + 1)
    v = 24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) ** 2 * (n + 3) * (n + 5))
    xk = (b - e) / math.sqrt(v)
    s = 6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2.0) * (n - 3)))
    a = 6 + 8 / s * (2 / s + math.sqrt(1 + 4 / s**2))
    den = 1 + xk * math.sqrt(2 / (a - 4))
    z2 = (1 - 2 / (9 * a) - np.sign(den) * abs((1 - 2 / a) / den) ** (1 / 3)) / math.sqrt(2 / (9 * a))
    k2 = z1**2 + z2**2
    return g, b, k2, math.exp(-k2 / 2)


def test_csv_corpus_and_profile(spark, data_dir):
    expected = _csv_records(data_dir)
    got = [tuple(r) for r in corpus_jobs.read_csv_corpus(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    docs = [t for _, _, t in expected if t is not None]
    chars = np.array([len(t) for t in docs], float)
    words = np.array([len(t.split()) for t in docs], float)
    prof = corpus_jobs.profile_corpus(spark, data_dir).collect()[0]
    assert prof.n_docs == len(docs)
    for name, x in (("chars", chars), ("words", words)):
        for q, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            assert prof[f"{name}_{col}"] == pytest.approx(float(np.quantile(x, q)), rel=1e-12)
    g, b, k2, p = _k2(words)
    norm = corpus_jobs.length_normality(spark, data_dir).collect()[0]
    assert (norm.skewness, norm.kurtosis, norm.k2, norm.p_value) == pytest.approx((g, b, k2, p), rel=1e-9)
    assert prof.words_normality_p == pytest.approx(p, rel=1e-9)

    hist = corpus_jobs.length_histogram(spark, data_dir).toPandas()
    dens = corpus_jobs.length_density(spark, data_dir).toPandas()
    for name, x in (("chars", chars), ("words", words)):
        lo, hi = x.min(), x.max()
        width = (hi - lo) / 30
        counts = collections.Counter(min(30, int((v - lo) // width) + 1) for v in x)
        h = hist[hist.measure == name].set_index("bin")
        assert [int(h.loc[i, "count"]) for i in range(1, 31)] == [counts[i] for i in range(1, 31)]
        assert h.loc[list(range(1, 31)), "density"].to_numpy() == pytest.approx([counts[i] / (len(x) * width) for i in range(1, 31)])
        bw = x.std(ddof=1) * len(x) ** -0.2
        grid = lo + np.arange(200) * (hi - lo) / 199
        curve = [np.exp(-((gx - x) ** 2) / (2 * bw * bw)).sum() / (len(x) * bw * math.sqrt(2 * math.pi)) for gx in grid]
        assert dens[dens.measure == name].sort_values("point").density.to_numpy() == pytest.approx(curve, rel=1e-9)


def _top_ngrams(docs, k=30):
    counts = {n: collections.Counter() for n in range(1, 5)}
    for t in docs:
        toks = [x.lower() for x in regex.findall(r"[\p{L}\p{M}\p{Nd}_]{2,}", t)]
        for n in counts:
            counts[n].update(" ".join(toks[i : i + n]) for i in range(len(toks) - n + 1))
    return sorted(
        (n, r, g, c)
        for n in counts
        for r, (g, c) in enumerate(sorted(counts[n].items(), key=lambda kv: (-kv[1], kv[0]))[:k], 1)
    )


def _top_terms(docs, stop, k):
    counts = collections.Counter()
    for t in docs:
        for tok in regex.findall(r"[\p{L}\p{M}\p{Nd}_][\p{L}\p{M}\p{Nd}_']*", t):
            tok = (tok[:-2] if tok.endswith("'s") else tok).lower()
            if tok and not regex.fullmatch(r"\p{Nd}+", tok) and tok not in stop:
                counts[tok] += 1
    for w in list(counts):
        if w in counts and w + "s" in counts and not (w + "s").endswith("ss"):
            counts[w] += counts.pop(w + "s")
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(r, t, c, c / top[0][1]) for r, (t, c) in enumerate(top, 1)]


def _same_weighted_rows(got, expected):
    """Equal rows, the last field (a ratio) compared to 1e-12."""
    assert len(got) == len(expected)
    for g, e in zip(sorted(got), sorted(expected)):
        assert g[:-1] == e[:-1] and g[-1] == pytest.approx(e[-1], rel=1e-12)


def test_ngrams_and_terms(spark, data_dir):
    docs = [t for _, _, t in _csv_records(data_dir) if t is not None]
    got = sorted(tuple(r) for r in corpus_jobs.top_ngrams(spark, data_dir).collect())
    assert got == _top_ngrams(docs)
    stop = set(pd.read_parquet(f"{data_dir}/word_lists.parquet").query("list == 'stop_en'").word)
    got = [(r.rank, r.term, r["count"], r.weight) for r in corpus_jobs.top_terms(spark, data_dir).collect()]
    _same_weighted_rows(got, _top_terms(docs, stop, 100))
    labelled = corpus_jobs.build_labelled_corpus(spark, data_dir).toPandas()
    expected = sorted(
        (int(t), *row) for t, part in labelled.groupby("target") for row in _top_terms(part.text.tolist(), stop, 50)
    )
    got = sorted((r.target, r.rank, r.term, r["count"], r.weight) for r in corpus_jobs.top_terms_by_class(spark, data_dir).collect())
    _same_weighted_rows(got, expected)


def test_approximate_jobs_stay_within_their_bounds(spark, data_dir):
    decoded = duck(message_jobs.DECODED_MESSAGES_SQL, data_dir)
    texts = decoded.text.dropna()
    lengths = np.sort(np.array([len(t) for t in texts]))
    n = len(lengths)
    for r in message_jobs.approx_length_quantiles(spark, data_dir).collect():
        assert r.value in lengths
        assert abs(np.searchsorted(lengths, r.value, side="right") - r.q * n) <= 0.01 * n

    words = duck(message_jobs.CONTENT_WORDS_SQL, data_dir).set_index("text").words.to_dict()
    counts = collections.Counter(w for t in texts for w in words[t])
    total = sum(counts.values())
    hitters = message_jobs.heavy_hitter_terms(spark, data_dir).collect()
    assert len(hitters) <= 100
    assert all(abs(counts[r.term] - r.count_estimate) <= 0.001 * total for r in hitters)
    reported = {r.term for r in hitters}
    assert all(w in reported for w, c in counts.items() if c > 0.01 * total)

    users = decoded[decoded.user_id.notna()].groupby(["network_type", "chat_id"], dropna=False).user_id.nunique()
    exact = {tuple(None if pd.isna(x) else x for x in k): v for k, v in users.items()}
    for r in message_jobs.approx_distinct_users_per_chat(spark, data_dir).collect():
        true = exact[(r.network_type, r.chat_id)]
        assert r.users == true if true < 100 else abs(r.users - true) <= 0.15 * true


def test_fitted_scorer_is_the_optimum(spark, data_dir):
    """The gradient of the penalized log loss vanishes at the fitted weights.

    The objective is strongly convex with modulus 0.01, so the distance to
    the optimum is at most the gradient norm divided by 0.01.
    """
    weights = {r.term: r.weight for r in model_jobs.fit_linear_scorer(spark, data_dir).collect()}
    bias = weights.pop("<bias>")
    train = (
        model_jobs.split_documents(spark, data_dir)
        .where("split = 'train'")
        .select(split_words(normalize_message_text("text")).alias("tokens"), "target")
        .collect()
    )
    grad = collections.defaultdict(float)
    grad_bias = 0.0
    for r in train:
        counts = collections.Counter(r.tokens)
        z = bias + sum(weights[t] * c for t, c in counts.items())
        err = (1 / (1 + math.exp(-z)) - r.target) / len(train)
        grad_bias += err
        for t, c in counts.items():
            grad[t] += err * c
    assert set(grad) == set(weights)
    norm = math.sqrt(grad_bias**2 + sum((g + L2_PENALTY * weights[t]) ** 2 for t, g in grad.items()))
    assert norm / L2_PENALTY < 1e-4


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_quantiles_match_numpy(spark, tmp_path, partitions):
    from chatsieve.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.normal(100, 30, 500)]
    rows += [("a", 42.0)] * 300  # one value holding a third of the group
    rows += [(None, float(v)) for v in rng.exponential(5, 77)]  # a null group
    rows += [("single", 3.5), ("b", None), ("b", 1.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    stored = iter(range(100))

    def store(frame):
        path = str(tmp_path / f"t{next(stored)}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    qs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, ["g"], "v", qs, store, partitions=partitions).collect()}
    groups = collections.defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    assert len(got) == len(groups) * len(qs)
    for g, values in groups.items():
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)


def test_language_detection_paths_agree(spark, data_dir):
    """The join path for large word lists gives the inlined path's result."""
    from chatsieve.operators.language import detect_language
    from chatsieve.sources.tables import language_lexicon

    texts = message_jobs.distinct_texts(spark, data_dir)
    lexicon = language_lexicon(spark, data_dir)
    inline = {r.text: (r.language, r.hits) for r in detect_language(texts, lexicon).collect()}
    joined = {r.text: (r.language, r.hits) for r in detect_language(texts, lexicon, inline_limit=0).collect()}
    assert joined == inline
    assert len(inline) == texts.count()
