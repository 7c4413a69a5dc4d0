"""Word splitting, quality rules, line dedup, licenses, toxicity and the suffix tree against plain Python."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import boilerplate, licenses, quality, suffix_model, toxicity, words
from tests.llm.helpers import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    repeated = prose(1, 12)
    rows = [(10 + i, prose(i, 5 + 7 * i), ["en", "de"][i % 2], "site") for i in range(30)]
    rows += [(50, f"{repeated}\nÉté à #1 <b>\n{repeated}\n\n{repeated} {repeated}", "fr", "b")]
    return documents(spark, ODD + rows)


def test_quality_counts_match_brute_force(docs):
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.with_counts(docs).collect()]
    expected = []
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)))
    key = lambda r: (r[0] is None, r)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_cutoffs_are_certified_by_the_exact_binomial_tail():
    for k, n, p in [(0, 10, 0.05), (3, 40, 0.1), (40, 40, 0.5)]:
        assert quality.binomial_tail(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
    none_rejected = [0] * len(quality.CUTOFFS)
    assert quality.certified_cutoff(none_rejected, 20, 0.05) is None, "20 examples can't show a rate below 5 %"
    assert quality.certified_cutoff(none_rejected, 200, 0.05) == quality.CUTOFFS[-1]
    assert quality.certified_cutoff([0, 0, 0] + [50] * (len(quality.CUTOFFS) - 3), 200, 0.05) == quality.CUTOFFS[2]


def test_quality_rules_drop_junk_and_keep_prose(spark):
    rows = [(i, prose(i, 80), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "###" for w in prose(i, 60).split()), "en", "a") for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in rows if i % 4 != 1], "doc_id long, quality int")
    verdicts = {r.doc_id: r.kept for r in quality.judge(documents(spark, rows), labels).collect()}
    assert all(verdicts[i] == (i < 1000) for i in verdicts)
    unlabelled = quality.judge(documents(spark, rows), labels.limit(0))
    assert unlabelled.where("kept").count() == len(rows), "without labels only the fixed rules reject"


def test_boilerplate_lines_are_relative_to_their_site(spark):
    banner = "Subscribe to our newsletter"
    rows = [(i, f"{prose(i, 20)}\n{banner}\n\nend {i}", None, "a") for i in range(20)]
    rows += [(100 + i, f"{prose(900 + i, 20)}" + (f"\n{banner}" if i == 0 else ""), None, "b") for i in range(300)]
    rows += [(500 + i, "one text in many copies", None, "b") for i in range(50)] + ODD
    cleaned = boilerplate.drop_boilerplate(documents(spark, rows)).collect()
    text = {r.doc_id: r.text for r in cleaned}
    assert len(cleaned) == len(rows)
    assert all(text[i] == f"{prose(i, 20)}\n\nend {i}" for i in range(20))
    assert banner in text[100], "one page of 300 is no boilerplate"
    assert text[500] == "one text in many copies", "copies of a page count once"
    assert text[9001] is None and text[9005] == "lorem " * 50_000


def test_long_passages_go_once_they_repeat_on_a_few_pages_of_a_large_site(spark):
    passage, short, once = prose(7001, 60), "Read more here", prose(7002, 60)
    rows = [(i, prose(i, 20) + (f"\n{passage}\n{short}" if i < 6 else f"\n{once}" if i < 10 else ""), None, "a") for i in range(600)]
    cleaned = {r.doc_id: (r.text, r.n_dropped) for r in boilerplate.drop_boilerplate(documents(spark, rows)).collect()}
    assert all(cleaned[i] == (f"{prose(i, 20)}\n{short}", 1) for i in range(6))
    assert all(cleaned[i] == (text, 0) for i, text, *_ in rows[6:]), "four pages are too few"


def test_license_phrases_and_notices_match_brute_force(spark):
    texts = [
        "Under the GNU General-Public LICENSE, and Apache\nlicense twice: apache license.",
        "xgnu general public license cc-by mit licenses",
        "No rights: Licensed under the Apache License, Version 2.0 only",
        "This work is licensed, under the GNU general license version 3 (public)",
        "licensed under many terms",
    ]
    rows = ODD + [(100 + i, t, None, None) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        row = found[doc_id]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        close = {
            label
            for label, notice in licenses.NOTICES.items()
            for line in (text or "").split("\n")
            if len(set(notice.split()) & set(re.findall(r"[a-z0-9]+", line.lower()))) >= licenses.CONTAINMENT * len(set(notice.split()))
        }
        assert set(filter(None, row.labels.split(","))) == {label for _, label in places} | close
    assert "gpl-3.0" in found[103].labels and found[104].score == 0


def test_notices_wrapped_over_lines_are_found(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    rows = [(i, f"{prose(i, 7 * i)}\n{bsd}\n{prose(50 + i, 30)}", None, None) for i in range(12)] + [(100, prose(100, 300), None, None)]
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert labels == {i: "bsd-notice" for i in range(12)} | {100: ""}


def test_baseline_scores_and_probabilities_of_the_suffix_model(docs):
    rows = suffix_model.score_documents(docs).collect()
    everything = docs.collect()
    assert len(rows) == len(everything)
    tokens = {(r.doc_id, r.text): WORD.findall(lower(r.text)) + [None] for r in everything}
    counts = collections.Counter()
    for r in everything:
        if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 2:
            counts.update(tokens[r.doc_id, r.text])
    n, v = sum(counts.values()), len(counts)
    expected = {k[0]: (len(t), sum(w in counts for w in t), sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t)) for k, t in tokens.items()}
    for r in rows:
        assert (r.n_tokens, r.n_known) == expected[r.doc_id][:2] and r.train_tokens == n
        assert r.base_score == pytest.approx(expected[r.doc_id][2], rel=1e-6)
        assert -math.inf < r.score < 0


def test_suffix_tree_prefers_text_like_its_corpus(spark):
    rows = [(i, prose(i, 200), None, None) for i in range(150)]
    rows += [(1000 + i, "".join(random.Random(i).sample(prose(i, 40), len(prose(i, 40)))), None, None) for i in range(5)]
    scored = suffix_model.score_documents(documents(spark, rows)).collect()
    text = {r[0]: r[1] for r in rows}
    per_character = {r.doc_id: r.score / len(text[r.doc_id]) for r in scored if r.held_out or 1000 <= r.doc_id < 9000}
    assert min(s for i, s in per_character.items() if i < 1000) > max(s for i, s in per_character.items() if i >= 1000)


def test_suffix_tree_keeps_contexts_that_are_rare_in_a_large_corpus(spark):
    # An invented word on 60 pages beside eight million other symbols.
    rows = [(i, prose(i, 20) + " wyfxghjwyc", None, None) for i in range(70)] + [(i, prose(1, 2000) * 350, None, None) for i in (1000, 1001, 1002)]
    rows += [(2000 + i, "wyfxghjwyc", None, None) for i in range(20)]
    scored = suffix_model.score_documents(documents(spark, rows)).where("held_out and doc_id >= 2000").collect()
    assert scored and all(r.score > -8 for r in scored), "after its first letters the word is nearly certain"


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = toxicity.Network()
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    x, mask = rng.standard_normal((5, 3, toxicity.FEATURES)), np.ones((5, 3), bool)
    mask[3:, 0] = False
    target = np.array([1.0, 0.0, 1.0])
    p, kept = net.forward(x, mask, keep=True)
    gradients = net.gradients(x, p - target, kept)

    def loss():
        p = net.forward(x, mask)
        return -(target * np.log(p) + (1 - target) * np.log(1 - p)).sum()

    for name, w in net.weights.items():
        at = tuple(rng.integers(0, s) for s in w.shape)
        w[at] += 1e-3
        above = loss()
        w[at] -= 2e-3
        below = loss()
        w[at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(float(np.ravel(gradients[name][at])[0]), abs=1e-4)
    x[2, 1, 3] += 1e-3
    above = loss()
    x[2, 1, 3] -= 2e-3
    assert (above - loss()) / 2e-3 == pytest.approx(gradients["input"][2, 1, 3], abs=1e-4)


def test_vectors_of_words_and_their_gradients():
    texts = next(words.slices(pa.array(["Abc, ab abc", None, "é zz"])))[1]
    found = toxicity.Words(texts)
    assert len(found.hashes) == 4 and found.word[0] == found.word[2] and list(found.first) == [0, 3, 3, 5]
    assert sorted(found.spelling.length) == [2, 2, 2, 3]
    vectors = toxicity.Vectors(found.hashes[1:])
    rng = np.random.default_rng(1)
    vectors.tables = {k: rng.standard_normal(t.shape) for k, t in vectors.tables.items()}
    rows = vectors.rows(found.hashes)
    assert list(rows) == [3, 0, 1, 2]
    slope = rng.standard_normal((4, toxicity.FEATURES))
    gradients = vectors.gradients(rows, found.spelling, slope)
    abc = found.word[0]
    character = found.spelling.only(np.array([abc])).characters[1]
    for table, row in (("words", 0), ("characters", character)):
        before = (vectors.of(rows, found.spelling).astype(float) * slope).sum()
        vectors.tables[table][row, 2] += 1.0
        assert (vectors.of(rows, found.spelling) * slope).sum() - before == pytest.approx(gradients[table][row, 2], abs=1e-4)


def test_toxicity_on_held_out_documents(spark):
    # Invented insults stand for toxic words.
    rows = [(i, prose(i, 120) + (" grobnak " + prose(i + 5000, 30) + " snarfel" if i % 5 == 0 else ""), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, *_ in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents(spark, rows + ODD[:3]), labels).withColumn("held_out", toxicity.held_out()).collect()
    right = [r.predicted == int(r.doc_id % 5 == 0) for r in scored if r.held_out and len(r.text or "") > 50]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in scored)
    unlabelled = toxicity.score_toxicity(documents(spark, rows[:3]), labels.limit(0))
    assert unlabelled.agg(F.max("score")).first()[0] == 0


def test_every_operator_takes_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.judge(none, labels).count() == 0
    assert boilerplate.drop_boilerplate(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert suffix_model.score_documents(none).count() == 0
    assert toxicity.score_toxicity(none, labels).count() == 0
