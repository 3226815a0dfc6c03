"""Personal data, language and quality models, and page texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from exonframe.llm import language_id, personal_data, quality_classifier
from tests.llm.builders import ODD_TEXTS, documents


def plain_spans(text):
    """The patterns as written down, with Python's own search. Numbers in these tests are made up."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        spans += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        spans += [("card", *m.span())] if 13 <= len(digits) <= 19 and personal_data.luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        spans += [("phone", *m.span())] if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return spans


def test_patterns_on_random_texts():
    dice = random.Random(1)
    parts = ["a", "b@", "@", ".c", ".", "_", "1", "23", "256", "4", ".5", "+", " ", "-", "(", ")", "é", "4111111111111111"]
    for _ in range(5000):
        text = "".join(dice.choice(parts) for _ in range(dice.randrange(1, 25)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_tagger_finds_what_patterns_miss_and_leaves_clean_text():
    tagger = personal_data.fit(*personal_data.examples())
    texts = ["ask for 415-555-0199 today", "he paid with 7831179344661715 again", "in 1987 there were 350 houses", None, "no data"]
    spans = [[(k, t[a:b]) for k, a, b in all_] for t, (_, all_) in zip(texts, personal_data.all_spans(tagger, texts))]
    assert spans == [[("phone", "415-555-0199")], [("card", "7831179344661715")], [], [], []]
    assert personal_data.redacted("mail a@b.cd now", [("email", 5, 11)]) == "mail <EMAIL> now"


def test_viterbi_is_the_best_of_all_paths():
    tagger = personal_data.fit(*personal_data.examples())
    tagger.follow = np.random.default_rng(2).normal(size=tagger.follow.shape)
    sentences = [["call", "555-0199"], ["x@y.org"], ["at", "10.0.0.1", "now"]]
    scores, _ = tagger.scores(sentences)
    for words, found, score in zip(sentences, tagger.tag(sentences), scores):
        value = lambda p: sum(score[t, k] for t, k in enumerate(p)) + sum(tagger.follow[a, b] for a, b in zip(p, p[1:]))
        best = max(np.ndindex(*(len(personal_data.TAGS),) * len(words)), key=value)
        assert tuple(found) == best


def test_personal_data_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, (8, "write to jo@example.org")])
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == 9 and [tuple(s) for s in found[8]] == [("email", 9, 23)] and not found[3]
    changed = personal_data.redact(docs)
    assert changed.columns == docs.columns and changed.where("text like '%<EMAIL>'").count() == 1
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_code_lengths_match_a_walk_up_the_contexts():
    texts = {"x": [b"abracadabra", b"abrac"], "y": [b"banana band", b"ban"]}
    trees = language_id.fit(texts)

    def bits(name, before, byte):
        if before is None:
            return 8.0
        follow = [t[i + len(before)] for t in texts[name] for i in range(len(t) - len(before)) if t[i : i + len(before)] == before]
        shorter = before[1:] if before else None
        if not follow:
            return bits(name, shorter, byte)
        distinct, n = len(set(follow)), follow.count(byte)
        if n:
            return -np.log2(n / (len(follow) + distinct))
        return bits(name, shorter, byte) - np.log2(distinct / (len(follow) + distinct))

    for data in (b"abra", b"banab", b"zzz", b"", b"dab\x00ra"):
        want = [sum(bits(name, data[max(0, i - 3) : i], data[i]) for i in range(len(data))) for name in ("x", "y")]
        np.testing.assert_allclose(trees.code_lengths(data), want, rtol=1e-4, atol=1e-4)


def test_language_of_odd_rows(spark):
    docs = documents(spark)
    trees = language_id.fit({"en": [b"the cat sat on the mat"], "de": ["der Hund läuft über die Straße".encode()]})
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, trees).collect()}
    assert found[1] == "en" and found[3] == found[4] == found[5] == "und"
    assert language_id.identify(docs, language_id.fit({})).where("lang_pred != 'und'").count() == 0


def test_quality_network_reads_the_whole_text():
    dice = random.Random(4)
    good = [" ".join(dice.choice(["the", "cat", "of", "house", "and", "runs"]) for _ in range(200)).encode() for _ in range(80)]
    bad = [t.replace(b" ", b"%% ") for t in good]
    net = quality_classifier.fit(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    assert min(map(net.probability, good[60:])) > 0.5 > max(map(net.probability, bad[60:]))
    assert net.probability(good[60] * 3 + bad[60] * 300) < 0.5
    assert 0 <= net.probability(b"") <= 1 and quality_classifier.fit([], []).probability(b"x") == 0.5


def test_languages_are_learnt_from_distinct_whole_texts(spark):
    texts = ["the cat sat on the mat", "a dog ran " * 500 + "over by the quiet zoo", "birds fly south"]
    rows = [("en", t) for t in texts for _ in range(5)] + [("en", None), (None, "no language")]
    trees = language_id.fit_on_sample(spark.createDataFrame(rows, "lang string, text string"), max_docs=3)
    whole = language_id.fit({"en": [t.encode() for t in texts]})
    for data in (b"the quiet zoo", b"birds fly", b"the cat"):
        np.testing.assert_allclose(trees.code_lengths(data), whole.code_lengths(data), rtol=1e-6)


def test_quality_is_learnt_from_the_ends_of_long_texts():
    """Made-up texts that differ in their last part only, far beyond the first pages."""
    good, bad = "a calm and steady text. " * 500, "a calm and steady text. " * 380 + "#### $$$$ " * 300
    texts, labels = [good.encode(), bad.encode()] * 8, [1, 0] * 8
    net = quality_classifier.fit(texts, labels)
    assert net.probability(good.encode()) > 0.9 > 0.1 > net.probability(bad.encode())


def test_slopes_equal_differences_of_the_loss():
    draw = np.random.default_rng(2)
    net = quality_classifier.fit([], [])
    texts = [bytes(draw.integers(32, 127, n, np.uint8)) for n in (3, 700, 2600)]
    target = np.array([1, 0, 1], np.float32)
    weights = draw.standard_normal(len(net.weights)).astype(np.float32)

    def loss(bias):
        p = np.array([quality_classifier.ByteNetwork(net.filters, bias, weights, 0.1).probability(t) for t in texts])
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    bias = np.full(len(weights), 0.2, np.float32)
    slopes = quality_classifier._slopes([quality_classifier._padded(t) for t in texts], target, net.filters, bias, weights, np.full(1, 0.1, np.float32))
    for k in range(0, len(bias), 7):
        step = np.zeros_like(bias)
        step[k] = 1e-2
        assert slopes[1][k] == pytest.approx((loss(bias + step) - loss(bias - step)) / 2e-2, abs=2e-3)
