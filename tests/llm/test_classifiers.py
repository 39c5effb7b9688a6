"""Quality rules, toxicity and line quality on made-up words, with labels that a rule gives."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldcredit.llm import line_quality, quality_rules, toxicity
from fieldcredit.llm.fitting import fit_isotonic
from fieldcredit.llm.texts import blocks

SYLLABLES = ["ra", "ten", "lo", "mi", "sur", "ek", "vo", "né"]
WORD = r"[^\x20\x09-\x0D]+"


def sentence(random_, n):
    return " ".join("".join(random_.choices(SYLLABLES, k=random_.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """500 made-up documents: a third has shouted lines and is bad, a quarter has an insult and is toxic."""
    random_, rows, labels = random.Random(3), [], []
    for k in range(500):
        lines = [sentence(random_, 30) for _ in range(4)]
        bad, toxic = k % 3 == 0, k % 4 == 0
        if bad:
            lines[1:] = ["!! ".join(line.upper().split()) for line in lines[1:]]
        if toxic:
            lines[0] += f" you {random_.choice(['blockhead', 'nitwit'])} " + sentence(random_, 5)
        rows.append((k, "\n".join(lines), "clash"))
        labels.append((k, int(not bad), int(toxic)))
    odd = [(500, None, None), (501, "", None), (502, "\n \t", None), (None, "ra", None), (7, rows[7][1], None), (7, "other", None)]
    labels += [(None, 1, 0), (501, None, None), (7, 1, None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    return documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def plain_statistics(text):
    words = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_plain_count():
    random_ = random.Random(1)
    parts = ["a", "b", "né", " ", "  ", "\n", "\t", "#", "|x", "a b a b", "line\n"]
    texts = ["".join(random_.choices(parts, k=random_.randint(0, 60))) for _ in range(400)] + [None, "", "a", "\n"]
    for limit in (1, 50, 1 << 20):
        found = []
        for _, _, data, bounds in blocks(pa.array(texts), limit):
            counts, _ = quality_rules.statistics(data, bounds)
            found += zip(*(counts[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
        assert found == [plain_statistics(t) for t in texts]


def test_quality_rules_keep_good_and_drop_bad(corpus):
    documents, labels = corpus
    found = quality_rules.score_quality(documents, labels).toPandas()
    assert len(found) == documents.count() and "score" in found
    usual = found[found.doc_id.notna() & (found.doc_id < 500) & (found.text != "other")]
    assert ((usual.doc_id % 3 != 0) == usual.kept).mean() > 0.95
    assert not found[found.text.isna() | (found.text == "")].kept.any()


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (line_quality.score_line_quality, "quality")])
def test_scores_hold_on_texts_that_were_not_learned(corpus, score, label):
    documents, labels = corpus
    found = score(documents.drop("score"), labels.where("doc_id < 350")).toPandas()
    assert found.score.between(0, 1).all() and len(found) == documents.count()
    held = found[found.doc_id.between(350, 499)]
    truth = held.doc_id % 4 == 0 if label == "toxic" else held.doc_id % 3 != 0
    assert ((held.score >= 0.3) == truth).mean() > 0.9


@pytest.mark.parametrize("score", [quality_rules.score_quality, toxicity.score_toxicity, line_quality.score_line_quality])
def test_empty_tables(corpus, score):
    documents, labels = corpus
    assert score(documents.limit(0), labels).count() == 0
    assert score(documents, labels.limit(0)).count() == documents.count()


@pytest.mark.parametrize("last", ["", None, "a", "ab c"])
def test_short_texts_at_the_end_of_a_batch(corpus, last):
    documents, labels = corpus
    table = documents.select("doc_id", "text").limit(5).coalesce(1).union(documents.sparkSession.createDataFrame([(1, last)], "doc_id long, text string"))
    found = quality_rules.score_quality(table.coalesce(1), labels).collect()
    assert len(found) == 6 and not any(r.kept for r in found if r.text == last)


def test_few_labelled_words_give_no_field():
    assert line_quality.fit_line_quality(pa.array(["", None, "", "only words here"]), np.array([1, 0, 1, 0])) is None


def test_line_marginals_match_a_full_enumeration():
    own, stay = np.array([0.4, -1.2, 2.0, -0.3, 0.9]), 0.7
    lines = np.array([0, 0, 3, 5])  # texts of 0, 3 and 2 lines
    odds, _ = line_quality.marginals(own, lines, stay)
    for a, b in ((0, 3), (3, 5)):
        n = b - a
        labels = np.array([[k >> j & 1 for j in range(n)] for k in range(2**n)])
        weight = np.exp(labels @ own[a:b] + stay * (labels[:, 1:] == labels[:, :-1]).sum(1))
        expected = [np.log(weight[labels[:, j] == 1].sum() / weight[labels[:, j] == 0].sum()) for j in range(n)]
        assert np.allclose(odds[a:b], expected)


def test_isotonic_steps_never_fall():
    random_ = np.random.default_rng(0)
    x = random_.random(300)
    _, steps = fit_isotonic(x, (random_.random(300) < x).astype(float))
    assert (np.diff(steps) >= 0).all() and 0 <= steps[0] and steps[-1] <= 1
