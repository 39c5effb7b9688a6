"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from fieldcredit.llm.shared_files import new_folder
from fieldcredit.llm.spelling_variants import roots_of, spelled, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def made_up_words():
    """Words and misspelled copies of them, crowded into few letters, some very long."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 11))) for _ in range(250)]
    words += ["x" * n for n in (7, 8, 9, 10, 40, 41)] + ["long" * 3000 + end for end in ("", "a", "b", "ab")] + ["aaaabbb𝒳", "aaaabbb𝒴"]
    for word in rng.sample(words, 150):
        k = rng.randrange(len(word))
        words.append(word[:k] + rng.choice(["", "b", "é" + word[k]]) + word[k + 1:])
    return [word for word in words for _ in range(int(rng.paretovariate(0.7)) % 500 + 1)]


def test_variants_match_a_comparison_of_all_pairs(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, id int")
    found = {row.word: row for row in spelling_variants(table, new_folder(spark, "spelling"), ratio=3).collect()}
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 3 * counts[w]}
    assert found.keys() == counts.keys() and len(form) > 20
    for word, row in found.items():
        root = word
        while root in form:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near) == (form.get(word), root, counts[word], len(near[word]))
        assert row.form_n == (counts[form[word]] if word in form else None)


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(1, "Élan VITAL, vital-force x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelled(texts, 4).collect()] == [(1, "Élan"), (1, "vital"), (1, "vital"), (1, "force")]


def test_no_words_and_long_chains(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty, new_folder(spark, "spelling")).count() == 0
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "word string, form string")
    assert {r.root for r in roots_of(chain, new_folder(spark, "roots")).collect()} == {"20"}
