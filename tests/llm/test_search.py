"""Secrets, personal data, test items and near duplicates against brute force on made-up texts."""

import random
import re

import numpy as np
import pytest

from fieldcredit.llm import components, decontaminate, mixing, personal_data, secrets, shingle_join
from fieldcredit.llm.shared_files import new_folder


def joined(found, name="base"):
    return {r.doc_id: [(s.start, s.kind, s.end) for s in r[name]] for r in found}


def test_secrets_match_plain_patterns(spark):
    random_ = random.Random(2)
    # made-up credentials
    parts = ["token", "Secret", "api_key", "=", ":", " ", "'", '"', "abcd", "AKIA", "ABCDEFGH2345", "0123456789abcdef" * 2, "é", ".", "\n"]
    texts = ["".join(random_.choices(parts, k=random_.randint(0, 25))) for _ in range(600)] + [None, ""]

    def plain(text):
        assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
        found = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert joined(secrets.scan_secrets(table, new_folder(spark, "test")).collect()) == {k: plain(t or "") for k, t in enumerate(texts)}


def test_random_tokens_are_secrets_and_ordinary_ones_are_not(spark):
    random_ = random.Random(4)
    letters = secrets.ALPHABETS["base64"][3:]
    noise = ["".join(random_.choices(letters, k=60)) for _ in range(40)]  # made-up keys
    plain = ["internationalization" * 3, "abcdefghijklmnopqrstuvwxyz0123456789", "z" * 50, "some_long_function_name_of_a_module"]
    table = spark.createDataFrame(list(enumerate(f"see {t} there" for t in noise + plain)), "doc_id long, text string").withColumns(
        {x: mixing.F.lit(1) for x in ("mean", "limit", "m", "step")})
    found = joined(secrets.scan_secrets(table, new_folder(spark, "test")).collect(), "spans")
    assert sum(found[k] == [(4, 3, 64)] for k in range(40)) >= 36
    assert not any(found[k] for k in range(40, 44))
    assert secrets.scan_secrets(table.limit(0), new_folder(spark, "test")).count() == 0


def test_randomness_tests_match_plain_ones(spark):
    random_ = random.Random(13)
    follow = secrets.follow_bits({})

    def plain(token):
        alphabet = next(a for a in secrets.ALPHABETS.values() if set(token) <= set(a))
        n, size = len(token), len(alphabet)
        chi = sum((token.count(c) - n / size) ** 2 / (n / size) for c in alphabet)
        high = [alphabet.index(c) >= size // 2 for c in token]
        a, b = high.count(True), high.count(False)
        runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
        spread = (2 * a * b * (2 * a * b - n) / n**2 / (n - 1)) ** 0.5 if a and b and 2 * a * b > n else 0
        if chi - (size - 1) > 4 * (2 * (size - 1) * (n - 1) / n) ** 0.5 or not spread or abs(runs - 1 - 2 * a * b / n) > 4 * spread:
            return 0
        place = lambda c: ord(c) - secrets.FIRST_CODE
        return sum(round(follow[place(x) * secrets.CODES + place(y)], 2) for x, y in zip(token, token[1:])) - (n - 1) * np.log2(size)

    # made-up keys and ordered tokens
    tokens = ["".join(random_.choices(a[:random_.randint(2, len(a))], k=random_.randint(20, 70))) for a in secrets.ALPHABETS.values() for _ in range(40)]
    tokens += ["z" * 30, "abcdefghijklmnopqrstuvwxyz", "deadbeef" * 4, "0123456789" * 3, "az" * 15]
    found = spark.createDataFrame([(t,) for t in tokens], "token string").select("token", secrets.random_bits(mixing.F.col("token"), follow).alias("bits"))
    assert {r.token: r.bits for r in found.collect()} == pytest.approx({t: plain(t) for t in tokens}, abs=1e-6)


def test_random_keys_are_found_among_many_ordinary_tokens(spark):
    random_ = random.Random(10)
    words = """account address archive background between building calendar category change children collection
        comment company computer content country customer database delivery development document education energy
        environment example family feature government group history image information interest language library
        machine management market message minister morning network number office organization package people
        picture policy position problem process product program project question report research school science
        section security service society station student summer system teacher technology travel university
        version village water weather window winter world writing""".split()
    title = lambda w: "".join(x.capitalize() for x in w)
    forms = ["-".join, "_".join, "/".join, "".join, title, lambda w: "_".join(w).upper(),
             lambda w: f"{random_.randint(2000, 2030)}/{random_.randint(10, 12)}/" + "-".join(w)]
    plain = [random_.choice(forms)(random_.choices(words, k=random_.randint(3, 6))) for _ in range(4000)]
    plain = [t for t in plain if len(t) >= 20]
    # made-up keys
    keys = {(name, n): ["".join(random_.choices(secrets.ALPHABETS[name], k=n)) for _ in range(10)]
            for name in ("upper_hex", "lower", "base32", "lower_digits", "base64") for n in (32, 40)}
    texts = plain + [k for group in keys.values() for k in group]
    table = spark.createDataFrame([(k, f"see {t} there") for k, t in enumerate(texts)], "doc_id long, text string")
    found = {texts[k] for k, spans in joined(secrets.scan_secrets(table, new_folder(spark, "test")).collect(), "spans").items() if spans}
    assert {name: sum(k in found for k in group) >= 9 for name, group in keys.items()} == dict.fromkeys(keys, True)
    assert len(found & set(plain)) <= 2


def test_personal_data_matches_plain_patterns():
    random_ = random.Random(5)
    digits = lambda text: re.sub("[^0-9]", "", text)

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(x) < 256 for x in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                  if 12 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        return sorted(found + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15])

    # made-up addresses and numbers
    parts = ["a", "@", "b.c", "1", ".", "2", "+", " ", "-", "255", "00", "(", "@x.y", "4111 1111 1111 1111", "é"]
    for _ in range(20_000):
        text = "".join(random_.choices(parts, k=random_.randint(0, 18)))
        assert personal_data.patterns(text) == plain(text), text


def test_a_repeated_number_takes_the_label_that_is_clear_elsewhere():
    own = np.array([[0.0, 4.0], [0.5, 0.0], [0.5, 0.0]])
    links = np.array([[0, 1]])
    odds = personal_data.propagate(own, links, 2 * np.eye(2)[None])
    assert odds[1, 1] > 0.5 > odds[2, 1]
    weight = np.exp(own[0][:, None] + own[1] + 2 * np.eye(2))
    assert np.allclose(odds[1], weight.sum(0) / weight.sum(), atol=0.01)


def test_personal_data_of_odd_rows(spark):
    rows = [(1, "mail a.b@x.example now", "k"), (1, None, None), (None, "", None)]  # a made-up address
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, base string")).collect()
    assert sorted(len(r.base) for r in found) == [0, 0, 1]


def sentence(random_, n):
    return [f"w{random_.randint(0, 3000)}" for _ in range(n)]


def test_leaks_are_found_copied_or_edited(spark):
    random_ = random.Random(6)
    items = [sentence(random_, random_.randint(12, 90)) for _ in range(30)]
    documents = []
    for k in range(120):
        text = sentence(random_, 200)
        if k < 60:
            copy = [w if random_.random() > (k >= 30) * 0.12 else "other" for w in items[k % 30]]
            text[50:50] = [w.upper() + "," for w in copy]
        documents.append((k, " ".join(text), "clash"))
    documents += [(200, None, None), (201, "", None)]
    table = spark.createDataFrame(documents, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, "too short")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(table, benchmark, new_folder(spark, "test")).collect()}
    assert all(found[k] == [k % 30] for k in range(60)) and not any(found[k] for k in found if k >= 60)
    assert decontaminate.find_leaks(table, benchmark.limit(0), new_folder(spark, "test")).count() == len(documents)


@pytest.mark.parametrize("nth", [3, 4])
def test_leaks_with_every_nth_word_replaced_are_found(spark, nth):
    random_ = random.Random(9)
    items = [sentence(random_, n) for n in (12, 16, 23, 40, 64) for _ in range(6)]
    # made-up edited copies
    copies = [[f"new{random_.randint(0, 3000)}" if k % nth == nth - 1 else w for k, w in enumerate(item)] for item in items]
    rows = [(k, " ".join(sentence(random_, 40) + copy + sentence(random_, 40))) for k, copy in enumerate(copies)]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, new_folder(spark, "test"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {k: [k] for k in range(len(items))}


def plain_alignment(item, text):
    best, row = 0, [0] * (len(text) + 1)
    for a in item:
        new = [0]
        for k, b in enumerate(text):
            new.append(max(0, row[k] + (2 if a == b else -1), row[k + 1] - 1, new[k] - 1))
        best, row = max(best, *new), new
    return best


def test_alignment_equals_plain_smith_waterman():
    random_ = np.random.default_rng(11)
    sizes, width = random_.integers(1, 20, 300), 30
    passages = np.where(np.arange(20) < sizes[:, None], random_.integers(1, 6, (300, 20)), 0).astype(np.uint64)
    texts = random_.integers(1, 6, (300, width)).astype(np.uint64)
    found = decontaminate.align(passages, sizes, texts)
    assert found.tolist() == [plain_alignment(p[:n], t) for p, n, t in zip(passages.tolist(), sizes, texts.tolist())]


def test_leaks_of_common_words_match_plain_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "RARE", 4)  # so that most word pairs here are common
    random_ = random.Random(12)
    words = lambda n: [f"w{random_.randint(0, 39)}" for _ in range(n)]
    items = [words(random_.randint(12, 40)) for _ in range(8)]
    texts = []
    for k in range(80):
        copy = [w if random_.random() > 0.15 else "new" for w in items[k % 8]]  # made-up edited copies
        texts.append(words(70) + copy * (k < 48) + words(70))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, x.item_id) for r in decontaminate.find_leaks(table, benchmark, new_folder(spark, "test")).collect() for x in r.leaks}
    plain = {(k, j) for k, text in enumerate(texts) for j, item in enumerate(items) if plain_alignment(item, text) >= len(item)}
    assert found <= plain and len(found) >= 0.9 * len(plain) and len(plain) >= 40


def test_a_word_pair_is_lengthened_unless_most_of_its_places_are_copies():
    passages = decontaminate.Passages([7], [np.arange(1, 11, dtype=np.uint64)])
    seeds = lambda n: sorted(passages.seeds(n)[1].tolist())
    counts = np.ones(len(passages.names), np.int64)
    assert seeds(counts) == list(range(9)) and seeds(0 * counts) == []
    pair = passages.grams[0, 4]
    counts[pair] = 10**6
    _, place, bounds = passages.seeds(counts)
    assert bounds[pair] == bounds[pair + 1] and 4 in place[bounds[passages.grams[1, 4]]:bounds[passages.grams[1, 4] + 1]]
    assert np.diff(passages.seeds(0 * counts + 10**6)[2])[passages.grams[0, :8]].all()


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "Name two primes"), (3, "name two PRIMES!"), (4, "Why?"), (5, "..."), (None, "as is")]
    texts = ["Q: what is the capital of France", "what is the big capital of France", "name two. Primes, why", "name two", "primes as", "is", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(table, benchmark, new_folder(spark, "test")).collect()
    assert {r.doc_id: [(x.item_id, x.score) for x in r.leaks] for r in found if r.leaks} == {0: [(1, 1.0)], 2: [(2, 1.0), (3, 1.0), (4, 1.0)]}


def plain_groups(sets, percent):
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("bits", [128, 1 << 14])
def test_signature_tree_joins_what_brute_force_joins(monkeypatch, bits):
    monkeypatch.setattr(shingle_join, "BITS", bits)
    random_ = np.random.default_rng(bits)
    for _ in range(25):
        base = random_.integers(0, 500, (3, random_.integers(5, 200)))
        sets = []
        for k in range(random_.integers(2, 90)):
            copy, edited = base[k % 3].copy(), random_.random(base.shape[1]) < random_.choice([0, 0.04, 0.08])
            copy[edited] = random_.integers(0, 10**6, edited.sum())
            sets.append(np.unique(copy).astype(np.uint64))
        pairs = set(zip(shingle_join.linked(sets, 85).tolist(), plain_groups([set(s.tolist()) for s in sets], 85)))
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_similar_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 7)  # so that neighbourhoods are split
    random_ = random.Random(7)
    base = [sentence(random_, n) for n in (3, 30, 80, 200)]
    rows = []
    for k in range(120):
        text = list(random_.choice(base))
        for _ in range(random_.randint(0, 3)):
            text[random_.randrange(len(text))] = "new" + str(random_.randint(0, 9))
        rows.append((k + 1, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "One"), (503, "one"), (504, " \n"), (1, rows[50][1]), (1, rows[0][1])]
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), new_folder(spark, "test"), 4, 85).collect()
    words = [(t or "").lower().split() for _, t in rows]
    sets = [set(zip(*(w[k:] for k in range(4)))) if len(w) > 3 else {tuple(w)} - {()} for w in words]
    group = plain_groups(sets, 85)
    least = {g: min(k for (k, _), h in zip(rows, group) if h == g) for g in group}
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        (k, len(s), least[g]) for (k, _), s, g in zip(rows, sets, group))


def test_texts_without_an_id_link_others(spark):
    words = [f"w{k}" for k in range(100)]
    text = lambda first, end: " ".join(words[first:end])
    # the first and last are similar to the one between them, but not to each other
    rows = [(5, text(0, 80)), (None, text(8, 88)), (None, text(8, 88)), (7, text(16, 96)), (None, "alone here"), (8, "one more")]
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), new_folder(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (0, 5), (5, 5), (7, 5), (8, 8)]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text, "a"), (2, text + " more", "b"), (9, "alone here", "c"), (9, "alone here", "c"), (None, "x", None)]
    left = shingle_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, label string"), new_folder(spark, "test"))
    assert left.columns == ["doc_id", "text", "label"] and sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 9]


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text), (9, text + " more"), (9, "alone here"), (9, "alone too"), (9, "alone too"), (9, None), (4, text)]
    left = shingle_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), new_folder(spark, "test")).collect()
    assert sorted((r.doc_id, r.text or "") for r in left) == [(3, text), (9, ""), (9, "alone here"), (9, "alone too")]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long"), new_folder(spark, "test")).collect()
    assert {r.node: r.root for r in found} == {k: 0 for k in range(1, 61)} | {101: 100}


def test_mix_meets_its_targets(spark):
    random_ = random.Random(8)
    rows = [(k, random_.choice(["a", "a", "a", "b", "c", "d", None]), " ".join("w" * random_.randint(0, 30)), "x") for k in range(3000)]
    table = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, source string, text string, mix_size string")
    found = mixing.with_copies(table, mixing.F.regexp_count("text", mixing.F.lit(mixing.WORD)), new_folder(spark, "test")).toPandas()
    found["taken"] = found.mix_size * found.mix_copies
    source = found.groupby("source", dropna=False).agg(size=("mix_size", "sum"), target=("mix_target", "first"), taken=("taken", "sum"))
    # the plain way: share by weight, cap at three times the size, share the excess again
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    size = {None if k != k else k: v for k, v in source["size"].items()}
    target, free, left = {}, set(weight), sum(size.values())
    while over := [k for k in free if left * weight[k] / sum(weight[j] for j in free) > 3 * size[k]]:
        target |= {k: 3 * size[k] for k in over}
        free, left = free - set(over), left - sum(3 * size[k] for k in over)
    target |= {k: left * weight[k] / sum(weight[j] for j in free) for k in free}
    for key, row in source.iterrows():
        assert row.target == pytest.approx(target[None if key != key else key]) and abs(row.taken - row.target) <= 60
    assert (found.mix_copies <= 3).all() and len(found) == 3005
    clashing = table.withColumns({x: mixing.F.lit(1) for x in ("first", "p", "s", "before", "number", "document")})
    mixed = mixing.mix(clashing, new_folder(spark, "test"))
    assert mixed.columns == clashing.columns and mixed.count() == found.mix_copies.sum()
    assert mixing.with_copies(table.limit(0), mixing.F.lit(1), new_folder(spark, "test")).count() == 0
