"""Chat formatting and conversation repair, against exact round trips and a search over all edits."""

import hashlib
import heapq
import random
import re

import pyarrow.parquet as pq

from fieldcredit.llm import chat_formatting as chats
from fieldcredit.llm import conversation_repair as repair
from fieldcredit.llm.shared_files import kept, new_folder

SCHEMA = "conv_id long, turn long, role string, text string, part int"
# Made-up pieces of text that look like the template's marks.
PIECES = ["</turn>", "### ", "assistant", ": ", ":", "\\", "\\\\", "<", "#", "\n", "é", "%", "</turn>\n", " "]


def sound(initials):
    return re.fullmatch("(s?(ua)+)?", initials)


def cheapest(turns):
    """(faults, cost, audit, repaired turns) by trying edits in order of cost, then alphabet."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in out)
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials) or len(initials) < len(out):
            continue
        if at == len(turns) and sound(initials):
            return faults, cost, audit, out
        done.add((at, initials[-1:]))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                for price, letter, new in ((0, "K", role), (2, "R", "user"), (2, "R", "assistant")):
                    heapq.heappush(heap, (cost + price + (faults[at] != ""), audit + letter, at + 1, (*out, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (new, ""))))


def random_turns(n, seed):
    """Made-up, deliberately broken conversations."""
    rng = random.Random(seed)
    return [(rng.randrange(n // 6), rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             rng.choice(["a.", "b!", "Well", " \t", "", None, "c? \n", "d"]), i) for i in range(n)]


def by_conversation(rows):
    found = {}
    for key, turn, role, text, _ in rows:
        found.setdefault(key, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {key: [x[2:] for x in sorted(turns)] for key, turns in found.items()}


def test_repairs_are_the_cheapest(spark):
    rows = random_turns(900, 3)
    table = spark.createDataFrame(rows, SCHEMA)
    folder = new_folder(spark, "repair")
    plans = kept(repair.plan_repairs(table, folder, held_edits=2), f"{folder}/plans")  # so small that edits go to files
    left = {}
    for row in repair.repaired_turns(table, plans).orderBy("conv_id", "place").collect():
        left.setdefault(row.conv_id, []).append((row.role, row.text))
    sums = {row.conv_id: row.repaired_sha256 for row in repair.repaired_digests(table, plans).collect()}
    found = {row.conv_id: row for row in plans.collect()}
    turns = by_conversation(rows)
    assert found.keys() == turns.keys() == sums.keys()
    for key, row in found.items():
        faults, cost, audit, out = cheapest(turns[key])
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in repair.FAULTS[1:]]
        assert left.get(key, []) == list(out)
        assert sums[key] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        initials = [(a[:1] + b[:1]) for (a, _), (b, _) in zip(turns[key], turns[key][1:])]
        assert row.illegal == sum(x not in ("su", "ua", "au") for x in initials)


def test_gaps_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 2, "user", "Hi.", 0), (1, 5, "assistant", "Yes.", 0), (1, 5, "user", "No.", 0),
                                   (2, None, "user", "Hi.", 0)], SCHEMA)
    folder = new_folder(spark, "repair")
    assert {r.conv_id: r.gaps for r in repair.plan_repairs(table, folder).collect()} == {1: 2, 2: 0}
    assert repair.repair_report(table.limit(0), new_folder(spark, "repair")).count() == 0
    files = kept(chats.write_chats(table.limit(0), folder), f"{folder}/files")
    assert chats.chat_digests(files).count() == 0


def test_any_text_survives_the_template():
    rng = random.Random(5)
    text = lambda most: "".join(rng.choice(PIECES) for _ in range(rng.randrange(most)))
    for _ in range(5000):
        turns = [(text(3), text(8)) for _ in range(3)]
        rendered = [chats.render_turn(*turn) for turn in turns]
        assert [chats.unescaped(whole[a:b]) for whole, a, b in rendered] == [said for _, said in turns]
        whole, place, back = "".join(x[0] for x in rendered), 0, []
        while place < len(whole):
            role, said, _, place = chats.read_turn(whole, place)
            back.append((role, said))
        assert back == turns
    assert chats.render_turn("user", "Plain # text: 1 < 2 \\ 3")[0] == "### user: Plain # text: 1 < 2 \\ 3</turn>\n"
    assert chats.read_turn("### user: no end") is None


def test_chat_files_hold_every_turn(spark, monkeypatch):
    rows = random_turns(600, 4) + [(None, 1, "assistant", "</turn>" * 500, 0), (99, 1, "user", "\\", 0)]
    folder = new_folder(spark, "chats")
    files = kept(chats.write_chats(spark.createDataFrame(rows, SCHEMA), folder), f"{folder}/files")
    turns = by_conversation(rows)
    found = chats.chat_digests(files).collect()
    assert len(found) == len(turns)
    for row in found:
        said = turns[row.conv_id]
        learned = "".join(text for role, text in said if role == "assistant")
        assert row.n_turns == len(said) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    texts = [t for f in files.collect() for t in pq.read_table(f.path.removeprefix("file:"))["text"].to_pylist()]
    assert sum(r.formatted_chars for r in found) == sum(map(len, texts))


def test_long_conversations_go_on_in_parts(monkeypatch):
    monkeypatch.setattr(chats, "PART_CHARS", 100)
    parts = list(chats._parts([(1, "user", "x" * 30)] * 9 + [(2, "assistant", "y")], ("assistant",)))
    assert [(p["conv_id"], p["part"]) for p in parts] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert "".join(p["text"] for p in parts[:3]) == chats.render_turn("user", "x" * 30)[0] * 9
