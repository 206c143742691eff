"""Chat windows read back and compared with the conversations they came from."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from strand.llm import chat


def made_up_turns() -> list[tuple]:
    """Invented chat turns, some of which imitate the template's control strings."""
    rng = random.Random(4)
    bits = ["<|end|>", "<|turn|>user<|text|>", "</s>[INST] ok [/INST]", "<\\|end|>", "<<SYS>>", "\\", "hello there", "東京\n", "", "<", "|end|>"]
    rows = []
    for conv in range(12):
        for turn in range(conv * 2):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(rng.choices(bits, k=rng.randint(0, 30))) if turn % 7 else None))
    return rows + [(50, 0, "user", "x" * 9000), (50, 1, "assistant", "y" * 9000), (51, 0, None, "who"), (51, 0, None, "who"), (51, None, "assistant", "first")]


def test_windows_give_back_every_turn_and_each_target_once(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, window int")
    found = {r["conv_id"]: r for r in chat.digest(chat.windows(turns, 300, 80)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        learnt = "".join(x for _, r, x in own if r == "assistant")
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        assert got["n_turns"] == len(own) and got["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got["loss_chars"] == len(learnt) and got["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_windows_keep_the_budget_and_the_system_turn(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " * 5) for i in range(1, 60)]
    made = chat.windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 200, 50).collect()
    assert len(made) > 3
    for w in made:
        assert len(w["formatted"]) <= 4 * 200 and w["formatted"].startswith("<|turn|>system<|text|>be kind<|end|>")
    assert any(w["formatted"][: w["fresh"]].count("<|turn|>") > 1 for w in made)


def test_spans_are_filled_and_replies_stay_with_their_question(spark):
    """One long turn must not part the others, and no reply is learnt without a question that fits beside it."""
    sizes = [100, 120, 780, 200, 90, 400, 300, 300, 60, 500, 20, 700, 10, 10, 950, 30, 40, 50]
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i:02}" + "x" * (4 * n - 2)) for i, n in enumerate(sizes)]
    made = sorted(chat.windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect(), key=lambda w: w["window"])
    spans = [[int(t[:2]) for t in w["formatted"][w["fresh"] :].split("<|text|>")[1:]] for w in made]
    assert [i for span in spans for i in span] == list(range(len(sizes)))
    room = chat.BUDGET - chat.HISTORY
    cost = lambda i: -(-(len(rows[i][2]) + len(rows[i][3]) + len(chat.TURN + chat.TEXT + chat.END)) // 4)
    for span in spans:
        if span[0] % 2:  # opens with a reply
            assert cost(span[0] - 1) + cost(span[0]) > room
    for a, b in zip(spans, spans[1:]):  # no two neighbours would fit one window
        assert sum(map(cost, a + b)) > room
    assert all(len(w["formatted"]) <= 4 * chat.BUDGET for w in made)


def test_long_conversations_are_cut_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 10)
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(95)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.digest(chat.windows(turns, 100, 20)).first()
    said = "".join(f"{r}\n{t}\n" for _, _, r, t in rows)
    assert (found["n_turns"], found["turns_sha256"]) == (95, hashlib.sha256(said.encode()).hexdigest())


def test_escaping_is_reversible_and_hides_control_strings(spark):
    texts = [r[3] for r in made_up_turns() if r[3]]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", chat.escape(F.col("t")))
    for r in df.withColumn("back", chat.unescape(F.col("e"))).collect():
        assert r["back"] == r["t"]
        assert not any(c in r["e"] for c in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_no_turns(spark):
    assert chat.digest(chat.windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).collect() == []
