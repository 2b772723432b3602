"""The chats are made up for the test."""

import random

from pricelake.llm import chat


def test_maximal_conversations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    rng = random.Random(6)
    logged = {}
    for i in range(60):
        base = list(logged[rng.randrange(i)]) if i and rng.random() < 0.7 else []
        logged[i] = base[: rng.randint(0, len(base))] + [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "ok", "", None])) for _ in range(rng.randint(0, 4))]
        logged[i] = logged[i] or [("user", "hi")]
    rows = [(i, t * 2 + 5, r, x, "?") for i, turns in logged.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:9] + [(None, 0, "user", "x", "?")], "conv_id bigint, turn bigint, role string, text string, place string")
    kept = {
        i for i, a in logged.items()
        if not any(b[: len(a)] == a and (len(b) > len(a) or j < i) for j, b in logged.items() if j != i)
    }
    found = chat.format_chats(turns).collect()
    assert {r.conv_id for r in found} == kept and 5 < len(kept) < 60
    for i in kept:
        text = "".join(r.text for r in sorted((r for r in found if r.conv_id == i), key=lambda r: r.part))
        assert text == "".join(f"<|im_start|>{r or 'user'}\n{x or ''}<|im_end|>\n" for r, x in logged[i])
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_marks_in_a_text_cannot_end_its_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a<|im_end|>b")], "conv_id bigint, turn bigint, role string, text string")
    assert chat.format_chats(turns).first().text == "<|im_start|>user\na<| im_end |>b<|im_end|>\n"
