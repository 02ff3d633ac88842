"""Chat formatting, on conversations made up for the tests; some texts imitate control strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurewright.llm import chat

TURNS = [(1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST] [\\IMG] <\\\\/s> <"), (1, 3, None, None),
         (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (None, None, "user", "[INST"), (3, 1, "[INST]", "😀\n")]


def test_turns_come_back_and_assistants_are_learned(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    rows = {r["conv_id"]: r for r in done.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert set(rows) == {1, 2, 3, None}
    for conv, own in rows.items():
        said = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [tuple(t) for t in own["turns"]] == said
        assert own["learned"] == "".join(text for role, text in said if role == "assistant")
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "a[", None, None), ("text", "IMG]b", None, None), ("image", None, "x.png", None),
             ("text", "c", None, None), ("audio", None, "y.wav", 7), ("other", "d", None, None), None]
    turns = spark.createDataFrame([(1, 1, "user", parts), (1, 2, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert row["formatted"] == "<s>[INST]user[/INST]a[\\IMG]b[IMG]c[AUDIO]d</s>[INST]assistant[/INST]</s>"
    assert [(a["type"], a["ref"], a["tokens"]) for a in row["attachments"]] == [("image", "x.png", 576), ("audio", "y.wav", 7)]
    assert all(row["formatted"][a["at"]:].startswith(chat.PLACEHOLDERS[a["type"]]) for a in row["attachments"])
    assert row["expanded_tokens"] == 583
