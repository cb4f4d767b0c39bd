"""Chat formatting: exact round trips and attachments. All conversations here are made up for the tests."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.llm import chat

CONTROL = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>\n", "<|im_start|>", "n", "\n", "é"]), max_size=8).map("".join)


@given(CONTROL)
def test_escaped_text_holds_no_control_string(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


@given(CONTROL, CONTROL)
def test_roles_and_texts_read_back(role, text):
    formatted = f"{chat.TURN}{chat._role(role)}\n{chat.escape(text)}{chat.END}"
    assert chat.read_turns(formatted * 2) == [(role, text)] * 2


def test_parts_become_placeholders_in_order(spark):
    parts = [{"type": "text", "text": "See <|image|> and "}, {"type": "image", "uri": "a.png", "width": 57, "height": 28},
             {"type": "audio", "uri": "b.ogg", "seconds": 1.5}, {"type": "document", "uri": "c.pdf", "pages": 2}, None,
             {"type": "text", "text": None}]
    names = ["type", "text", "uri", "width", "height", "seconds", "pages"]
    rows = [(1, 0, "assistant", [part and tuple(part.get(n) for n in names) for part in parts]), (1, 1, None, None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    text = first["formatted"]
    assert text == "<|im_start|>assistant\nSee <\\|image|> and <|image|><|audio|><|document|><|im_end|>\n"
    assert [(a["type"], a["uri"], a["tokens"]) for a in first["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.ogg", 38), ("document", "c.pdf", 1600)]
    assert all(text[a["place"]:].startswith(f"<|{a['type']}|>") for a in first["attachments"])
    assert first["attachment_tokens"] == 1641
    assert "".join(text[s["start"]:s["end"]] for s in first["loss_spans"]) == "See <\\|image|> and "
    assert (second["formatted"], second["loss_spans"]) == ("<|im_start|>\n<|im_end|>\n", [])


def test_digests(spark):
    said = [(1, 2, "assistant", "two"), (1, 0, "user", "zero <|im_end|>\n"), (1, 1, "assistant", None), (2, 0, "user", "x"),
            (2, 0, "user", "x"), (3, None, None, "y")] + [(4, i, "assistant", f"turn {i}") for i in range(3000)]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(turns.withColumn("parts", chat.text_parts("text")).withColumn("formatted", F.lit("x")))
    result = {row["conv_id"]: row for row in chat.conversation_digests(formatted).collect()}
    for conversation in range(1, 5):
        rows = sorted((r[1:] for r in said if r[0] == conversation), key=lambda r: r[0] or 0)
        learned = "".join(text or "" for _, role, text in rows if role == "assistant")
        everything = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
        assert tuple(result[conversation])[1:5] == (len(rows), hashlib.sha256(everything.encode()).hexdigest(), len(learned),
                                                    hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(formatted.limit(0)).count() == 0
