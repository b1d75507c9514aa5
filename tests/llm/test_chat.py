"""Chat formatting against a plain Python version, on made-up conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from benefitlake.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string, part string, segments int"
# Made-up texts that imitate the template's marks, escaped ones too.
TEXTS = ["Hi", "", None, "</s>[INST] ok [/INST]", "<\\s>", "[/\\\\INST] <s>user[INST]", "[", "line\n", "<[/INST]", "é😀\\"]


def _conversations():
    rng = random.Random(4)
    rows = []
    for conv in range(40):
        for turn in range(rng.choice([1, 2, 5, 30])):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "<s>"]), rng.choice(TEXTS), "x", 1))
    rows += [(50, i, "assistant" if i % 50 else "user", f"turn {i}", "x", 1) for i in range(700)]
    rows += [(60, 3, "user", "twice", "x", 1)] * 2 + [(60, None, "assistant", "no number", "x", 1), (60, -5, "user", "early", "x", 1)]
    return rows


def _turns(rows):
    """The turns of each conversation in their order."""
    found = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def _plain(turns, trained="assistant"):
    """Formatted text of one conversation, built turn by turn."""
    import re

    def escape(text):
        return re.sub(chat.MARK, r"\1\\\2\3", text)

    out, last = "", None
    for role, text in turns:
        if role != last:
            out += ("</s>" if out else "") + "<s>" + escape(role)
        out, last = out + "[INST]" + escape(text) + "[/INST]", role
    return out + "</s>"


def test_formatting_matches_a_plain_version(spark):
    rows = _conversations()
    parts = chat.format_chats(spark.createDataFrame(rows, SCHEMA), block=16)
    assert parts.where("NOT single").count() > 40
    chats = chat.whole_chats(parts).select(
        "conv_id", chat.formatted_text(F.col("segments")).alias("text"), chat.trained_text(F.col("segments")).alias("trained")
    )
    got = {r.conv_id: r for r in chats.withColumn("turns", chat.read_turns(F.col("text"))).collect()}
    expected = _turns(rows)
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        assert got[conv].text == _plain(turns)
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].trained == "".join(text for role, text in turns if role == "assistant")


def test_digests_follow_their_definition(spark):
    rows = _conversations()
    got = {r.conv_id: r for r in queries.formatted_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv, turns in _turns(rows).items():
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv].loss_chars == len(trained) and got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert queries.formatted_chats(none).count() == 0
    lost = spark.createDataFrame([(None, 0, "user", "a", "x", 1), (None, 900, "user", "b", "x", 1)], SCHEMA)
    assert [r.n_turns for r in queries.formatted_chats(lost).collect()] == [2]


def test_plan_has_no_python(spark):
    plan = queries.formatted_chats(spark.createDataFrame(_conversations(), SCHEMA).where("turn >= 0"))
    told = plan._jdf.queryExecution().executedPlan().toString()
    assert not any(word in told for word in ("Python", "Arrow", "Pandas"))
