"""Preference formatting on made-up chat turns."""

from marquee.llm.preferences import format_preferences

SCHEMA = "conv_id long, side string, turn int, role string, text string, prompt string"


def made(spark, *rows):
    return {r["pair_id"]: r for r in format_preferences(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}


def test_prompt_is_shared_and_completions_masked(spark):
    got = made(spark, *((1, side, *turn) for side, last in (("chosen", "good"), ("rejected", "bad")) for turn in (
        (0, "system", "be brief"), (1, "user", "hi"), (2, "assistant", last), (3, "user", "more"))))[1]
    assert got["shared_turns"] == 2
    assert got["prompt"] == "<|system|>\nbe brief<|end|>\n<|user|>\nhi<|end|>\n"
    assert got["chosen"] == "<|assistant|>\ngood<|end|>\n<|user|>\nmore<|end|>\n"
    assert got["rejected"].startswith("<|assistant|>\nbad")
    assert "".join(s["text"] for s in got["chosen_mask"] if s["learn"]) == "good<|end|>\n"


def test_odd_pairs(spark):
    got = made(spark, (1, "chosen", 0, "user", "a"), (1, "rejected", 0, "user", "b"), (2, "chosen", 0, "user", "a"),
               (3, "chosen", 0, "user", None), (3, "rejected", 0, "user", ""), (3, "chosen", 1, "assistant", "x"),
               (4, "other", 0, "user", "a"), (None, "chosen", None, None, None), (5, "chosen", 0, "user", "a"),
               (5, "rejected", 0, "user", "a"))
    assert {k: r["shared_turns"] for k, r in got.items()} == {1: 0, 2: 0, 3: 1, None: 0, 5: 1}
    assert got[2]["rejected"] == "" and got[3]["rejected"] == "" and got[5]["chosen"] == ""
    assert got[3]["chosen"] == "<|assistant|>\nx<|end|>\n"
    assert made(spark) == {}
