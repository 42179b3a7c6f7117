"""Chat formatting of preference pairs: one prompt, two completions.

A pair is two conversations, a chosen and a rejected one, that begin with the
same turns.  The longest common prefix of turns is rendered once as the prompt;
what follows is rendered for either side, with a mask that leaves only the
assistant's own words to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = ("<|", "|>\n"), "<|end|>\n"


def _rendered(turns: Column) -> Column:
    """Segments of the turns in order; those to learn are the assistant's text and its end."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN[0]), t["role"], F.lit(OPEN[1])).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit(CLOSE)).alias("text"), (t["role"] == "assistant").alias("learn")))))


def format_preferences(turns: DataFrame, pair_id: str = "conv_id", side: str = "side") -> DataFrame:
    """One row per pair: ``prompt``, ``chosen`` and ``rejected`` with ``chosen_mask`` and ``rejected_mask``.

    ``turns`` has a pair's id, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``.  Turns stand by number, then role and text; repeated
    ones stay.  A mask is an array of ``text`` and ``learn``; its texts joined are
    the completion.  ``shared_turns`` counts the turns of the prompt.

    A null role or text counts as empty; turns of another side are left out.  If
    one side is missing, or begins differently, nothing is shared and the prompt
    is empty.  If one side is the start of the other, its completion is empty.
    Other columns are ignored.
    """
    rows = turns.filter(F.col(side).isin("chosen", "rejected")).select(
        F.col(pair_id).alias("pair_id"), F.col(side).alias("side"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))

    def of(name: str) -> Column:
        found = F.array_sort(F.collect_list(F.when(F.col("side") == name, F.col("t"))))
        return F.transform(found, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = rows.groupBy("pair_id").agg(of("chosen"), of("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def after(name: str) -> Column:
        return _rendered(F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name) - F.col("shared_turns"), F.lit(0))))

    def joined(segments: Column) -> Column:
        return F.array_join(F.transform(segments, lambda s: s["text"]), "")

    prompt = joined(_rendered(F.slice("chosen", F.lit(1), F.col("shared_turns"))))
    return (pairs.select("pair_id", "shared_turns", prompt.alias("prompt"),
                         after("chosen").alias("chosen_mask"), after("rejected").alias("rejected_mask"))
            .withColumns({"chosen": joined(F.col("chosen_mask")), "rejected": joined(F.col("rejected_mask"))}))
