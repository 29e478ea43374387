"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as
context, and its reply as the only text to learn from.  In the template each turn
is written as

    <|turn|>role<|text|>text<|end|>

and all marks begin with `<|`.  Wherever a role or text has `<`, any number of
backslashes and `|`, one more backslash goes in before the `|`.  So no text can
end its turn or open another, and taking the backslash out gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One example per assistant turn: ``(conversation, target, example, loss_start, loss_chars)``.

    Turns go by `turn`, null first, equal ones by role and text; null
    roles and texts count as empty.  `target` is the place of the reply, from 1.
    The text to learn from is the `loss_chars` code points of `example` after
    the first `loss_start`.  A conversation that does not end with an assistant
    turn has one more example with all its turns and nothing to learn
    from, so the examples hold every turn.  Their total length grows with the
    square of the number of turns, since each repeats its context.
    """
    part = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    written = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    whole = (turns.groupBy(F.col(conversation).alias("conversation"))
             .agg(F.sort_array(F.collect_list(part)).alias("turns"))
             .select("conversation", F.transform("turns", written).alias("written"),
                     F.transform("turns", lambda t: t["role"] == "assistant").alias("reply")))
    targets = F.filter(F.sequence(F.lit(1), F.size("reply")),
                       lambda i: F.get("reply", i - 1) | (i == F.size("reply")))
    last = F.get("written", F.col("target") - 1)
    learned = F.length(last) - F.lit(len(TURN + "assistant" + TEXT + END))
    return (whole.select("conversation", "written", "reply", F.explode(targets).alias("target"))
            .select("conversation", "target",
                    F.array_join(F.slice("written", F.lit(1), F.col("target")), "").alias("example"),
                    F.when(F.get("reply", F.col("target") - 1), learned).otherwise(0).alias("loss_chars"))
            .select(F.col("conversation").alias(conversation), "target", "example",
                    (F.length("example") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def read_turns(example: Column) -> Column:
    """The turns of an example as an array of ``(role, text)``."""
    pieces = F.slice(F.split(example, r"\Q" + END + r"\E"), F.lit(1),
                     F.size(F.split(example, r"\Q" + END + r"\E")) - 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, TEXT) + len(TEXT))).alias("text")))


def read_learned(example: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The reply to learn from, as the conversation had it."""
    return unescape(F.substr(example, loss_start + 1, loss_chars))


def digest_examples(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its examples hold.

    All values are read back from the examples: the turns from the longest
    one, what is learned from each of them in order.  A reader can
    compare them with digests of the source to see that nothing was lost.
    """
    learned = read_learned(F.col("example"), F.col("loss_start"), F.col("loss_chars"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (examples.groupBy(conversation)
            .agg(F.max_by("example", "target").alias("longest"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("target", learned.alias("text")))),
                                          lambda x: x["text"]), "").alias("learned"),
                 F.sum(F.length("example")).alias("formatted_chars"))
            .select(conversation, read_turns(F.col("longest")).alias("turns"), "learned", "formatted_chars")
            .select(conversation, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
