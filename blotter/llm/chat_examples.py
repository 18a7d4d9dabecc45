"""Training examples from conversations: one per assistant reply, with everything before it as context.

Only the reply itself is under the loss mask, so each reply is trained once,
although earlier replies reappear as context. Turns after the last reply, and
conversations without a reply, give one more example with nothing to train, so
no turn is lost. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|`` of a text, and one more where there are some, as in ``<\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _opening(turn: Column) -> Column:
    """The start marker and the role; a line break in a role has a marker of its own."""
    return F.concat(F.lit(TURN_START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))


def _closed(turn: Column) -> Column:
    return F.concat(_opening(turn), escape(turn["text"]), F.lit(TURN_END + "\n"))


def chat_examples(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One example per assistant turn, plus one for the turns that no reply follows.

    Returns ``conv_id``, ``example`` (from 1, in the order of the replies),
    ``text`` and the loss mask as a span of characters: ``loss_start`` (from 0)
    and ``loss_length``. A null role or text counts as empty. Turns are ordered
    by number, a null number first and equal numbers by role and text; repeated
    rows are repeated turns. Rows with a null id are one conversation. Other
    columns are not read, and an empty table gives an empty result.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))))
    whole = conversations.groupBy(F.col(conv_id).alias("conv_id")).agg(turns.alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i)["role"] == REPLY_ROLE) | (i == F.size("turns")))
    reply = F.element_at("turns", F.col("last"))
    trained = reply["role"] == REPLY_ROLE
    before = F.concat(F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last") - 1), _closed), ""),
                      _opening(reply))
    return (whole.select("conv_id", "turns", F.posexplode(ends).alias("at", "last"))
            .select("conv_id", (F.col("at") + 1).alias("example"), before.alias("before"),
                    escape(reply["text"]).alias("reply"), trained.alias("trained"))
            .select("conv_id", "example", F.concat("before", "reply", F.lit(TURN_END + "\n")).alias("text"),
                    F.length("before").alias("loss_start"),
                    F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), F.lit(2), F.size(F.split(text, r"<\|im_start\|>")))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1,
                             F.length(p) - F.locate("\n", p) - len(TURN_END) - 1)).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts and loss masks."""
    examples = chat_examples(conversations)
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    held = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("reply")))).alias("replies"))
    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (held.withColumn("turns", read_turns(F.col("longest"))).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
