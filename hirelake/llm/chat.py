"""Training examples from chats, one per reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply itself is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_LINE_BREAK = "<|br|>"


def escape(text: F.Column) -> F.Column:
    """Put a backslash into every ``<|``, so that no text holds a control
    string. Earlier backslashes there gain one more, which keeps it reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: F.Column) -> F.Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Format every reply with the turns before it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns
    are ordered by ``turn`` (NULL last), then role and text. NULL roles and texts are
    empty. Returns ``conv_id``, ``n_turns`` (turns in the example), ``example``
    (the formatted text), ``loss_start`` and ``loss_chars`` (the reply within
    it, in characters from 0). Turns after the last reply come as one more
    example with nothing to train on, so no turn is lost.
    """
    said = F.struct(
        F.col("turn").isNull().alias("undated"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    chats = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    formatted = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(_LINE_BREAK)), F.lit("\n"), escape(t["text"]), F.lit(END)
        ),
    )
    chats = chats.select("conv_id", "turns", formatted.alias("formatted"))
    last = F.size("turns")
    chosen = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (F.element_at("turns", i)["role"] == "assistant"))
    examples = chats.select("conv_id", "turns", "formatted", F.explode(chosen).alias("n_turns"))
    reply = F.element_at("turns", F.col("n_turns"))
    trained = reply["role"] == "assistant"
    example = F.array_join(F.slice("formatted", 1, F.col("n_turns")), "")
    loss_chars = F.when(trained, F.length(escape(reply["text"]))).otherwise(0)
    examples = examples.select("conv_id", "n_turns", example.alias("example"), loss_chars.alias("loss_chars"))
    loss_start = F.length("example") - len(END) - F.col("loss_chars")
    return examples.select("conv_id", "n_turns", "example", loss_start.alias("loss_start"), "loss_chars")


def read_turns(example: F.Column) -> F.Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.filter(F.split(example, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.replace(role(p), F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(p, F.length(role(p)) + len(START) + 2)).alias("text"),
        ),
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """Read each conversation back from its examples: number and digest of its
    turns, length and digest of all text trained on, and formatted length."""
    longest = F.max_by("example", "n_turns")
    turns = F.transform(read_turns(F.col("longest")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = unescape(F.substr("example", F.col("loss_start") + 1, F.col("loss_chars")))
    by_chat = examples.select("*", F.struct("n_turns", loss.alias("text")).alias("loss")).groupBy("conv_id")
    whole = by_chat.agg(
        longest.alias("longest"),
        F.array_join(F.array_sort(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum(F.length("example")).alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
