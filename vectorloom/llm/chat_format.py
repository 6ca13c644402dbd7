"""Chat formatting on token level, with a loss mask over the assistants' texts.

A turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed. Segments are encoded on their own and reserved ids are put between
them, so no text can produce a control token. So that the formatted text can be
read back as well, control strings inside roles and texts are escaped: every
``<|`` gets a backslash in between, and ``<\\|`` one more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.llm.byte_bpe import ByteBpe, default_ranks_path

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """A text without control strings; :func:`unescaped` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_encoder(spark: SparkSession, ranks_path: str | None = None) -> ByteBpe:
    """The vocabulary of a rank file, with ids behind it for the control strings."""
    return ByteBpe(spark, ranks_path or default_ranks_path(), control=(START, END))


def format_conversations(turns: DataFrame, bpe: ByteBpe) -> DataFrame:
    """One row per conversation: ``token_ids`` and ``loss_spans`` (start and end of each learned text in them).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns are in order of ``turn``, equal ones in order of role and
    text; NULL comes first. A NULL role or text is empty. Repeated rows are turns
    of their own.
    """
    plain = lambda name: F.coalesce(F.col(name), F.lit(""))
    coded = turns.select(
        "conv_id",
        "turn",
        plain("role").alias("role"),
        plain("text").alias("text"),
        bpe.encode(F.concat(escaped(plain("role")), F.lit("\n"))).alias("head"),
        bpe.encode(escaped(plain("text"))).alias("body"),
    )
    ids = lambda values: F.array(*map(F.lit, values))
    tail = ids([bpe.control[END], *bpe.fixed_ids("\n")])
    coded = coded.withColumn("ids", F.concat(ids([bpe.control[START]]), "head", "body", tail))
    # Running sums of the turns' sizes place each learned text in the whole conversation.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = coded.withColumn("number", F.row_number().over(order)).withColumn(
        "begin", F.sum(F.size("ids")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.size("ids") + F.size("head") + 1
    )
    span = F.struct(F.col("begin").alias("start"), (F.col("begin") + F.size("body")).alias("end"))
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span))).alias("loss_spans"),
    )
    return gathered.select("conv_id", F.flatten("turns.ids").alias("token_ids"), "loss_spans")


def read_conversations(formatted: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Reads formatted conversations back.

    Returns ``formatted`` (the text with its control strings), ``turns`` (role and
    text of every turn, each followed by a line feed), ``n_turns`` and ``learned``
    (the texts under the loss mask, nothing between them).
    """
    masked = F.flatten(
        F.transform(
            "loss_spans",
            lambda span: F.concat(
                F.slice("token_ids", (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")),
                F.array(F.lit(bpe.control[END])),
            ),
        )
    )
    text = formatted.select(
        "conv_id", bpe.decode(F.col("token_ids")).cast("string").alias("formatted"), bpe.decode(masked).cast("string").alias("masked")
    )
    signs = "|".join(re.escape(sign) for sign in (START, END))
    return text.select(
        "conv_id",
        "formatted",
        unescaped(F.regexp_replace("formatted", signs, "")).alias("turns"),
        F.regexp_count("formatted", F.lit(re.escape(START))).cast("long").alias("n_turns"),
        # Each text by itself: two texts side by side could look like an escaped sign.
        F.array_join(F.transform(F.split("masked", re.escape(END)), unescaped), "").alias("learned"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and returns digests of what their output reads back as."""
    bpe = chat_encoder(turns.sparkSession)
    back = read_conversations(format_conversations(turns, bpe), bpe)
    return back.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
