r"""Chat formatting for training, in SQL expressions only.

A turn's content is a list of typed parts. Text stands as it is; images, audio
and documents become placeholders in the same order as the list of attachment
references, each with the number of tokens that it will expand to. Every turn
reads ``<|turn|>role<|text|>content<|end|>``. Inside roles and texts each ``\``
becomes ``\b`` and each ``<`` becomes ``\l``. No ``<`` is left in them, so texts can
never be taken for markers and the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Tokens that an attachment expands to when it does not say so itself.
EXPANDED_TOKENS = {"image": 256, "audio": 500, "document": 1000}

PART = "struct<type:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit(r"\b")), F.lit("<"), F.lit(r"\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(r"\l"), F.lit("<")), F.lit(r"\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A turn's content that is one text part; null is an empty text."""
    fields = (F.lit("text"), F.coalesce(text, F.lit("")), F.lit(None), F.lit(None))
    return F.array(F.struct(*fields).cast(PART))


def _visit(part: Column) -> Column:
    """What a part puts into the content; a part of unknown type puts nothing."""
    shown = F.when(part.type == "text", escape(F.coalesce(part.text, F.lit(""))))
    for kind in EXPANDED_TOKENS:
        shown = shown.when(part.type == kind, F.lit(f"<|{kind}|>"))
    return shown.otherwise("")


def _tokens(part: Column) -> Column:
    usual = F.create_map(*[F.lit(x) for pair in EXPANDED_TOKENS.items() for x in pair])
    return F.coalesce(part.tokens, usual[part.type]).cast("long")


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts"
) -> DataFrame:
    """One row per conversation, ready for training.

    ``parts_col`` holds each turn's parts (see ``PART``). Returns ``conv_col``,
    ``formatted``, ``loss_spans`` (start and length in code points of each
    assistant turn's content, which alone is learned), ``attachments`` (type,
    reference and tokens, in the order of their placeholders) and
    ``expanded_tokens`` (their sum). Turns are ordered by ``turn_col``, null
    first, then by role and content; repeated turns stay. Null roles, parts and
    texts count as empty. Other columns are ignored.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: p.type.isin(*EXPANDED_TOKENS))
    rendered = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        (role == "assistant").alias("learned"),
        F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(
            attached, lambda p: F.struct(p.type.alias("type"), p.ref.alias("ref"), _tokens(p).alias("tokens"))
        ).alias("attached"),
    )
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "head", "content", F.to_json("attached"))
    length = F.length("head") + F.length("content") + len(END)
    so_far = F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length
    placed = rendered.select(
        "*", F.row_number().over(order).alias("n"), (so_far + F.length("head")).cast("long").alias("start")
    )
    whole = F.sort_array(F.collect_list(F.struct("n", "head", "content", "learned", "start", "attached")))
    grouped = placed.groupBy("conv").agg(whole.alias("rows"))
    attachments = F.flatten(F.transform("rows", lambda r: r.attached))
    return grouped.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.transform("rows", lambda r: F.concat(r.head, r.content, F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter("rows", lambda r: r.learned),
            lambda r: F.struct(r.start.alias("start"), F.length(r.content).cast("long").alias("length")),
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a.tokens).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as role and text, placeholders left in place."""
    # Only markers hold a "<", so cutting at them is safe.
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        sides = F.split(piece, r"<\|text\|>", 2)
        content = F.regexp_replace(sides[1], r"<\|end\|>\z", "")
        return F.struct(unescape(sides[0]).alias("role"), unescape(content).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, as it was before escaping."""
    shown = F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))
    )
    return F.array_join(shown, "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format text-only turns (``conv_id, turn, role, text``) and digest what the output reads back as.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_chars`` and ``loss_sha256`` the text that is learned, and
    ``formatted_chars`` is the length of the output.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
