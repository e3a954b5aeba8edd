"""Format conversations for chat training.

A turn's content is a list of typed parts.  Text parts are escaped so that no text can imitate a
control string; image, audio and document parts become placeholders in their place, and the
attachments they stand for are listed in the same order with the tokens they expand to.  The result is
one string per conversation plus its segments, each marked as trained on or not.  It can be read back
into the turns it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK = "<|line|>"
TRAINED_ROLE = "assistant"
#: Tokens that a unit of each attachment expands to: an image tile, a second of audio, a page.
ATTACHMENT_TOKENS = {"image": 256, "audio": 25, "document": 1024}
PARTS_TYPE = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    """``text`` with a backslash before each bar and each backslash.

    Control strings need a bare bar after their opening bracket, so texts can't form one, nor can several in a row.
    """
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """Plain text as the parts of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS_TYPE)


def is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TOKENS), F.lit(False))


def flatten_parts(parts: Column) -> Column:
    """The parts in order as one string: escaped text, and a placeholder per attachment.

    Parts of another or no type count as text; null parts and texts are empty.
    """
    return F.coalesce(F.array_join(F.transform(parts, lambda part: F.when(
        is_attachment(part), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(escape(part["text"]))), ""), F.lit(""))


def list_attachments(parts: Column) -> Column:
    """type, ref and expanded tokens of the attachments in order; unknown units count as one."""
    rates = F.create_map(*[F.lit(x) for pair in ATTACHMENT_TOKENS.items() for x in pair])
    return F.transform(F.filter(parts, is_attachment), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        F.ceil(F.coalesce(part["units"], F.lit(1.0)) * F.element_at(rates, part["type"])).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: formatted, segments (text, trained) and attachments.

    ``turns`` has conv_id, turn, role and parts.  Turns go by number, null first; rows with the same
    number follow each other by role and content.  A null role is empty.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), flatten_parts(F.col("parts")).alias("body"),
        F.coalesce(list_attachments(F.col("parts")), F.array()).alias("attachments")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(F.transform("rows", lambda row: F.array(
        segment(F.concat(F.lit(START), row["role"], F.lit("\n")), F.lit(False)),
        segment(row["body"], row["role"] == TRAINED_ROLE),
        segment(F.lit(END), F.lit(False)))))
    return (grouped.select("conv_id", segments.alias("segments"), F.flatten("rows.attachments").alias("attachments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as role and text; attachments stay placeholders."""
    ended = F.split(formatted, r"<\|im_end\|>\n")

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(turn, F.length(head) + 2)).alias("text"))

    return F.transform(F.slice(ended, 1, F.size(ended) - 1), read)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and describe what can be read back."""
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    trained = F.array_join(F.transform(F.filter("segments", lambda part: part["trained"]),
                                       lambda part: unescape(part["text"])), "")
    back = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    as_lines = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(as_lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
