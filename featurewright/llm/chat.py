"""Chat formatting: turns of typed content parts become one training text with a loss mask.

A turn's content is a list of typed parts: text, image, audio or document. A visitor flattens the
parts in order: adjacent texts join, and every attachment becomes a placeholder in the text plus a
row in the list of attachments, with its reference, its place and the number of tokens that the
placeholder takes once the model expands it.

Layout of a conversation: ``[INST]role[/INST]content</s>`` for each turn, after one ``<s>``. A control
string that occurs inside a role or a text gets a backslash behind its first character, and one that
already has backslashes there gets one more, so unescaping gives back exactly what was said.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, OPEN, CLOSE, END = "<s>", "[INST]", "[/INST]", "</s>"
#: Placeholder of each attachment type, and the tokens it expands to where a part states none.
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
TOKENS = {"image": 576, "audio": 750, "document": 1024}
#: What stands between the first character of a control string and the rest of it.
_CONTROL = r"(/?s>|/?INST\]|IMG\]|AUDIO\]|DOC\])"

PART = "struct<type:string,text:string,ref:string,tokens:bigint>"
ATTACHMENT = "struct<type:string,ref:string,at:bigint,tokens:bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A content list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens"))).cast(f"array<{PART}>")


def flatten_parts(parts: Column) -> Column:
    """Visit typed parts in order: ``struct<content, attachments>``.

    Null lists, null parts and null texts count as empty. A part of an unknown type is kept as its
    text. ``at`` is the place of the placeholder in the content, in code points.
    """
    def is_attachment(part: Column) -> Column:
        return F.coalesce(part["type"].isin(*PLACEHOLDERS), F.lit(False))

    def by_type(part: Column, values: dict) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for kv in values.items() for x in kv]), part["type"])

    def visit(seen: Column, part: Column) -> Column:
        done = F.concat(seen["done"], escape(seen["open"]))
        attached = F.struct(
            F.concat(done, by_type(part, PLACEHOLDERS)).alias("done"), F.lit("").alias("open"),
            F.concat(seen["attachments"], F.array(F.struct(
                part["type"].alias("type"), part["ref"].alias("ref"), F.char_length(done).cast("long").alias("at"),
                F.coalesce(part["tokens"], by_type(part, TOKENS).cast("long")).alias("tokens")))).alias("attachments"))
        said = F.struct(seen["done"].alias("done"),
                        F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"),
                        seen["attachments"].alias("attachments"))
        state = f"struct<done:string,open:string,attachments:array<{ATTACHMENT}>>"
        return F.when(is_attachment(part), attached.cast(state)).otherwise(said.cast(state))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"),
                       F.array().cast(f"array<{ATTACHMENT}>").alias("attachments"))
    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART}>")), nothing, visit, lambda s: F.struct(
        F.concat(s["done"], escape(s["open"])).alias("content"), s["attachments"].alias("attachments")))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss_spans``, ``attachments``, ``expanded_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (:data:`PART` structs); other columns
    are ignored. Turns go by ``turn``, ties and repeated rows by role and then content, nulls first; every row
    is a turn of its own. A null role counts as empty, null ``conv_id`` rows form one conversation.
    ``loss_spans`` holds start (from 0) and length, in code points, of each text to learn from.
    ``expanded_tokens`` is what the attachments add once expanded. An empty table gives an empty table.
    """
    flat = flatten_parts(F.col("parts"))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), flat.alias("flat"))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE))
    rows = rows.select("conv_id", "turn", "role", "flat.content", "flat.attachments", head.alias("head"),
                       F.concat(head, F.col("flat.content"), F.lit(END)).alias("piece"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.sum(F.char_length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (rows.withColumn("nth", F.row_number().over(order))
                .withColumn("at", F.lit(len(START)) + before - F.char_length("piece") + F.char_length("head")))
    span = F.struct(F.col("at").alias("start"), F.char_length("content").cast("long").alias("length"))
    attached = F.transform("attachments", lambda a: a.withField("at", a["at"] + F.col("at")))
    turn = F.struct("nth", "piece", F.when(F.col("role") == learn_from, span).alias("span"), attached.alias("attached"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.concat(F.lit(START), F.array_join("turns.piece", "")).alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: ``array<struct<role, content>>``, unescaped."""
    pieces = F.split(F.substr(formatted, F.lit(len(START) + 1)), END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substr(F.substring_index(p, CLOSE, 1), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(p, F.char_length(F.substring_index(p, CLOSE, 1)) + len(CLOSE) + 1)).alias("content")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, joined with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the turns (``conv_id``, ``turn``, ``role``, ``text``) and read them back from the formatted text.

    Per conversation: turns, digest of what was said (role and text, a line feed after each), code points and digest
    of the texts under the loss mask, and code points of the formatted text.
    """
    parts = turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    done = format_conversations(parts).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
