"""Chat turns as one training text, from typed content parts, and the way back.

A turn is written as ``<|im_start|>role``, a line feed, its content and ``<|im_end|>`` with
a line feed. A visitor flattens the parts of a turn in order: text is kept, and an image,
audio or document part leaves a placeholder, a reference to its attachment, and the number
of tokens the placeholder will expand to. Control strings inside texts are escaped with a
backslash, and the escape is undone when a formatted text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """One more backslash in every ``<|``, ``<\\|``, ``<\\\\|``, ..., so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class PartVisitor:
    """What each type of part leaves in the text, and how many tokens an attachment expands to."""

    pixels_per_side = 28  # of the square that one image token stands for
    tokens_per_second = 25
    tokens_per_page = 1000

    def visit(self, part: Column) -> Column:
        """(text, uri, tokens) of one part; an unknown type counts as text, which is left to be escaped."""
        known = part.type.isin("image", "audio", "document")
        tokens = (F.when(part.type == "image", self.image(part)).when(part.type == "audio", self.audio(part))
                  .when(part.type == "document", self.document(part)))
        text = F.when(known, F.concat(F.lit("<|"), part.type, F.lit("|>"))).otherwise(F.coalesce(part.text, F.lit("")))
        return F.struct(text.alias("text"), F.when(known, F.coalesce(part.uri, F.lit(""))).alias("uri"),
                        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))

    def image(self, part: Column) -> Column:
        return F.ceil(part.width / self.pixels_per_side) * F.ceil(part.height / self.pixels_per_side)

    def audio(self, part: Column) -> Column:
        return F.ceil(part.seconds * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return part.pages * self.tokens_per_page


def join_parts(seen: Column) -> Column:
    """The content of a turn. Texts are escaped once joined, as a control string may be split over several parts."""
    def add(done: Column, part: Column) -> Column:
        held = part.uri.isNotNull()
        return F.struct(F.when(held, F.concat(done.text, escape(done.open), part.text)).otherwise(done.text).alias("text"),
                        F.when(held, F.lit("")).otherwise(F.concat(done.open, part.text)).alias("open"))
    start = F.struct(F.lit("").alias("text"), F.lit("").alias("open"))
    return F.aggregate(seen, start, add, lambda done: F.concat(done.text, escape(done.open)))


def text_parts(text: Column) -> Column:
    """Plain text as the only part of a turn."""
    null = lambda kind: F.lit(None).cast(kind)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), null("string").alias("uri"), null("int").alias("width"),
                            null("int").alias("height"), null("double").alias("seconds"), null("int").alias("pages")))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments) for each conversation of ``turns`` (conv_id, turn, role, parts).

    Turns follow their number, ties their role and content; repeated rows stay. A NULL role
    is empty, NULL parts are an empty turn, and NULL conv_ids are one conversation. Roles are
    URL-encoded, so any role can be read back. ``loss_spans`` (start from 0, length, in code
    points) cover the content of every assistant turn; ``attachments`` (turn place from 0,
    type, uri, tokens) list the placeholders in order. Other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    flat = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts"))
    flat = flat.withColumn("seen", F.transform("parts", visitor.visit))
    held = F.filter(F.arrays_zip("parts", "seen"), lambda p: p.seen.uri.isNotNull())
    flat = flat.select("conv_id", "turn", "role", join_parts(F.col("seen")).alias("content"),
                       F.transform(held, lambda p: F.struct(p.parts.type.alias("type"), p.seen.uri.alias("uri"),
                                                            p.seen.tokens.alias("tokens"))).alias("attachments"))
    whole = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments"))).alias("turns"))
    head = lambda t: F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n"))
    whole = whole.withColumn("sizes", F.transform("turns", lambda t: F.struct(
        F.length(head(t)).alias("head"), F.length(t.content).alias("body"), (t.role == "assistant").alias("loss"))))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("sizes", zero, lambda s, t: F.struct(
        (s.at + t["head"] + t.body + len(END)).alias("at"),
        F.when(t.loss, F.concat(s.spans, F.array(F.struct((s.at + t["head"]).alias("start"), t.body.alias("length"))))).otherwise(s.spans).alias("spans")))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(t.attachments, lambda a: F.struct(
        i.alias("place"), a.type.alias("type"), a.uri.alias("uri"), a.tokens.alias("tokens")))))
    return whole.select("conv_id", F.array_join(F.transform("turns", lambda t: F.concat(head(t), t.content, F.lit(END))), "").alias("formatted"),
                        spans.spans.alias("loss_spans"), attachments.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped; placeholders stay as they are."""
    body = lambda t: F.substr(t, F.lit(len(START) + 1))
    turn = lambda t: F.struct(F.url_decode(F.substring_index(body(t), "\n", 1)).alias("role"),
                              unescape(F.substr(body(t), F.instr(body(t), "\n") + 1)).alias("text"))
    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != ""), turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")
