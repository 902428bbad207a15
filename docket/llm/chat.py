"""Chat conversations as training text, with typed content parts and a loss mask.

A turn is written as ``<s>role``, a line break, its parts and ``</s>``. Parts
keep their order: text stands as it is, an image, a sound or a document leaves
a placeholder, and a reference to it is recorded with the tokens it expands
to. Control strings inside texts get a backslash after their opening bracket,
one more than they had, so they can't act as marks and can be read back.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that one tile of an image, second of sound or page of a document expands to.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
LOSS_ROLE = "assistant"
_CONTROL = r"(/?(?:s>|INST\]|image\]|audio\]|document\]))"


def escape(text: Column) -> Column:
    """Keep control strings in a text from acting as marks."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_back(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is text alone; a null text counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text.cast("string"), F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units")))


def _visit(part: Column) -> Column:
    """What a part leaves in the text."""
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("["), part["kind"], F.lit("]")))


def format_chats(turns: DataFrame, tokens_per_unit: dict[str, int] | None = None) -> DataFrame:
    """One row per conversation: its text, loss mask and attachments.

    Takes ``conv_id``, ``turn``, ``role`` and ``parts``, an array of (kind,
    text, ref, units); other columns are ignored. Kinds are text, image, audio
    and document; parts of other kinds are left out. Turns are in order of
    ``turn``, nulls first; rows that share a turn follow by role and content,
    and repeated rows stay. A null role is an empty one, a null array has no
    parts, and rows without a conv_id make one conversation.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length in
    characters of each assistant content), ``attachments`` (kind, ref, the turn's
    place and expanded tokens, in order) and ``attachment_tokens``.
    """
    rates = tokens_per_unit or TOKENS_PER_UNIT
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])
    parts = F.filter(F.coalesce("parts", F.array().cast("array<struct<kind:string,text:string,ref:string,units:bigint>>")),
                     lambda p: p["kind"].isin("text", *rates))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts"))
    rows = (rows.withColumn("head", F.concat(F.lit("<s>"), escape(_one_line(F.col("role"))), F.lit("\n")))
            .withColumn("body", F.array_join(F.transform("parts", _visit), ""))
            .withColumn("piece", F.concat("head", "body", F.lit("</s>"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("parts"))
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("place", F.row_number().over(order))
              .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0)) + F.length("head")))
    attached = F.transform(F.filter("parts", lambda p: p["kind"] != "text"), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), F.col("place").alias("place"),
        (F.coalesce(p["units"], F.lit(1)) * rate[p["kind"]]).alias("tokens")))
    gathered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", "start", F.length("body").alias("length"), (F.col("role") == LOSS_ROLE).alias("loss"),
        attached.alias("attached")))).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return gathered.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text); placeholders stay as written."""
    pieces = F.split(formatted, "</s>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        _role_back(unescape(F.substring_index(F.substr(p, F.lit(4)), "\n", 1))).alias("role"),
        unescape(F.substr(p, F.instr(p, F.lit("\n")) + 1)).alias("text")))


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss mask covers, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
