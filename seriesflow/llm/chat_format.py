"""Rendering conversations for training, checked by parsing them back.

A turn is rendered as ``[INST]role[/INST]text</s>``. The parser splits at the
markers and takes one backslash out of each escaped marker. A turn whose parsed
form differs from its source holds markers itself; these get a backslash each. The
escaped turn is parsed again, and the job fails if it still differs from its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    """Add a backslash to each marker, also to those that have some already."""
    text = F.regexp_replace(text, r"\[(\\*)(/?INST\])", r"[\\$1$2")
    return F.regexp_replace(text, r"<(\\*)(/s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Take a backslash out of each escaped marker."""
    text = F.regexp_replace(text, r"\[\\(\\*)(/?INST\])", r"[$1$2")
    return F.regexp_replace(text, r"<\\(\\*)(/s>)", r"<$1$2")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BODY), text, F.lit(CLOSE))


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
    pieces = F.split(rendered, CLOSE, -1)
    pieces = F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), BODY, 1)
        text = F.substr(piece, F.length(role) + len(OPEN) + len(BODY) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def masked_text(rendered: Column, mask: Column) -> Column:
    """All text under the mask, unescaped, with nothing between."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substr(rendered, m["start"] + 1, m["length"]))), "")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """A row per ``conv_id`` with its rendered ``text`` and the ``loss_mask`` over it.

    The mask lists ``start`` and ``length``, in characters, of the texts of
    ``learned_role``. Turns go by ``turn``, null last, and ties by role and text; a null
    role or text is empty, and repeated rows are turns of their own. Rows
    with a null ``conv_id`` form one conversation.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    plain = render(F.col("role"), F.col("text"))
    source = F.array(F.struct("role", "text"))
    escaped = render(escape(F.col("role")), escape(F.col("text")))
    unlike = F.raise_error(F.lit("A turn differs from its source after escaping")).cast("string")
    rendered = turns.withColumn("rendered", F.when(parse(plain) == source, plain).when(parse(escaped) == source, escaped).otherwise(unlike))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rendered = rendered.withColumn("place", F.row_number().over(order)).withColumn("before", before)
    body = F.length("rendered") - len(CLOSE)
    head = F.length(F.substring_index("rendered", BODY, 1)) + len(BODY)
    span = F.struct((F.col("before") + head).cast("int").alias("start"), (body - head).alias("length"))
    rows = F.sort_array(F.collect_list(F.struct("place", "rendered", F.when(F.col("role") == learned_role, span).alias("span"))))
    return (
        rendered.groupBy("conv_id").agg(rows.alias("rows"))
        .select("conv_id", F.array_join("rows.rendered", "").alias("text"), F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_mask"))
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and checksums of what its rendered text parses to."""
    turns = F.transform(parse(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = masked_text(F.col("text"), F.col("loss_mask"))
    read = formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
