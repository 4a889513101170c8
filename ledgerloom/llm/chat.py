"""Chat formatting as a state machine over roles, written in DataFrame functions only.

A declarative template says how a turn is marked, which roles are trained on
and which role may follow which.  Texts are escaped so that a mark inside a
text can never be taken for one of the template's, and can be read back as they
were.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, roles whose text counts for the loss, and the turn order.

    Every mark begins with ``<``, which escaped texts do not contain.
    ``follows`` maps each state, a role or ``start``, to the roles that may come next.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


TEMPLATE = Template()


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    """``text`` without any character that could begin a mark."""
    return _replaced(text, ("&", "&amp;"), ("<", "&lt;"))


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return _replaced(text, ("&lt;", "<"), ("&amp;", "&"))


def in_order(roles: Column, template: Template = TEMPLATE) -> Column:
    """Whether the state machine accepts every role in turn."""
    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == before) & role.isin(*after))
        return F.when(allowed, role).otherwise(F.lit("refused"))
    return F.aggregate(roles, F.lit("start"), step) != "refused"


def formatted_chats(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    ``segments`` lists the output's pieces with their ``loss`` flag, ``formatted``
    is the same text in one string, and ``valid`` tells whether the roles came in
    an order the template allows; conversations that fail are marked, not
    dropped.  A null text or role counts as empty.  Turns go by number, null
    numbers last, and equal numbers by role and text; repeated rows are turns
    like any other.  Rows without conv_id form one conversation.  An empty table
    gives an empty result.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        role = _replaced(escape(t["role"]), ("\n", "&nl;"))
        return F.array(
            F.struct(F.concat(F.lit(template.opening), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    parts = chats.select("conv_id", in_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
                         F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def turns_of(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The ``(role, text)`` turns that a formatted conversation holds."""
    closing = template.closing.replace("|", "[|]")
    pieces = F.filter(F.split(formatted, closing, -1), lambda p: p != "")
    head = len(template.opening)

    def read(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(head + 1), cut - head - 1)
        return F.struct(unescape(_replaced(role, ("&nl;", "\n"))).alias("role"),
                        unescape(F.substring(piece, cut + 1, F.length(piece))).alias("text"))
    return F.transform(pieces, read)


def chat_digests(chats: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the output itself."""
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "valid", turns_of(F.col("formatted"), template).alias("turns"),
                        trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       "formatted_chars", "valid")
