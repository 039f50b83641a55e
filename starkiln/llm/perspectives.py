"""Chat formatting by perspective rotation, in SQL functions only.

Every participant of a conversation is the assistant once: its turns become
assistant messages whose content is learned, all other speakers become users
with their name in the header. Long conversations are rendered in parts of a
fixed range of turn numbers, and a part with more messages than that, because
numbers repeat or are missing, in pieces. So no task ever gathers a whole
conversation of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Messages of one turn number are counted in so many groups.
SLOTS = 1024


def _header(role: Column, speaker: Column) -> Column:
    named = F.concat(F.lit("user name="), F.regexp_replace(F.coalesce(role, F.lit("")), r"[\s<|>]+", "_"))
    return F.concat(F.lit(OPEN), F.when(role == speaker, "assistant").when(role == "system", "system").otherwise(named), F.lit("\n"))


def _pieces(rows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Cut every ``bucket`` of messages into pieces of at most ``size``.

    ``rows`` has ``bucket`` and ``message``. Returns ``bucket``, ``piece`` and
    the sorted ``messages``, and a table of ``bucket`` and its number of
    messages ``n``. Messages are numbered by turn, and those of one turn by
    slots of their hash, so a turn number of very many messages is numbered in
    many tasks. Equal messages are one row with a count until they are placed.
    """
    slot = F.struct("message.turn", F.pmod(F.xxhash64("message"), F.lit(SLOTS)).alias("hash"))
    counted = rows.withColumn("slot", slot).groupBy("bucket", "slot", "message").agg(F.count("*").alias("copies")).withColumn(
        "copies", F.when(F.col("bucket.conv_id").isNull(), F.col("copies")).otherwise(1))
    slots = counted.groupBy("bucket", "slot").agg(F.sum("copies").alias("n"))

    def earlier(count: str, order: str, *group: str) -> Column:
        window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(window), F.lit(0))

    starts = slots.select("bucket", "slot", earlier("n", "slot", "bucket").alias("start"))
    placed = counted.withColumn("within", earlier("copies", "message", "bucket", "slot")).join(starts, ["bucket", "slot"]).select(
        "bucket", "message", (F.col("start") + F.col("within")).alias("first"), (F.col("start") + F.col("within") + F.col("copies")).alias("end"))
    cut = placed.withColumn("piece", F.explode(F.sequence(F.floor(F.col("first") / size), F.floor((F.col("end") - 1) / size))))
    copies = F.least("end", (F.col("piece") + 1) * size) - F.greatest("first", F.col("piece") * size)
    repeated = F.array_repeat("message", copies.cast("int"))
    return (cut.groupBy("bucket", "piece").agg(F.array_sort(F.flatten(F.collect_list(repeated))).alias("messages")),
            slots.groupBy("bucket").agg(F.sum("n").alias("n")))


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """Render each conversation once per participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Returns ``conv_id``, ``speaker`` (the participant shown as
    assistant), ``part`` (``turn`` divided by ``part_turns``), ``piece`` (from
    0; above it only in parts of more than ``part_turns`` messages), ``n_turns``,
    ``text`` and ``learned``, the character spans (``start`` from 0, ``end``
    exclusive) of the speaker's own messages with their end marks. Parts and
    their pieces joined in order give the whole dialogue.

    Participants are all roles but ``system``, empty and null ones; a turn of
    an empty or null role is shown as a user without a name. A conversation
    without participants gives no rows. Turns are ordered by number, and within
    a piece then by role and text; those without a number form the last part,
    whose number is null. An exact repeat of a turn is shown once. A null text
    is an empty message, and message marks inside a text are broken up with a
    blank.

    Turns without a ``conv_id`` may be of many conversations: equal ones are
    all shown, and each piece has only the participants that speak in it.
    """
    bucket = F.struct("conv_id", F.floor(F.col("turn") / part_turns).alias("part"))
    message = F.struct("turn", "role", F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    dialogues, sizes = _pieces(turns.select(bucket.alias("bucket"), message.alias("message")), part_turns)

    # Only names and piece numbers are joined by conversation, not texts.
    named = lambda role: role.isNotNull() & ~role.isin("system", "")
    speakers = turns.where(named(F.col("role"))).select("conv_id", F.col("role").alias("participant")).distinct()
    wanted = sizes.select("bucket", "bucket.conv_id", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / part_turns))).alias("piece")).join(
        speakers, "conv_id", "left").select("bucket", "piece", "participant")
    present = F.array_distinct(F.filter(F.col("messages.role"), named))
    speaker = F.explode(F.when(F.col("bucket.conv_id").isNull(), present).otherwise(F.array("participant")))

    shown = dialogues.join(wanted, ["bucket", "piece"]).withColumn("speaker", speaker).where("speaker is not null").withColumn("shown", F.transform("messages", lambda m: F.struct(
        _header(m["role"], F.col("speaker")).alias("header"), F.concat(m["text"], F.lit(CLOSE)).alias("body"),
        F.coalesce(m["role"] == F.col("speaker"), F.lit(False)).alias("own"))))
    spans = F.aggregate(
        "shown",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda state, turn: F.struct(
            (state["at"] + F.length(turn["header"]) + F.length(turn["body"])).alias("at"),
            F.when(turn["own"], F.concat(state["spans"], F.array(F.struct(
                (state["at"] + F.length(turn["header"])).alias("start"),
                (state["at"] + F.length(turn["header"]) + F.length(turn["body"])).alias("end"))))).otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return shown.select("bucket.conv_id", "speaker", "bucket.part", "piece", F.size("messages").alias("n_turns"),
                        F.array_join(F.transform("shown", lambda p: F.concat(p["header"], p["body"])), "").alias("text"), spans.alias("learned"))
