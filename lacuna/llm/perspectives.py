"""Renders multi-party dialogues once from the view of every participant.

For each speaker of a dialogue there is one rendering in which that speaker is the assistant
and everyone else a user who is named; system messages stay as they are. The parts that a
model should learn to write, the speaker's own messages up to and with their end mark, are
given as character spans.

Dialogues of more than ``PART_MESSAGES`` messages come in consecutive parts, so no row grows
without bound. Messages are equal if role and text are. Equal ones with the same turn number of
a known dialogue are one message that was delivered more than once; all others count each.
Messages without a turn number come last, in parts of their own; one without a role belongs to
an unnamed user; a null text is empty. Dialogues in which nobody but the system speaks have no
rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lacuna.llm.corpus import read_table
from lacuna.session import materialize

PART_MESSAGES = 512
#: Turn numbers in a block, and the bits of a message's hash that part those of one turn.
BLOCK_TURNS, SLOT_BITS = 4096, 10
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def count_messages(turns: DataFrame, dialogue: str, turn: str, role: str, text: str) -> DataFrame:
    """``dialogue, turn, role, said`` of all different messages, and how often each counts, ``n``."""
    said = turns.select(F.col(dialogue).alias("dialogue"), F.col(turn).alias("turn"),
                        F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("said"))
    same = F.col("dialogue").isNotNull() & F.col("turn").isNotNull()
    counted = said.groupBy("dialogue", "turn", "role", "said").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counted.withColumn("n", F.when(same, F.lit(1)).otherwise(F.col("n")).cast("long")), "messages")


def place_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``start``, how many come before in the dialogue.

    Those with and without a turn number are placed separately. The counts of blocks of turns,
    then of cells in a block, are summed up first, so no task sorts a whole dialogue.
    """
    slot = F.shiftrightunsigned(F.xxhash64("role", "said"), 64 - SLOT_BITS)
    celled = messages.withColumn("cell", F.struct("dialogue", "turn", slot.alias("slot")))
    block = F.struct("cell.dialogue", F.col("cell.turn").isNull().alias("unplaced"),
                     F.floor(F.col("cell.turn") / BLOCK_TURNS).alias("number"))
    cells = celled.groupBy("cell").agg(F.sum("n").alias("n")).withColumn("block", block)

    def before(*groups: str, order: list[str]):
        earlier = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    blocks = cells.groupBy("block").agg(F.sum("n").alias("n")).select(
        "block", before("block.dialogue", "block.unplaced", order=["block.number"]).alias("block_start"))
    inner = cells.select("cell", "block", before("block", order=["cell.turn", "cell.slot"]).alias("cell_start"))
    starts = inner.join(blocks, "block").select("cell", (F.col("block_start") + F.col("cell_start")).alias("cell_start"))
    return celled.join(starts, "cell").withColumn(
        "start", F.col("cell_start") + before("cell", order=["role", "said"])).drop("cell", "cell_start")


def rotate_perspectives(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """``dialogue, speaker, part, messages, text, learned`` for every speaker of each dialogue."""
    said = count_messages(turns, dialogue, turn, role, text)
    speakers = said.where("role <> 'system'").select("dialogue", F.col("role").alias("speaker")).distinct()
    # A message that counts often may fill several parts.
    end, size = F.col("start") + F.col("n"), PART_MESSAGES
    placed = place_messages(said).withColumn("number", F.explode(F.sequence(
        F.floor(F.col("start") / size), F.floor((end - 1) / size))))
    times = F.least(end, (F.col("number") + 1) * size) - F.greatest("start", F.col("number") * size)
    message = F.struct("start", "role", "said", times.cast("int").alias("times"))
    part = F.col("number") + F.when(F.col("turn").isNull(), F.lit(1 << 62)).otherwise(F.lit(0))
    parts = placed.groupBy("dialogue", part.alias("part")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    parts = parts.withColumn("messages", F.flatten(F.transform("messages", lambda m: F.array_repeat(m, m["times"]))))
    views = parts.join(speakers, parts["dialogue"].eqNullSafe(speakers["dialogue"])).drop(speakers["dialogue"])

    def header(m):
        return F.when(m["role"] == "system", "system\n").when(m["role"] == F.col("speaker"), "assistant\n").when(
            m["role"].isNull(), "user\n").otherwise(F.concat(F.lit("user name="), m["role"], F.lit("\n")))

    pieces = F.transform("messages", lambda m: F.struct(
        F.concat(F.lit(BEGIN), header(m)).alias("head"), F.concat(m["said"], F.lit(END)).alias("body"),
        F.coalesce(m["role"] == F.col("speaker"), F.lit(False)).alias("own")))
    views = views.withColumn("pieces", pieces)
    spans = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(state, piece):
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        own = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))  # without the line end
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["spans"], own)).otherwise(
            state["spans"]).alias("spans"))

    return views.select(
        F.col("dialogue").alias(dialogue), "speaker", "part",
        F.size("messages").alias("messages"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, add, lambda s: s["spans"]).alias("learned"))


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers, with the spans to learn."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
