"""Training dialogues from the viewpoint of each participant.

A conversation of several people gives one training example per speaker: that speaker's
turns become the assistant's, everyone else becomes a named user, and only the assistant's
words are to be learned. Rows stay one per turn, so a conversation of any length is spread
over tasks; ordered by ``turn`` and joined, the rows of one ``perspective`` are its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
TURN_START, TURN_END = "<|turn|>", "<|end|>"


def rotate_perspectives(turns: DataFrame, speaker_column: str = "role") -> DataFrame:
    """``conv_id, perspective, turn, role, name, rendered, learn_from, learn_to`` for every
    participant and turn of ``turns`` (``conv_id, turn, text`` and the speaker).

    ``rendered`` is the turn as model input. Its characters from ``learn_from`` up to
    ``learn_to`` count for the loss: the assistant's words with their end mark, nothing in
    other turns. System turns are the same for everyone, and so are turns without a
    speaker, which come from a user without a name. Null text is an empty turn; repeated
    turns are kept; conversations without a participant give no rows.
    """
    rows = turns.select(
        "conv_id", "turn", F.col(speaker_column).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    )
    people = (
        rows.where(F.col("speaker").isNotNull() & (F.col("speaker") != SYSTEM))
        .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
        .distinct()
    )
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(own, "assistant").otherwise("user")
    seen = rows.join(people, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("role", role)
    seen = seen.withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(
        F.lit(TURN_START), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n")
    )
    learned = F.col("role") == "assistant"
    return seen.withColumn("head", head).select(
        "conv_id",
        "perspective",
        "turn",
        "role",
        "name",
        F.concat("head", "text", F.lit(TURN_END)).alias("rendered"),
        F.when(learned, F.char_length("head")).otherwise(0).alias("learn_from"),
        F.when(learned, F.char_length("head") + F.char_length("text") + len(TURN_END)).otherwise(0).alias("learn_to"),
    )
