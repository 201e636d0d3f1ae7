"""Conversations as training texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.chat_format import formatted, read_back
from retail_marts.llm.storage import stored


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text; one row a turn) and describe what reads back from
    the result: the turns and the text that counts towards the loss."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    records = conversations.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.to_json(
        F.struct(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))).alias("messages")), {"ignoreNullFields": "false"}).alias("record"))
    texts = stored(records.select("conv_id", formatted(F.col("record")).alias("f")).select("conv_id", "f.*"), "formatted")
    back = texts.select("conv_id", "text", read_back(F.col("text"), F.col("loss")).alias("b")).select("conv_id", "text", "b.*")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.char_length("text").cast("long").alias("formatted_chars"))
