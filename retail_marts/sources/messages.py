"""Topic messages → typed contract columns, and the reasons a payload fails to decode.

A message's ``value`` is UTF-8 JSON. Decoding keeps one row per message: a payload that is
not a JSON object (NULL, empty, truncated, an array) gives a row with every column NULL, and
a field of the wrong JSON kind makes only itself NULL. Field names match case-sensitively.
The functions accept any frame with a ``value`` column, so they serve a topic source, a
file-based stand-in for one and a batch table of messages alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.functions.json_fields import parse_fields, parse_typed, parsed_value, value_is_bad
from retail_marts.operators.sizing import spread_for_cpu

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
FIELDS = "_fields"


def decode_messages(messages: DataFrame, contract: TableContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Contract columns decoded from ``value``; ``keep`` names envelope columns to carry
    along (for ordering or lineage); all other envelope columns are dropped."""
    parsed = spread_for_cpu(messages).select(*keep, parse_typed(F.col("value"), contract.types).alias(FIELDS))
    cols = [parsed_value(F.col(FIELDS).getField(name), data_type).alias(name)
            for name, data_type in contract.types.items()]
    return parsed.select(*cols, *keep)


def corrupt_message_reasons(messages: DataFrame, table_name: str, contract: TableContract) -> DataFrame:
    """One row per message whose payload does not decode cleanly: (table_name, partition,
    offset, reason) with reason 'empty', 'not_object' or 'bad_field', the first that applies.
    Missing fields, wrong-case names and extra fields are not problems."""
    parsed = spread_for_cpu(messages).select(
        "partition", "offset",
        (F.col("value").isNull() | (F.octet_length("value") == 0)).alias("_empty"),
        parse_fields(F.col("value"), contract.column_names).alias(FIELDS))
    bad = [value_is_bad(F.col(FIELDS).getField(name), t) for name, t in contract.types.items()]
    any_bad = F.coalesce(F.greatest(*bad) if len(bad) > 1 else bad[0], F.lit(False))
    reason = (F.when(F.col("_empty"), F.lit("empty"))
              .when(F.col(FIELDS).isNull(), F.lit("not_object"))
              .when(any_bad, F.lit("bad_field")))
    # Zero or one output row per message. Emitting it through explode (rather than a filter
    # on the computed reason) keeps the optimizer from re-parsing the payload once per field
    # inside a filter pushed below this projection.
    found = F.when(reason.isNotNull(), F.array(reason)).otherwise(F.array().cast("array<string>"))
    return parsed.select(F.lit(table_name).alias("table_name"), "partition", "offset",
                         F.explode(found).alias("reason"))
