"""JSON message codecs for the event and counts topics (built-in expressions).

Event messages are decoded with Spark's strict JSON parser into a VARIANT
once per message; fields are then read by name.  Counts payloads go through
the same parser, and count only if every entry is an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.config import EVENT_COLUMNS


def events_to_json(prefix: str = "") -> Column:
    """JSON text of the nine event fields in header order, every value a string.

    A NULL field (missing from a short line) is written as JSON null; a blank
    field as "".
    """
    fields = [F.col(f"{prefix}{c}").cast("string").alias(c) for c in EVENT_COLUMNS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parsed_json(value: str | Column) -> Column:
    """The message parsed as a VARIANT, NULL when it is not valid JSON."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(value)


# A JSON string literal, escapes included.
_STRING_LITERAL = r'"[^"\\]*(?:\\.[^"\\]*)*"'


def _closes_once_at_end(brackets: Column) -> Column:
    """Whether a sequence of bracket characters first returns to depth 0 at its end."""
    steps = F.transform(
        F.split(brackets, ""), lambda c: F.when(c.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))
    )
    depths = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("zeros")),
        lambda acc, x: F.struct(
            (acc["depth"] + x).alias("depth"),
            (acc["zeros"] + F.when(acc["depth"] + x <= 0, F.lit(1)).otherwise(F.lit(0))).alias("zeros"),
        ),
    )
    return (depths["zeros"] == 1) & (depths["depth"] == 0)


def is_json_object(value: Column, parsed: Column) -> Column:
    """Whether the text is exactly one JSON object, with nothing after it.

    Spark's parsers stop after the first complete value, so the text after
    it is checked here.  When the prefix parsed as an object, a text with a
    single '}' that ends with it holds nothing else (the common, flat case,
    two substring searches).  Otherwise, with string literals blanked out,
    the text must start with '{', end with '}' and its brackets must first
    close at the end.
    """
    first_close = F.instr(value, "}")
    ends_with_close = F.substring(F.rtrim(value), -1, 1) == "}"
    single_close = (first_close > 0) & (F.call_function("locate", F.lit("}"), value, first_close + 1) == 0)
    flat = value.rlike(r"^\s*\{") & single_close & ends_with_close
    bare = F.regexp_replace(value, _STRING_LITERAL, '""')
    brackets = F.regexp_replace(bare, r"[^{}\[\]]", "")
    framed = bare.rlike(r"^\s*\{") & bare.rlike(r"\}\s*\z")
    nested = framed & F.when(brackets == "{}", F.lit(True)).otherwise(_closes_once_at_end(brackets))
    return parsed.isNotNull() & F.when(flat, F.lit(True)).otherwise(nested)


def json_field_type(parsed: Column, field: str) -> Column:
    """JSON type name of ``field`` ('STRING', 'BIGINT', 'VOID' for null; NULL if missing)."""
    return F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant"))


def counts_map(value: str | Column) -> Column:
    """A counts payload as ``map<string,bigint>``.

    NULL unless the text is exactly one JSON object with an integer for every
    entry.  An object that repeats a name is malformed.
    """
    value = F.col(value) if isinstance(value, str) else value
    parsed = parsed_json(value)
    entries = F.try_variant_get(parsed, "$", "map<string,variant>")
    whole = F.forall(F.map_values(entries), lambda v: F.coalesce(F.schema_of_variant(v) == "BIGINT", F.lit(False)))
    return F.when(is_json_object(value, parsed) & whole, F.try_variant_get(parsed, "$", "map<string,bigint>"))


def sorted_counts_json(counts: Column) -> Column:
    """Compact JSON of a count map with keys in code-point order."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(counts))))
