"""Positions of regular-expression matches in whole texts, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmetrics.llm.common import let, running_totals

SPAN_TYPE = "array<struct<start:bigint,end:bigint,match:string,value:string,before:string,after:string>>"
CONTEXT_CHARS = 40


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of start, end (code points, end exclusive), match,
    value (the text of ``value_group``), and up to CONTEXT_CHARS characters before and after it that
    belong to no other match. Patterns must not match the empty string."""
    def located(parts: Column) -> Column:
        # A match ends where the text before it and all earlier matches end.
        steps = F.transform(parts["found"], lambda m, i: (
            F.length(F.get(parts["between"], i)) + F.length(m)).cast("bigint"))
        return let(running_totals(steps), lambda ends: F.transform(parts["found"], lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"),
            F.get(parts["values"], i).alias("value"),
            F.substring(F.get(parts["between"], i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(F.get(parts["between"], i + 1), 1, CONTEXT_CHARS).alias("after"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.struct(F.split(text, pattern, -1).alias("between"), found.alias("found"), values.alias("values"))
    return F.when(text.rlike(pattern), let(parts, located)).otherwise(F.array().cast(SPAN_TYPE)).cast(SPAN_TYPE)


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
