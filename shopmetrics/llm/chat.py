"""Format conversations as training texts of limited length.

A turn is written as an opening mark with its role, its text and a closing mark. Texts can't imitate
marks: a backslash and the beginnings of marks are written as two-character codes, which reading turns
back.

Long conversations are cut into windows at turn limits. Lengths are counted in pieces of the tokeniser that the
model will use. All turns are sorted once over the whole table, and prefix sums of their lengths assign each turn to a
cell of its conversation, so a window is put together from one cell's turns alone, however long the
conversation is. Every window starts with the system turn and the last turns before it, as far as they fit; these give
context and carry no loss. The loss mask covers each assistant text exactly once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor

from shopmetrics.llm.common import counted, let, running_totals, saved
from shopmetrics.llm.pieces import shared_model

OPEN, OPEN_END, CLOSE = "<turn ", ">\n", "</turn>\n"
# A text's own backslashes and marks, and what stands for them.
CODES = (("\\", "\\b"), ("<turn ", "\\o"), ("</turn>", "\\c"), (">", "\\g"))


def escaped(text: Column, role: bool = False) -> Column:
    """Text without any mark; in roles, the end of the opening mark is coded as well."""
    for plain, code in CODES if role else CODES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _written(turns: DataFrame, model_path: str) -> DataFrame:
    """Turns as written: conv_id, role, whole, the length of their head, their size in pieces, and at, the sum of all sizes
    before them over the whole table in order of conversation and turn."""
    model = shared_model(turns.sparkSession, model_path)

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, total = SentencePieceProcessor(model_proto=model.value), 0
        for batch in batches:
            sizes = np.array([len(tokenizer.encode(text)) for text in batch["whole"].to_pylist()], np.int64)
            ends = total + np.cumsum(sizes)
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(ends - sizes)],
                                             [*batch.schema.names, "size", "before"])

    # The row number comes last, so that even equal rows can be dealt to several tasks.
    order = ["conv_id", "turn", "role", "text", "number"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("number"))
    head = F.concat(F.lit(OPEN), escaped(F.col("role"), role=True), F.lit(OPEN_END))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "conv_id", "role", F.concat(head, escaped(F.col("text")), F.lit(CLOSE)).alias("whole"), F.length(head).alias("head"),
        F.spark_partition_id().alias("part"))
    schema = StructType([*in_order.schema.fields]).add("size", "long").add("before", "long")
    placed = saved(in_order.mapInArrow(sized, schema))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per task
    offsets = placed.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), "part").select(
        "conv_id", "role", "whole", "head", "size", (F.col("offset") + F.col("before")).alias("at"))


def _windows(turns: DataFrame, model_path: str, budget: int, history: int) -> DataFrame:
    """One row per window: conv_id, window, context (turns repeated from before) and turns."""
    written = _written(turns, model_path)
    # The system turn is repeated if it takes at most half of the budget. What it leaves, less the history, is a cell.
    whole = written.groupBy(F.col("conv_id").alias("conversation")).agg(
        F.min(F.struct("at", "role", "size")).alias("first"), F.sum("size").alias("total"))
    system = (F.col("first.role") == "system") & (F.col("first.size") <= budget // 2)
    sizes = whole.select("conversation", "total", F.col("first.at").alias("begin"),
                         (budget - F.when(system, F.col("first.size")).otherwise(0)).alias("room"))
    step = F.col("room") - history
    cell = F.floor(F.col("at") / step)
    repeated = (F.col("at") == 0) & (F.col("room") < budget)
    dealt = written.join(counted(sizes), F.col("conv_id").eqNullSafe(F.col("conversation"))).withColumn(
        "at", F.col("at") - F.col("begin")).withColumn("cells", F.when(
            repeated, F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("total") - 1) / step))
        ).when(F.col("at") >= (cell + 1) * step - history, F.array(cell, cell + 1)).otherwise(F.array(cell)))
    turn = F.struct("at", (F.col("at") + F.col("size")).alias("end"), "whole", "head",
                    (F.col("role") == "assistant").alias("learned"), repeated.alias("repeated"))
    cells = dealt.select("conv_id", "room", step.alias("step"), "cells", turn.alias("turn")).withColumn(
        "cell", F.explode("cells")).groupBy("conv_id", "room", "step", "cell").agg(F.array_sort(F.collect_list("turn")).alias("all"))
    own = F.filter("all", lambda t: t["at"] >= F.col("cell") * F.col("step"))
    last = F.element_at("own", -1)
    # Only the last turn of a cell can end beyond the room; it gets a window for itself.
    one = (last["end"] - F.get("own", F.lit(0))["at"] <= F.col("room")) | (F.size("own") == 1)
    split = cells.withColumn("own", own).filter(F.size("own") > 0).select("*", F.posexplode(F.when(one, F.array("own")).otherwise(
        F.array(F.slice("own", 1, F.greatest(F.size("own") - 1, F.lit(1))), F.array(last)))).alias("half", "turns"))
    start, end = F.get("turns", F.lit(0))["at"], F.element_at("turns", -1)["end"]
    context = F.filter("all", lambda t: (t["at"] < start) & F.when(
        t["repeated"], end - start <= F.col("room")).otherwise((start - t["at"] <= history) & (end - t["at"] <= F.col("room"))))
    return split.select("conv_id", (2 * F.col("cell") + F.col("half")).alias("window"), context.alias("context"), "turns")


def format_conversations(turns: DataFrame, model_path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training texts of rows of (conv_id, turn, role, text).

    Returns one row per window: conv_id, window, text, n_context (leading turns repeated from before) and
    loss, spans (start, end) of assistant texts in code points. Lengths are pieces of the SentencePiece model at
    ``model_path``, marks included. A window has at most ``budget`` of them; only a single turn that is longer exceeds it, as
    turns are never cut. The system turn is repeated unless it takes over half of the budget or leaves no room for a long
    turn. ``history`` is at most a quarter of the budget. Windows are numbered in order, with gaps.

    Null roles and texts are empty, a null conv_id is a conversation of its own. Turns with equal or null numbers
    are ordered by role and text, and repeated rows are turns like any other. Other columns are left out, and an empty
    table gives no windows.
    """
    if not 0 <= history <= budget // 4:
        raise ValueError("the history must be at most a quarter of the budget")
    parts = _windows(turns, model_path, budget, history).select(
        "conv_id", "window", F.size("context").alias("n_context"), F.concat("context", "turns").alias("parts"))
    ends = running_totals(F.transform("parts", lambda p: F.length(p["whole"]).cast("bigint")))
    spans = let(ends, lambda e: F.transform("parts", lambda p, i: F.struct(
        (F.get(e, i) - F.length(p["whole"]) + p["head"]).alias("start"), (F.get(e, i) - len(CLOSE)).alias("end"),
        (p["learned"] & (i >= F.col("n_context"))).alias("learned"))))
    return parts.select(
        "conv_id", "window", F.array_join(F.transform("parts", lambda p: p["whole"]), "").alias("text"), "n_context",
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["end"])).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Turns and learned texts read back from formatted windows: conv_id, window, turns (role, text; without
    repeated ones), learned, the unescaped text under each span of the loss mask, and formatted_chars."""
    marked = F.filter(F.split("text", CLOSE, -1), lambda t: t != "")
    own = F.slice(marked, F.col("n_context") + 1, F.greatest(F.size(marked), F.lit(1)))
    read = F.transform(own, lambda t: F.struct(
        unescaped(F.substring_index(F.substring(t, len(OPEN) + 1, F.length(t)), OPEN_END, 1)).alias("role"),
        unescaped(F.substring(t, F.instr(t, OPEN_END) + len(OPEN_END), F.length(t))).alias("text")))
    learned = F.transform("loss", lambda s: unescaped(F.substring(
        F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return windows.select("conv_id", "window", read.alias("turns"), learned.alias("learned"),
                          F.length("text").cast("bigint").alias("formatted_chars"))


def conversation_digests(turns: DataFrame, model_path: str) -> DataFrame:
    """Formats conversations and sums up, per conversation, what reading the result gives back: conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256 and formatted_chars. Digests take in one window after the other, so no
    conversation is ever held as a whole."""
    as_text = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    parts = read_turns(format_conversations(turns, model_path)).select(
        "conv_id", "window", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", as_text), "").alias("turns"),
        F.array_join("learned", "").alias("learned"), "formatted_chars")
    result = StructType([turns.schema["conv_id"]]).add("n_turns", "long").add("turns_sha256", "string").add(
        "loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")

    def summed(windows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(windows, key=itemgetter("conv_id")):
            whole, loss, counts = hashlib.sha256(), hashlib.sha256(), Counter()
            for window in group:
                whole.update(window["turns"].encode())
                loss.update(window["learned"].encode())
                counts.update(n_turns=window["n_turns"], loss_chars=len(window["learned"]), formatted_chars=window["formatted_chars"])
            yield {"conv_id": conv_id, "turns_sha256": whole.hexdigest(), "loss_sha256": loss.hexdigest()} | counts

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = summed(row for batch in batches for row in batch.to_pylist())
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(some, to_arrow_schema(result))

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(digests, result)
