"""Recover who speaks in plain-text transcripts and render them in one format.

A hidden Markov model reads a transcript line by line. Its states are the role
that speaks and whether the line begins a turn; what it sees of a line is the
kind of speaker marker, if any, and the line's shape. Long transcripts are cut
into blocks: each block is summed up by the best way from every state to every
other, these are chained, and then all blocks are solved side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.llm.storage import stored

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)
BLOCK_LINES = 256
#: Words that transcripts put before a speaker's text.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model"),
}
MARKER = r"^[\s*#>\[(]*([A-Za-z]+)[\s*\])]*:[\s*]*"
SIGNS = (len(ROLES) + 2) * 8


def marker(line: Column) -> Column:
    return F.lower(F.regexp_extract(line, MARKER, 1))


def sign(line: Column) -> Column:
    """What the model sees of a line: marker kind, question mark, length."""
    kind = F.when(marker(line) == "", 0).otherwise(len(ROLES) + 1)
    for k, role in enumerate(ROLES):
        kind = F.when(marker(line).isin(*MARKERS[role]), k + 1).otherwise(kind)
    size = F.length(line)
    shape = F.when(size == 0, 0).when(size < 60, 1).when(size < 240, 2).otherwise(3)
    return F.coalesce(kind * 8 + F.when(line.contains("?"), 4).otherwise(0) + shape, F.lit(0)).cast("int")


def _seen(lines: DataFrame) -> DataFrame:
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    return lines.select("conv_id", "line_no", block, F.coalesce("line", F.lit("")).alias("line")).withColumn(
        "sign", sign(F.col("line"))
    )


def fit_roles(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log chances of each next state and of each sign, counted over all lines with ``role`` and ``begins``.

    Lines whose role is unknown don't count. Every step has a small chance.
    """
    known = F.array_position(F.array(*map(F.lit, ROLES)), F.lower("role")).cast("int") - 1
    state = (2 * known + F.when(F.col("begins"), 0).otherwise(1)).alias("state")
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    told = labelled.select("conv_id", "line_no", block.alias("block"), state, sign(F.col("line")).alias("sign"))
    before = F.lag("state").over(Window.partitionBy("conv_id", "block").orderBy("line_no"))
    steps, signs = np.full((STATES + 1, STATES), 0.1), np.full((STATES, SIGNS), 0.1)
    counted = told.withColumn("before", before).where("state >= 0").groupBy("before", "state", "sign", F.col("line_no") == 0)
    for before_, state_, sign_, first, count in counted.count().collect():
        signs[state_, sign_] += count
        if first or (before_ is not None and before_ >= 0):
            steps[STATES if first else before_, state_] += count
    # A turn goes on only in its own role.
    for k in range(STATES):
        steps[:STATES, k][(np.arange(STATES) // 2 != k // 2) & bool(k % 2)] = 1e-9
    log = lambda table: np.log(table / table.sum(axis=1, keepdims=True))
    return log(steps), log(signs)


def _through(signs: np.ndarray, steps: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Best log chance to go from each state before the lines to each state at their end."""
    best = steps + signs[:, seen[0]]
    for s in seen[1:]:
        best = (best[:, :, None] + steps[None, :STATES]).max(axis=1) + signs[:, s]
    return best


def _states(signs: np.ndarray, steps: np.ndarray, seen: np.ndarray, before: int, last: int) -> list[int]:
    """The likeliest states of the lines between two known ones."""
    best, back = steps[before] + signs[:, seen[0]], []
    for s in seen[1:]:
        ways = best[:, None] + steps[:STATES]
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + signs[:, s]
    path = [last]
    for ways in reversed(back):
        path.append(int(ways[path[-1]]))
    return path[::-1]


def parse_transcripts(lines: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Turns of every transcript: ``conv_id``, ``turn`` (from 0), ``role``, ``text``, ``rendered``.

    ``lines`` has ``conv_id`` (long), ``line_no`` (long, from 0) and ``line``.
    Markers at the beginning of a turn are taken off. ``rendered`` puts the role
    between signs before the text. Null lines count as empty; of repeated line
    numbers all are kept; other columns are ignored.
    """
    steps, signs = model
    seen = _seen(lines)
    pieces = stored(
        seen.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("line_no", "line", "sign"))).alias("lines")),
        "pieces",
    )

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [_through(signs, steps, np.array(s)).tobytes() for s in batch["signs"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], pa.array(ways, pa.binary())], ["conv_id", "block", "ways"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for blocks in batch["blocks"].to_pylist():
                score, back = np.where(np.arange(STATES + 1) == STATES, 0.0, -np.inf), []
                for block in blocks:
                    ways = score[:, None] + np.frombuffer(block["ways"]).reshape(STATES + 1, STATES)
                    back.append(ways.argmax(axis=0))
                    score = np.append(ways.max(axis=0), -np.inf)
                last, found = int(score.argmax()), []
                for block, ways in zip(reversed(blocks), reversed(back), strict=True):
                    found.append({"block": block["block"], "before": int(ways[last]), "last": last})
                    last = int(ways[last])
                ends.append(found)
            kind = pa.list_(pa.struct([("block", pa.int64()), ("before", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(ends, kind)], ["conv_id", "ends"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["signs"].to_pylist(), batch["before"].to_pylist(), batch["last"].to_pylist(), strict=True)
            states = [_states(signs, steps, np.array(s), before, last) for s, before, last in rows]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], pa.array(states, kind)], ["conv_id", "block", "states"])

    brief = pieces.select("conv_id", "block", F.col("lines.sign").alias("signs"))
    ways = brief.mapInArrow(sum_up, "conv_id long, block long, ways binary")
    ways = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    ends = ways.mapInArrow(chain, "conv_id long, ends array<struct<block:long,before:int,last:int>>")
    ends = ends.select("conv_id", F.explode("ends").alias("end")).select("conv_id", "end.*")
    solved = brief.join(ends, ["conv_id", "block"]).mapInArrow(solve, "conv_id long, block long, states array<int>")
    each = pieces.join(solved, ["conv_id", "block"]).select(
        "conv_id", F.explode(F.arrays_zip("lines", "states")).alias("each")
    )
    each = each.select("conv_id", "each.lines.*", F.col("each.states").alias("state"))
    so_far = Window.partitionBy("conv_id").orderBy("line_no", "line").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.col("state") % 2 == 0
    known = marker(F.col("line")).isin(*[m for names in MARKERS.values() for m in names])
    text = F.when(begins & known, F.regexp_replace("line", MARKER, "")).otherwise(F.col("line"))
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.floor(F.col("state") / 2).cast("int") + 1)
    turns = each.select(
        "conv_id", "line_no", text.alias("line"), role.alias("role"), F.count_if(begins).over(so_far).alias("turn")
    )
    whole = turns.groupBy("conv_id", "turn").agg(
        F.min("role").alias("role"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")
    )
    joined = F.array_join(F.col("lines.line"), "\n")
    return whole.select(
        "conv_id",
        (F.col("turn") - 1).alias("turn"),
        "role",
        joined.alias("text"),
        F.concat(F.lit("<|"), "role", F.lit("|>\n"), joined, F.lit("\n<|end|>\n")).alias("rendered"),
    )
