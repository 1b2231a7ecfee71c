"""Recover who speaks in raw chat transcripts, and render them in one format.

A transcript is a run of lines, some of which begin with a speaker's name in
any of many styles, while others give no hint. A hidden Markov model has two
states for each role, the first line of a turn and a later one, and sees of a
line only a few features. The most likely states (Viterbi) give the turns.

A long transcript is cut into blocks that are worked on in parallel: the best
scores of a block between any two states form a small matrix, the matrices of
a transcript are chained to find the states at the borders, and each block
then fills in its own lines. The result is the same as without cuts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.tables import lowest_hashes, written

ROLES = ("system", "user", "assistant")
NAMES = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|question|prompter|q|me",
    "assistant": "assistant|ai|bot|answer|model|a",
}
# A name with something around or after it that marks a speaker: "User:", "### Human", "<|user|>", "[Q]".
MARKER = re.compile(
    r"\s*(?:#{1,4}\s*|<\|?|\[|\*\*)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in NAMES.items()) + r")(?P<end>\|?>|\]|:?\*\*:?|\s*:|\s*$)\s*",
    re.IGNORECASE,
)
STATES = 2 * len(ROLES)
SYMBOLS = 4 * 2 * 3 * 2
# Rows of a transcript in one block.
BLOCK_ROWS = 1024
# The model is fitted on at most this many turns, those with the lowest hashes.
LABELLED_TURNS = 20_000


class Speakers(NamedTuple):
    """Logarithms of the chances to begin in a state, to pass from state to state, and to see a line's symbol."""

    first: np.ndarray
    step: np.ndarray
    line: np.ndarray


def symbol(line: str, after_blank: bool) -> int:
    """What the model sees of a line: its marker, a question mark at the end, its length, a blank line before it."""
    found = MARKER.match(line)
    marker = 1 + ROLES.index(next(r for r in ROLES if found[r])) if found else 0
    length = (len(line.strip()) > 0) + (len(line) > 60)
    return ((marker * 2 + line.rstrip().endswith("?")) * 3 + length) * 2 + after_blank


def symbols(lines: list[str]) -> list[int]:
    return [symbol(x, k > 0 and not lines[k - 1].strip()) for k, x in enumerate(lines)]


def lines_of(text: str | None) -> list[str]:
    return text.split("\n") if text else []


def fit_speakers(labelled: DataFrame) -> Speakers:
    """Count states and symbols in turns whose ``role`` is known.

    ``labelled`` has ``conv_id``, ``turn`` (0, 1, ... within a conversation),
    ``role`` and ``text`` as it stands in a transcript, marker included. Rows
    with another role or without text are passed over. One is added to every
    count, so that nothing is impossible.
    """
    usable = labelled.where(F.col("role").isin(*ROLES) & (F.length("text") > 0)).select("conv_id", "turn", "role", "text")
    sample = lowest_hashes(usable, LABELLED_TURNS, "conv_id", "turn")
    after = usable.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next_role")).dropDuplicates(["conv_id", "turn"])
    first, step, line = np.ones(STATES), np.ones((STATES, STATES)), np.ones((STATES, SYMBOLS))
    for row in sample.join(after, ["conv_id", "turn"], "left").toLocalIterator():
        start, seen = 2 * ROLES.index(row["role"]), symbols(lines_of(row["text"]))
        states = [start] + [start + 1] * (len(seen) - 1)
        first[start] += row["turn"] == 0
        np.add.at(line, (states, seen), 1)
        np.add.at(step, (states[:-1], states[1:]), 1)
        if row["next_role"]:
            step[states[-1], 2 * ROLES.index(row["next_role"])] += 1
    shares = lambda x: np.log(x / x.sum(-1, keepdims=True))
    return Speakers(shares(first), shares(step), shares(line))


def entered(model: Speakers, is_first: bool) -> np.ndarray:
    """Scores of passing into a block's first line, by the state before it (at a transcript's start, any)."""
    return np.tile(model.first, (STATES, 1)) if is_first else model.step


def block_scores(model: Speakers, seen: list[int], is_first: bool) -> np.ndarray:
    """The best score from each state before the block to each state of its last line."""
    best = entered(model, is_first) + model.line[:, seen[0]]
    for s in seen[1:]:
        best = (best[:, :, None] + model.step[None]).max(1) + model.line[:, s]
    return best


def block_states(model: Speakers, seen: list[int], is_first: bool, before: int, last: int) -> list[int]:
    """The best states of a block's lines, given the state before it and that of its last line."""
    best, back = entered(model, is_first)[before] + model.line[:, seen[0]], []
    for s in seen[1:]:
        ways = best[:, None] + model.step
        back.append(ways.argmax(0))
        best = ways.max(0) + model.line[:, s]
    states = [last]
    for came in reversed(back):
        states.append(int(came[states[-1]]))
    return states[::-1]


def rendered(role: str, text: str) -> str:
    """The common format of a turn; its own marks are broken up where the text contains them."""
    return f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>"


def recovered_turns(transcripts: DataFrame, model: Speakers) -> DataFrame:
    """The turns of each transcript: ``conv_id``, ``part``, ``line``, ``role``, ``continues``, ``text``, ``rendered``.

    ``transcripts`` has ``conv_id``, ``part`` and ``text``; the texts of a
    conversation, in ascending order of ``part``, are its lines. ``part`` and
    ``line`` tell where a turn begins. Speaker markers are taken off. A turn
    that runs over the border of a block of ``BLOCK_ROWS`` parts is given in
    two rows, of which the second has ``continues``. Missing and empty texts
    have no lines. Rows without ``conv_id`` form one transcript, and rows
    without ``part`` come first in theirs.
    """
    block = F.floor(F.coalesce("part", F.lit(0)) / BLOCK_ROWS).alias("block")
    rows = transcripts.where(F.length("text") > 0).select("conv_id", block, F.coalesce("part", F.lit(-1)).cast("long").alias("part"), "text")
    starts = written(rows.groupBy("conv_id").agg(F.min("block").alias("first_block")), "transcript-starts")
    rows = rows.join(starts.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")

    def in_order(table: pa.Table) -> tuple[list[tuple[int, int, str]], bool]:
        ordered = sorted(zip(table["part"].to_pylist(), table["text"].to_pylist(), strict=True))
        return [(part, k, line) for part, text in ordered for k, line in enumerate(lines_of(text))], table["block"][0] == table["first_block"][0]

    def score(table: pa.Table) -> pa.Table:
        lines, is_first = in_order(table)
        scores = block_scores(model, symbols([x[2] for x in lines]), is_first)
        return pa.table({"conv_id": table["conv_id"][:1], "block": table["block"][:1], "scores": pa.array([scores.ravel().tolist()])})

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        scores = np.array(table["scores"].to_pylist()).reshape(-1, STATES, STATES)
        best, back = scores[0][0], []
        for s in scores[1:]:
            ways = best[:, None] + s
            back.append(ways.argmax(0))
            best = ways.max(0)
        states = [int(best.argmax())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        states = states[::-1]
        return pa.table({"conv_id": table["conv_id"], "block": table["block"], "before": pa.array([0, *states[:-1]]), "last": pa.array(states)})

    def fill(table: pa.Table) -> pa.Table:
        lines, is_first = in_order(table)
        states = block_states(model, symbols([x[2] for x in lines]), is_first, table["before"][0].as_py(), table["last"][0].as_py())
        turns = []
        for (part, at, line), state in zip(lines, states, strict=True):
            role = ROLES[state // 2]
            if state % 2 == 0 or not turns:
                found = MARKER.match(line) if state % 2 == 0 else None
                turns.append([part, at, role, state % 2 == 1, [line[found.end() :] if found else line]])
            else:
                turns[-1][4].append(line)
        texts = ["\n".join(x[4]).strip("\n") for x in turns]
        return pa.table(
            {
                "conv_id": pa.array([table["conv_id"][0].as_py()] * len(turns), table["conv_id"].type),
                "part": pa.array([x[0] for x in turns], pa.int64()),
                "line": pa.array([x[1] for x in turns], pa.int64()),
                "role": [x[2] for x in turns],
                "continues": [x[3] for x in turns],
                "text": texts,
                "rendered": [rendered(x[2], t) for x, t in zip(turns, texts, strict=True)],
            }
        )

    id_type = transcripts.schema["conv_id"].dataType.simpleString()
    scores = rows.groupBy("conv_id", "block").applyInArrow(score, f"conv_id {id_type}, block long, scores array<double>")
    borders = written(scores.groupBy("conv_id").applyInArrow(chain, f"conv_id {id_type}, block long, before long, last long"), "transcript-borders")
    borders = borders.withColumnsRenamed({"conv_id": "_id", "block": "_block"})
    placed = rows.join(borders, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block"))).drop("_id", "_block")
    schema = f"conv_id {id_type}, part long, line long, role string, continues boolean, text string, rendered string"
    return placed.groupBy("conv_id", "block").applyInArrow(fill, schema)
