"""Turn plain-text chat transcripts into turns with roles.

A transcript is lines of text whose speakers are marked in any of many styles,
or not at all. A hidden Markov model recovers who speaks: its states are a role
and whether a line opens a turn or goes on with it; what is seen of a line is
its speaker marker (the text before a first colon, or in brackets), its length,
whether it ends in a question mark, and whether it is the first line. The most
likely sequence of states (Viterbi) gives the turns, which are rendered in one
canonical form.

The model's tables are counts over labelled transcripts, made by Spark; their
size depends on the number of distinct markers kept, not on the data.

Defined cases: a null or empty transcript has no turns and renders as an empty
text; a marker that the model does not know counts as "some marker"; a marker
is cut off only where a turn opens with one the model knows; rows of equal ids
stay separate rows; an empty table gives an empty result; without labelled
transcripts all lines are one user turn; further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# States: role r opens a turn (2 * r), or goes on with it (2 * r + 1).
STATES = 2 * len(ROLES)
MARKER = re.compile(r"\s*(?:([^\s:<\[|][^:<\[|]{0,30}):|[<\[]\|?([^\]|>]{1,30})\|?[>\]]:?)(?:\s+|$)")
# Line beginnings seen in less than this share of lines are no speakers by themselves.
RARE = 1e-4
PREVIOUS_WEIGHT = 0.5


def marker_of(line: str) -> tuple[str, int]:
    """What may be the speaker marker of a line, in lower case, and its length; an
    empty one if there is none."""
    found = MARKER.match(line)
    return ((found[1] or found[2]).strip().lower(), found.end()) if found else ("", 0)


def line_features(line: str, first: bool) -> tuple[tuple[str, str], ...]:
    return (
        ("marker", marker_of(line)[0]),
        ("length", str(min(len(line).bit_length(), 12))),
        ("question", str(line.rstrip().endswith("?"))),
        ("first", str(first)),
    )


@dataclass
class SpeakerModel:
    """Log probabilities of first states, of steps between states, and of
    what is seen in each state; unseen values have their own entry, None."""

    start: np.ndarray
    steps: np.ndarray
    seen: dict[tuple[str, str | None], np.ndarray] = field(default_factory=dict)

    def emission(self, line: str, first: bool) -> np.ndarray:
        flat = np.zeros(STATES)
        return sum((self.seen.get(f, self.seen.get((f[0], None), flat)) for f in line_features(line, first)), flat)

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states of the lines."""
        best = self.start + self.emission(lines[0], True)
        back = []
        for line in lines[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + self.emission(line, False)
        path = [int(best.argmax())]
        for before in reversed(back):
            path.append(int(before[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """Roles and texts of a transcript's turns."""
        if not text:
            return []
        lines, turns = text.split("\n"), []
        for line, state in zip(lines, self.states(lines)):
            if state % 2 == 0 or not turns:
                marker, end = marker_of(line)
                # Brackets mark a speaker even if nobody of that name was seen before.
                known = marker and (("marker", marker) in self.seen or line.lstrip()[0] in "<[")
                turns.append((ROLES[state // 2], [line[end:] if known else line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(own)) for role, own in turns]


def fit_speakers(labelled: DataFrame) -> SpeakerModel:
    """Learn from transcripts with ``lines`` and, for each, its ``states``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lines, states in zip(batch.column("lines").to_pylist(), batch.column("states").to_pylist()):
                before = -1
                for i, (line, state) in enumerate(zip(lines or (), states or ())):
                    counts[("step", str(before), state)] += 1
                    counts.update((name, value, state) for name, value in line_features(line or "", i == 0))
                    before = state
            names, values, states = zip(*counts) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(values, pa.string()), pa.array(states, pa.int32()), pa.array(counts.values(), pa.int64())],
                ["name", "value", "state", "n"],
            )

    counts = labelled.select("lines", "states").mapInArrow(count, "name string, value string, state int, n long")
    table = counts.groupBy("name", "value").pivot("state", list(range(STATES))).sum("n").na.fill(0)
    n = sum(F.col(str(s)) for s in range(STATES))
    # Every line has one marker, so that at most 1 / RARE of them are left; the entry
    # for unseen ones serves the others. The other features have few values.
    lines = F.sum(F.when(F.col("name") == "marker", n)).over(Window.partitionBy())
    rows = table.withColumn("lines", lines).where((F.col("name") != "marker") | (n >= F.col("lines") * RARE))
    found = {(r.name, r.value): np.array([r[str(s)] for s in range(STATES)], float) for r in rows.collect()}
    tables = {name: {v: n for (m, v), n in found.items() if m == name} for name in ("step", "marker", "length", "question", "first")}
    step = np.stack([tables["step"].get(str(s), np.zeros(STATES)) for s in range(-1, STATES)]) + PREVIOUS_WEIGHT
    if not tables["marker"]:
        step[:, :] = 1e-6
        step[0, 2] = step[1:, 3] = 1.0
    step = np.log(step / step.sum(axis=1, keepdims=True))
    seen = {}
    for name in ("marker", "length", "question", "first"):
        total = sum(tables[name].values(), np.zeros(STATES)) + PREVIOUS_WEIGHT * (len(tables[name]) + 1)
        for value, n in tables[name].items():
            seen[(name, value)] = np.log((n + PREVIOUS_WEIGHT) / total)
        seen[(name, None)] = np.log(PREVIOUS_WEIGHT / total)
    if tables["marker"]:
        # An unknown marker opens a turn as readily as the known ones do together.
        marked = sum((n for v, n in tables["marker"].items() if v), np.zeros(STATES)) + PREVIOUS_WEIGHT
        total = sum(tables["marker"].values(), np.zeros(STATES)) + PREVIOUS_WEIGHT
        seen[("marker", None)] = np.log(0.1 * marked / total)
    return SpeakerModel(step[0], step[1:], seen)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel, id_column: str = "conv_id") -> DataFrame:
    """Per transcript (``text``): its id, ``n_turns``, ``roles`` in order and
    ``chat``, the turns in canonical form."""
    id_type = transcripts.schema[id_column].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [model.turns(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_column),
                    pa.array([len(t) for t in turns], pa.int32()),
                    pa.array([[role for role, _ in t] for t in turns], pa.list_(pa.string())),
                    pa.array(["".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in t) for t in turns], pa.string()),
                ],
                [id_column, "n_turns", "roles", "chat"],
            )

    return transcripts.select(id_column, "text").mapInArrow(
        parse, f"{id_column} {id_type}, n_turns int, roles array<string>, chat string"
    )
