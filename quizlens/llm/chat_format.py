"""Turn plain transcripts into chat turns with a hidden Markov model.

Transcripts mark speakers in many ways, or not at all.  The hidden state of a
line is its speaker and whether it opens a turn with a marker, opens one
without, or goes on; what shows is the name before a colon or in brackets at
its start and a few plain features.  Viterbi's algorithm finds the likeliest
speakers of a whole transcript, and each turn is written in one format.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored

ROLES = ("system", "user", "assistant")
MARKED, PLAIN = "*", "+"    # before a role: the line opens a turn with a speaker marker, or without one
STATES = [sign + role for role in ROLES for sign in (MARKED, PLAIN, "")]
# A speaker marker: an optional heading or bracket, a short name, a sign that ends it, and one space.
MARKER = r"^(?:#+ |\*\*|[<\[]\|?)?([\p{L}][\p{L}\p{N}_.' -]{0,30}?)(?:\*\*)?(?::(?:\*\*)?|\|?[>\]]) ?"
LINE_ENDS = "?!.:"
SMOOTHING = 0.5


class SpeakerModel(NamedTuple):
    """Log chances by state, and the table of all names with how often each state showed them."""

    follow: np.ndarray      # first row: the start of a transcript; then one row per state before
    shapes: np.ndarray      # by length class and line end
    totals: np.ndarray      # lines by state
    unseen: np.ndarray      # chance of a name that the state never showed
    distinct: int
    names: DataFrame        # name, counts


def line_features(text: Column) -> Column:
    """For each line of ``text``: the name that may mark its speaker, the length of that marker, and the line's shape."""
    def one(line: Column) -> Column:
        end = F.position(F.regexp_extract(line, r"([?!.:])\s*$", 1), F.lit(LINE_ENDS))
        end = F.when(line.rlike(r"[?!.:]\s*$"), end).otherwise(0)
        size = F.least(F.lit(4), F.floor(F.char_length(line) / 40)).cast("int")
        return F.struct(F.lower(F.regexp_extract(line, MARKER, 1)).alias("name"), F.char_length(F.regexp_extract(line, MARKER, 0)).alias("cut"),
                        (size * (len(LINE_ENDS) + 1) + end).cast("int").alias("shape"), (F.trim(F.regexp_replace(line, r"\s", " ")) == "").alias("blank"))

    return F.transform(F.split(text, "\n"), one)


def fit(labelled: DataFrame, text_col: str = "text", roles_col: str = "roles") -> SpeakerModel:
    """Count starts, transitions, names and shapes of all lines of the ``labelled`` transcripts.

    ``roles_col`` holds the speaker of each line of ``text_col``, with a ``*``
    before it where the line opens a turn with a marker and a ``+`` where it
    opens one without.  Blank lines, and lines with another speaker or none, are left out.
    """
    lines = F.arrays_zip(line_features(F.col(text_col)).alias("shown"), F.col(roles_col).alias("role"))
    kept = F.filter(lines, lambda x: x["role"].isin(STATES) & ~F.coalesce(x["shown"]["blank"], F.lit(True)))
    rows = labelled.select(kept.alias("kept")).select(F.explode(F.transform("kept", lambda x, i: F.struct(
        x["role"].alias("state"), x["shown"]["name"].alias("name"), x["shown"]["shape"].alias("shape"),
        F.when(i == 0, F.lit("start")).otherwise(F.get("kept", i - 1)["role"]).alias("before")))).alias("line")).select("line.*")
    counts = stored(rows.groupBy("state", "name", "shape", "before").agg(F.count(F.lit(1)).alias("n")), "speaker_counts")
    follow, shapes = np.full((len(STATES) + 1, len(STATES)), SMOOTHING), np.full((5 * (len(LINE_ENDS) + 1), len(STATES)), SMOOTHING)
    for r in counts.groupBy("before", "state").agg(F.sum("n").alias("n")).collect():
        follow[["start", *STATES].index(r["before"]), STATES.index(r["state"])] += r["n"]
    for r in counts.groupBy("shape", "state").agg(F.sum("n").alias("n")).collect():
        shapes[r["shape"], STATES.index(r["state"])] += r["n"]
    names = stored(counts.groupBy("name").agg(F.array(*(F.sum(F.when(F.col("state") == s, F.col("n")).otherwise(0)) for s in STATES)).alias("counts")), "speaker_names")
    sums = names.agg(F.count(F.lit(1)).alias("distinct"), *(F.sum(F.col("counts")[i]).alias(f"all{i}") for i in range(len(STATES))),
                     *(F.sum((F.col("counts")[i] == 1).cast("int")).alias(f"once{i}") for i in range(len(STATES)))).first()
    totals, once = (np.array([sums[f"{kind}{i}"] or 0 for i in range(len(STATES))], float) for kind in ("all", "once"))
    # Names seen once tell how often a new one is to be expected.
    unseen = (once + SMOOTHING) / (totals + 1 + SMOOTHING)
    return SpeakerModel(np.log(follow / follow.sum(axis=1, keepdims=True)), np.log(shapes / shapes.sum(axis=0)), totals, unseen, sums["distinct"], names)


def name_chances(counts: np.ndarray, totals: np.ndarray, unseen: np.ndarray, distinct: int) -> np.ndarray:
    """Log chance that each state shows a name that it showed ``counts`` times."""
    seen = (1 - unseen) * counts / np.maximum(totals, 1)
    return np.log(np.where(counts > 0, seen, unseen / (distinct + 1)))


ABLE = np.array([[new[0] in MARKED + PLAIN or new == old.lstrip(MARKED + PLAIN) for new in STATES] for old in STATES])
OPENS = np.array([s[0] in MARKED + PLAIN for s in STATES])


def likeliest_states(shown: np.ndarray, follow: np.ndarray) -> list[int]:
    """Viterbi's path: the numbers of the states of all lines.

    ``shown`` has the log chance of each line under each state.  The first line
    opens a turn, and a line goes on only with the speaker of the line before it.
    """
    if not len(shown):
        return []
    step = np.where(ABLE, follow[1:], -np.inf)
    score, back = np.where(OPENS, follow[0] + shown[0], -np.inf), []
    every = np.arange(len(STATES))
    for own in shown[1:]:
        ways = score[:, None] + step
        best = ways.argmax(axis=0)
        back.append(best)
        score = ways[best, every] + own
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return path[::-1]


def format_chats(transcripts: DataFrame, model: SpeakerModel, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``turns`` (role and text) and ``chat``, the turns in one canonical form.

    A turn's text is its lines as they are, without the marker that opens it; a
    word before a colon that is no marker stays.  Only blank lines before the
    first turn belong to none.  Each turn of ``chat`` is ``<|role|>``, a line break, its text and
    ``<|end|>``.  A null or blank transcript has no turns and an empty chat.  Other columns are ignored.
    """
    rows = transcripts.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Only names that the model knows are brought to the texts they stand in; equal texts share them.
    key = F.sha2("text", 256)
    shown = rows.select(key.alias("text_key"), F.explode(F.array_distinct(F.transform(line_features(F.col("text")), lambda x: x["name"]))).alias("name")).distinct()
    known = shown.join(model.names, "name").groupBy("text_key").agg(F.collect_list(F.struct("name", "counts")).alias("known"))
    whole = rows.select("id", "text", line_features(F.col("text")).alias("lines"), key.alias("text_key")).join(known, "text_key", "left")
    chances = transcripts.sparkSession.sparkContext.broadcast(tuple(model[:5]))
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def turns_of(text: str, lines: pa.StructArray, known: list) -> list[dict]:
        follow, shapes, totals, unseen, distinct = chances.value
        names, cuts, shape, blank = (x.to_pylist() for x in lines.flatten())
        at = [i for i, empty in enumerate(blank) if not empty]
        by_name = {r["name"]: name_chances(np.array(r["counts"]), totals, unseen, distinct) for r in known}
        new = name_chances(np.zeros(len(STATES)), totals, unseen, distinct)
        marked = np.array([s[0] == MARKED for s in STATES])
        seen = np.array([by_name.get(names[i], new) + shapes[shape[i]] + np.where(marked & (cuts[i] == 0), -np.inf, 0) for i in at]).reshape(-1, len(STATES))
        states = dict(zip(at, likeliest_states(seen, follow)))
        turns: list[dict] = []
        for i, line in enumerate(text.split("\n")):
            state = STATES[states[i]] if i in states else ""
            if state[:1] in (MARKED, PLAIN) and state:
                turns.append({"role": state[1:], "text": [line[cuts[i]:] if state[0] == MARKED else line]})
            elif turns:
                turns[-1]["text"].append(line)
        return [{"role": t["role"], "text": "\n".join(t["text"])} for t in turns]

    def run(batches):
        for batch in batches:
            turns = [turns_of(batch.column(1)[i].as_py(), batch.column(2)[i].values, batch.column(3)[i].as_py() or []) for i in range(batch.num_rows)]
            yield pa.record_batch([batch.column(0), pa.array(turns, kind)], [id_col, "turns"])

    turns = whole.select("id", "text", "lines", "known").mapInArrow(
        run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, turns array<struct<role:string,text:string>>")
    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n")))
    return turns.withColumn("chat", F.array_join(rendered, ""))
