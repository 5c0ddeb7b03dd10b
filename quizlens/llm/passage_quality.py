"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Every passage is encoded by a small network
from counts of neighbouring character classes and a measure of repetition.
Gated attention weighs the passages, and the weighted mean of their codes gives the score.
Only documents have labels; which passages matter is learned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

PASSAGE = 512               # bytes
DOCUMENTS_PER_LABEL = 1500  # bound of the training sample
TRAINING_PASSAGES = 48      # of each sampled document, evenly spread over it
TRAINING_STEPS = 600
UNITS, GATES = 16, 8

# Classes of bytes: small letters and all of characters beyond ASCII, capitals, digits,
# space, line breaks and tabs, sentence signs, quotes and brackets, other signs one by one in part.
CLASSES = 16
CLASS = np.full(256, 0, np.uint8)
for number, members in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r\v\f", ".", ",;:", "!?", "'\"`", "()[]{}", "-_", "|", "#*", "$%&@", "<>/\\=+~^"], 1):
    CLASS[list(members.encode())] = number
GRAMS = 128
FEATURES = CLASSES * CLASSES + 2


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of ``texts``, and the number of passages of each text.

    A text is cut into equal passages of at most ``PASSAGE`` bytes.  An empty text has one passage with zeros.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-lengths // PASSAGE))
    data = np.frombuffer(b"".join(texts), np.uint8)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owner = np.repeat(np.cumsum(counts) - counts, lengths) + place * np.repeat(counts, lengths) // np.repeat(lengths, lengths)
    total = int(counts.sum())
    sizes = np.bincount(owner, minlength=total)
    out = np.zeros((total, FEATURES), np.float32)
    if len(data) > 1:
        kind = CLASS[data].astype(np.int64)
        same = owner[1:] == owner[:-1]
        pairs = (owner[1:] * CLASSES + kind[:-1]) * CLASSES + kind[1:]
        found = np.bincount(pairs[same], minlength=total * CLASSES * CLASSES).reshape(total, -1)
        out[:, :-2] = np.sqrt(found / np.maximum(1, sizes - 1)[:, None])
    if len(data) > 3:
        # Few different runs of four bytes mean repetition.
        low = data.astype(np.uint32)
        grams = (low[:-3] * 0x9E3779B1 + low[1:-2] * 0x85EBCA6B + low[2:-1] * 0xC2B2AE35 + low[3:] * 0x27D4EB2F) >> 25
        same = owner[3:] == owner[:-3]
        found = np.bincount(owner[3:][same] * GRAMS + grams[same], minlength=total * GRAMS).reshape(total, -1)
        out[:, -2] = np.sqrt((found.astype(np.float64) ** 2).sum(axis=1)) / np.maximum(1, found.sum(axis=1))
    out[:, -1] = sizes / PASSAGE
    return out, counts


def new_model(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, UNITS), "encode_bias": (UNITS,), "turn": (UNITS, GATES), "gate": (UNITS, GATES), "attend": (GATES,),
              "out": (UNITS,), "out_bias": (1,)}
    return {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in ("attend", "out") else np.zeros(s) for k, s in shapes.items()}


def forward(model: dict[str, np.ndarray], features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Codes, attention weights, pooled codes and chances of the label for bags of passages."""
    starts = np.cumsum(counts) - counts
    code = np.tanh(features @ model["encode"] + model["encode_bias"])
    turn, gate = np.tanh(code @ model["turn"]), 0.5 + 0.5 * np.tanh(0.5 * (code @ model["gate"]))
    drawn = (turn * gate) @ model["attend"]
    weight = np.exp(drawn - np.repeat(np.maximum.reduceat(drawn, starts), counts))
    weight /= np.repeat(np.add.reduceat(weight, starts), counts)
    pooled = np.add.reduceat(code * weight[:, None], starts, axis=0)
    chance = 0.5 + 0.5 * np.tanh(0.5 * (pooled @ model["out"] + model["out_bias"]))
    return {"code": code, "turn": turn, "gate": gate, "weight": weight, "pooled": pooled, "chance": chance}


def gradients(model: dict[str, np.ndarray], features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of the documents' labels, and its gradient."""
    x = forward(model, features, counts)
    n, chance = len(labels), np.clip(x["chance"], 1e-9, 1 - 1e-9)
    loss = -float(np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)))
    slope = (x["chance"] - labels) / n
    d_pooled = np.repeat(slope, counts)[:, None] * model["out"]
    pull = (d_pooled * x["code"]).sum(axis=1)
    mean = np.repeat(np.add.reduceat(pull * x["weight"], np.cumsum(counts) - counts), counts)
    d_drawn = (x["weight"] * (pull - mean))[:, None]
    d_turn = d_drawn * model["attend"] * x["gate"] * (1 - x["turn"] ** 2)
    d_gate = d_drawn * model["attend"] * x["turn"] * x["gate"] * (1 - x["gate"])
    d_code = (x["weight"][:, None] * d_pooled + d_turn @ model["turn"].T + d_gate @ model["gate"].T) * (1 - x["code"] ** 2)
    return loss, {"encode": features.T @ d_code, "encode_bias": d_code.sum(axis=0), "turn": x["code"].T @ d_turn, "gate": x["code"].T @ d_gate,
                  "attend": (d_drawn * x["turn"] * x["gate"]).sum(axis=0), "out": x["pooled"].T @ slope, "out_bias": np.array([slope.sum()])}


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = TRAINING_STEPS, batch: int = 128, rate: float = 0.01, seed: int = 0):
    """Fit a model to bags of passage features with Adam; both labels are drawn equally often."""
    rng, model = np.random.default_rng(seed), new_model(seed)
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    sides = [np.flatnonzero(labels == k) for k in (0, 1)]
    for i in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(side, batch // 2) for side in sides])
        counts = np.array([len(bags[k]) for k in chosen])
        _, grad = gradients(model, np.concatenate([bags[k] for k in chosen]).astype(np.float64), counts, labels[chosen].astype(np.float64))
        for k, g in grad.items():
            g = g + 1e-4 * model[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model[k] -= rate * (1 - 0.9 * i / steps) * (first[k] / (1 - 0.9 ** i)) / (np.sqrt(second[k] / (1 - 0.99 ** i)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in model.items()}


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        documents_per_label: int = DOCUMENTS_PER_LABEL) -> dict[str, np.ndarray] | None:
    """Train on about ``documents_per_label`` documents with label 0 and as many with label 1.

    The sample is the same in every run.  Rows of ``labels`` with another
    label or none, and ids without a document, are ignored.  Without both labels there is no model.
    """
    known = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1) AND labelled_id IS NOT NULL")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("label") == 1, documents_per_label / counts[1]).otherwise(documents_per_label / counts[0])
    # About two times documents_per_label rows of an id and a label: small enough to broadcast.
    sample = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                features, counts = passage_features([(t or "").encode() for t in part.column(0).to_pylist()])
                ends = np.cumsum(counts)
                chosen = [features[np.unique(np.linspace(end - n, end - 1, min(n, TRAINING_PASSAGES)).astype(int))] for end, n in zip(ends, counts)]
                yield pa.record_batch([pa.array([x.tobytes() for x in chosen], pa.binary()), part.column(1)], ["passages", "label"])

    rows = docs.join(F.broadcast(sample), docs[id_col] == sample["labelled_id"]).select(F.col(text_col).cast("string").alias("text"), "label")
    found = sorted((r["label"], bytes(r["passages"])) for r in rows.mapInArrow(run, "passages binary, label int").collect())
    if len({label for label, _ in found}) < 2:
        return None
    return train([np.frombuffer(x, np.float32).reshape(-1, FEATURES) for _, x in found], np.array([label for label, _ in found]))


def score(docs: DataFrame, model: dict[str, np.ndarray] | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance of label 1 from 0 to 1, read from all passages of the text.

    A null text counts as empty; the model has a score for that as well.
    Without a model every score is 0.5.  A column of this name is replaced.
    """
    columns = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            texts = batch.column(len(columns))
            scores = np.full(batch.num_rows, 0.5)
            start = 0
            while model is not None and start < batch.num_rows:
                # Up to 500 texts at once, fewer if they are long.
                part, size = [], 0
                while start + len(part) < batch.num_rows and len(part) < 500 and (size < 1 << 21 or not part):
                    part.append((texts[start + len(part)].as_py() or "").encode())
                    size += len(part[-1])
                scores[start:start + len(part)] = forward(model, *passage_features(part))["chance"]
                start += len(part)
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores, pa.float64())], [*columns, "score"])

    rows = docs.select(*columns)
    return rows.select("*", F.col(text_col).cast("string").alias("text_to_score_")).mapInArrow(
        run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
