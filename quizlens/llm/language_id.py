"""Language identification by a bidirectional recurrent network over bytes.

The network is fitted on a bounded sample of labelled texts and then reads
every byte of every text, in both directions.  It labels each position; a
document's language is the one with the highest mean chance over its letters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quizlens.llm import byte_gru

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 500    # bound of the training sample
WINDOWS_PER_TEXT = 2
TRAINING_WINDOW = 64
TRAINING_ROUNDS = 200


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: dict[str, np.ndarray] | None


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``texts_per_language`` texts of every language of ``labelled``.

    The sample is the same in every run and holds copies of a text once.  Rows
    without text or language are ignored; without any rows left the model
    knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text <> ''")
    # Copies count once here as well, or a language with many of them would lose its sample.
    distinct = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in distinct.collect()}
    if not counts:
        return LanguageModel([], None)
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))))
    text_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    data = F.encode("text", "UTF-8")
    room = F.greatest(F.length(data) - TRAINING_WINDOW + 1, F.lit(1))
    windows = [F.substring(data, F.pmod(F.xxhash64("text", F.lit(i)), room).cast("int") + 1, F.lit(TRAINING_WINDOW))
               for i in range(WINDOWS_PER_TEXT)]
    sample = sorted({(r["lang"], bytes(w)) for r in
                     rows.where(text_hash < shares[F.col("lang")] * (1 << 30)).select("lang", F.array(*windows).alias("windows")).distinct().collect()
                     for w in r["windows"]})
    languages = sorted({lang for lang, _ in sample})
    if not languages:
        return LanguageModel([], None)
    # Every language gets the same weight, however many texts it has.
    most = max(sum(lang == own for own, _ in sample) for lang in languages)
    even = [(k, w) for k, lang in enumerate(languages) for own in [[w for x, w in sample if x == lang]]
            for w in (own * -(-most // len(own)))[:most]]
    data = np.array([np.frombuffer(w.ljust(TRAINING_WINDOW, b"\0"), np.uint8) for _, w in even])
    return LanguageModel(languages, byte_gru.train(data, np.array([k for k, _ in even]), len(languages), TRAINING_ROUNDS))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean chance of that language from 0 to 1.

    Only the text is looked at.  A null text, or one without any letter, is
    ``und`` with score 0, as is every text if the model knows no language.
    Columns that already have these names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches):
        languages, weights = shared.value
        for batch in batches:
            spoken = batch.column(len(columns)).to_numpy(zero_copy_only=False).astype(bool)
            texts = batch.column(columns.index(text_col))
            names = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            if languages:
                for start in range(0, batch.num_rows, 1000):
                    at = start + np.flatnonzero(spoken[start:start + 1000])
                    if len(at):
                        chances = byte_gru.pooled(weights, [texts[i].as_py().encode() for i in at])
                        names[at] = np.array(languages, object)[chances.argmax(axis=1)]
                        scores[at] = np.clip(chances.max(axis=1), 0, 1)
            yield pa.record_batch([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                                  [*columns, "lang_pred", "score"])

    rows = docs.select(*columns)
    out = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return rows.select("*", letters.alias("has_letters_")).mapInArrow(run, out)
