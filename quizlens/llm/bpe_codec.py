"""Byte-level BPE encoding over a table of distinct words, and decoding by pieces.

Spark splits the texts into the tokenizer's words and counts them.  Each word
of the table is encoded once, and its ids take the place of the word wherever
it stands.  The table holds the most frequent words up to a fixed number, so
that every task can carry it and no text is shuffled; the words beyond it,
each a rarity, are encoded once per batch of texts.  Decoding looks ids up in
the table of vocabulary pieces, within Spark's own expressions.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored

TABLE_WORDS = 1 << 19       # entries of the broadcast word table, about 15 MB

# The split rule of byte-level BPE: contractions, then letters, digits or
# other signs with one leading space, then white space.
SPACE = r"[\s\x85\p{Z}]"
SIGN = r"[^\s\x85\p{Z}\p{L}\p{N}]"


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_pattern(added: list[str]) -> str:
    """Java pattern of the words of a text; ``added`` tokens are words that nothing else may run into."""
    added = sorted(map(re.escape, added), key=len, reverse=True)
    stop = "|".join(added) or r"(?!)"
    return (rf"{stop}|'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}++| ?\p{{N}}++| ?(?:(?!{stop}){SIGN})++"
            rf"|{SPACE}+(?={stop}|{SPACE}|\z)|{SPACE}+")


def merge_ranks(definition: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids by piece, and by added token, of a tokenizer's JSON definition.

    Its merges must be in the order of the ids that they make, as in every
    vocabulary trained in one run; the ids then serve as merge ranks.
    """
    added = {t["content"]: t["id"] for t in definition["added_tokens"]}
    vocabulary, alphabet = definition["model"]["vocab"], byte_alphabet()
    made = [vocabulary[m.replace(" ", "", 1) if isinstance(m, str) else "".join(m)] for m in definition["model"]["merges"]]
    if any(a >= b for a, b in zip(made, made[1:])):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    return {bytes(alphabet[c] for c in piece): i for piece, i in vocabulary.items() if piece not in added}, added


class WordEncoder:
    """Encodes single words with the :func:`merge_ranks` of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self.added = added
        self.words = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word, taken as one piece."""
        one = self.words.encode_ordinary
        return pa.array([[self.added[w]] if w in self.added else one(w) for w in words.to_pylist()], pa.list_(pa.int32()))


def word_table(words: DataFrame, ranks: Broadcast, max_words: int = TABLE_WORDS) -> pa.Table:
    """The most frequent values of ``word`` with their ``ids``, at most ``max_words``.

    ``ranks`` broadcasts the vocabulary's :func:`merge_ranks`.

    All words of a frequency class (counts of the same binary order) are in
    the table or none, so the choice needs no global sort.
    """
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .select("word", F.floor(F.log2("n")).cast("int").alias("order")), "word_counts")
    room, least = max_words, 64
    for row in counts.groupBy("order").count().orderBy(F.desc("order")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["order"]

    def run(batches):
        encoder = WordEncoder(*ranks.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), encoder(batch.column(0))], ["word", "ids"])

    return counts.where(F.col("order") >= least).select("word").mapInArrow(run, "word string, ids array<int>").toArrow()


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           max_words: int = TABLE_WORDS) -> DataFrame:
    """``id_col`` and the token ``ids`` of every row, as the tokenizer itself gives for the whole text.

    The tokenizer must be byte-level BPE with the standard split rule.  No
    special tokens are added; one that stands in the text gets its own id.  A
    null or empty text has no ids.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = merge_ranks(json.load(file))
    context = docs.sparkSession.sparkContext
    ranks, pattern = context.broadcast(vocabulary), word_pattern(list(vocabulary[1]))
    words: Column = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(pattern), F.lit(0))
    table = word_table(docs.select(F.explode(words).alias("word")), ranks, max_words).combine_chunks()
    shared = context.broadcast(table)

    def run(batches):
        table, encoder = shared.value, WordEncoder(*ranks.value)
        known = table["word"].combine_chunks()
        known_ids = table["ids"].combine_chunks()
        for batch in batches:
            # Distinct words of the whole batch: each is looked up or encoded once.
            lists = batch.column(1)
            words = lists.flatten().dictionary_encode()
            at = pc.index_in(words.dictionary, value_set=known)
            rare = at.is_null()
            ids = pa.concat_arrays([known_ids, encoder(words.dictionary.filter(rare))])
            place = at.fill_null(0).to_numpy().copy()
            rare = rare.to_numpy(zero_copy_only=False)
            place[rare] = len(known) + np.arange(rare.sum())
            place = place[words.indices.to_numpy()]
            edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            for start in range(0, batch.num_rows, 500):
                own = edges[start:start + 501]
                found = ids.take(pa.array(place[own[0]:own[-1]]))
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False))])
                yield pa.record_batch([batch.column(0).slice(start, 500), pa.ListArray.from_arrays(
                    pa.array(ends[own - own[0]].astype(np.int32)), found.flatten())], [id_col, "ids"])

    rows = docs.select(F.col(id_col), words.alias("words"))
    return rows.mapInArrow(run, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, ids array<int>")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable bytes stand for themselves, the rest for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_table(definition: dict) -> list[bytes]:
    """The bytes of every id of the vocabulary, by id."""
    alphabet = byte_alphabet()
    pieces = {i: bytes(alphabet[c] for c in piece) for piece, i in definition["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in definition["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the ids, special tokens included.

    Bytes that are no UTF-8 become replacement characters.  Null and empty
    lists give an empty text, ids outside the vocabulary nothing.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = piece_table(json.load(file))
    # Pieces may hold parts of characters, so they are joined in hexadecimal.
    # The split of a constant is done once, when Spark plans the query.
    table = F.split(F.lit(",".join(p.hex() for p in pieces)), ",")
    joined = F.array_join(F.transform(F.col(ids_col), lambda i: F.get(table, i)), "")
    text = F.make_valid_utf8(F.unhex(F.coalesce(joined, F.lit(""))).cast("string"))
    return encoded.select(*(c for c in encoded.columns if c != "decoded"), text.alias("decoded"))
