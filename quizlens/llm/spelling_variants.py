"""Group spelling variants: words that are one edit apart, led by the most frequent spelling.

Every word of a vocabulary generates its edits, and broadcast Bloom filters,
one per word length, tell which of them may be words as well.  Only those
are shuffled, to a join with the vocabulary that removes the false hits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BITS_PER_WORD = 16
MOST_BLOCKS = 1 << 22       # 64-bit blocks of the filters in one broadcast: 32 MB
LONGEST = 64                # words from this length on share a filter
PROBES_AT_ONCE = 1 << 20

FACTOR = 0x9E3779B97F4A7C15     # odd, so it has an inverse modulo 2^64
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))


def letter_runs(docs: DataFrame, least_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for every run of Latin letters in the whole texts, A to Z in lower case.

    Shorter runs than ``least_length`` are left out, as are null texts.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(f"{LETTERS}{{{least_length},}}+"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``, without the short and the rare ones."""
    long_enough = words.where(F.char_length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def powers(length: int) -> np.ndarray:
    """``FACTOR`` to the power of 0 up to ``length``, modulo 2^64."""
    return np.multiply.accumulate(np.array([1] + [FACTOR] * length, np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def by_length(words: pa.Array):
    """For each length of ``words``: their places and their code points as a matrix."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        step = max(1, PROBES_AT_ONCE // int(length))
        for first in range(0, len(same), step):
            rows = same[first:first + step]
            yield int(length), rows, codes[starts[rows][:, None] + np.arange(length)]


def spelled(codes: np.ndarray) -> list[str]:
    """The strings of a matrix of code points."""
    text, length = np.ascontiguousarray(codes, "<u4").tobytes().decode("utf-32-le"), codes.shape[1]
    return [text[i:i + length] for i in range(0, len(text), length)] if length else []


class Shards:
    """Where the filter of each word length lies in one row of 64-bit blocks."""

    def __init__(self, words_by_length: dict[int, int]):
        self.blocks = np.zeros(LONGEST + 1, np.uint64)
        for length, n in words_by_length.items():
            self.blocks[min(length, LONGEST)] += np.uint64(n)
        self.blocks = -(-self.blocks.astype(np.int64) * BITS_PER_WORD // 64)
        self.starts = np.cumsum(self.blocks) - self.blocks

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word hash of one length, and the bits that the word sets in it."""
        shard, hashes = min(length, LONGEST), mixed(hashes)
        block = ((hashes >> np.uint64(32)) * np.uint64(self.blocks[shard])) >> np.uint64(32)
        bits = np.zeros_like(hashes)
        for i in range(5):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
        return block.astype(np.int64) + self.starts[shard], bits


def edits(codes: np.ndarray, alphabet: np.ndarray):
    """One side of every pair of strings one edit apart, as hashes with a way to spell them.

    Yields the edits' length, hashes, and a function that gives the row and
    the code points of the chosen ones.  A word's own deletions are the other
    words' insertions, and letters are only replaced by later ones, so each
    pair comes up exactly once.
    """
    n, length = codes.shape
    power = powers(length)
    terms = codes * power[:length]
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(n, np.uint64)
    for i in range(length):
        after = total - before - terms[:, i]
        # Of equal neighbours only the first is deleted.
        rows = np.flatnonzero(codes[:, i] != codes[:, i - 1]) if i else np.arange(n)
        yield length - 1, (before + after * INVERSE)[rows], lambda found, rows=rows, i=i: (
            rows[found], np.delete(codes[rows[found]], i, axis=1))
        step = max(1, PROBES_AT_ONCE // n)
        for start in range(0, len(alphabet), step):
            letters = alphabet[start:start + step]
            rows, at = np.nonzero(letters > codes[:, i, None])
            changed = total[rows] + (letters[at].astype(np.uint64) - codes[rows, i]) * power[i]

            def spell(found, rows=rows, to=letters[at], i=i):
                out = codes[rows[found]]
                out[:, i] = to[found]
                return rows[found], out

            yield length, changed, spell
        before = before + terms[:, i]


def near_pairs(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Every pair of ``words`` one edit apart, once: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` is a stored table of distinct ``word`` with ``n``.  If the
    filters need more than ``most_blocks`` blocks, they are broadcast and
    probed one part after another, so their size in memory has a fixed bound.
    """
    context = words.sparkSession.sparkContext
    length = F.least(F.char_length("word"), F.lit(LONGEST))
    shards = Shards({r["length"]: r["count"] for r in words.groupBy(length.alias("length")).count().collect()})
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint32)

    def blocks(batches):
        for batch in batches:
            for size, _, codes in by_length(batch.column(0)):
                block, bits = shards.place((codes * powers(size)[:size]).sum(axis=1, dtype=np.uint64), size)
                yield pa.record_batch([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    filters = words.select("word").mapInArrow(blocks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    total = int(shards.blocks.sum())
    if total > most_blocks:
        filters = stored(filters, "word_filters")
    found = None
    for start in range(0, max(total, 1), most_blocks):
        part = filters.where(F.col("block").between(start, start + most_blocks - 1)).toArrow()
        table = np.zeros(min(most_blocks, total - start) + 1, np.uint64)     # the last block is for probes of other parts
        table[part["block"].to_numpy() - start] = part["bits"].to_numpy().view(np.uint64)
        hits = words.select("word", "n").mapInArrow(_prober(context.broadcast(table), start, shards, alphabet),
                                                    "word string, n long, near string")
        found = hits if found is None else found.unionByName(hits)
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _prober(shared, start: int, shards: Shards, alphabet: np.ndarray):
    def run(batches):
        table = shared.value
        for whole in batches:
            for first in range(0, whole.num_rows, 5000):
                batch = whole.slice(first, 5000)
                for _, places, codes in by_length(batch.column(0)):
                    rows, near = [], []
                    for size, hashes, spell in edits(codes, alphabet):
                        if shards.blocks[min(size, LONGEST)] == 0:
                            continue
                        block, bits = shards.place(hashes, size)
                        block -= start
                        block[(block < 0) | (block >= len(table) - 1)] = len(table) - 1
                        hit = np.flatnonzero((table[block] & bits) == bits)
                        if len(hit):
                            own, spelling = spell(hit)
                            rows.append(places[own])
                            near += spelled(spelling)
                    if near:
                        own = batch.take(pa.array(np.concatenate(rows)))
                        yield pa.record_batch([*own.columns, pa.array(near, pa.string())], ["word", "n", "near"])

    return run


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that ``form`` leads to from it.

    Forms must not go round in a circle.  Each step doubles the distance that is covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(roots.join(further, "root", "left"), "variant_roots")
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, times: int = 5, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The spelling that each word is a variant of.

    ``words`` has distinct ``word`` and their frequency ``n``; rows with a null
    or empty word are left out.  A word's ``form`` is the most frequent word
    one inserted, deleted or replaced character away (of equal ones the
    first in character order), if that is at least ``times`` as frequent as
    the word, else null.  ``root`` is where following the forms ends,
    ``n_near`` the number of all words one edit away, ``form_n`` the form's frequency.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).where("word <> ''"), "vocabulary")
    pairs = near_pairs(words, most_blocks)

    def side(word: str, near: str, near_n: str) -> Column:
        return F.struct(F.col(word).alias("word"), (-F.col(near_n)).alias("minus_n"), F.col(near).alias("near"))

    sides = pairs.select(F.explode(F.array(side("word", "near", "near_n"), side("near", "word", "n"))).alias("side")).select("side.*")
    near = sides.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    leads = -F.col("best.minus_n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.when(leads, F.col("best.near")).alias("form"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.minus_n")).alias("form_n")), "variants")
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
