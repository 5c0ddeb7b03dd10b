"""Align the tokens of two tokenizers and count which of them stand for the same text.

Documents are read in blocks.  Within a block each distinct piece of text
between spaces is tokenized and aligned once.  The block then turns into an
inverted index: for every pair of overlapping tokens, compressed bitmaps of
the documents that link it.  Bit plane ``k`` holds bit ``k`` of the number of
links in each document.  The planes' union counts documents, their weighted
sizes count links, and going back over the same bitmaps brings the corpus-wide
counts to every document.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored

BLOCK_DOCS = 4096           # documents of a block at most: 64 words of 64 bits
BLOCK_BYTES = 4 << 20       # a block ends with the text that passes this size
# The split rule of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")

INDEX = ("block long, doc_ids array<{id}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
         "pairs array<struct<a_id:int,b_id:int,n_docs:int,n_links:long>>, planes array<struct<heads:binary,words:binary>>")


class Vocabularies:
    """Two tokenizers that agree to end a token before each space that stands alone.

    A is byte-level BPE given as ranks, B a sentencepiece model that puts a space before the text.
    """

    def __init__(self, folder: str, ranks_name: str = "byte_bpe_50k.tiktoken", pieces_name: str = "piece_bpe_32k.model"):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, ranks_name), "rb") as file:
            ranks = {base64.b64decode(piece): int(i) for piece, i in map(bytes.split, file)}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces_name))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces that go on after a space")
        self.a_bytes = pa.array([piece for piece, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.binary())
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())
        # Ids as they are written in the list of groups, by the sign that follows: A's with , and |, then B's with , and ;
        self.written = pa.array([f"{i}{end}".encode() for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for end in ends for i in range(n)], pa.binary())


@functools.cache
def vocabularies(folder: str) -> Vocabularies:
    """Loaded once in each worker, for all its tasks."""
    return Vocabularies(folder)


def offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one run after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def joined(pieces: pa.Array) -> np.ndarray:
    """All bytes of an array of pieces, one after another."""
    return np.frombuffer(b"".join(pieces.to_pylist()) if pieces.offset else pieces.buffers()[2] or b"", np.uint8)


class Aligned(NamedTuple):
    """Alignment of distinct pieces of text; each number array has one entry per piece."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    same: np.ndarray            # both tokenizations spell the text
    pairs: np.ndarray           # A id * size of B + B id of every link, piece by piece
    groups: pa.BinaryArray      # the written groups


def align(texts: list[str], known: Vocabularies) -> Aligned:
    """Tokenize a space and each text with both tokenizers, and link the tokens whose bytes overlap."""
    lists = [known.a.encode_ordinary(" " + t) for t in texts], known.b.encode(texts, num_threads=1)
    counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in lists]
    ids = [np.fromiter((i for own in x for i in own), np.int64, int(n.sum())) for x, n in zip(lists, counts)]
    data = np.frombuffer("".join(" " + t for t in texts).encode(), np.uint8)
    size = offsets([len(t.encode()) + 1 for t in texts])
    spelled = [table.take(pa.array(i)) for table, i in zip((known.a_bytes, known.b_bytes), ids)]
    same = np.ones(len(texts), bool)
    for pieces, n in zip(spelled, counts):
        at = offsets(pc.binary_length(pieces).to_numpy(zero_copy_only=False))[offsets(n)]
        own = joined(pieces)
        if len(own) != len(data) or (at != size).any() or (own != data).any():
            same &= np.array([np.array_equal(own[a:b], data[c:d]) for a, b, c, d in zip(at, at[1:], size, size[1:])], bool)
    if not same.all():
        # Align the rest alone; texts that are spelled differently have no tokens.
        rest = align([t for t, ok in zip(texts, same) if ok], known)
        out = [np.zeros(len(texts), np.int64) for _ in range(4)]
        for whole, part in zip(out, rest[:4]):
            whole[same] = part
        place = np.where(same, np.cumsum(same) - 1, -1)
        return Aligned(*out, same, rest.pairs, rest.groups.take(pa.array(place, mask=place < 0)).fill_null(b""))
    # Tokens end where their bytes end.  Between two neighbouring ends of either
    # side lies exactly one pair of overlapping tokens.
    ends = [np.zeros(len(data) + 1, np.uint8) for _ in range(2)]
    for marks, pieces in zip(ends, spelled):
        marks[np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False))] = 1
    at = np.flatnonzero(ends[0] | ends[1])
    ends_a, ends_b = ends[0][at].astype(np.int64), ends[1][at].astype(np.int64)
    a_at, b_at = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    both = ends_a & ends_b
    owner = np.searchsorted(size, at, "left") - 1
    links, groups = (np.bincount(owner, x, len(texts)).astype(np.int64) for x in (None, both))
    # In writing, a group's A tokens come before its B tokens.
    group = np.cumsum(both) - both
    last_a, last_b = np.zeros(len(ids[0]), bool), np.zeros(len(ids[1]), bool)
    last_a[a_at[both == 1]] = True
    last_b[b_at[both == 1]] = True
    group_a, group_b = group[ends_a == 1], group[ends_b == 1]
    until_a = np.cumsum(np.bincount(group_a)) if len(group_a) else np.zeros(0, np.int64)
    before_b = offsets(np.bincount(group_b)) if len(group_b) else np.zeros(1, np.int64)
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    n_a, n_b = len(known.a_bytes), len(known.b_bytes)
    order[np.arange(len(ids[0])) + before_b[group_a]] = ids[0] + last_a * n_a
    order[np.arange(len(ids[1])) + until_a[group_b]] = ids[1] + last_b * n_b + 2 * n_a
    written = known.written.take(pa.array(order))
    cuts = offsets(pc.binary_length(written).to_numpy(zero_copy_only=False))[offsets(counts[0] + counts[1])]
    listed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(joined(written).tobytes())])
    return Aligned(*counts, groups, links, same, ids[0][a_at] * n_b + ids[1][b_at], listed)


def pieces_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut texts at spaces between two other characters: pieces per text, their numbers, and the distinct pieces.

    Null and empty texts have no pieces.
    """
    texts = texts.fill_null("")
    lists = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    distinct, numbers = words.dictionary.to_pylist(), words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # White space beside the cut belongs to the token at the cut.
    odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in distinct], bool)
    if not odd[numbers].any():
        return counts, numbers, distinct
    owner = np.repeat(np.arange(len(texts)), counts)
    again = np.unique(owner[odd[numbers]])
    place, lists = {w: i for i, w in enumerate(distinct)}, np.split(numbers, np.cumsum(counts)[:-1])
    for i in again:
        text = texts[int(i)].as_py()
        lists[i] = np.array([place.setdefault(w, len(place)) for w in SAFE_SPACE.split(text)] if text else [], np.int64)
    return np.array([len(x) for x in lists]), np.concatenate(lists), list(place)


def bitmaps(pairs: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Bit planes of how often each pair is linked in each document.

    Returns the distinct pairs, their documents and links, and for each plane
    the pairs' heads and the words of 64 documents; a head says which of the
    64 words of a pair are there, the others being zero.
    """
    distinct = np.sort(pairs)
    distinct = distinct[run_starts(distinct)]
    keys = np.sort(np.searchsorted(distinct, pairs) * BLOCK_DOCS + slots)
    starts = run_starts(keys)
    times, keys = np.diff(np.append(starts, len(keys))), keys[starts]
    planes = []
    for k in range(int(times.max(initial=0)).bit_length()):
        own = keys[(times >> k) & 1 == 1]
        word, bit = own >> 6, np.uint64(1) << (own & 63).astype(np.uint64)
        first = run_starts(word)
        words = np.bitwise_or.reduceat(bit, first) if len(first) else bit
        heads = np.zeros(len(distinct), np.uint64)
        np.bitwise_or.at(heads, word[first] >> 6, np.uint64(1) << (word[first] & 63).astype(np.uint64))
        planes.append((heads, words))
    docs, links = popcounts(len(distinct), planes)
    return distinct, docs, links, planes


def word_places(heads: np.ndarray) -> np.ndarray:
    """Pair number * 64 + place of every word that the heads announce."""
    return np.flatnonzero(np.unpackbits(heads.view(np.uint8), bitorder="little"))


def popcounts(n: int, planes: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Documents of each pair, from the union of its planes, and its links, from the planes' weights."""
    places = [word_places(heads) for heads, _ in planes]
    links = np.zeros(n, np.int64)
    for k, (at, (_, words)) in enumerate(zip(places, planes)):
        links += np.bincount(at >> 6, np.bitwise_count(words), n).astype(np.int64) << k
    if not planes:
        return links, links
    at = np.concatenate(places)
    order = np.argsort(at, kind="stable")
    at, words = at[order], np.concatenate([words for _, words in planes])[order]
    first = run_starts(at)
    return np.bincount(at[first] >> 6, np.bitwise_count(np.bitwise_or.reduceat(words, first)), n).astype(np.int64), links


def index_block(ids: pa.Array, texts: pa.Array, known: Vocabularies, block: int) -> pa.RecordBatch:
    """One row of the index: the documents' own figures, the pairs, and their bitmaps."""
    counts, numbers, distinct = pieces_of(texts)
    found = align(distinct, known)
    doc = np.repeat(np.arange(len(texts)), counts)
    spelled = np.bincount(doc, ~found.same[numbers], len(texts)) == 0
    doc, numbers = doc[spelled[doc]], numbers[spelled[doc]]
    sums = [np.bincount(doc, x[numbers], len(texts)).astype(np.int64) for x in found[:4]]
    kept = np.bincount(doc, minlength=len(texts))
    digests, ends = [], offsets(kept)
    size = offsets(pc.binary_length(found.groups).to_numpy(zero_copy_only=False))
    data, starts, stops = memoryview(joined(found.groups)), size[numbers].tolist(), size[numbers + 1].tolist()
    for a, b in zip(ends, ends[1:]):
        listed = b"".join([data[i:j] for i, j in zip(starts[a:b], stops[a:b])])
        digests.append(hashlib.sha256(listed[:-1]).hexdigest() if b > a else "")
    lengths = found.n_links[numbers]
    pairs = found.pairs[spread((np.cumsum(found.n_links) - found.n_links)[numbers], lengths)]
    distinct_pairs, docs, links, planes = bitmaps(pairs, np.repeat(doc, lengths))
    n_b = len(known.b_bytes)
    listed = pa.StructArray.from_arrays([pa.array(distinct_pairs // n_b, pa.int32()), pa.array(distinct_pairs % n_b, pa.int32()), pa.array(docs, pa.int32()), pa.array(links)],
                                        ["a_id", "b_id", "n_docs", "n_links"])
    maps = pa.array([{"heads": h.tobytes(), "words": w.tobytes()} for h, w in planes], pa.struct([("heads", pa.binary()), ("words", pa.binary())]))
    columns = [ids, *map(pa.array, sums), pa.array(digests, pa.string()), listed, maps]
    return pa.record_batch([pa.array([block]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns)],
                           ["block", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "planes"])


def link_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of ``docs``, one row per block of documents.

    ``folder`` holds the tokenizers' files.  Null and empty texts, and those
    that one of the tokenizers doesn't spell as they are, have no tokens.
    """
    def run(batches):
        known, block = vocabularies(folder), TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = offsets(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                stop = min(start + BLOCK_DOCS, max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_BYTES))))
                part = batch.slice(start, stop - start)
                yield index_block(part.column(0), part.column(1), known, block)
                start, block = start + part.num_rows, block + 1

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    return stored(rows.mapInArrow(run, INDEX.format(id=rows.schema[0].dataType.simpleString())), "token_links")


def pair_counts(index: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``n_docs``, ``n_links`` of every pair of linked tokens, and ``best``.

    Blocks hold different documents, so a pair's counts are the sums of its
    bitmaps' counts.  ``best`` marks the B tokens that the most documents link with the A token, ties included.
    """
    counts = (index.select(F.inline("pairs")).groupBy("a_id", "b_id")
              .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")))
    # An A token has at most as many pairs as B has tokens.
    most = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts.select("*", (F.col("n_docs") == most).alias("best"))


def document_links(index: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its tokens, groups and links, and what the corpus says about the links.

    ``n_best`` counts the links that are ``best``, ``count_sum`` adds up the
    ``n_docs`` of all links.  ``groups_sha256`` digests the groups of tokens between common ends,
    and is empty without tokens.
    """
    own = index.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.a_id", "pair.b_id")
    scored = own.join(counts.select("a_id", "b_id", "n_docs", "best"), ["a_id", "b_id"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "n_docs", "best")).alias("scores"))
    rows = index.drop("pairs").join(scored, "block", "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n = len(row["doc_ids"].values)
                best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
                if row["scores"].is_valid:
                    place, docs, is_best = (x.to_numpy(zero_copy_only=False) for x in row["scores"].values.flatten())
                    docs_of, best_of = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
                    docs_of[place], best_of[place] = docs, is_best
                    for k, plane in enumerate(row["planes"].as_py()):
                        words = np.frombuffer(plane["words"], np.uint64)
                        at = word_places(np.frombuffer(plane["heads"], np.uint64))
                        for first in range(0, len(words), 1 << 18):
                            bits = np.flatnonzero(np.unpackbits(words[first:first + (1 << 18)].view(np.uint8), bitorder="little"))
                            word = at[first + (bits >> 6)]
                            doc = (word & 63) * 64 + (bits & 63)
                            np.add.at(total, doc, docs_of[word >> 6] << k)
                            np.add.at(best, doc, best_of[word >> 6] << k)
                yield pa.record_batch([row["doc_ids"].values, *(row[c].values for c in numbers), pa.array(best), pa.array(total), row["groups_sha256"].values],
                                      [id_col, *numbers, "n_best", "count_sum", "groups_sha256"])

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
