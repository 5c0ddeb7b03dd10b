"""Find secrets in texts: known shapes, and random strings by their token efficiency.

A BPE vocabulary packs words and names into few tokens.  Random strings have
no frequent parts, so they need a token for every two characters or less.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE = 8
KINDS = ("assign", "access", "hex", "random")

# Strings without white space that may be keys.  A token of a random string holds
# 7 to 8 bits in any alphabet, so a key of about 60 bits has at least 8 tokens.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
LEAST_TOKENS = 8
CHARS_PER_TOKEN = 2.0
# Vocabularies hold most numbers of two or three digits.  Fewer than 18 digits have
# less than 60 bits: card, account and phone numbers.
DIGITS_PER_TOKEN = 3.0
LEAST_DIGITS = 18
# Digests of the usual hash functions and UUIDs are random but no secrets.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
PART = re.compile(r"[A-Za-z0-9]+")

TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = "array<struct<kind:string,start:int,end:int>>"


def load_ranks(data: bytes):
    """A tiktoken encoding from the content of a rank file."""
    import tiktoken

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(text: str, encoding) -> bool:
    """True for a string that is no digest and needs many tokens for its length.

    Parts between signs that are a single token are words or numbers of an
    identifier, path or date, and do not count.
    """
    length = tokens = 0
    for part in PART.findall(text):
        n = len(encoding.encode_ordinary(part))
        if n > 1:
            length += len(part)
            tokens += n
    if text.isdecimal():
        random = length >= LEAST_DIGITS and length < DIGITS_PER_TOKEN * tokens
    else:
        random = tokens >= LEAST_TOKENS and length < CHARS_PER_TOKEN * tokens
    return random and not DIGEST.fullmatch(text)


def find_secrets(text: str, encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; ends are exclusive.

    ``assign`` is a value given to a name such as *password*, ``access`` an
    access key id and ``hex`` a long hexadecimal run.  These may overlap.
    ``random`` strings are told by token efficiency and reported only where
    no other kind was found.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    at = covered = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        if covered <= m.start() and looks_random(m.group(), encoding):
            found.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def scan(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``spans`` of all secrets in the whole text of every row.

    Positions count code points.  Null and empty texts have no spans.  Other
    columns are ignored.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoding = load_ranks(shared.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "", encoding)]
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], [id_col, "spans"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans {SPANS}")
