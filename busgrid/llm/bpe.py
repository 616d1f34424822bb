"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring stretches combine like the elements of a monoid: a
stretch is halved until it is short, the halves are encoded, and neighbours are
joined on the way up. Only tokens near the seam can change in a join. A sequence
of tokens is the encoding of its bytes exactly if each pair of neighbours encodes
to itself, so a window around the seam is re-encoded and grown until its outer
tokens agree with their neighbours; everything beyond is then final. The cost of
a very long stretch without a split point stays near linear, and decoding is the
concatenation of the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import map_rows, table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split a text before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 32
CACHED_PIECES = 100_000
#: Texts are handed to the encoder and decoder in batches of about this size.
BATCH_BYTES = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeEncoder:
    """Encodes single pieces of text, given as bytes, to lists of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.agree = lru_cache(50_000)(self._agree)

    def encode(self, piece: bytes) -> list[int]:
        rank = self.ranks.get(piece)
        if rank is not None:
            return [rank]
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        middle = len(piece) // 2
        return self.join(self.encode(piece[:middle]), self.encode(piece[middle:]))

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, the leftmost first, until none is left."""
        ranks = self.ranks
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], sys.maxsize) for i in range(len(piece) - 1)]
        while pairs:
            best = min(pairs)
            if best == sys.maxsize:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], sys.maxsize)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], sys.maxsize)
        return [ranks[part] for part in parts]

    def _agree(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what their joint bytes encode to."""
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` followed by those of ``right``."""
        if not left or not right or self.agree(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            start = len(left) - before
            seam = self.merge(b"".join(map(self.tokens.__getitem__, left[start:] + right[:after])))
            left_final = start == 0 or self.agree(left[start - 1], seam[0])
            right_final = after == len(right) or self.agree(seam[-1], right[after])
            if left_final and right_final:
                return left[:start] + seam + right[after:]
            if not left_final:
                before = min(len(left), 2 * before)
            if not right_final:
                after = min(len(right), 2 * after)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class PackedPieces(dict):
    """Packed ids by piece of text; forgets all pieces when it holds too many."""

    def __init__(self, encoder: TreeEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = packed(self.encoder.encode(piece.encode()))
        if len(piece) <= LEAF_BYTES:
            self[piece] = ids
        return ids


def encode_texts(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Encode each whole ``text``: ``doc_id`` and ``ids``, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Every row gives one row, repeated ones and
    null ids too, and rows keep their order. Of the other columns, those of type
    long that ``keys`` names stay. ``ranks`` is the vocabulary, a few
    hundred kilobytes, and reaches the executors as a broadcast variable.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def make():
        pieces = PackedPieces(TreeEncoder(shared.value))
        find = regex.compile(pattern).findall

        def encode(rows):
            ids = [b"".join(map(pieces.__getitem__, find(text))) if text else b"" for text in rows["text"]]
            return {**{key: rows[key] for key in keys}, "ids": ids}

        return encode

    schema = "".join(f"{key} long, " for key in keys) + "ids binary"
    return map_rows(documents.select(*keys, "text"), schema, make, BATCH_BYTES)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for; null ids decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def make():
        tokens = [token for token, _ in sorted(shared.value.items(), key=lambda x: x[1])]

        def decode(rows):
            decoded = []
            for ids in rows["ids"]:
                numbers = array("I", ids or b"")
                if sys.byteorder == "big":
                    numbers.byteswap()
                decoded.append(b"".join(map(tokens.__getitem__, numbers)))
            return {**rows, "decoded": decoded}

        return decode

    schema = "".join(f"{key} long, " for key in keys) + "ids binary, decoded binary"
    return map_rows(encoded.select(*keys, "ids"), schema, make, BATCH_BYTES)


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each text; return ``doc_id``, ``n_tokens`` and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return decode_ids(encode_texts(documents, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(table(spark, folder, "documents"))
