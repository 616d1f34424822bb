"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from busgrid.llm.bpe import RANKS_FILE, SPLIT_PATTERN, TreeEncoder, read_ranks, token_digests
from tests.llm.rows import awkward, collected, documents


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_single_pieces_of_any_length(ranks, library):
    rnd, encoder = random.Random(3), TreeEncoder(ranks)
    for alphabet in ("a", "ab", "aeinrst", "é字ñ", "0123456789", "-=*"):
        for length in (1, 31, 33, 500, 4000):
            piece = "".join(rnd.choices(alphabet, k=length))
            assert encoder.encode(piece.encode()) == library.encode_ordinary(piece)


def test_documents(spark, library):
    rows = [*awkward(), (30, "a" * 20_000), (31, " \n\n  x  y 'll we'LL <|endoftext|> 字😀"), (32, "\x00\x1c\x85")]

    def expected(doc_id, text):
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert collected(token_digests(documents(spark, rows))) == sorted((expected(*r[:2]) for r in rows), key=repr)


def test_empty_table(spark):
    assert token_digests(documents(spark, [])).collect() == []
