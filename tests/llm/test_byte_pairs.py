"""Encoding against the tokenizer library's own encoder, on made-up texts."""

import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import tiktoken

from ridelake.llm import byte_pairs
from ridelake.llm.byte_pairs import SPLIT_PATTERN, Merges, encode

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_same_ids_as_the_library_and_an_exact_round_trip(spark):
    pick = random.Random(2)
    texts = [None, "", " ", "\n\n  x", "a" * 3000, "<|endoftext|> it's 12345", "é" * 70 + "😀👍🏽  ", "\x00\x1c\t."]
    texts += ["".join(pick.choice(["th", "e", " ", "ing", "Ä", "ß", "7", "!!", "\n", "漢字", " the", "aaa"]) for _ in range(pick.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Tokens string")
    own = {b64decode(a): int(b) for a, b in map(bytes.split, RANKS.open("rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own, special_tokens={})
    for r in encode(docs, str(RANKS)).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.tokens, r.n_tokens, r.decoded) == (" ".join(map(str, ids)), len(ids), texts[r.doc_id] or "")
    assert encode(docs.limit(0), str(RANKS)).count() == 0


def test_a_merge_that_makes_an_earlier_one_possible_gives_way_to_it():
    tokens = [bytes([i]) for i in range(256)] + [b"abc", b"ab", b"bb"]
    ranks = b"\n".join(b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    library = tiktoken.Encoding("own", pat_str=".+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for text in ("abcabbb", "bbbbb", "ababcc"):
        assert Merges(ranks).replay([text.encode()]) == [library.encode_ordinary(text)]


def test_a_piece_that_is_a_token_needs_no_merges():
    tokens = [bytes([i]) for i in range(256)] + [b"bc", b"ab", b"cd", b"abcd"]
    ranks = {t: i for i, t in enumerate(tokens)}
    merges = Merges(b"\n".join(b64encode(t) + b" %d" % i for t, i in ranks.items()))
    library = tiktoken.Encoding("own", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    for text in ("abcd", "abcda", "cd"):
        assert merges.encoded([text])[text][0] == " ".join(map(str, library.encode_ordinary(text)))


def test_texts_of_several_runs_and_a_full_memory(spark, monkeypatch):
    """A text longer than a run, and more pieces than are remembered."""
    monkeypatch.setattr(byte_pairs, "RUN_BYTES", 3000)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(900)}é" for _ in range(n)) for n in (5000, 3, 400, 0, 700)]
    rows = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1), str(RANKS)).collect()
    own = {b64decode(a): int(b) for a, b in map(bytes.split, RANKS.open("rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own, special_tokens={})
    assert [(r.tokens, r.decoded) for r in sorted(rows, key=lambda r: r.doc_id)] == [(" ".join(map(str, library.encode_ordinary(t))), t) for t in texts]
