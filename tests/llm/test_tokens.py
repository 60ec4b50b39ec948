"""Encoding and counting against the tokenizer libraries."""

import base64
import json
import os
import random
import weakref

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickweave.llm import bpe, token_counts
from tickweave.llm.texts import Memo

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
DEFINITION = os.path.join(FOLDER, "byte_bpe_50k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up to hold what tokenizers treat specially.
TEXTS = ["", " ", "a", "  two  spaces \n\n tabs\t\t end  ", "it's they're 'sad I'LL", "naïve façade Straße 東京都 🙂🙂 ́",
         "x1y2 3.14 1,000,000 _a_b", "a b   c\x1cd\x85e \x00 f", "<|endoftext|> x<|endoftext|>y", "z" * 3000,
         "ab" * 700 + " " * 50 + "é" * 400, "\r\n\r\n  \r\n", "aaaa bbbb" * 300]


def made_up_texts(n):
    draw = random.Random(3)
    pieces = ["the", "ing", "tion", " ", "  ", "\n", "é", "ß", "12", "!", "??", "'s", "'", "-", "Th", "qu", "漢", " ", "x"]
    return ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_gives_the_ids_of_the_library_and_the_text_back(encoding):
    encoder = bpe.load(open(RANKS, "rb").read())
    for text in TEXTS + made_up_texts(1500):
        ids = encoder.encode(text)
        assert list(memoryview(ids).cast("I")) == encoding.encode_ordinary(text), text
        assert encoder.decode(ids) == text.encode()


def test_encoding_goes_back_where_the_longest_match_is_wrong():
    # abc is no result of merging "abcd": bc merges first, then bcd.
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 256, b"ab": 257, b"bcd": 258, b"abc": 259}
    assert bpe.ByteBPE(ranks).encode_piece(b"abcd") == [97, 258]


def test_new_words_of_many_texts_are_merged_together(encoding, monkeypatch):
    encoder = bpe.ByteBPE(encoding._mergeable_ranks)
    one_by_one = []
    monkeypatch.setattr(encoder, "encode_piece", lambda data: one_by_one.append(data) or [])
    texts = made_up_texts(1500) + ["x\x1cy \x1f z\u3000w\xa0v", "東京都に住んでいます"]
    assert [list(memoryview(x).cast("I")) for x in encoder.encode_all(texts)] == encoding.encode_ordinary_batch(texts)
    assert all(len(x) > bpe.LONG_BYTES for x in one_by_one)


@pytest.mark.parametrize("chars", [4, 40, 1000])
def test_ids_do_not_depend_on_how_texts_are_grouped(encoding, monkeypatch, chars):
    monkeypatch.setattr(bpe, "GROUP_CHARS", chars)
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 200)
    texts = TEXTS + made_up_texts(100)
    ids = bpe.ByteBPE(encoding._mergeable_ranks).encode_all(texts)
    assert [list(memoryview(x).cast("I")) for x in ids] == encoding.encode_ordinary_batch(texts)


def test_null_text_has_no_ids(spark, documents):
    ranks = bpe.rank_file(spark, RANKS)
    rows = documents([(1, None), (None, "a"), (1, "")]).select(bpe.encode(F.col("text"), ranks).alias("ids"))
    assert sorted(len(r["ids"]) for r in rows.collect()) == [0, 0, 4]
    assert documents([]).select(bpe.encode(F.col("text"), ranks)).count() == 0


def test_long_texts_without_white_space_leave_nothing_behind():
    encoder, counter = bpe.ByteBPE({bytes([i]): i for i in range(256)}), token_counts.load(open(DEFINITION, "rb").read())
    before = len(counter.known)
    for i in range(20):
        text = f"{'ab' * 2000}{i}"
        assert len(encoder.encode(text)) == 4 * len(text)
        assert counter.count(text) == counter.count(text)
    assert max(map(len, encoder.units), default=0) <= Memo.LONGEST >= max(map(len, encoder.pieces), default=0)
    assert len(counter.known) == before


def test_memos_of_a_process_share_their_room(monkeypatch):
    monkeypatch.setattr(Memo, "ROOM", 10)
    monkeypatch.setattr(Memo, "held", 0)
    monkeypatch.setattr(Memo, "everywhere", weakref.WeakSet())
    earlier, later = Memo(str), Memo(lambda x: x * 2)
    for i in range(10):
        assert earlier[i] == str(i)
    for i in range(100):
        assert later[i] == i * 2
        assert len(earlier) + len(later) <= 10
    assert not earlier


@pytest.mark.parametrize("chunk, overlap", [(1 << 20, 256), (64, 8), (200, 16), (5, 2)])
def test_counts_equal_those_of_the_library_whatever_the_chunk(chunk, overlap):
    counter = token_counts.load(open(DEFINITION, "rb").read())
    library = Tokenizer.from_file(DEFINITION)
    for text in TEXTS + made_up_texts(150) + [" ".join(made_up_texts(40))]:
        assert counter.count(text, chunk, overlap) == len(library.encode(text, add_special_tokens=False)), text[:80]


def test_counts_ignore_truncation_and_padding_of_the_file(spark, documents, tmp_path):
    definition = json.load(open(DEFINITION))
    definition["truncation"] = {"direction": "Right", "max_length": 2, "strategy": "LongestFirst", "stride": 0}
    path = tmp_path / "own.json"
    path.write_text(json.dumps(definition))
    count = token_counts.token_count(F.col("text"), token_counts.definition_file(spark, str(path)))
    rows = documents([(1, "a b c d"), (2, None), (2, "")]).select(count.alias("n")).collect()
    assert [r["n"] for r in rows] == [4, 0, 0]
