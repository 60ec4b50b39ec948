"""The columns that the text jobs and the pipeline's last stage derive, on small tables written for the test."""

import base64
import hashlib
import math
import os
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tickweave.llm import jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE = "This made-up line is long enough to be shared by documents"
TEXTS = {1: None, 2: "", 3: "naïve 東京 🙂", 4: "word " * 1024, 5: "a b " * 700, 6: "Hello there.",
         **{i: f"  {LINE.upper()}\t\nown {i}" for i in range(10, 15)}}


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def folder(documents, tmp_path):
    documents(list(TEXTS.items())).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_token_ids_and_decoded_bytes_by_digest(spark, folder):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(jobs.vocabulary(jobs.RANKS), "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: library.encode_ordinary(t or "") for i, t in TEXTS.items()}
    packed = {i: struct.pack(f"<{len(ids)}I", *ids) for i, ids in want.items()}
    got = {tuple(r) for r in jobs.encode_documents(spark, folder).collect()}
    assert got == {(i, len(want[i]), sha(packed[i]), sha((t or "").encode())) for i, t in TEXTS.items()}
    stage = corpus_pipeline.encode(spark, spark.read.parquet(os.path.join(folder, "documents.parquet")), folder)
    assert {(r["doc_id"], r["n_tokens"], bytes(r["ids"])) for r in stage.collect()} == {
        (i, len(want[i]), packed[i]) for i in TEXTS}


def test_counts_and_the_limit(spark, folder):
    library = Tokenizer.from_file(jobs.vocabulary(jobs.DEFINITION))
    library.no_truncation()
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS.items()}
    got = {tuple(r) for r in jobs.count_tokens(spark, folder).collect()}
    assert got == {(i, len((t or "").encode()), want[i], want[i] > 1024) for i, t in TEXTS.items()}
    assert {x[3] for x in got} == {True, False}


def test_shared_lines_stay_in_the_last_document(spark, folder):
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.deduplicate_lines(spark, folder).collect()}
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = lines[1:] if 10 <= i < 14 else lines
        assert got[i] == (len(lines), len(lines) - len(kept), sha("\n".join(kept).encode()))
    stage = corpus_pipeline.drop_shared_lines(spark, spark.read.parquet(os.path.join(folder, "documents.parquet")), folder)
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in stage.collect()}
    assert kept[1] == (None, None) and kept[2] == ("", 0) and kept[10] == ("own 10", 6) and kept[14][0] == TEXTS[14]


def test_products_of_scaled_vectors(spark, tmp_path):
    vectors = {0: [0.5, -0.001], 1: [0.25, 1.0], 2: [0.25, 1.0], 3: [-1.0, 0.0], 4: [math.nan, 1.0], 5: None, 6: [None, 1.0],
               50: [math.inf, 0.0], 100: [0.0, 0.0]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(x * 256) for x in v] for i, v in vectors.items() if i in (0, 1, 2, 3, 100)}
    want = set()
    for q in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in jobs.nearest_embeddings(spark, str(tmp_path)).collect()} == want
