"""Token files against plain tokenization, on small texts made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartcast.llm import token_files
from cartcast.llm.textbytes import text_bytes
from cartcast.llm.tokens import PieceTokenizer

END = 2
TEXTS = [None, "", "a\n\n", "\n\nb", "Hello world, it's 12:30!", "x" * 50_000, "one  two  three 　", "one", "one", "Ünï çödé "]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no key", "x", 1), (6, "same key", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, begin int").repartition(4)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def path(request, docs, scratch_dir):
    where = os.path.join(scratch_dir, f"tokens-{request.param}")
    token_files.write_tokens(docs, "doc_id", "text", vocabulary("byte_bpe_50k.json"), END, where,
                             token_files.Layout(request.param, page_rows=2))
    return where


def test_files_hold_all_ids_in_key_order(spark, docs, path, plain):
    rows = token_files.read_tokens(spark, path).withColumn("crc", token_files.ids_crc32(F.col("ids"))).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.key for r in rows] == sorted([r.doc_id for r in docs.collect()], key=lambda k: (k is not None, k or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    want = sorted([*plain.encode(r.text or "", add_special_tokens=False).ids, END] for r in docs.collect())
    assert sorted(r.ids for r in rows) == want
    assert all(r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_spans_of_the_stream(spark, path):
    stream = [i for r in sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start) for i in r.ids]
    for first, last in [(0, 1), (3, 9), (5, len(stream) - 2), (len(stream) - 1, len(stream) + 5), (4, 4)]:
        found = sorted(token_files.read_span(spark, path, first, last).collect(), key=lambda r: r.start)
        assert [i for r in found for i in r.ids] == stream[first:last]
        assert not found or found[0].start == first


def test_encoding_and_pages_follow_the_layout(path):
    wanted = "RLE_DICTIONARY" if path.endswith("dictionary") else "DELTA_BINARY_PACKED"
    for file in glob.glob(f"{path}/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert wanted in columns["ids.list.element"].encodings
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())


def test_lengths_are_read_without_ids(spark, path):
    index = token_files.read_tokens(spark, path).select("key", "start", "n_tokens")
    assert "ids:array" not in index._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark, docs, scratch_dir):
    where = os.path.join(scratch_dir, "tokens-none")
    token_files.write_tokens(docs.where("false"), "doc_id", "text", vocabulary("byte_bpe_50k.json"), END, where)
    assert token_files.read_tokens(spark, where).count() == token_files.read_span(spark, where, 0, 9).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(2)
    signs = [*"abCD 's.,!\n\t é 　 ñ1239", "  ", "'re", "\r\n", "\x1c", "-"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    for some in (texts, ["a <|endoftext|> b", "c"]):
        ids, first = PieceTokenizer(vocabulary(name)).encode(*text_bytes(pa.array(some)))
        whole = Tokenizer.from_file(vocabulary(name)).encode_batch(some, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [e.ids for e in whole]


def test_new_words_reach_the_tokenizer_joined(plain):
    rng = random.Random(3)
    text = "a " + " ".join("".join(rng.choices("fghijé", k=9)) for _ in range(4000))
    tokenizer, given = PieceTokenizer(vocabulary("byte_bpe_50k.json")), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    tokenizer.tokenizer = Counting()
    ids, _ = tokenizer.encode(*text_bytes(pa.array([text])))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(given) < 40
