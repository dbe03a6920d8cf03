"""Operators applied to a folder of tables, and the whole pipeline, on made-up tables."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablestakes.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Varied invented texts; 200 is a copy of 20, 201 a near copy of 21, and 202 holds a benchmark item."""
    rng = random.Random(12)
    words = ["".join(rng.choices("aeiounrstlmd", k=rng.randint(2, 9))) for _ in range(3000)]
    sentence = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    texts = {i: " ".join(sentence(rng.randint(8, 20)) for _ in range(12)) for i in range(150)}
    junk = {i: " ".join(["# $ %"] * 20 + [sentence(2)]) for i in range(150, 200)}
    item = sentence(30)
    changed = texts[21].split(" ")
    changed[70] = "other"
    texts |= junk | {200: texts[20], 201: " ".join(changed), 202: f"{sentence(90)} {item} {sentence(80)}"}
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", f"src{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i not in junk), 0) for i in texts if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, set(junk)


def test_stored_tokens(spark, folder):
    path, texts, _ = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.stored_tokens(spark, path).collect())) == want


def test_benchmark_search(spark, folder):
    path, _, _ = folder
    found = queries.benchmark_search(spark, path)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = sorted(map(tuple, found.collect()))
    assert rows[0][:3] == (7, 1, 202) and [r[1] for r in rows] == list(range(1, 11))


def test_pipeline_stages(spark, folder):
    path, texts, junk = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, path)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns, name
        out.write.parquet(f"{path}/stage-{k}")
        docs = spark.read.parquet(f"{path}/stage-{k}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, cut, clean, mixed = kept
    assert not good & junk and len(good) >= 0.95 * (len(texts) - len(junk))
    assert good - single <= {200, 201} and 200 not in single
    assert cut >= single - {201}
    assert cut - clean == {202}
    assert mixed <= clean and len(mixed) > 0
