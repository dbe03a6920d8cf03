"""Round trips of token files, and files as other programs see them."""

import glob
import os
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tablestakes.llm import token_files
from tablestakes.llm.token_files import TokenFile, read_tokens, with_starts, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["over", "under", "Ünder", "42", "it's", "\n\n", "  ", "日本", "<|endoftext|>", "🂡"]  # made up for the test
    made = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(300)]
    return [None, "", *made, made[5], "word " * 30_000]


def ids_of(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_encoder_equals_the_library():
    """Every pair of ASCII characters among words, and mixtures of marks and spaces."""
    encode = token_files.Encoder(open(TOKENIZER, encoding="utf-8").read(), room=500)
    rng = random.Random(9)
    every = [chr(c) for c in range(128)]
    texts = ["".join(f"ab{a}{b}c1" for b in every) for a in every]
    texts += ["".join(rng.choices(["a", "B7", " ", "  ", "\n", "\t ", "'s", "'re", "-", "é", "日", "\x1c", "\x85", "<|endoftext|>"], k=60)) for _ in range(400)]
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in texts] == [ids[:-1] for ids in ids_of(texts)]


def test_frequent_words_are_encoded_once():
    encode, seen = token_files.Encoder(open(TOKENIZER, encoding="utf-8").read(), room=20), []
    model = encode.known.model

    class Noted:
        def tokenize(self, letters):
            seen.append(letters)
            return model.tokenize(letters)

    encode.known.model = Noted()
    for a in "abcdefgh":
        for b in "abcdefgh":
            encode(f"often {a}{b}")
            assert len(encode.known) + len(encode.known.older) <= 24
    assert seen.count("often") == 1 and len(seen) == 65


def test_round_trip(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PIECE", 1000)
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    docs = spark.createDataFrame([(i * 3, texts[i], "x") for i in order], "doc_id long, text string, id string").repartition(7)
    path = str(tmp_path / "tokens")
    write_tokens(docs, TOKENIZER, path, file_bytes=2000)
    got = with_starts(read_tokens(spark, path)).orderBy("start").collect()
    want = ids_of(texts)
    assert [r.id for r in got] == [3 * i for i in range(len(texts))]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in got] == want
    assert [r.n_tokens for r in got] == list(map(len, want))
    assert [r.start for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]
    some = read_tokens(spark, path, only=[9, 12, 7]).collect()
    assert {r.id: np.frombuffer(r.tokens, "<u4").tolist() for r in some} == {9: want[3], 12: want[4]}


def test_file_is_plain_zstandard_and_damage_is_found(spark, texts, tmp_path):
    docs = spark.createDataFrame(list(enumerate(texts[:40])), "doc_id int, text string").coalesce(1)
    path = str(tmp_path / "tokens")
    write_tokens(docs, TOKENIZER, path)
    want, got = ids_of(texts[:40]), {}
    for name in glob.glob(f"{path}/part-*"):
        data = open(name, "rb").read()
        file = TokenFile(data)
        whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        assert whole == b"".join(file[i] for i in range(len(file.ids)))
        got |= {i.as_py(): np.frombuffer(file[k], "<u4").tolist() for k, i in enumerate(file.ids)}
        # Damage to one text leaves the others readable.
        last = len(file.ids) - 1
        at = int(file.starts[last + 1]) - 5
        broken = TokenFile(data[:at] + bytes([data[at] ^ 255]) + data[at + 1 :])
        assert all(broken[i] == file[i] for i in range(last))
        with pytest.raises((ValueError, zstandard.ZstdError)):
            broken[last]
        with pytest.raises(ValueError):
            TokenFile(data[:-1])
    assert got == dict(enumerate(want))


def test_odd_rows(spark, tmp_path):
    rows = [(None, "a"), ("k", "b"), ("k", "b"), ("k", None), (None, None)]
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id string, text string"), TOKENIZER, path, end=None)
    got = with_starts(read_tokens(spark, path, "string")).orderBy("start").collect()
    assert [r.id for r in sorted(got, key=lambda r: (r.start, r.n_tokens))][:2] == [None, None]
    assert sorted(r.n_tokens for r in got) == [0, 0, 1, 1, 1] and sum(r.id == "k" for r in got) == 3
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []
