"""Held-out accuracy on invented languages, and texts without a language."""

import random

from tablestakes.llm import language


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    syllables = {"aa": "ka to mi ré su".split(), "bb": "sch ung ver ich ent".split(), "cc": "ción ado que ll ñe".split()}  # made up for the test
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, rng.randint(8, 300)), lang) for i, lang in enumerate(list(syllables) * 60)]
    train = spark.createDataFrame([*rows[:90], (900, "zz", None), (901, None, "aa")], "doc_id long, text string, lang string")
    known = language.learn_dictionaries(train)
    assert set(known) == set(syllables) and all(len(v) <= language.DICTIONARY_BYTES for v in known.values())
    odd = [(-1, None, "x"), (-2, "", "x"), (-3, "12 !? \n", "x"), (None, rows[90][1], "x"), (-4, text("bb", 50_000), "x")]
    test = spark.createDataFrame(rows[90:] + odd, "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in language.identify(test, known).collect()}
    right = sum(found[i].lang_pred == lang for i, _, lang in rows[90:])
    assert right >= 0.97 * 90
    assert [found[i].lang_pred for i in (-1, -2, -3, None, -4)] == ["und"] * 3 + [rows[90][2], "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.learn_dictionaries(docs) == {}
    assert language.identify(docs, {}).collect() == []
    one = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert one.transform(language.identify, {}).first().lang_pred == "und"
