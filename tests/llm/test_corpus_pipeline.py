"""The stages of the pipeline on small tables made up for the test, against plain Python."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, gone string, repeated_lines string, row int"


def _text(choose: random.Random, n_words: int) -> str:
    return " ".join("".join(choose.choices("abcdefghij", k=choose.randint(3, 8))) for _ in range(n_words))


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def _table(spark, texts: list) -> tuple:
    """A table of (doc_id, text) with further columns whose names the stages could use themselves, and its rows."""
    rows = [(i, text, len(text or ""), f"gone {n}", f"repeated {n}", n) for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), rows


def _kept(result) -> list:
    assert ", ".join(f"{name} {kind}" for name, kind in result.dtypes).replace("bigint", "long") == SCHEMA
    return sorted(result.collect(), key=lambda row: row.row)


def test_bad_rows_go_even_if_good_ones_share_their_id(spark, stages):
    choose = random.Random(1)
    good = [(i, _text(choose, 120)) for i in range(40)]
    bad = [(None, None), (1, ""), (2, "too short"), (3, "#$% " * 100), (None, "same words " * 60)]
    docs, rows = _table(spark, [*good, *bad, (None, _text(choose, 120))])
    assert _kept(stages["quality rules"](spark, docs, "")) == [*rows[:40], rows[-1]]


def test_repeated_lines_go(spark, stages):
    choose = random.Random(2)
    line = _text(choose, 12)
    texts = [(1, f"{line}\nfirst words"), (2, f"{line}\nsecond words"), (3, line), (4, None), (5, "")]
    docs, rows = _table(spark, texts)
    second = (2, "second words", len("second words"), *rows[1][3:])
    assert _kept(stages["line dedup"](spark, docs, "")) == [rows[0], second, rows[3], rows[4]]


def test_one_of_each_group_stays(spark, stages):
    choose = random.Random(3)
    base = [_text(choose, 100).split() for _ in range(6)]
    texts = [(i % 3, " ".join(words)) for i, words in enumerate(base)]
    texts += [(7, " ".join([*words[:-1], "changed"])) for words in base[:3]] + [texts[5]] * 3 + [(8, None), (8, "")]

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    docs, rows = _table(spark, texts)
    kept = _kept(stages["n-gram Jaccard join"](spark, docs, ""))
    sets = [shingles(row.text) for row in kept]
    assert len(kept) == 6 + 2 and set(map(tuple, kept)) <= set(rows)
    assert all(len(a & b) < 0.8 * len(a | b) for i, a in enumerate(sets) for b in sets[:i] if a | b)


def test_benchmark_passages_go(spark, stages, tmp_path):
    choose = random.Random(4)
    item, short = _text(choose, 25), "a short item"
    spark.createDataFrame([(1, item), (2, short), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    other = _text(choose, 40)
    inside = f"{other} {' '.join(item.split()[3:13])} {other}"
    docs, rows = _table(spark, [(1, other), (1, inside), (None, f"x {short} y"), (None, None), (2, " ".join(item.split()[:9]))])
    assert _kept(stages["benchmark decontamination"](spark, docs, str(tmp_path))) == [rows[0], rows[3], rows[4]]


def test_empty_tables(spark, stages, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, _ = _table(spark, [])
    for stage in stages.values():
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_all_stages_in_a_row(spark, tmp_path):
    choose = random.Random(5)
    texts = [_text(choose, 200) for _ in range(30)]
    docs, _ = _table(spark, list(enumerate([*texts, texts[0], None])))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[4][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(range(30)) - {4}
