"""Every stage of the corpus pipeline on odd rows; all texts are made up for the tests."""

import random

import pytest

from forumlens.llm import licences, stages

#: Columns named like those that operators add.
CLASH = "doc_id long, text string, source string, n_chars long, toxicity double, block int, n_words int, kept boolean, size string"


def text(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmno", k=draw.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "Which fruit did the made up gardener never want to plant? The green apricot.")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s" if i else None, len(t or ""), 0.25, 3, 7, None, "own") for i, t in texts], CLASH)


ODD = [(100, None), (101, ""), (102, " \n"), (103, "short"), (None, text(900)), (104, text(901, 20_000))]


def run(spark, stage, texts, folder):
    docs = documents(spark, texts)
    kept = stage(spark, docs, folder)
    assert kept.columns[:len(docs.columns)] == docs.columns
    rows = kept.collect()
    assert all((r.toxicity, r.block, r.n_words, r["size"]) == (0.25, 3, 7, "own") or stage is stages.mix for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_toxic_documents_go(spark, folder):
    texts = [(k, text(k) + (" nastyword again" if k % 2 else "")) for k in range(60)]
    kept = run(spark, stages.drop_toxic, [*texts, *ODD], folder)
    assert {k for k in kept if k is not None and k < 60} == set(range(0, 60, 2)) and {i for i, _ in ODD} <= set(kept)


def test_one_of_near_copies_stays(spark, folder):
    kept = run(spark, stages.drop_near_duplicates, [(1, text(1)), (2, text(1) + " more"), (2, text(1) + " more"), (3, text(3)), (3, text(3)), *ODD], folder)
    assert set(kept) == {1, 3, *(i for i, _ in ODD)}


def test_repeated_passages_are_cut(spark, folder):
    kept = run(spark, stages.cut_repeated_passages, [(1, text(1) + " own words"), (2, text(1)), (3, text(3)), *ODD], folder)
    assert kept[1] == "own words" and 2 not in kept and kept[3] == text(3) and {i for i, _ in ODD} <= set(kept)


def test_documents_with_test_items_go(spark, folder):
    leak = f"{text(1)} which fruit did the made up gardener never want to plant? the green apricot. {text(2)}"
    assert set(run(spark, stages.drop_benchmark_leaks, [(1, leak), (2, text(2)), *ODD], folder)) == {2, *(i for i, _ in ODD)}


def test_the_mix_keeps_whole_words(spark, folder):
    mixed = run(spark, stages.mix, [(1, text(1)), (2, text(2)), *ODD], folder)
    assert set(mixed) <= {1, 2, 103, 104, None} and 104 in mixed


@pytest.mark.parametrize("stage", [stages.drop_toxic, stages.drop_near_duplicates, stages.cut_repeated_passages, stages.drop_benchmark_leaks, stages.mix], ids=lambda s: s.__name__)
def test_empty_tables(spark, folder, stage):
    assert run(spark, stage, [], folder) == {}


def test_no_licence_notices_in_an_empty_table(spark):
    docs = documents(spark, [])
    assert licences.find_notices(docs, licences.train(docs)).count() == 0
