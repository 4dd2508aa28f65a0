"""Corpus operators on small tables with odd rows, against brute force or hand-computed results.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forumlens.llm import decontamination, fingerprints, licences, mixing, near_duplicates, page_text, repeats, toxicity, url_filter
from forumlens.llm.language_model import score_texts
from forumlens.llm.words import sorted_distinct

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """Documents with an extra column named like an operator's own."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 2}", i) for i, t in texts], "doc_id long, text string, source string, size long")


@pytest.fixture(scope="module")
def docs(spark):
    base = text(1, 120)
    words = base.split()
    texts = [(1, base), (2, base.upper()), (3, " ".join([*words[:60], "changed", *words[61:]])), (4, text(2, 90) + "\n" + " ".join(words[:50])),
             (5, None), (6, ""), (7, " \n\t"), (8, "one two"), (9, "one  two"), (10, text(3, 5000)), (11, "é ü"), (11, "é ü"), (None, text(4, 40))]
    return documents(spark, texts).cache()


def test_repeated_windows_match_brute_force(docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    seen = Counter(tuple(w[k:k + 20]) for _, w in rows for k in range(len(w) - 19))
    expected = []
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 19) if seen[tuple(w[k:k + 20])] > 1 for j in range(20)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    cut = repeats.remove_repeats(docs, length=20)
    assert set(docs.columns) <= set(cut.columns)
    got = [tuple(r) for r in cut.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in got) > 100


@pytest.mark.parametrize("values", [[], [7], [2**64 - 1, 0, 5, 0, 5, 5], [3] * 9])
def test_sorted_distinct_drops_repeats(values):
    assert sorted_distinct(np.array(values, np.uint64)).tolist() == sorted(set(values))


def test_near_duplicates_group_by_full_sets(docs):
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, length=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, None: None}
    assert found[8].n_shingles == 1 and found[5].n_shingles == 0 and found[1].n_shingles == 117
    assert found[None].kept and not found[3].kept


def test_rows_that_repeat_an_id_lend_no_likeness(spark):
    half, other = text(70, 60), text(71, 60)
    rows = [(1, half + " " + other), (2, half + " " + text(72, 4)), (2, other), (3, half + " " + text(73, 3)), (3, text(74, 200))]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), length=4)
    assert {(r.doc_id, r.component_id) for r in found.where("n_shingles < 65").collect()} >= {(2, 2), (3, 2)}
    assert [r.component_id for r in found.where("doc_id = 1").collect()] == [1]


def test_signatures_meet_if_they_agree_often_and_not_over_one_coordinate(spark):
    draw, n = random.Random(5), near_duplicates.COORDINATES
    base = [draw.randrange(2**31) for _ in range(n)]

    def sharing(agreeing: int) -> list[int]:
        same = set(draw.sample(range(n), agreeing))
        return [v if k in same else -1 - v for k, v in enumerate(base)]

    rows = [(a, base, sharing(a)) for a in [near_duplicates.AGREEING] * 50 + [1] * 50]
    met = spark.createDataFrame(rows, "agreeing int, one array<int>, other array<int>").select(
        "agreeing", F.arrays_overlap(near_duplicates._postings(F.col("one")), near_duplicates._postings(F.col("other"))).alias("met"))
    assert {tuple(r) for r in met.distinct().collect()} == {(near_duplicates.AGREEING, True), (1, False)}


def test_very_large_groups_are_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 10)
    words = text(80, 100).split()
    copies = [(i, " ".join([*words[:i], f"w{i}", *words[i + 1:]])) for i in range(1, 90)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame([*copies, (500, text(81, 100))], "doc_id long, text string"))
    assert {(r.component_id, r["count"]) for r in found.groupBy("component_id").count().collect()} == {(1, 89), (500, 1)}


def test_fingerprints_follow_the_next_document(docs):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0)))
    texts = [r.text or "" for r in rows]
    got = sorted(fingerprints.edited_texts(docs, block_bytes=5_000).collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0)))
    for own, after, r in zip(texts, [*texts[1:], texts[0]], got, strict=True):
        third = len(own) // 3
        assert r.edited_sha256 == hashlib.sha256((own[:len(own) - third] + after[:third]).encode()).hexdigest()
        assert r.n_chars == len(own) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_peeling_recovers_every_difference(spark):
    old, new = [text(k, 30) for k in range(300)], [text(k, 30) for k in range(40, 320)]
    row = fingerprints.compare_versions(spark.createDataFrame([("\n".join(old), "\n".join(new)), ("", None)], "old string, new string")).collect()
    assert row[1].likeness == 1.0 and not row[1].added
    own = [set(fingerprints.paragraph_digests(pa.array(["\n".join(t)])).values.tolist()) for t in (old, new)]
    assert {x % 2**64 for x in row[0].removed} == own[0] - own[1] and {x % 2**64 for x in row[0].added} == own[1] - own[0]


def test_language_model_is_a_distribution_and_beats_chance(docs):
    scored = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") != 3).collect()}
    assert scored[3].n_known == 120 and scored[5].n_tokens == 1 and scored[5].n_bytes == 0
    assert scored[3].score > 1.2 * scored[10].score / scored[10].n_bytes * scored[3].n_bytes and all(r.score < 0 for r in scored.values())


def test_mix_meets_targets(spark):
    docs = documents(spark, [*((i, text(i, 1 + i % 50)) for i in range(400)), (None, None)]).withColumn("lot", F.lit("own"))
    mix = mixing.mix_sources(docs)
    assert mix.count() == 401 and mix.where("lot = 'own'").count() == 401
    for r in mix.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 20
    assert mix.where("taken > 2 * size").count() == 0
    words = mixing.mixed_texts(mix).agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == mix.agg(F.sum("taken")).first()[0]


def test_urls_by_rule_then_terms(spark):
    urls = {"https://www.Example.com/en/1": "allow", "http://a.example.com/en/": "block", "http://x.net/fr/?a#b": "block", "http://essex.org/": "allow",
            "http://cheap-pills.org/": "block", "http://xxx.org": "block", "http://free.org/?q=casino": "allow", "no address": "allow", None: "allow"}
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(pages, rules).collect()} == urls


def test_page_text_drops_furniture_and_templates(spark):
    article = "<nav>menu</nav><div>Same on all</div><div>Text {0} &amp; more<br>of  it</div><p>open<p>Last {0}<script>x</script><div class='comments'>hi</div>"
    pages = [(f"http://a.org/{k}", article.format(k)) for k in range(8)] + [("http://b.org/", None), (None, ""), ("http://b.org/1", "<p>a<b>b")]
    got = {r.url: r.text for r in page_text.main_texts(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert got["http://a.org/3"] == "Text 3 & more of it\nLast 3"
    assert got["http://b.org/"] == "" and got[None] == "" and got["http://b.org/1"] == "ab"


def test_leaks_need_question_and_answer(spark):
    item = text(50, 20) + ". " + text(51, 8) + "."
    docs = documents(spark, [(1, text(1, 300) + " " + item.upper() + " " + text(2, 90)), (2, text(3, 400)), (3, None), (4, item.split(".")[1]), (5, item)])
    bench = spark.createDataFrame([(7, item), (8, None), (9, text(60, 30))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 7), (5, 7)}
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, text(i, 40) + (" nastyword again" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    labelled = spark.createDataFrame([*rows, (900, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id >= 80"))
    scored = toxicity.score(labelled, model).where("doc_id < 80").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model).where("toxicity >= 0.5").count() == 0
    assert toxicity.train(labelled.limit(0)).bias == 0.0


def test_licence_notices(spark):
    lines = ["Released under the MIT License.", "All rights reserved.", text(5, 30), "the version of the work", ""]
    docs = documents(spark, [*((i, "\n".join([text(i, 30), lines[i % 5]])) for i in range(60)), (99, None)])
    got = Counter(r.family for r in licences.find_notices(docs, licences.train(docs)).collect())
    assert got == {"MIT": 12, "proprietary": 12}


@pytest.mark.parametrize("length", [5, 20])
def test_repeats_across_blocks_and_branching_passages(spark, length):
    draw = random.Random(9)
    shared = [text(200 + k, 60).split() for k in range(4)]
    rows = [[w for _ in range(4) for w in [*draw.choice(shared)[draw.randint(0, 30):draw.randint(20, 60)], *text(draw.randint(0, 10**9), 5).split()]]
            for _ in range(60)]
    rows += [["again"] * 70, ["again", "and"] * 50, *[text(300, 900).split()] * 3, text(300, 900).split()[:450]]
    seen = Counter(tuple(w[k:k + length]) for w in rows for k in range(len(w) - length + 1))
    expected = {i: len({k + j for k in range(len(w) - length + 1) if seen[tuple(w[k:k + length])] > 1 for j in range(length)})
                for i, w in enumerate(rows)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    for block_bytes in (3_000, 8_000_000):
        cut = repeats.remove_repeats(docs, length=length, block_bytes=block_bytes)
        assert {r.doc_id: r.n_removed for r in cut.select("doc_id", "n_removed").collect()} == expected


def test_paths_without_branches_are_compacted(spark):
    chain = [(k, k + 1, 3, 2) for k in range(1, 200)] + [(200, 0, 0, 2), (300, 1, 3, 1), (301, 302, 3, 2), (302, 0, 0, 3)]
    paths = repeats.compact_paths(spark.createDataFrame(chain, "edge long, next long, gap int, n long")).collect()
    assert sum(r.edges for r in paths if r["head"] <= 200) == 200 and len(paths) < 20
    at = {r["head"]: r.edges for r in paths}
    assert at[301] == at[302] == 1 and 300 not in at and all(h + n in at or h + n == 201 for h, n in at.items() if h <= 200)


def test_compaction_keeps_the_number_of_partitions(spark):
    steps = spark.createDataFrame([(k, k + 1, 3, 2) for k in range(1, 400)] + [(400, 0, 0, 2)], "edge long, next long, gap int, n long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paths = repeats.compact_paths(steps)
        assert paths.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert paths.agg(F.sum("edges")).first()[0] == 400
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
