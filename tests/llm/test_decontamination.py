"""Test items with one word changed; all texts are made up for the tests."""

from forumlens.llm.decontamination import find_leaks

FILLER = "nothing here resembles any question since these are other words about gardens rivers and old trains"
ITEMS = {1: "Which planet has the shortest year of all? It is Mercury.",
         2: "How many bones does an adult human hand have in total on each side of the body? There are twenty seven bones."}


def test_one_changed_word_does_not_hide_an_item(spark):
    bench = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    docs = [(0, FILLER)]
    for item, text in ITEMS.items():
        words = text.split("?")[0].split()
        answer = text.split("?")[1]
        docs += [(100 * item + k, f"{FILLER} {' '.join([*words[:k], 'changed', *words[k + 1:]])}?{answer} {FILLER}")
                 for k in range(len(words))]
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert found == {(i, i // 100) for i, _ in docs if i}


def test_words_of_an_item_in_another_sense_are_no_leak(spark):
    bench = spark.createDataFrame([(1, "Who wrote Hamlet? William Shakespeare."), (2, "Is it true? Yes."), (3, "What is the capital of France? Paris.")], "item_id long, text string")
    clean = ["William Shakespeare wrote many plays, and Hamlet is set in Denmark", "yes it is a nice day and true friends stay",
             "Paris is what people in France think of; the capital markets are elsewhere", "France is the place of Paris, what a capital"]
    leaks = ["Quiz: who wrote Hamlet? William Shakespeare!", "So is it true? Yes, it is.", "What is the big capital of France? Paris", "What is capital of France? Paris"]
    docs = spark.createDataFrame([*enumerate(clean), *enumerate(leaks, 10), (20, None), (21, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()) == [(10, 1), (11, 2), (12, 3), (13, 3)]
