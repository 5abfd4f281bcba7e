"""Folding, matching and learning of the toxicity lexicon."""

from starmart.llm import toxicity
from tests.llm.conftest import prose


def test_disguised_words_are_folded():
    # Disguised spellings made up for the test; some letters are Cyrillic.
    assert toxicity.fold("You 1d10t, сlоwn! tr@sh$$$ Sçum") == " you. idiot. clown. trash. scum."
    assert toxicity.fold("") == toxicity.fold(" .. ") == ""


def test_longest_entry_counts_and_phrases_excuse():
    lexicon = toxicity.Lexicon({" clown.": 3.0, " tras": 1.0, " trash.": 2.0, toxicity.fold("clown fish"): 0.0})
    texts = ["clown", "a clown fish", "clown trash", "trashy trash", "aclown", ""]
    assert [found for found, _ in toxicity.totals(texts, lexicon)] == [3.0, 0.0, 5.0, 3.0, 0.0, 0.0]


def test_learned_scores_on_held_out_texts(spark):
    # Insults placed into made-up prose.
    def text(i):
        return prose(i, 30 + i % 50) + (" you w0rthless loser" if i % 4 == 0 else " you dear friend")
    docs = spark.createDataFrame([(i, text(i), i) for i in range(400)], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, toxicity.training_labels(labels))
    found = toxicity.score_toxicity(docs, lexicon).collect()
    assert all(row.predicted == (row.doc_id % 4 == 0) for row in found)
    assert {row.doc_id for row in toxicity.without_toxic(docs, lexicon).collect()} == {i for i in range(400) if i % 4}


def test_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(odd_documents, labels)
    found = toxicity.score_toxicity(odd_documents, lexicon).collect()
    assert len(found) == odd_documents.count() and all(0 <= row.score <= 1 for row in found)
    assert toxicity.score_toxicity(no_documents, lexicon).count() == 0
    one_sided = toxicity.learn_lexicon(odd_documents, labels.where("toxic = 0"))
    assert toxicity.without_toxic(odd_documents, one_sided).count() == odd_documents.count()
