import corpus_pipeline
from tests.llm.rows import documents


def test_passage_removal_keeps_clashing_columns(spark):
    passage = " ".join(map(str, range(20)))
    docs = documents(spark, [passage, f"{passage} end", "alone", None]).withColumnsRenamed({"words": "kept", "n": "n_removed", "key": "n_words"})
    found = {row.doc_id: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: row.text for i, row in found.items()} == {0: passage, 1: "end", 2: "alone", 3: None}
    assert all((row.kept, row.n_removed, row.n_words) == ("x", "y", 7) for row in found.values()) and found[1].n_chars == 3


def test_passage_removal_of_an_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert corpus_pipeline.cut_repeated_passages(spark, docs, "").columns == docs.columns
