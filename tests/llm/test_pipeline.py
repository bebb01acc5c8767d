"""Each stage of the corpus pipeline on a few made-up documents with odd rows."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STORM = "the storm tore many roofs from the houses along the river and the county closed all roads until morning came"


def stage(spark, name, rows):
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)
    return dict(corpus_pipeline.STAGES)[name](spark, documents, "")


def test_documents_stay_when_no_language_is_known(spark):
    documents = spark.createDataFrame([(1, STORM, None, "s", 9), (2, None, None, "s", None)], COLUMNS)
    assert corpus_pipeline.known_languages(spark, documents, "").count() == 2


def test_rejected_languages_go(spark):
    rows = [(i, f"{STORM} {i}") for i in range(40)] + [(50, None), (51, ""), (52, "12 !"), (53, STORM), (53, STORM)]
    kept = [r["doc_id"] for r in stage(spark, "known languages", rows).collect()]
    assert not {50, 51, 52} & set(kept) and len(kept) > 38 and kept.count(53) == 2


def test_one_document_of_each_group_stays(spark):
    other = "a quite different text about tokenizers that nobody has copied so far in this small table of documents"
    rows = [(4, STORM), (2, STORM + " again"), (9, STORM), (9, other), (6, None), (7, ""), (7, " "), (None, STORM),
            (12, "one"), (12, "one"), (12, "two")]
    kept = sorted(((r["doc_id"], r["text"]) for r in stage(spark, "one of each near duplicate", rows).collect()),
                  key=repr)
    assert kept == sorted([(2, STORM + " again"), (9, other), (6, None), (7, ""), (7, " "), (12, "one"), (12, "two")],
                          key=repr)


def test_secrets_are_masked(spark):
    # The credentials are made up for this test.
    rows = [(1, "password = hunter2hunter2 end"), (2, None), (3, ""), (4, STORM), (4, STORM)]
    got = sorted((r["doc_id"], r["text"]) for r in stage(spark, "without secrets", rows).collect() if r["text"])
    assert got == [(1, "password = [SECRET] end"), (4, STORM), (4, STORM)]
    assert stage(spark, "without secrets", rows).count() == 5


def test_sources_are_mixed(spark):
    documents = spark.createDataFrame([(i, "word " * 10, "en", f"s{i % 2}", 50) for i in range(400)]
                                      + [(500, None, "en", "s0", None), (501, "", "en", None, 0)], COLUMNS)
    got = corpus_pipeline.mixed_sources(spark, documents, "")
    sizes = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert got.columns == documents.columns
    # Weights 3 and 1 share 150%, but no source is taken more than twice.
    assert sizes["s0"] == pytest.approx(400, abs=3) and sizes["s1"] == pytest.approx(200, rel=0.25)


def test_ids_decode_to_their_text(spark):
    rows = [(1, STORM), (1, STORM), (2, None), (3, ""), (4, "größe 漢字 <|endoftext|>")]
    got = stage(spark, "encoded", rows).collect()
    assert len(got) == 5 and all(r["decodes"] for r in got)
    assert {r["doc_id"]: r["n_tokens"] for r in got if r["doc_id"] in (2, 3)} == {2: 0, 3: 0}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, name):
    assert stage(spark, name, []).count() == 0
