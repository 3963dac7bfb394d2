"""The corpus pipeline over the smallest data folder."""

import corpus_pipeline
from encore.llm.tables import documents, written


def test_stages_keep_the_documents_columns(spark, sf0001):
    docs = documents(spark, sf0001)
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf0001), "pipeline-test")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[4] == sizes[5] > 0


def test_rows_without_an_id_of_their_own(spark, sf0001):
    """Made-up people. Ids that repeat or are missing, an extra column, and no rows at all."""
    prose = [" ".join(f"{chr(97 + (i * 7 + j * j) % 26)}{chr(97 + (i + j * 3) % 26)}word{(i * j) % 91}" for j in range(60)) for i in range(12)]
    rows = [(1, f"{prose[0]} jo@ex.org"), (1, f"write to ann@ex.org {prose[1]}"), (None, prose[2]), (None, prose[2]), (2, prose[2]), (3, prose[3]), (3, prose[3]), (4, None)]
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in rows + list(enumerate(prose[4:], 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, number string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert kept.columns == docs.columns and ids == sorted([1, 1, 2, 3, 4, *range(10, 18)], key=str)
    texts = {r.text for r in corpus_pipeline.sanitise(spark, docs, sf0001).collect()}
    assert {f"{prose[0]} [email]", f"write to [email] {prose[1]}", None} <= texts
    mixed = corpus_pipeline.balance_sources(spark, docs, sf0001)
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} == {r[1] for r in rows if r[1]}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).count() == 0
