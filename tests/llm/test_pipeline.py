"""The pipeline over documents made up for the test, secrets included."""

import corpus_pipeline
from tests.llm.tables import documents, prose


def test_each_stage_takes_effect(spark, scratch_dir):
    good = [(i, prose(i, 120, 3000), "ab"[i % 2]) for i in range(120)]
    junk = [(i, prose(i, 120, 3000).upper().replace(" ", "!! "), "a") for i in range(200, 320)]
    copies = [(400 + i, f"{good[i][1]} end", "b") for i in range(20)]
    secret = [(500, f"{prose(500, 100)} password=hunter2hunter2", "a"), (501, None, None), (502, "", "a")]
    documents(spark, good + junk + copies + secret).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, *_ in good + junk], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, seen = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        seen[name] = docs.collect()
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    assert {i for i, *_ in good} <= set(ids["quality classifier"]) and not {i for i, *_ in junk} & set(ids["quality classifier"])
    assert sorted(set(ids["quality classifier"]) - set(ids["near copies"])) == list(range(400, 420))
    assert sorted(ids["secrets"]) == sorted(ids["near copies"])
    assert [r.text[-8:] for r in seen["secrets"] if r.doc_id == 500] == ["[secret]"]
    assert max(ids["source mix"].count(i) for i in ids["secrets"]) == 2
    assert sorted(ids["token ids"]) == sorted(ids["source mix"])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()) == sorted(ids["token ids"])
