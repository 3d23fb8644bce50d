import os

import corpus_pipeline
from pyspark.sql import functions as F

from stayline.llm.mixture import fair_queue, mixed_documents, repeating_weights


def test_sources_reach_their_targets(documents):
    sizes = {"a": [5, 7, 0, 11], "b": [100, 150, 50], "c": [40] * 10, None: [30, 20]}
    rows = [(name, n) for name, all_sizes in sizes.items() for n in all_sizes]
    docs = documents([(i, "w " * n or None) for i, (_, n) in enumerate(rows)], source=[name for name, _ in rows])
    queue = fair_queue(docs, repeating_weights(docs))
    found = queue.collect()
    budget = sum(n for _, n in rows)
    # "a" (weight 5) stops at three times its 23 words; b, c and null share the rest as 2 : 1 : 5, null stops at 150.
    target = {"a": 69, None: 150, "b": (budget - 219) * 2 / 3, "c": (budget - 219) / 3}
    for name, goal in target.items():
        own = [r for r in found if r["source"] == name]
        taken = sum(r["copies"] * r["size"] + r["cut"] for r in own)
        assert abs(own[0]["target"] - goal) < 1e-6 and 0 <= goal - taken < 1
        assert all(r["copies"] * r["size"] + r["cut"] <= 3 * r["size"] for r in own)
    assert sorted(map(str, found)) == sorted(map(str, fair_queue(docs.repartition(5), repeating_weights(docs)).collect()))
    mixed = mixed_documents(docs, queue)
    assert mixed.where("source = 'a'").count() == 9 and mixed.columns == [*docs.columns, "finish_time"]


def test_documents_without_or_with_shared_ids_are_mixed(documents):
    rows = [(None, "first text"), (None, "second text here"), (7, "third"), (7, "another fourth one"), (8, None), (None, None)]
    docs = documents(rows, source=["a"] * 6)
    mixed = mixed_documents(docs, fair_queue(docs, repeating_weights(docs))).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in mixed) == sorted((str(i), text) for i, text in rows if text)


def test_empty_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert fair_queue(docs, repeating_weights(docs)).count() == 0


def test_pipeline_stages_keep_columns_and_drop_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == documents.columns and 0 < after.count() <= docs.count()
        docs = after
    texts = docs.where("text != ''")
    assert texts.count() == texts.select("text").distinct().count()
    assert corpus_pipeline.run(spark, folder).agg(F.count("finish_time")).first()[0] > 0
