"""The corpus pipeline on documents made up for this test."""

import random

import corpus_pipeline


def test_stages_drop_only_what_they_should(spark, scratch_dir):
    draw = random.Random(6)
    prose = lambda n: " ".join(draw.choice(["river", "stone", "cloud", "letter", "garden", "window", "winter", "paper"]) + str(draw.randrange(5000)) for _ in range(n))
    passage, repeated = prose(40), prose(80)
    texts = {i: ("vile insult rotten scum " if i % 3 == 0 else "") + prose(60) for i in range(900)}
    texts |= {1000: None, 1001: "", 1002: repeated, 1003: repeated, 1004: repeated + " more", 1005: f"{prose(30)} {passage} {prose(30)}", 1006: prose(300)}
    # Columns whose names the stages could take for their own.
    columns = "doc_id long, text string, _row string, row int, best int, toxicity string, node long, score double"
    rows = [(i, t, "kept", i, 1, "kept", -1, 0.5) for i, t in texts.items()]
    documents = spark.createDataFrame(rows + rows[-3:], columns).repartition(3)
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(900)] + [(901, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("a", passage), ("b", None), ("c", "")], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), name)
        assert docs.columns == documents.columns
        left[name] = sorted(r["doc_id"] for r in docs.collect())
    assert all(r["_row"] == r["toxicity"] == "kept" and r["row"] == r["doc_id"] and r["node"] == -1 for r in docs.collect())
    clean = [i for i in texts if i >= 900 or i % 3]
    assert left["toxicity"] == sorted(clean + list(texts)[-3:])
    copies = [{1000, 1001}, {1002, 1003, 1004}]
    assert [len(c & set(left["near_duplicates"])) for c in copies] == [1, 1]
    alone = lambda ids: [i for i in ids if not 1000 <= i <= 1004]
    assert alone(left["near_duplicates"]) == alone(clean) and len(left["near_duplicates"]) == len(clean) - 3
    assert left["decontamination"] == [i for i in left["near_duplicates"] if i != 1005]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted({r["doc_id"] for r in packed.collect()}) == left["decontamination"]

    for name, stage in corpus_pipeline.STAGES:
        plain = documents.select("doc_id", "text").where("doc_id < 50 or doc_id > 1001")
        assert stage(spark, plain, scratch_dir).count() > 10, name
        assert stage(spark, documents.limit(0), scratch_dir).count() == 0, name
