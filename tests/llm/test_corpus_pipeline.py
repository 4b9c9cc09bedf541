"""The stages one after another on small documents with one planted case of each kind."""

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_is_for(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(2, 8))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n)) + "."

    texts = ["\n".join(prose(rng.randrange(5, 40)) for _ in range(6)) for _ in range(240)]
    item = prose(30) + " " + prose(8)
    texts[10] += " " + item
    texts[20] = " | ".join(rng.choices(vocabulary, k=80))
    near = texts[30].replace("\n", " ").split(" ")
    texts[30] = " ".join(near)
    texts[31] = " ".join([*near[:40], "changed", *near[41:]])
    shared = prose(60)
    texts[40], texts[41] = texts[40] + "\n" + shared, texts[41] + "\n" + shared
    labels = [(i, 1) for i in range(240) if i != 20]
    for i in range(240, 340):
        texts.append(" | ".join(rng.choices(vocabulary, k=80)))
        labels.append((i, 0))
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(240)) - set(got) == {10, 20, 31}
    assert not set(range(240, 340)) & set(got)
    assert got[40].endswith(shared) and shared not in got[41]
    assert all(got[i] == texts[i] for i in range(240) if i in got and i != 41)
