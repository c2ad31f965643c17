from collections import Counter

import corpus_pipeline
from feedline.llm import simhash
from feedline.plans.sizing import materialize


def test_one_row_stays_of_each_group(spark, docs):
    rows = [  # made-up rows: repeated, without ids, and two texts under one id
        (1, "a row that was loaded twice", "x"), (1, "a row that was loaded twice", "x"),
        (2, "A row that was loaded twice", "y"), (None, "a row that was loaded  twice", "z"),
        (None, "no id stands beside this text", "x"), (None, "no id stands beside this text", "x"),
        (3, "one of two texts under an id", "x"), (3, "quite another matter with other words", "x"),
        (4, "quite another matter with other words", "x"), (5, "nothing like it anywhere", "x"),
    ]
    made = spark.createDataFrame(rows, "doc_id long, text string, print string").repartition(3)
    kept = simhash.keep_one_of_each(made)
    assert kept.columns == made.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[4], rows[6], rows[7], rows[9]])


def test_repeated_rows_do_not_change_what_the_stages_keep(spark, docs, texts, tmp_path):
    spark.createDataFrame([(1, " ".join(texts[14].split()[20:45]))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    def kept(rows):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows, _ = materialize(stage(spark, rows, str(tmp_path)), name.replace(" ", "-"))
        return Counter((row.doc_id, row.text) for row in rows.collect())

    once = kept(docs)
    assert len(once) > 10 and kept(docs.union(docs.where("doc_id < 20"))) == once
