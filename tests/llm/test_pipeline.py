"""The pipeline's stages on rows with missing and shared ids, copies and blank texts."""

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_all_stages(spark, prose, tmp_path):
    item, bad = prose(50, 40), "blockhead"
    labelled = [(100 + i, prose(100 + i, 60) + (f" you {bad} " * 4 if i % 2 else ""), "en", "s", 1) for i in range(40)]
    line = prose(60, 12)
    rows = [
        (1, prose(1, 300), "en", "s", 1), (2, prose(1, 300), "en", "s", 1),      # copies under two ids
        (3, prose(3, 300), "en", "s", 1), (3, prose(3, 300), "en", "s", 1),      # copies that share an id
        (3, prose(4, 300), "en", "s", 1),                                        # another text under that id
        (None, prose(5, 300), "en", "s", 1), (None, prose(5, 300), "en", "s", 1), (None, prose(6, 300), "en", "s", 1),
        (7, None, "en", "s", None), (8, "", "en", "s", 0), (9, " \n", None, None, 2),
        (10, prose(10, 200) + " " + item + " " + prose(11, 200), "en", "s", 1), (10, prose(12, 200), "en", "s", 1),
        (None, prose(13, 100) + " " + item, "en", "s", 1), (14, f"you {bad} " * 30, "en", "s", 1),
        *[(20 + i, f"{prose(20 + i, 80)}\n{line}", "en", "s", 1) for i in range(6)],
    ]
    docs = spark.createDataFrame(rows + labelled, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(bad in t)) for i, t, *_ in labelled], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for i, (name, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{i}"))
        assert kept.columns == docs.columns, name
        left.append([(r.doc_id, r.text) for r in kept.collect() if r.doc_id is None or r.doc_id < 100])
    toxic, lines, copies, leaks = left
    assert sorted(map(str, toxic)) == sorted(str(r[:2]) for r in rows if r[0] != 14)
    assert [line in t for i, t in lines if (i or 0) >= 20] .count(True) == 1 and len(lines) == len(toxic)
    gone = [(2, rows[1][1]), (3, rows[3][1]), (None, rows[6][1])]
    for row in gone:
        lines.remove(row)
    assert sorted(map(str, copies)) == sorted(map(str, lines))
    assert sorted(map(str, leaks)) == sorted(str(r) for r in copies if item not in (r[1] or ""))
    assert pipeline.run(spark, str(tmp_path)).count() == kept.count()


def test_the_line_stage_needs_no_character_counts(spark, prose):
    docs = spark.createDataFrame([(i, prose(1, 12)) for i in range(5)], "doc_id long, text string")
    assert [r.doc_id for r in pipeline.drop_lines(spark, docs, "").where("text <> ''").collect()] == [4]
