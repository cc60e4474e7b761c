"""Reading by column name."""

import pytest

from inningscast.sources.tables import DELIVERIES_SCHEMA, bind_by_name, read_csv, spans_lines


def test_csv_binds_by_name_and_reads_missing_tokens(spark, tmp_path):
    path = tmp_path / "deliveries.csv"
    names = [n for n, _ in DELIVERIES_SCHEMA]
    reordered = list(reversed(names))
    row = {n: "1" for n in names}
    row.update({"date": "2011-4-9", "venue": "Ground", "bat_team": "Bay Thunder",
                "bowl_team": "Forest Owls", "batsman": "A", "bowler": "B", "overs": "9.2", "runs": "NA"})
    path.write_text(",".join(reordered) + "\n" + ",".join(row[n] for n in reordered) + "\n")
    df = read_csv(spark, str(path), DELIVERIES_SCHEMA)
    assert df.columns == names
    got = df.first()
    assert got.runs is None and got.overs == 9.2 and got.bat_team == "Bay Thunder" and got.mid == 1


def test_missing_column_raises(spark):
    df = spark.createDataFrame([(1,)], "mid bigint")
    with pytest.raises(ValueError):
        bind_by_name(df, DELIVERIES_SCHEMA)


def test_load_quarantines_unreadable_dates(spark):
    from inningscast.operators.cleaning import load_deliveries
    names = [n for n, _ in DELIVERIES_SCHEMA]
    base = {n: None for n in names}
    rows = []
    for i, d in enumerate(["2011-4-9", "2011-02-30", None, "yesterday"]):
        r = dict(base, mid=i, date=d, bat_team="Bay Thunder", bowl_team="Forest Owls")
        rows.append(tuple(r[n] for n in names))
    ddl = ", ".join(f"{n} {t}" for n, t in DELIVERIES_SCHEMA)
    typed, quarantine = load_deliveries(spark.createDataFrame(rows, ddl))
    assert sorted(r.mid for r in typed.collect()) == [0, 2]
    assert sorted(r.mid for r in quarantine.collect()) == [1, 3]


def test_csv_numbers_with_gaps_quotes_and_unreadable_rows(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('non-striker,runs,name\n79.0,1,"a ""b"", c\nd"\n7.5,2,x\n,3,\n1e,4,y\n')
    schema = [("runs", "int"), ("non_striker", "int"), ("name", "string")]
    got = read_csv(spark, str(path), schema, quarantine=str(tmp_path / "bad"))
    assert sorted(map(tuple, got.collect())) == [(1, 79, 'a "b", c\nd'), (3, None, None)]
    assert sorted(r.runs for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == ["2", "4"]


def test_a_file_without_line_breaks_in_quotes_is_split(spark, tmp_path):
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    lines = [f'{i},"Ground, ""the"" {i}",{i}.0' for i in range(5000)]
    plain.write_text("mid,venue,runs\n" + "\n".join(lines) + "\n")
    broken.write_text('mid,venue,runs\n1,"two\nlines",3\n' + "\n".join(lines) + "\n")
    schema = [("mid", "bigint"), ("venue", "string"), ("runs", "int")]
    assert not spans_lines(spark, str(plain)) and spans_lines(spark, str(broken))
    assert read_csv(spark, str(broken), schema).count() == 5001
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv(spark, str(plain), schema)
        assert rows.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, rows.collect())) == [(i, f'Ground, "the" {i}', i) for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_whole_numbers_are_read_however_they_end(spark, tmp_path):
    path = tmp_path / "rows.csv"
    written = ["79", "79.0", "79.", "79.000", "-3.0", " 8.0 ", "7.50", "1.0.0", ".0", "1e.0", "3000000000.0"]
    path.write_text("mid,runs\n" + "".join(f"{i}.0,{text}\n" for i, text in enumerate(written)))
    got = read_csv(spark, str(path), [("mid", "bigint"), ("runs", "int")], quarantine=str(tmp_path / "bad"))
    assert sorted(map(tuple, got.collect())) == [(0, 79), (1, 79), (2, 79), (3, 79), (4, -3), (5, 8)]
    assert sorted(r.runs for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == sorted(written[6:])
