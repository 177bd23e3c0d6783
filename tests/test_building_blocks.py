import datetime

import pytest

from pyspark.sql import functions as F

from cinelytics.functions.columns import period_label, profit_pct, split_field, utc_date, word_count, year_prefix
from cinelytics.operators.aggregates import (
    best_and_worst,
    count_distinct,
    global_row_number,
    with_group_values,
    group_first,
    mean_of_means,
    share_of_groups,
    top_with_ties,
)
from cinelytics.operators.joins import union_tagged
from cinelytics.sources.tables import csv_to_parquet, load_table, sql_over_views


def test_column_expressions(spark):
    df = spark.createDataFrame(
        [("a  b ", 2001, 150, 100, "2003-05-01T00:00:00.000Z", "x,y,,z"), ("", 2020, 100, 0, "n/a", "")],
        "t string, y int, rev bigint, bud bigint, d string, f string",
    )
    got = df.select(
        word_count("t"), period_label("y"), profit_pct("rev", "bud"), year_prefix("d"), split_field("f", ",", 2), split_field("f", ",", 3)
    ).collect()
    assert [tuple(r) for r in got] == [(4, "2000-2004", 50.0, 2003, "", "z"), (1, None, None, None, None, None)]


def test_utc_date_ignores_session_zone(spark):
    ts = datetime.datetime(2000, 1, 1, 2, 0, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_date("t")).first()[0] == datetime.date(2000, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_aggregate_helpers(spark):
    df = spark.createDataFrame(
        [("g", 1, 5.0, 1.0), ("g", 1, 3.0, 2.0), ("g", 2, 1.0, 9.0), ("g", 3, 1.0, 9.0), ("h", 4, None, 1.0)],
        "k string, item bigint, score double, pop double",
    )
    assert {tuple(r) for r in mean_of_means(df, "k", "item", "score").collect()} == {("g", (4.0 + 1.0 + 1.0) / 3, 3)}
    bw = best_and_worst(df, "k", "score", "item", [-F.col("pop"), F.col("item")]).collect()
    assert [tuple(r) for r in bw] == [("g", 1, 5.0, 2, 1.0)]
    assert sorted(tuple(r) for r in top_with_ties(df.where("score IS NOT NULL"), "k", "score").collect()) == [("g", 1, 5.0, 1.0)]
    assert tuple(share_of_groups(df, F.col("score") > 2).first()) == (2, 5, 40.0)
    assert count_distinct(df, "score").first()[0] == 3
    first = group_first(df, "k", ["item"], [-F.col("pop"), F.col("item")]).orderBy("k").collect()
    assert [tuple(r) for r in first] == [("g", 2), ("h", 4)]


def test_global_row_number_is_total(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = global_row_number(df, [F.col("v").desc()], n_partitions=7).collect()
    assert sorted((r["rank"], r["v"]) for r in got) == [(i + 1, 999 - i) for i in range(1000)]


def test_group_values_on_every_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", None), (None, 5)], "k string, x int")
    out = with_group_values(df, "k", [F.count("*").alias("n"), F.max("x").alias("top")])
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("a", 1, 2, 3), ("a", 3, 2, 3), ("b", None, 1, None), (None, 5, None, None)], key=str)


def test_union_tagged_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    out = union_tagged(a, a.limit(1)).groupBy("source").count().orderBy("source").collect()
    assert [tuple(r) for r in out] == [("left", 2), ("right", 1)]


def test_csv_to_parquet_and_formats(spark, tmp_path, odd_dir):
    # Invented movie records with a quoted comma and a doubled quote.
    src = tmp_path / "in.csv"
    src.write_text('1,"A, b","say ""x""",2001-01-01T00:00:00.000Z,90.0,10,20,1.5\n2,C,,,,0,0,\n')
    out = csv_to_parquet(spark, str(src), str(tmp_path / "out.parquet"))
    assert out.count() == 2 and out.columns[0] == "_c0"
    movies = load_table(spark, str(src), "movies", "csv").orderBy("movie_id").collect()
    assert movies[0]["title"] == "A, b" and movies[0]["synopsis"] == 'say "x"' and movies[0]["budget"] == 10
    assert movies[1]["synopsis"] is None and movies[1]["popularity"] is None
    try:
        load_table(spark, str(src), "movies", "json")
        raise AssertionError("json must be rejected")
    except ValueError:
        pass
    n = sql_over_views(spark, "SELECT count(*) FROM m", m=spark.read.parquet(f"{odd_dir}/movies.parquet")).first()[0]
    assert n == spark.read.parquet(f"{odd_dir}/movies.parquet").count()


def test_group_percentile_matches_python(spark):
    import random
    import statistics

    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3001)] + [("one", 7.0), ("two", 1.0), ("two", 4.0), ("none", None)]
    rows += [("g%d" % (i % 9), rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double")
    from cinelytics.operators.aggregates import group_percentile

    got = {r["k"]: r["m"] for r in group_percentile(df, "k", "v", 0.5, "m").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_small_relational_helpers(spark, tmp_path):
    from cinelytics.functions.columns import cast_numeric, release_year
    from cinelytics.operators.aggregates import count_rows, distinct_rows, filter_groups, group_mean, limit_rows, sort_rows
    from cinelytics.operators.filters import filter_present, filter_range, filter_text, project_columns
    from cinelytics.sources.delimited import scan_delimited

    df = spark.createDataFrame(
        [("Drama", 2001, "3.5", ""), ("Drama", 2010, "x", "a"), ("drama", 1999, None, "b"), ("Comedy", 2001, "1", "c")],
        "g string, y int, t string, s string",
    )
    assert count_rows(df).first()[0] == 4
    assert distinct_rows(df, ["g"]).count() == 3
    assert [tuple(r) for r in project_columns(df, [1, "g"]).limit(1).collect()] == [(2001, "Drama")]
    assert filter_range(df, "y", 2000, 2009).count() == 2
    assert filter_range(df, "y", 2001, None, inclusive=False).count() == 1
    assert filter_present(df, ["t", "s"]).count() == 2
    assert filter_text(df, "g", "Drama").count() == 2 and filter_text(df, "g", "%rama", like=True).count() == 3
    assert [r[0] for r in df.select(cast_numeric("t", "double")).collect()] == [3.5, None, None, 1.0]
    means = {r["g"]: tuple(r)[1:] for r in group_mean(df.withColumn("v", F.col("y").cast("double")), "g", "v").collect()}
    assert means["Drama"] == (4011.0, 2, 2005.5)
    assert filter_groups(df, "g", [F.count("*").alias("n")], F.col("n") > 1).collect()[0]["g"] == "Drama"
    assert [r["y"] for r in sort_rows(df, ["y"]).collect()] == [1999, 2001, 2001, 2010]
    assert [r["y"] for r in limit_rows(df, 2, [F.col("y").desc(), "g"]).collect()] == [2010, 2001]
    dates = spark.createDataFrame([(datetime.date(2004, 2, 29),)], "d date")
    assert dates.select(release_year("d")).first()[0] == 2004
    # Invented delimited lines with an empty key and a quoted comma that is split anyway.
    path = tmp_path / "lines.txt"
    path.write_text(',Drama\n1,"a,b"\n')
    got = [(r["line"], list(r["fields"]), r["n_fields"]) for r in scan_delimited(spark, str(path)).collect()]
    assert got == [(",Drama", ["", "Drama"], 2), ('1,"a,b"', ["1", '"a', 'b"'], 3)]
