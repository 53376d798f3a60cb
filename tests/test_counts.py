from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.plans import ingest, regional, sql_reports
from helpers import duck, rows_of


def test_city_counts_sum_to_provinces_and_rows(spark, odd):
    cities = regional.count_by_city(spark, odd)
    provinces = regional.count_by_province(spark, odd)
    rolled = cities.groupBy("provincename").agg(F.sum("pccount").alias("pccount"))
    assert rows_of(rolled) == rows_of(provinces.select("provincename", "pccount"))
    assert provinces.agg(F.sum("pccount")).first()[0] == spark.read.parquet(f"{odd}/ad_events.parquet").count()


def test_cities_ranked_within_province(spark, sf001):
    ranked = regional.sort_cities_in_province(spark, sf001)
    assert ranked.count() == regional.count_by_city(spark, sf001).count()
    w = Window.partitionBy("provincename").orderBy("position")
    checked = ranked.withColumn("prev", F.lag("pccount").over(w)).withColumn("n", F.count("*").over(Window.partitionBy("provincename")))
    assert checked.where(F.col("prev") > F.col("pccount")).count() == 0
    assert checked.where((F.col("position") < 1) | (F.col("position") > F.col("n"))).count() == 0
    assert ranked.groupBy("provincename", "position").count().where("count > 1").count() == 0


def test_distribution_numbered_without_gaps(spark, sf001):
    numbered = regional.sort_distribution(spark, sf001).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, len(numbered) + 1))
    counts = [r.pccount for r in numbered]
    assert counts == sorted(counts, reverse=True)
    assert rows_of(regional.count_by_city(spark, sf001)) == sorted(
        (tuple(r)[:3] for r in numbered), key=repr
    )


def test_scan_round_trips_every_line(spark, odd):
    lines = spark.read.parquet(f"{odd}/ad_log_lines.parquet")
    scanned = ingest.scan_raw_log(spark, odd)
    rebuilt = scanned.select(F.array_join("fields", ",").alias("line"))
    assert rebuilt.exceptAll(lines).count() == 0 and lines.exceptAll(rebuilt).count() == 0
    assert scanned.where(F.size("fields") != F.col("n_fields")).count() == 0


def test_sql_text_report_against_duckdb(spark, odd):
    from helpers import assert_same_rows

    assert_same_rows(sql_reports.sql_over_log(spark, odd), duck(odd), sql_reports.CLICK_SHARE_REFERENCE_SQL)


def test_partitioning_never_changes_a_result(spark, sf0001):
    from adpulse.operators.kpi_reports import kpi_report
    from adpulse.operators.profiles import user_tag_profiles
    from adpulse.plans import apps

    events = spark.read.parquet(f"{sf0001}/ad_events.parquet")
    dictionary, stop = apps.dictionary(spark, sf0001), apps.scan_stopwords(spark, sf0001)

    def results(ev):
        return (
            rows_of(kpi_report(ev, ["provincename", "cityname"])),
            rows_of(user_tag_profiles(ev, dictionary, stop)),
        )

    baseline = results(events)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert results(events.repartition(7, "sessionid")) == baseline
        assert results(events.coalesce(1)) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
