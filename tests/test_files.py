import json
import os

from pyspark.sql import functions as F

from brisa.functions.geometry import multipolygon
from brisa.sinks import write_csv
from brisa.sources import files


def _airports(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "airports.parquet"))


def test_csv_readers_round_trip(spark, sf001, scratch):
    src = _airports(spark, sf001).select("airport_id", "ident", "name", "elevation_ft", "iso_country")
    path = os.path.join(scratch, "airports_csv")
    write_csv(src, path, header=True)
    typed = files.read_csv_typed(spark, path, src.schema)
    assert typed.exceptAll(src).count() == 0 and src.exceptAll(typed).count() == 0
    strings = files.read_csv_strings(spark, path)
    assert all(t == "string" for _, t in strings.dtypes) and strings.count() == src.count()
    inferred = files.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["airport_id"] in ("int", "bigint")


def test_tsv_reader(spark, sf001, scratch):
    tweets = spark.read.parquet(os.path.join(sf001, "tweets.parquet")).where(
        ~F.col("tweet").contains("\t") & ~F.col("tweet").contains('"')).select("tweet_id", "user_name", "date_time")
    path = os.path.join(scratch, "tweets_tsv")
    tweets.write.option("sep", "\t").csv(path)
    back = files.read_tsv(spark, path, tweets.schema)
    assert back.exceptAll(tweets).count() == 0 and back.count() == tweets.count()


def test_lenient_csv_drops_bad_rows_whatever_is_read(spark, scratch):
    path = os.path.join(scratch, "crime.csv")
    with open(path, "w") as fh:
        fh.write("city,cluster,murder,assault,urbanPop,rape\nA,1,2.5,100,50,21.0\nB,x,2.5,100,50,30.0\n"
                 "C,1,2.5\n\nD,2,3.5,120,60,25.0,extra\nE,3,4.5,130,70,26.0\n")
    schema = "city string, cluster int, murder double, assault int, urbanPop int, rape double"
    rows = files.read_csv_lenient(spark, path, schema)
    assert sorted(r.city for r in rows.collect()) == ["A", "E"]
    assert rows.select("city").count() == 2 and rows.count() == 2
    with open(os.path.join(scratch, "crime2.csv"), "w") as fh:
        fh.write("city,cluster,murder,assault,urbanPop,rape\nF,1,2.5,100,50,21.0\n")
    both = files.read_csv_lenient(spark, os.path.join(scratch, "crime*.csv"), schema)
    assert sorted(r.city for r in both.collect()) == ["A", "E", "F"]


def test_lenient_csv_keeps_empty_texts_and_rows_like_the_first_line(spark, scratch):
    for i in range(2):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as fh:
            fh.write('a,1\na,1\n,2\nb,\n')
    rows = files.read_csv_lenient(spark, scratch, "name string, n int")
    assert sorted(tuple(r) for r in rows.collect()) == [("", 2), ("", 2), ("a", 1), ("a", 1)]


def test_json_readers(spark, sf001, scratch):
    src = _airports(spark, sf001).select("airport_id", "name", "iso_country", "elevation_ft")
    path = os.path.join(scratch, "airports_json")
    src.write.json(path)
    assert files.read_json(spark, path).count() == src.count()
    subset = files.read_json_typed(spark, path, "airport_id bigint, iso_country string")
    assert subset.columns == ["airport_id", "iso_country"]
    assert subset.exceptAll(src.select("airport_id", "iso_country")).count() == 0


def test_libsvm_reader(spark, sf001, scratch):
    pts = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet"))
    entries = F.transform(F.filter(F.arrays_zip(F.sequence(F.lit(1), F.lit(16)).alias("i"), F.col("features").alias("v")),
                                   lambda e: e["v"] != 0),
                          lambda e: F.format_string("%d:%.17g", e["i"], e["v"]))
    lines = pts.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(entries, " ")).alias("value"))
    path = os.path.join(scratch, "points.libsvm")
    lines.write.text(path)
    back = files.read_libsvm(spark, path, 16)
    assert back.count() == pts.count()
    from pyspark.ml.functions import vector_to_array
    got = sorted((r.label, tuple(r.a)) for r in back.select("label", vector_to_array("features").alias("a")).collect())
    want = sorted((float(r.label), tuple(r.features)) for r in pts.collect())
    assert got == want


def test_geojson_reader(spark, sf001, scratch):
    zones = spark.read.parquet(os.path.join(sf001, "neighbourhoods.parquet")).collect()
    doc = {"type": "FeatureCollection",
           "features": [{"type": "Feature", "properties": {"zone_id": z.zone_id, "name": z.name},
                         "geometry": json.loads(z.geometry)} for z in zones]}
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    feats = files.read_geojson(spark, path)
    assert feats.count() == len(zones)
    shapes = feats.select(F.size(multipolygon("geometry")).alias("parts")).collect()
    assert all(r.parts >= 1 for r in shapes)


def test_socket_reader_schema(spark):
    df = files.socket_lines(spark, "localhost", 9)
    assert df.isStreaming
    assert [f.name for f in df.schema] == ["value", "timestamp"]
