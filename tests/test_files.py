"""File readers on small files the tests write in the original landing layouts."""

import json

from rankfold.jobs import ratings, snapshots
from rankfold.sources import files
from rankfold.sources import payloads as src


def test_json_snapshot_folders_flatten_like_the_table(spark, tmp_path):
    # made-up snapshot files for the test, one an error document
    layout = {
        "240101-09/rank-동.json": {"restaurants": [{"id": 1, "review_avg": 5.0}, {"id": 2, "review_avg": 4.0}]},
        "240101-10/rank-동.json": {"restaurants": [{"id": 3, "review_avg": 4.5}, {"id": 2, "review_avg": 4.5}]},
        "240101-09/rank-북 +구.json": {"restaurants": [{"id": "2", "review_avg": "4.75"}]},
        "240101-10/rank-북 +구.json": {"error": 1},
    }
    for rel, doc in layout.items():
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(json.dumps(doc, ensure_ascii=False, indent=2), encoding="utf-8")
    payloads = files.read_json_snapshots(spark, str(tmp_path))
    assert sorted(r["file_path"] for r in payloads.collect()) == sorted(layout)
    districts = spark.createDataFrame([("동",), ("북 +구",)], "region string")
    got = sorted((r["region"], r["snapshot_ts"].hour, r["rank"], r["shop_id"], r["review_avg"])
                 for r in src.flatten_snapshots(payloads, districts).collect())
    assert got == [("동", 9, 1, 1, 5.0), ("동", 9, 2, 2, 4.0), ("동", 10, 1, 3, 4.5), ("동", 10, 2, 2, 4.5),
                   ("북 +구", 9, 1, 2, 4.75)]
    reasons = {r["file_path"]: r["reason"] for r in src.validate_payloads(payloads).collect()}
    assert reasons["240101-10/rank-북 +구.json"] == "shape"


def test_jobs_start_from_landed_files(spark, sf001, tmp_path):
    landed, root = tmp_path / "landed", str(tmp_path / "tables")
    for table in ("ratings", "movies", "districts"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").toPandas()
        landed.mkdir(exist_ok=True)
        rows.to_csv(landed / f"{table}-1.csv", index=False)
    accepted = src.validate_payloads(spark.read.parquet(f"{sf001}/rank_payloads.parquet")).where("accepted").select("payload_id")
    payloads = spark.read.parquet(f"{sf001}/rank_payloads.parquet").join(accepted, "payload_id")
    for r in payloads.orderBy("landed_at", "payload_id").collect():
        path = landed / "/".join(r.file_path.split("/")[-2:])
        path.parent.mkdir(exist_ok=True)
        path.write_text(r.body, encoding="utf-8")
    files.load_files(spark, str(landed), root)
    for job in (ratings.worst_movies_sql, snapshots.flatten_snapshots):
        expected = sorted(map(str, job(spark, sf001).collect()))
        assert expected and sorted(map(str, job(spark, root).collect())) == expected


def test_csv_by_region_reads_bom_index_and_quotes(spark, tmp_path):
    # made-up export file for the test
    text = '\ufeff"","id","name","review_avg","rank"\n"0","7","Say ""Hi"", Bo","4.5","1"\n"1","8"," pad","","2"\n'
    (tmp_path / "rank-북 +구.csv").write_text(text, encoding="utf-8")
    (tmp_path / "rank-동.csv").write_text('"","id","name","review_avg","rank"\n"0","9","x","5.0","1"\n',
                                         encoding="utf-8")
    df = files.read_csv_by_region(spark, str(tmp_path), "_c0 int, id bigint, name string, review_avg double, rank int")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(0, 7, 'Say "Hi", Bo', 4.5, 1, "북 +구"), (0, 9, "x", 5.0, 1, "동"), (1, 8, " pad", None, 2, "북 +구")]


def test_lines_are_numbered_per_file(spark, tmp_path):
    (tmp_path / "ratings-000.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.0,4\n\n5,6,1.0,\n")
    (tmp_path / "movies-000.csv").write_text("movieId,title,genres\n1,A,B\n")
    got = sorted(tuple(r) for r in files.read_lines(spark, str(tmp_path)).collect())
    assert got == [("movies-000.csv", 1, "movieId,title,genres"), ("movies-000.csv", 2, "1,A,B"),
                   ("ratings-000.csv", 1, "userId,movieId,rating,timestamp"), ("ratings-000.csv", 2, "1,2,3.0,4"),
                   ("ratings-000.csv", 3, ""), ("ratings-000.csv", 4, "5,6,1.0,")]


def test_xml_rows_keep_leading_zeros(spark, tmp_path):
    doc = ("<FL><list_total_count>5</list_total_count><row><LCNS_NO>007</LCNS_NO><SHOP_NM>A &amp; B</SHOP_NM>"
           "</row><row><LCNS_NO>010</LCNS_NO></row></FL>")
    folder = tmp_path / "feed" / "FL"
    folder.mkdir(parents=True)
    (folder / "250101.xml").write_text(doc)
    (folder / "250102.xml").write_text("<FL><list_total_count>0</list_total_count></FL>")
    df = files.read_xml_rows(spark, str(folder), "LCNS_NO string, SHOP_NM string")
    got = sorted((r["LCNS_NO"], r["SHOP_NM"], r["file_path"].rsplit("/", 1)[-1]) for r in df.collect())
    assert got == [("007", "A & B", "250101.xml"), ("010", None, "250101.xml")]


def test_manifest_lists_files_without_reading_them(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "rank-x.json").write_text("{}")
    (tmp_path / "rank-y.json").write_text('{"restaurants": []}')
    got = sorted((r["path"].rsplit("/", 1)[-1], r["length"]) for r in files.file_manifest(spark, str(tmp_path)).collect())
    assert got == [("rank-x.json", 2), ("rank-y.json", 19)]


def test_typed_and_inferred_csv_and_sql_over(spark, tmp_path):
    # made-up rating file for the test
    (tmp_path / "ratings.csv").write_text('userId,movieId,rating,timestamp\n1,"10",4.5,100\n2,10,"3.0",\n')
    typed = files.read_csv_typed(spark, str(tmp_path), "userId bigint, movieId bigint, rating double, timestamp bigint")
    assert sorted(tuple(r) for r in typed.collect()) == [(1, 10, 4.5, 100), (2, 10, 3.0, None)]
    inferred = files.read_csv_inferred(spark, str(tmp_path))
    assert inferred.columns == ["userId", "movieId", "rating", "timestamp"]
    assert dict(inferred.dtypes)["userId"] == "int"
    means = files.sql_over(spark, "SELECT movieId, avg(rating) AS score FROM {r} GROUP BY movieId", r=typed)
    assert [tuple(r) for r in means.collect()] == [(10, 3.75)]
