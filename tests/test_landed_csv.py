"""Landed CSV lines: spreadsheet quoting, headers, blanks, field counts, quarantine."""

import pytest

from rankfold.sources import landed_csv as src

# made-up landed lines for the test, several deliberately malformed
LINES = [
    ("landing/movies-000.csv", 1, "\ufeffmovieId,title,genres"),
    ("landing/movies-000.csv", 2, '1,"Say ""Hi"", Bo",A|B'),
    ("landing/movies-000.csv", 3, "2,  Padded (1999) ,"),
    ("landing/movies-000.csv", 4, "movieId,title,genres"),
    ("landing/movies-000.csv", 5, "3,Salt House, The (2014),Drama"),
    ("landing/movies-000.csv", 6, "  "),
    ("landing/movies-000.csv", 7, '"4",Quoted id,C'),
    ("landing/movies-001.csv", 1, "1,Newer title,Z"),
    ("landing/ratings-000.csv", 1, "userId,movieId,rating,timestamp"),
    ("landing/ratings-000.csv", 2, "10,1,4.0,1600000000"),
    ("landing/ratings-000.csv", 3, "10,1,4.0,"),
    ("landing/ratings-000.csv", 4, '11,2,"2.5",1600000001'),
    ("landing/ratings-000.csv", 5, "11,2,four,1600000001"),
    ("landing/ratings-000.csv", 6, "11,2,4.0,1600000001,extra"),
    ("landing/ratings-000.csv", 7, "11,2,4.0"),
    ("landing/ratings-000.csv", 8, ""),
    ("landing/ratings-000.csv", 9, "12x,2,4.0,1"),
    ("landing/ratings-000.csv", 10, " 13 , 3 , 1.5 , 7 "),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_fields_split_the_spreadsheet_way(spark):
    # made-up lines for the test; the last two leave a quote open
    df = spark.createDataFrame([('1,"Say ""Hi"", Bo",A|B',), ('a,,"",b',), (' x , "y, z" ',), ('""""',),
                                ('1,"abc,def',), ('"a"b"c,d',)], "line string")
    got = [r[0] for r in df.select(src.csv_fields("line")).collect()]
    assert got == [["1", 'Say "Hi", Bo', "A|B"], ["a", "", "", "b"], ["x", "y, z"], ['"'],
                   ["1", "abc,def"], ["abc,d"]]


def test_classify_routes_by_content(lines):
    got = {(r["file_name"][8:18], r["line_no"]): (r["kind"], r["fields"]) for r in src.classify_lines(lines).collect()}
    assert got[("movies-000", 1)] == ("header", 3)
    assert got[("movies-000", 2)] == ("movie", 3)
    assert got[("movies-000", 5)] == ("reject", 4)
    assert got[("movies-000", 6)] == ("blank", 0)
    assert got[("movies-000", 7)] == ("movie", 3)
    assert got[("ratings-00", 3)] == ("rating", 4)
    assert got[("ratings-00", 5)] == ("reject", 4)
    assert got[("ratings-00", 6)] == ("reject", 5)
    assert got[("ratings-00", 7)] == ("movie", 3)
    assert got[("ratings-00", 8)] == ("blank", 0)
    assert got[("ratings-00", 10)] == ("rating", 4)


@pytest.fixture(scope="module")
def landed(lines, tmp_path_factory):
    return src.land(lines, str(tmp_path_factory.mktemp("landed") / "lines"))


def test_ratings_load_and_quarantine(landed):
    ratings = landed.rejects.where("file_name like '%ratings%'")
    rows = sorted(tuple(r) for r in landed.ratings.collect())
    assert rows == [("landing/ratings-000.csv", 2, 10, 1, 4.0, 1600000000),
                    ("landing/ratings-000.csv", 3, 10, 1, 4.0, None),
                    ("landing/ratings-000.csv", 4, 11, 2, 2.5, 1600000001),
                    ("landing/ratings-000.csv", 10, 13, 3, 1.5, 7)]
    assert sorted(r["line_no"] for r in ratings.collect()) == [5, 6, 7, 9]


def test_movies_load_keeps_last_line_per_id(landed):
    movies = landed.rejects.where("file_name like '%movies%'")
    rows = {r["movie_id"]: (r["title"], r["genres"], r["file_name"][-7:-4]) for r in landed.movies.collect()}
    assert rows == {1: ("Newer title", "Z", "001"), 2: ("Padded (1999)", None, "000"), 4: ("Quoted id", "C", "000")}
    assert [(r["line_no"], r["reason"]) for r in movies.collect()] == [(5, "fields=4")]


def test_mixed_records_feed_the_title_ranking(lines):
    ratings, movies, rejects = src.mixed_records(src.classify_lines(lines))
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 4.0), (1, 4.0), (2, 2.5), (3, 1.5)]
    titles = dict(tuple(r) for r in movies.collect())
    assert titles[1] == "Newer title" and titles[11] == "2"
    assert rejects.count() == 4
