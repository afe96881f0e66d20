"""Field rules on small lines made up for the tests, some of them deliberately malformed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf
from usage_analytics.functions import ratings as rf
from usage_analytics.functions import words as wf
from usage_analytics.operators import logs, ratings


def _one(spark, line, col):
    return spark.createDataFrame([(line,)], "line string").select(col.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "line, expected",
    [
        ('h - - [x] "GET /Docs/Index.HTML HTTP/1.0" 200 5', "/docs/index.html"),
        ('h - - [x] "GET /img/logo_small.gif HTTP/1.0" 200 5', "/img/logo"),
        ('h - - [x] "GET /find.cgi?q=1 HTTP/1.0" 200 5', "/find.cgi"),
        ('h - - [x] "GET / HTTP/1.0" 200 5', "/"),
        ('h - - [x] "GET index.html HTTP/1.0" 200 5', "/1.0"),
        ('h - - [x] "GET http://h.example/a HTTP/1.0" 200 5', "//h.example/a"),
        ('h - - [x] "GET /a.html" 200 5', "/a.html"),
        ('h - - [x] "junk" 200 5', ""),
        ('h - - [x] "OPTIONS * HTTP/1.0" 200 5', "/1.0"),
        ("h - - [x] no quotes 200 5", None),
        ('h - - [x] "" 200 5', None),
        ('h - - [x] "GET /a "b" /c" 200 5', "/a"),
    ],
)
def test_url(spark, line, expected):
    assert _one(spark, line, lf.url("line")) == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a 200 512", 200),
        ("a 404 -", 404),
        ("a 1200 55", 200),
        ("a 200 512\r", 200),
        ("a 200 512 ", None),
        ("a 200\t512", None),
        ('a 200 512 "-" "agent"', None),
        ("a 200 512\r\r", None),
        ("", None),
    ],
)
def test_status(spark, line, expected):
    assert _one(spark, line, lf.status("line")) == expected


@pytest.mark.parametrize(
    "line, expected",
    [("  A.example - -", "A.example"), ("", None), ("   ", None), ("\tx y", "x")],
)
def test_host(spark, line, expected):
    assert _one(spark, line, lf.host("line")) == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("[01/Jul/1995:09:15:00 -0400]", "01/Jul/1995:09"),
        ("[01/J_l/1995:09:15:00 -0400]", "01/J_l/1995:09"),
        ("[99/Jul/1995:77:00:00 -0400]", "99/Jul/1995:77"),
        ("[-]", None),
    ],
)
def test_hour_key(spark, line, expected):
    assert _one(spark, line, lf.hour_key("line")) == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("[14/Jun/2026:20:01:22 -0400]", dt.datetime(2026, 6, 15, 0, 1, 22)),
        ("[15/Jun/2026:00:00:00 +0000]", dt.datetime(2026, 6, 15, 0, 0, 0)),
        ("[15/Jun/2026:01:30:00 +0130]", dt.datetime(2026, 6, 15, 0, 0, 0)),
        ("[31/Jun/2026:10:00:00 -0400]", None),
        ("[15/JUL/2026:10:00:00 -0400]", None),
        ("[15/Jul/2026:24:00:00 -0400]", None),
        ("[15/Jul/2026:23:59:60 -0400]", None),
        ("[-]", None),
    ],
)
def test_event_time(spark, line, expected):
    got = _one(spark, line, F.date_format(lf.event_time("line"), "yyyy-MM-dd HH:mm:ss"))
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None)


def test_rejects_of_empty_line(spark):
    df = spark.createDataFrame([("",), ('h - - [01/Jul/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 1',)], "line string")
    rows = logs.log_rejects(df).collect()
    assert sorted(r["field"] for r in rows) == ["host", "hour_key", "status", "url"]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("Hello, hello HELLO!", ["hello", "hello", "hello"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["ab"]),
        ("don't -- café", ["dont", "", "caf"]),
        ("Naïve", ["nave"]),
        ("x \r", ["x", ""]),
    ],
)
def test_words(spark, line, expected):
    assert _one(spark, line, wf.words("line")) == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("1::2::3::4", (1, 2, 3.0)),
        ("1::2::3::4::", (1, 2, 3.0)),
        ("1::2::3::text", (1, 2, 3.0)),
        (" 1:: 2 ::3.5 ::4", (1, 2, 3.5)),
        ("1::2::-1::4", (1, 2, -1.0)),
        ("1::2::3::", None),
        ("1::2::3::4::5", None),
        ("1:2::3::4", None),
        ("", None),
        ("x::2::3::4", None),
        ("NaN::2::3::4", None),
        ("1::2::3::4:::", None),
        ("1::2::3::4::::", (1, 2, 3.0)),
        ("99999999999::2::3::4", None),
    ],
)
def test_rating_lines(spark, line, expected):
    df = spark.createDataFrame([(line, "f", 1)], "line string, source_file string, line_no bigint")
    rows = ratings.load_ratings(df).collect()
    assert [tuple(r) for r in rows] == ([expected] if expected else [])


def test_rating_reject_reasons(spark):
    df = spark.createDataFrame(
        [("1::2::3::",), ("x::y::3::4",), ("1::2::3::4",), ("1::2::3::4",), ("1::2::bad::4",)], "line string"
    )
    got = sorted((r["value"], r["field"]) for r in ratings.rating_rejects(df).collect())
    assert got == [
        ("1::2::3::", "field_count"), ("1::2::bad::4", "rating"), ("x::y::3::4", "item_id"), ("x::y::3::4", "user_id"),
    ]


def test_items_keep_greatest_title(spark):
    df = spark.createDataFrame(
        [("7::B::Drama",), ("7::A",), ("8::Dawn: Part Two (1999)::Drama|War",), ("x::bad",), ("9",), ("",)],
        "line string",
    )
    got = sorted(tuple(r) for r in ratings.load_items(df).collect())
    assert got == [(7, "B"), (8, "Dawn: Part Two (1999)")]
    assert sorted(r["value"] for r in ratings.item_rejects(df).collect()) == ["", "9", "x::bad"]


def test_next_user_id_of_nothing(spark):
    empty = spark.createDataFrame([], "user_id int, item_id int, rating float")
    with pytest.raises(Exception, match="no ratings"):
        ratings.next_user_id(empty).collect()


def test_draw_is_reproducible(spark):
    df = spark.createDataFrame([(1, 2)], "user_id int, item_id int")
    u = df.select(rf.uniform(42, "pick", "user_id", "item_id").alias("u")).first()["u"]
    import hashlib

    assert u == int(hashlib.md5(b"42:pick:1:2").hexdigest()[:8], 16) / 2**32


def test_reports_can_fail_on_malformed_lines(spark):
    df = spark.createDataFrame(
        [('h - - [01/Jul/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 1',), ("no request here 200 1",)], "line string"
    )
    assert logs.top_urls(df).collect()[0]["url"] == "/a"
    with pytest.raises(Exception, match="no url"):
        logs.top_urls(df, on_error="fail").collect()
    with pytest.raises(ValueError):
        logs.top_urls(df, on_error="ignore")


@pytest.mark.parametrize(
    "line, expected",
    [
        ('h - - [x] "GET / HTTP/1.0" 200 5 "http://www.Site.example/a?b" "agent"', "www.site.example"),
        ('h - - [x] "GET / HTTP/1.0" 200 5 "https://x.example:8080/" "agent"\r', "x.example"),
        ('h - - [x] "GET / HTTP/1.0" 200 5 "-" "agent"', None),
        ('h - - [x] "GET / HTTP/1.0" 200 5', None),
        ('h - - [x] "GET / HTTP/1.0" 200 5 "/relative" "agent"', None),
    ],
)
def test_referrer_host(spark, line, expected):
    assert _one(spark, line, lf.referrer_host(lf.referrer("line"))) == expected


def test_referring_site_of_a_request_without_a_path(spark):
    from usage_analytics.operators.logs import referrer_hosts

    ending = ' 200 5 "http://x.example/y" "agent/1.0"'
    lines = [(f'a - - [-] "{request}"{ending}',) for request in ("GET", "GET /b HTTP/1.0", "GET /b")]
    got = referrer_hosts(spark.createDataFrame(lines, "line string")).collect()
    assert [tuple(r) for r in got] == [("x.example", 3, 1)]
