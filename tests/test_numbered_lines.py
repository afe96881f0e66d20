"""Line numbers of raw text files, however Spark cuts them."""

import gzip

from usage_analytics.plans import ingest
from usage_analytics.session import fresh_dir
from usage_analytics.sources.tables import read_numbered_lines

LINE = 'host{} - - [15/Jun/2026:10:00:00 +0000] "GET /a{} HTTP/1.0" 200 5'


def write_files(folder):
    """Made-up logs: one long file, one with blank lines and mixed line ends, one compressed."""
    (folder / "web").mkdir()
    (folder / "web" / "long").write_text("".join(LINE.format(i, i) + "\n" for i in range(5000)))
    (folder / "web" / "mixed").write_bytes(b"\n".join([b"", LINE.format(1, 1).encode(), b"", b"\r", b"bad\r" + LINE.format(2, 2).encode()]))
    with gzip.open(folder / "packed.gz", "wt") as f:
        f.writelines(LINE.format(i, i) + "\n" for i in range(3000))


def numbers(df):
    return {(r.source_file.rsplit("/", 1)[1], r.line_no): r.line for r in df.collect()}


def test_numbers_do_not_depend_on_parts(spark, tmp_path):
    write_files(tmp_path)
    paths = [f"{tmp_path}/web", str(tmp_path / "packed.gz")]
    whole = numbers(read_numbered_lines(spark, paths))
    assert [whole["long", i + 1] for i in range(5000)] == [LINE.format(i, i) for i in range(5000)]
    assert [whole["packed", i + 1] for i in range(3000)] == [LINE.format(i, i) for i in range(3000)]
    assert [whole.get(("mixed", i)) for i in range(1, 8)] == ["", LINE.format(1, 1), "", "", "bad", LINE.format(2, 2), None]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(paths).rdd.getNumPartitions() > 10
        assert numbers(read_numbered_lines(spark, paths)) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_folders_are_loaded_once(spark, tmp_path):
    write_files(tmp_path)
    out = fresh_dir(spark, "log-files-test")
    ingest.ingest_log_files(spark, f"{tmp_path}/web", out)
    (tmp_path / "web" / "later").write_text(LINE.format(9, 9) + "\n")
    for _ in range(2):
        table, quarantine = ingest.ingest_log_files(spark, [f"{tmp_path}/web", str(tmp_path / "packed.gz")], out)
        assert table.count() == 5000 + 2 + 3000 + 1
        assert sorted((r.line_no, r.line) for r in quarantine.collect()) == [(1, ""), (3, ""), (4, ""), (5, "bad")]
    assert table.columns == ["source_file", "line_no", "host", "url", "day", "hour", "status", "size"]


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "log").write_text("a\nb\n")
    lines = read_numbered_lines(spark, str(tmp_path))
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "a"), (2, "b")]
