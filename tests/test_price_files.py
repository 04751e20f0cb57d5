"""Raw price-file parsing, quarantine and loading on hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import d, rows_by
from peakline.plans.jobs import run_ingest
from peakline.sources import price_files as pf

FILES_SCHEMA = "file_id long, path string, asset string, asset_class string, date_format string, registered_at timestamp"
LINES_SCHEMA = "path string, line_no long, value string"

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2021, 1, 1)

# Made-up files for the test: an ISO file, a day-first file, a month-first
# file from a later vendor for the same asset, and a file with an unknown layout.
FILES = [
    (1, "/p/iso.csv", "A", "Stock", "YYYY-MM-DD", T0),
    (1, "/p/iso.csv", "A", "Stock", "YYYY-MM-DD", T0),
    (2, "/p/dmy.csv", "B", " bond", "dd/mm/yyyy", T0),
    (3, "/p/mdy.csv", "A", "stock", "MM/dd/yyyy", T1),
    (4, "/p/odd.csv", "C", None, "dd.mm.yyyy", T0),
]

LINES = [
    ("/p/iso.csv", 1, "Date,Open,High,Low,Close,Adj Close,Volume"),
    ("/p/iso.csv", 2, "2011-3-14,1,1,1, 1 , 87"),
    ("/p/iso.csv", 3, "2011-03-15,1,1,1,1,88.5,100\r"),
    ("/p/iso.csv", 4, "   \t"),
    ("/p/iso.csv", 5, ""),
    ("/p/iso.csv", 6, "2011-02-30,1,1,1,1,90"),
    ("/p/iso.csv", 7, "2011-03-16,1,1,1,1,n/a"),
    ("/p/iso.csv", 8, "2011-03-17,1,1,1,1,1e400"),
    ("/p/iso.csv", 9, "2011-03-18,1,1,1,1,12,5"),
    ("/p/iso.csv", 10, "2011-03-10,1,1,1,1,-3"),
    ("/p/iso.csv", 11, "﻿2011-03-19,1,1,1,1,91"),
    ("/p/iso.csv", 12, "﻿"),
    ("/p/iso.csv", 13, "2011-03-20,null,null"),
    ("/p/dmy.csv", 1, "14/3/2011,1,1,1, 1 , 87"),
    ("/p/dmy.csv", 2, "13/13/2011,1,1,1,1,88"),
    ("/p/mdy.csv", 1, "3/15/2011,1,1,1,1,70"),
    ("/p/odd.csv", 1, "15.03.2011,1,1,1,1,70"),
    ("/p/none.csv", 1, "2011-03-15,1,1,1,1,70"),
]


def frames(spark):
    return spark.createDataFrame(FILES, FILES_SCHEMA), spark.createDataFrame(LINES, LINES_SCHEMA)


def test_blank_lines_and_fields(spark):
    files, lines = frames(spark)
    kept = {(r["path"], r["line_no"]) for r in pf.drop_blank_lines(lines).collect()}
    assert ("/p/iso.csv", 4) not in kept and ("/p/iso.csv", 5) not in kept
    assert ("/p/iso.csv", 12) in kept
    fields = rows_by(pf.extract_quote_fields(lines), "path", "line_no")
    assert fields[("/p/iso.csv", 2)]["price_text"] == "87"
    assert fields[("/p/iso.csv", 3)]["price_text"] == "88.5"
    assert fields[("/p/iso.csv", 9)]["price_text"] == "12"
    assert fields[("/p/iso.csv", 13)]["price_text"] is None


def test_clean_prices(spark):
    _, lines = frames(spark)
    prices = rows_by(pf.clean_prices(lines), "path", "line_no")
    assert (prices[("/p/iso.csv", 2)]["price"], prices[("/p/iso.csv", 2)]["price_valid"]) == (87.0, True)
    for bad in (7, 8, 13):
        assert (prices[("/p/iso.csv", bad)]["price"], prices[("/p/iso.csv", bad)]["price_valid"]) == (0.0, False)
    assert (prices[("/p/iso.csv", 10)]["price"], prices[("/p/iso.csv", 10)]["price_valid"]) == (-3.0, True)


def test_dates_and_rejections(spark):
    files, lines = frames(spark)
    dates = rows_by(pf.normalize_dates(files, lines), "path", "line_no")
    assert dates[("/p/iso.csv", 2)]["date"] == d("2011-03-14")
    assert dates[("/p/dmy.csv", 1)]["date"] == d("2011-03-14")
    assert dates[("/p/mdy.csv", 1)]["date"] == d("2011-03-15")
    for bad in [("/p/iso.csv", 6), ("/p/iso.csv", 11), ("/p/dmy.csv", 2), ("/p/odd.csv", 1)]:
        assert dates[bad]["date"] is None
    rejected = rows_by(pf.rejected_lines(files, lines), "path", "line_no")
    assert rejected[("/p/iso.csv", 1)]["reason"] == "bad_date"
    assert rejected[("/p/odd.csv", 1)]["reason"] == "unknown_format"
    assert rejected[("/p/none.csv", 1)]["reason"] == "unlisted_file"
    assert rejected[("/p/iso.csv", 12)]["value"] == "﻿"
    parsed = pf.parse_price_lines(files, lines).count()
    non_blank = pf.drop_blank_lines(lines).count()
    assert parsed + len(rejected) == non_blank


def test_ingest_prefers_the_latest_registered_file(spark):
    files, lines = frames(spark)
    out = rows_by(pf.ingest_price_files(files, lines), "asset", "date")
    chosen = out[("A", d("2011-03-15"))]
    assert (chosen["file_id"], chosen["price"], chosen["asset_class"]) == (3, 70.0, "stock")
    assert out[("B", d("2011-03-14"))]["asset_class"] == " bond"
    report = rows_by(pf.file_load_report(files, lines), "file_id")
    iso = report[1]
    assert iso["n_lines"] == iso["n_blank"] + iso["n_parsed"] + iso["n_rejected"]
    assert (iso["n_blank"], iso["n_out_of_order"]) == (2, 1)
    assert report[4]["n_parsed"] == 0 and report[4]["n_rejected"] == 1


def test_run_ingest_writes_and_reruns_the_same_table(spark, scratch_dir):
    files, lines = frames(spark)
    files.write.parquet(f"{scratch_dir}/files")
    lines.write.parquet(f"{scratch_dir}/lines")
    args = (spark, f"{scratch_dir}/files", f"{scratch_dir}/lines", f"{scratch_dir}/prices", f"{scratch_dir}/quarantine")
    first = sorted(run_ingest(*args, rejected_files_path=f"{scratch_dir}/rejected").collect())
    with pytest.raises(Exception):
        run_ingest(*args)
    second = sorted(run_ingest(*args, mode="overwrite").collect())
    assert first == second
    assert spark.read.parquet(f"{scratch_dir}/rejected").collect()[0]["file_id"] == 4
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == pf.rejected_lines(files, lines).count()


def test_out_of_order_count_does_not_depend_on_chunking(spark, data_root, monkeypatch):
    data = f"{data_root}/odd"
    files = spark.read.parquet(f"{data}/price_files.parquet")
    lines = spark.read.parquet(f"{data}/price_lines.parquet")
    whole = sorted(pf.file_load_report(files, lines).collect())
    monkeypatch.setattr(pf, "ORDER_CHUNK", 3)
    assert sorted(pf.file_load_report(files, lines).collect()) == whole


def test_text_files_become_numbered_lines(spark, scratch_dir):
    from peakline.sources.text_files import read_price_lines

    # Made-up price files for the test: a header, a blank line, CR endings and no final newline.
    with open(f"{scratch_dir}/a.csv", "w", newline="") as f:
        f.write("Date,Open,High,Low,Close,Adj Close\r\n2011-03-14,1,1,1,1,87\r\n\r\n2011-03-15,1,1,1,1,88\r\n")
    with open(f"{scratch_dir}/b.csv", "w", newline="") as f:
        f.write("14/3/2011,1,1,1, 1 , 87\n\n15/3/2011,1,1,1,1,88")
    with open(f"{scratch_dir}/notes.txt", "w") as f:
        f.write("not a price file\n")
    lines = read_price_lines(spark, scratch_dir, path_glob="*.csv")
    got = {(r["path"].rsplit("/", 1)[1], r["line_no"]): r["value"] for r in lines.collect()}
    assert got == {
        ("a.csv", 1): "Date,Open,High,Low,Close,Adj Close\r",
        ("a.csv", 2): "2011-03-14,1,1,1,1,87\r",
        ("a.csv", 3): "\r",
        ("a.csv", 4): "2011-03-15,1,1,1,1,88\r",
        ("b.csv", 1): "14/3/2011,1,1,1, 1 , 87",
        ("b.csv", 2): "",
        ("b.csv", 3): "15/3/2011,1,1,1,1,88",
    }
    assert pf.drop_blank_lines(lines).count() == 5
    plain = {r["path"] for r in read_price_lines(spark, scratch_dir, path_glob="*.csv", path_as="path").collect()}
    assert plain == {f"{scratch_dir}/a.csv", f"{scratch_dir}/b.csv"}


@pytest.mark.parametrize("final_newline", [True, False])
def test_large_text_files_are_numbered_over_several_blocks(spark, scratch_dir, final_newline):
    from peakline.sources.text_files import read_price_lines

    # Made-up lines for the test; one file starts with a byte-order mark.
    files = {"marked.csv": ["\ufeff1990-01-02,x"] + [f"line {i}{' ' * (i % 90)}" for i in range(3000)],
             "plain.csv": ["" if i % 7 == 0 else f"é{i}\r" for i in range(2000)] + ["end"], "one.csv": ["\ufeff"]}
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n" * final_newline)
    open(f"{scratch_dir}/empty.csv", "w").close()
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = read_price_lines(spark, scratch_dir).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    if not final_newline:
        del want["one.csv", 1]  # a file of nothing but a mark has no line
    assert len(got) == len(want)
    assert {(r["path"].rsplit("/", 1)[1], r["line_no"]): r["value"] for r in got} == want


def test_folder_of_text_files_to_monthly_series(spark, scratch_dir):
    from peakline.operators.series import monthly_series
    from peakline.plans.jobs import run_text_files_monthly_series

    files, lines = frames(spark)
    for path in {r[0] for r in LINES}:
        with open(f"{scratch_dir}/{path.rsplit('/', 1)[1]}", "w", newline="", encoding="utf-8") as f:
            f.writelines(r[2] + "\n" for r in LINES if r[0] == path)
    listed = files.withColumn("path", F.concat(F.lit(scratch_dir), F.regexp_replace("path", "^/p", "")))
    out = f"{scratch_dir}-out"
    series = run_text_files_monthly_series(listed, scratch_dir, f"{out}/series", f"{out}/rejected", path_glob="*.csv", path_as="path")
    assert sorted(series.collect()) == sorted(monthly_series(pf.ingest_price_files(files, lines)).collect())
    rejected = {(r["path"].rsplit("/", 1)[1], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {(r["path"].rsplit("/", 1)[1], r["line_no"], r["reason"]) for r in pf.rejected_lines(files, lines).collect()}
