"""Text export of the monthly and yearly series.

Monthly line: ``d/m/yyyy,price,peak,return_pct,ytd_pct``.
Yearly line: ``asset-m/yyyy,price,return_pct,worst_drawdown_pct,episode``,
with ``episode`` either ``none`` or ``d-m-yyyy --> d-m-yyyy`` (peak to
trough). Dates have unpadded day and month. Numbers are written as the
shortest text that reads back as the same double, Java style: ``.0`` on
whole numbers, scientific form (``1.0E-4``, ``1.2345E7``) below 0.001 or from
10^7 up; a null is written ``null``.

Spark's own double-to-string cast is not the shortest on every JVM, so the number
text is put together from built-in expressions, like the rest of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def number_text(c: Column) -> Column:
    """Shortest text that reads back as the same double, in Java's layout; ``null`` for nulls.

    The number is written with 15, 16 and 17 digits in turn, and the first text that
    casts back to it gives its digits. 17 digits always do. Numbers closer to 0 than
    1e-307 can have a digit more than they need.
    """
    size = F.abs(c)
    texts = [F.format_string(f"%.{n - 1}e", size) for n in (15, 16, 17)]
    text = F.when(texts[0].cast("double") == size, texts[0]).when(texts[1].cast("double") == size, texts[1]).otherwise(texts[2])

    def layout(parts: Column) -> Column:
        digits, point = parts["digits"], parts["point"]
        plain = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= F.length(digits), F.concat(F.rpad(digits, point, "0"), F.lit(".0")))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
        )
        rest = F.substring(digits, F.lit(2), F.length(digits))
        scientific = F.concat(
            F.left(digits, F.lit(1)), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest), F.lit("E"), (point - 1).cast("string")
        )
        return F.when((size >= 1e-3) & (size < 1e7), plain).otherwise(scientific)

    # Such a text is one digit, a point, more digits, "e" and the exponent.
    digits = F.regexp_replace(F.substring_index(text, "e", 1), r"\.|\.?0+$", "")
    parts = F.struct(digits.alias("digits"), (F.substring_index(text, "e", -1).cast("int") + 1).alias("point"))
    sign = F.when(c.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(size == float("inf"), F.concat(sign, F.lit("Infinity")))
        .when(size == 0, F.concat(sign, F.lit("0.0")))
        # The array has one value: it works the parts out once and gives them a name.
        .otherwise(F.concat(sign, F.transform(F.array(parts), layout)[0]))
    )


def _date_text(c: Column, sep: str) -> Column:
    return F.date_format(c, f"d{sep}M{sep}yyyy")


def monthly_lines(series: DataFrame) -> DataFrame:
    """(asset, date, line) for each monthly series row."""
    line = F.concat_ws(
        ",",
        _date_text(F.col("date"), "/"),
        number_text(F.col("price")),
        number_text(F.col("peak")),
        number_text(F.col("return_pct")),
        number_text(F.col("ytd_pct")),
    )
    return series.select("asset", "date", line.alias("line"))


def yearly_lines(series: DataFrame) -> DataFrame:
    """(asset, date, line) for each yearly series row, with its worst episode."""
    episode = F.when(
        F.col("worst_peak_date").isNull() & F.col("worst_trough_date").isNull(), F.lit("none")
    ).otherwise(
        F.concat_ws(" --> ", _date_text(F.col("worst_peak_date"), "-"), _date_text(F.col("worst_trough_date"), "-"))
    )
    head = F.concat(F.col("asset"), F.lit("-"), F.date_format(F.col("date"), "M/yyyy"))
    line = F.concat_ws(
        ",",
        head,
        number_text(F.col("price")),
        number_text(F.col("return_pct")),
        number_text(F.col("worst_drawdown_pct")),
        episode,
    )
    return series.select("asset", "date", line.alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write lines as text, one folder per asset, in date order within each asset.

    Rows are hash-partitioned by asset so each asset's folder is written by
    one task, sorted by date within it. Series rows per asset are bounded by
    the calendar (one per month or year), so no task grows with the data.
    """
    (
        lines.repartition("asset")
        .sortWithinPartitions("asset", "date")
        .select("asset", "line")
        .write.mode(mode)
        .partitionBy("asset")
        .text(path)
    )


def export_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series lines of every asset in the quote feed."""
    from peakline import catalog

    return monthly_lines(catalog.monthly_series(spark, data_dir))


def export_yearly_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly series lines (years 2000 to 2019) of every asset in the quote feed."""
    from peakline import catalog

    return yearly_lines(catalog.yearly_series(spark, data_dir))
