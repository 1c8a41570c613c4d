"""Column helpers: parsing, text folding, number formats, dates and the verdict."""

import datetime as dt

from pyspark.sql import functions as F

from tolvane.functions import dates, numbers, text, tolerance
from tolvane.functions.labels import maintenance_label


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_in_tolerance_edges(spark):
    rows = [(10.0, 0.5, 0.25, 9.5), (10.0, 0.5, 0.25, 10.25), (10.0, 0.5, 0.25, 9.499), (10.0, 0.5, 0.25, 10.251),
            (0.7, 0.1, 0.1, 0.8), (0.4, 0.1, 0.1, 0.3)]
    df = spark.createDataFrame(rows, "nominal_value double, tolerance_minus double, tolerance_plus double, "
                                     "measured_value double")
    got = [r[0] for r in df.select(tolerance.in_tolerance()).collect()]
    # Binary doubles: 0.7 + 0.1 is 0.7999999999999999 and 0.4 - 0.1 is 0.30000000000000004.
    assert got == [True, True, False, False, False, False]


def test_negative_tolerance_is_not_made_absolute(spark):
    df = spark.createDataFrame([(10.0, -0.5, 1.0, 10.2)], "nominal_value double, tolerance_minus double, "
                                                          "tolerance_plus double, measured_value double")
    assert df.select(tolerance.in_tolerance()).first()[0] is False


def test_parse_integer(spark):
    got = one(spark, numbers.parse_integer, [" 12 ", "+3", "-4", "1.0", "1_0", "", None, "x", "99999999999999999999"])
    assert got == [12, 3, -4, None, None, None, None, None, None]


def test_parse_decimal(spark):
    got = one(spark, numbers.parse_decimal, ["1.5", " 2 ", "3e2", ".5", "5.", "1,5", "x", "1.5d", "inf", "nan",
                                              "1e999", "", "  "])
    assert got == [1.5, 2.0, 300.0, 0.5, 5.0, None, None, None, None, None, None, None, None]


def test_parse_positive_integer(spark):
    got = one(spark, numbers.parse_positive_integer, ["0", "-1", "1.5", "1", "abc", "  70000 ", "+5"])
    assert got == [None, None, None, 1, None, 70000, 5]


def test_plain_and_compact_numbers(spark):
    vals = [0.0005, 0.1, 1.0, 0.05, -0.1, 12.5, 0.0, -0.0]
    assert one(spark, numbers.plain_number, vals, "double") == ["0.0005", "0.1", "1.0", "0.05", "-0.1", "12.5", "0.0",
                                                                 "-0.0"]
    assert one(spark, numbers.compact_number, vals, "double") == ["0.0005", "0.1", "1", "0.05", "-0.1", "12.5", "0",
                                                                   "0"]


def test_thousands(spark):
    assert one(spark, numbers.thousands, [48200, 0, 1234567], "bigint") == ["48,200", "0", "1,234,567"]


def test_form_date_requires_padded_day_first(spark):
    got = one(spark, dates.parse_form_date, ["05-03-2024", "2024-03-05", "5-3-2024", "31-02-2024", "", None])
    assert got == [dt.date(2024, 3, 5), None, None, None, None, None]


def test_loose_date_year_first_then_day_first(spark):
    got = one(spark, dates.parse_loose_date, ["2024-03-05", "5-3-2024", "31-02-2024", "05.03.2025", "", "2025-3-5"])
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, dt.date(2025, 3, 5)]


def test_display_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 8, 7, 59), False), (dt.datetime(2024, 3, 5), True)],
                               "ts timestamp_ntz, d boolean")
    got = [r[0] for r in df.select(dates.display_timestamp(F.col("ts"), F.col("d"))).collect()]
    assert got == ["05-03-2024 08:07", "05-03-2024"]


def test_ascii_case_folding_leaves_cyrillic(spark):
    assert one(spark, text.ascii_lower, ["CAP", "КАПАК"]) == ["cap", "КАПАК"]


def test_like_search_and_unicode_pick(spark):
    names = ["CAP", "Капак", "a%b", "a\\b"]
    df = spark.createDataFrame([(n,) for n in names], "n string")

    def hits(cond):
        return [r[0] for r in df.filter(cond).collect()]

    assert hits(text.contains_pattern(F.col("n"), "cap")) == ["CAP"]
    assert hits(text.contains_pattern(F.col("n"), "c_p")) == ["CAP"]
    assert hits(text.contains_pattern(F.col("n"), "капак")) == []
    assert hits(text.contains_pattern(F.col("n"), "\\")) == ["a\\b"]
    assert hits(text.contains_unicode_ci(F.col("n"), "cap")) == ["CAP"]
    assert hits(text.contains_unicode_ci(F.col("n"), "c_p")) == []
    assert hits(text.contains_unicode_ci(F.col("n"), "капак")) == ["Капак"]
    assert hits(text.contains_unicode_ci(F.col("n"), "%")) == ["a%b"]


def test_strip_whitespace_of_any_kind(spark):
    assert one(spark, text.strip_ws, [" \tcap\n ", " x "]) == ["cap", "x"]


def test_pdf_names(spark):
    got = one(spark, text.is_pdf_name, ["a.PDF", "b.Pdf", "c.pdf.exe", "d.docx", "", None, ".pdf"])
    assert got == [True, True, False, False, False, False, True]


def test_maintenance_labels(spark):
    got = one(spark, maintenance_label, ["preventive", "Preventive", "annual", None, "other"])
    assert got == ["Профилактична", "Preventive", "annual", None, "Друго"]
