"""Hand-derived cases for service requests, documents, catalog changes and mold figures."""

import datetime as dt

from pyspark.sql import functions as F

from tolvane.operators import molds as mo, paging, service as sv
from tolvane.schemas import FILE_LISTING, MOLD_PROBLEMS, MOLD_REQUESTS, MOLDS
from tolvane.sources.documents import screen_documents

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def requests(spark, rows):
    """Made-up mold requests for the test: (seq, action, mold_id, actor, role, kind, value, problem_id)."""
    data = [(seq, T0 + dt.timedelta(minutes=seq), action, mold, None, None, pid, actor, role, kind, None, value)
            for seq, action, mold, actor, role, kind, value, pid in rows]
    return spark.createDataFrame(data, MOLD_REQUESTS)


def molds_frame(spark, rows):
    return spark.createDataFrame(
        [(i, p, f"Mold {i}", f"M{i:04d}", c, t, None, "active", T0, None, None) for i, p, c, t in rows], MOLDS)


def test_rework_cost_parsing_and_missing_fields(spark):
    r = requests(spark, [(1, "add_rework", 5, "tech", "user", "polish", "abc", None),
                         (2, "add_rework", 5, "tech", "user", "polish", " 85.50 ", None),
                         (3, "add_rework", 5, "", "user", "polish", "3e2", None),
                         (4, "add_rework", 5, "tech", "user", "polish", "1 200", None)])
    got = {x.seq: (x.status, x.cost) for x in sv.record_rework(r).collect()}
    assert got == {1: ("ok", 0.0), 2: ("ok", 85.5), 3: ("missing_field", None), 4: ("ok", 0.0)}


def test_thresholds_accept_positive_integers_only(spark):
    r = requests(spark, [(1, "set_threshold", 1, "a", "user", None, "0", None),
                         (2, "set_threshold", 1, "a", "user", None, "-1", None),
                         (3, "set_threshold", 1, "a", "user", None, "1.5", None),
                         (4, "set_threshold", 2, "a", "user", None, "1", None),
                         (5, "set_threshold", 2, "a", "user", None, "  70000 ", None)])
    m = molds_frame(spark, [(1, 1, 0, 50000), (2, 2, 0, 50000), (3, 3, 0, 50000)])
    got = {x.id: (x.maintenance_threshold, x.changed) for x in sv.set_thresholds(r, m).collect()}
    assert got == {1: (50000, False), 2: (70000, True), 3: (50000, False)}


def test_problem_authorization(spark):
    problems = spark.createDataFrame([(1, 9, "flash", "", "qc1", T0, None, "open")], MOLD_PROBLEMS)
    r = requests(spark, [(1, "edit_problem", None, "qc1", "user", "burn", "x", 1),
                         (2, "edit_problem", None, "qc2", "user", "burn", "x", 1),
                         (3, "delete_problem", None, "qc9", "admin", None, None, 1),
                         (4, "edit_problem", None, "qc1", "user", "burn", "x", 77),
                         (5, "edit_problem", None, "qc1", "user", "late", "y", 1)])
    got = {x.seq: x.decision for x in sv.authorize_problem_changes(r, problems).collect()}
    assert got == {1: "ok", 2: "forbidden", 3: "ok", 4: "not_found", 5: "ok"}
    res = sv.change_problems(r, problems)
    status = {x.seq: x.status for x in res["status"].collect()}
    assert status == {1: "ok", 2: "forbidden", 3: "ok", 4: "not_found", 5: "not_found"}
    rows = res["rows"].collect()
    assert [(x.id, x.deleted, x.problem_type) for x in rows] == [(1, True, None)]


def test_comments_set_stripped_and_admin_clear(spark):
    r = requests(spark, [(1, "set_mold_comment", 1, "a", "user", None, "  hello ", None),
                         (2, "set_mold_comment", 2, "a", "user", None, "keep", None),
                         (3, "clear_mold_comment", 2, "a", "user", None, None, None),
                         (4, "clear_mold_comment", 1, "a", "admin", None, None, None),
                         (5, "set_mold_comment", 3, "a", "user", None, None, None)])
    m = molds_frame(spark, [(1, 1, 0, 1), (2, 1, 0, 1), (3, 1, 0, 1)])
    got = {x.id: x.comment for x in sv.set_comments(r, m).collect()}
    assert got == {1: None, 2: "keep", 3: ""}


def test_screening_limits(spark):
    rows = [(1, T0, "drawing", "a.PDF", 10485760, 1, None, 1), (2, T0, "drawing", "b.pdf", 10485761, 1, None, 1),
            (3, T0, "mold_spec", "c.pdf", 99999999, None, None, None), (4, T0, "mold_spec", "d.Pdf", 9, None, 7, None),
            (5, T0, "drawing", "e.pdf.exe", 1, 1, None, 1), (6, T0, "tolerance_table", "", 1, None, None, None)]
    got = {x.seq: (x.status, x.stored_name) for x in screen_documents(spark.createDataFrame(rows, FILE_LISTING)).collect()}
    assert got[1][0] == "ok" and got[2] == ("too_large", None) and got[3] == ("no_owner", None)
    assert got[4] == ("ok", f"mold_specs_7_{int(T0.replace(tzinfo=dt.timezone.utc).timestamp())}.Pdf")
    assert got[5] == ("not_pdf", None) and got[6] == ("no_file", None)


def test_mold_status_and_usage_bands(spark):
    m = molds_frame(spark, [(1, 1, 44999, 50000), (2, 1, 45000, 50000), (3, 1, 49999, 50000), (4, 1, 50000, 50000),
                            (5, 1, 34999, 50000), (6, 1, 35000, 50000), (7, 1, 5, 0)])
    st = {x.id: x.maintenance_status for x in mo.mold_status(m).collect()}
    assert [st[i] for i in (1, 2, 3, 4)] == ["ok", "due_soon", "due_soon", "overdue"]
    us = {x.id: x.band for x in mo.mold_usage(m).collect()}
    assert [us[i] for i in (5, 6, 1, 2, 7)] == ["green", "yellow", "yellow", "red", None]
    fm = {x.id: (x.remaining_text, x.exceeded_text) for x in mo.format_molds(m).collect()}
    assert fm[1] == ("5,001", None) and fm[4] == (None, "0")


def test_page_figures(spark):
    totals = spark.createDataFrame([("a", 0), ("b", 50), ("c", 51)], "listing string, total bigint")
    got = {x.listing: (x.total_pages, x.has_next) for x in paging.page_info(totals, 1).collect()}
    assert got == {"a": (0, False), "b": (1, False), "c": (2, True)}
