"""Selection rules on small made-up rows, odd ones included."""

import datetime as dt

from tagwright.operators import select as se
from tagwright.operators import tags as tg

UTC = dt.timezone.utc
SCHEMA = (
    "question_id long, title string, body string, tags string, answer_count long, score long, view_count long, "
    "creation_date timestamp, last_activity_date timestamp, owner_user_id long"
)


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_recency_cut_is_midnight_inclusive(spark):
    cut = ts(2022, 6, 10)
    rows = [
        (1, "t", "b", "a", 1, 5, 1, cut, cut, 1),
        (2, "t", "b", "a", 1, 5, 1, cut - dt.timedelta(microseconds=1), cut, 1),
        (3, "t", "b", "a", 1, 5, 1, ts(2024, 6, 1), ts(2024, 6, 2), 1),
    ]
    kept = {r["question_id"] for r in se.filter_recent(frame(spark, rows)).collect()}
    assert kept == {1, 3}
    assert se.recency_cut("2024-01-31", 600) == cut


def test_quality_filter_is_strict_and_null_fails(spark):
    t = ts(2023, 1, 1)
    rows = [
        (1, None, None, None, 1, 4, 1, t, t, None),
        (2, None, None, None, 0, 9, 1, t, t, None),
        (3, None, None, None, 1, 3, 1, t, t, None),
        (4, None, None, None, None, 9, 1, t, t, None),
        (5, None, None, None, 2, None, 1, t, t, None),
    ]
    kept = {r["question_id"] for r in se.filter_quality(frame(spark, rows)).collect()}
    assert kept == {1}


def test_current_versions_collapse_copies_and_count_versions(spark):
    a, b = ts(2023, 1, 1), ts(2023, 2, 1)
    rows = [
        (1, "old", "x", "a", 1, 4, 10, a, a, 7),
        (1, "old", "x", "a", 1, 4, 10, a, a, 7),
        (1, "new", "y", "a|b", 2, 6, 20, a, b, 7),
        (2, "only", None, None, None, None, 1, a, a, None),
        (2, "only", None, None, None, None, 1, a, a, None),
    ]
    cur = {r["question_id"]: r for r in se.current_versions(frame(spark, rows)).collect()}
    assert cur[1]["title"] == "new" and cur[1]["n_versions"] == 2
    assert cur[2]["n_versions"] == 1 and cur[2]["body"] is None
    narrow = {r["question_id"]: r["tags"] for r in se.current_versions(frame(spark, rows), ["tags"], False).collect()}
    assert narrow == {1: "a|b", 2: None}


def test_quarantine_reason_order(spark):
    a, b = ts(2023, 1, 1), ts(2023, 2, 1)
    rows = [
        (1, "t", "b", "a", 1, 5, 1, a, a, 1),
        (1, "t", "b", "a", 1, 5, 1, a, a, 1),
        (1, "t", "b", "a", 1, 5, 1, a, b, 1),
        (2, "t", None, None, None, None, 1, a, a, 1),
        (3, "t", "b", None, 1, 5, 1, a, a, 1),
        (4, "t", "b", "a", None, 5, 1, a, a, 1),
        (5, "t", "b", "a", 1, None, 1, a, a, 1),
        (6, "t", "b", "a||b", 1, 5, 1, a, a, 1),
        (7, "t", "b", "a|", 1, 5, 1, a, a, 1),
        (8, "t", "b", " A ", 1, 5, 1, a, a, 1),
    ]
    out = se.quarantine_reasons(frame(spark, rows)).collect()
    by = {}
    for r in out:
        by.setdefault((r["question_id"], r["last_activity_date"]), []).append((r["copy"], r["reason"], r["accepted"]))
    assert sorted(by[(1, a.replace(tzinfo=None))]) == [(1, "superseded", False), (2, "duplicate_row", False)]
    assert by[(1, b.replace(tzinfo=None))] == [(1, None, True)]
    assert by[(2, a.replace(tzinfo=None))][0][1] == "null_body"
    assert by[(3, a.replace(tzinfo=None))][0][1] == "null_tags"
    assert by[(4, a.replace(tzinfo=None))][0][1] == "null_answer_count"
    assert by[(5, a.replace(tzinfo=None))][0][1] == "null_score"
    assert by[(6, a.replace(tzinfo=None))][0][1] == "empty_tag"
    assert by[(7, a.replace(tzinfo=None))][0][1] == "empty_tag"
    assert by[(8, a.replace(tzinfo=None))][0] == (1, None, True)


def test_hygiene_kinds(spark):
    t = ts(2023, 1, 1)
    tags = {1: None, 2: "a||b", 3: "a|a", 4: "A|b", 5: "a |b", 6: "null", 7: "nan", 8: "fine|ok", 9: "x|"}
    rows = [(k, None, None, v, 1, 1, 1, t, t, None) for k, v in tags.items()]
    got = {r["kind"]: (r["n_questions"], r["first_id"]) for r in tg.tag_hygiene_audit(frame(spark, rows)).collect()}
    assert got == {
        "null_tags": (1, 1),
        "empty_element": (2, 2),
        "repeated_tag": (1, 3),
        "not_lower": (1, 4),
        "outer_space": (1, 5),
        "placeholder": (2, 6),
    }
