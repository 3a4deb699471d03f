"""Streaming jobs: equal to batch, independent of micro-batch boundaries, exactly once."""

import datetime as dt
import os

import pyarrow.parquet as pq

from tagwright.plans import incremental, model_jobs, pipeline as pl, queries
from tagwright.plans.workspace import workspace
from tagwright.sources.schemas import TAG_REQUESTS
from tagwright.sources.store import QuestionStore
from tagwright.streaming import jobs
from tagwright.streaming import queries as sq


def split_table(src: str, dst_dir: str, name: str, parts: int, order: str) -> str:
    """Write ``src`` as ``parts`` Parquet files in ``dst_dir/<name>.parquet/`` (by ``order``)."""
    table = pq.read_table(src).sort_by(order)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def as_map(df, key, value):
    rows = df.collect()
    keys = [r[key] for r in rows]
    assert len(keys) == len(set(keys)), "duplicate keys"
    return {r[key]: r[value] for r in rows}


def test_stream_scoring_equals_batch(spark, sf001):
    batch = as_map(model_jobs.predict_tags_cleaned(spark, sf001), "request_id", "tags")
    stream = as_map(sq.predict_tags_stream(spark, sf001), "request_id", "tags")
    assert stream == batch


def test_stream_scoring_resumes_without_duplicates(spark, sf001, tmp_path):
    ws = workspace(spark, sf001)
    model = ws.fixed_model()
    parts = split_table(os.path.join(sf001, "tag_requests.parquet"), str(tmp_path / "src"), "tag_requests", 4, "received_at")
    files = sorted(os.listdir(parts))
    hidden = tmp_path / "later"
    hidden.mkdir()
    for f in files[2:]:
        os.rename(os.path.join(parts, f), hidden / f)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    def stream():
        return jobs.request_stream(spark, str(tmp_path / "src"), batch_bytes=1)

    jobs.score_stream(spark, stream(), model, ws.lexicon(), out, cp)
    first = jobs.scored_requests(spark, out).count()
    for f in files[2:]:
        os.rename(hidden / f, os.path.join(parts, f))
    # A restart from the same checkpoint picks up only the new files.
    jobs.score_stream(spark, stream(), model, ws.lexicon(), out, cp)
    jobs.score_stream(spark, stream(), model, ws.lexicon(), out, cp)
    final = as_map(jobs.scored_requests(spark, out), "request_id", "tags")
    assert 0 < first < len(final)
    assert final == as_map(model_jobs.predict_tags_cleaned(spark, sf001), "request_id", "tags")


def test_stream_counts_do_not_depend_on_batching(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    split_table(os.path.join(sf001, "tag_requests.parquet"), src, "tag_requests", 5, "received_at")
    whole = sq.stream_request_counts_windowed(spark, sf001)
    out, cp = str(tmp_path / "w"), str(tmp_path / "wcp")
    jobs.windowed_counts_stream(jobs.request_stream(spark, src, batch_bytes=1), out, cp)
    cols = ["client_id", "window_start", "n_requests", "n_late_dropped"]
    assert sorted(jobs.windowed_counts(spark, out).select(*cols).collect()) == sorted(whole.select(*cols).collect())
    out, cp = str(tmp_path / "d"), str(tmp_path / "dcp")
    jobs.dedupe_stream(jobs.request_stream(spark, src, batch_bytes=1), out, cp)
    got = as_map(jobs.deduplicated(spark, out), "request_id", "n_copies")
    want = as_map(sq.stream_dedupe_requests(spark, sf001), "request_id", "n_copies")
    assert got == want


def test_small_files_share_a_batch(spark, sf0001, tmp_path):
    src, cp = str(tmp_path / "src"), tmp_path / "cp"
    split_table(os.path.join(sf0001, "tag_requests.parquet"), src, "tag_requests", 6, "received_at")
    jobs.late_requests_stream(jobs.request_stream(spark, src), str(tmp_path / "out"), str(cp))
    assert [n for n in os.listdir(cp / "commits") if n.isdigit()] == ["0"]


def requests_table(rows):
    """Made-up requests (request_id, client_id, minute sent, minute received)."""
    at = lambda m: None if m is None else dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m)
    return [(i, c, at(sent), at(received), f"p{i}") for i, c, sent, received in rows]


def run_in_batches(spark, batches, folder, job):
    """Land one batch after the other, and let the job go on from its checkpoint each time."""
    for rows in batches:
        spark.createDataFrame(requests_table(rows), TAG_REQUESTS).coalesce(1).write.mode("append").parquet(f"{folder}/in/tag_requests.parquet")
        job(jobs.request_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint")


def test_feed_passes_requests_on_once_and_forgets_them(spark, tmp_path):
    batches = [[(1, 1, 0, 0), (2, 1, 1, 1), (1, 1, 0, 0)], [(2, 1, 1, 1), (3, 1, 200, 200)], [(4, 1, 300, 300)], [(5, 1, 2, 2), (3, 1, 200, 200), (6, 1, 301, 301)]]
    run_in_batches(spark, batches, str(tmp_path), jobs.dedupe_stream)
    out = str(tmp_path / "out")
    assert as_map(jobs.deduplicated(spark, out), "request_id", "n_copies") == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1, 6: 1}
    fed = as_map(jobs.request_feed(spark, out), "request_id", "payload")
    assert fed == {i: f"p{i}" for i in (1, 2, 3, 4, 6)}  # the fifth came hours late


def test_windows_are_given_out_when_their_hour_has_passed(spark, tmp_path):
    batches = [
        [(1, 1, 0, 1), (2, 1, 9, 9), (2, 1, 9, 9), (3, 2, 5, 5), (4, 1, 15, 15), (5, 1, None, 3)],
        [(6, 1, 75, 75), (7, 1, 3, 72)],  # 7 is too late for its window, which the feed can now give out
        [(8, 1, 4, 69), (9, 1, 90, 90), (6, 1, 75, 75)],  # 8 is in time by its own clock, but comes after the window was given out
    ]
    run_in_batches(spark, batches, str(tmp_path), jobs.windowed_counts_stream)
    minute = lambda r: (r.window_start.replace(tzinfo=dt.timezone.utc).minute + 60 * r.window_start.hour)
    out = str(tmp_path / "out")
    stored = {(r.client_id, minute(r)): (r.n_requests, r.n_late_dropped) for r in jobs.windowed_counts(spark, out).collect()}
    assert stored == {(1, 0): (3, 1), (2, 0): (1, 0), (1, 10): (1, 0), (1, 70): (1, 0), (1, 90): (1, 0)}
    fed = [(r.client_id, minute(r), r.n_requests) for r in jobs.window_feed(spark, out).collect()]
    assert sorted(fed) == [(1, 0, 2), (1, 10, 1), (2, 0, 1)]


def test_upsert_equals_extract_and_is_idempotent(spark, sf001, tmp_path):
    ws = workspace(spark, sf001)
    snap = {r["question_id"]: r for r in ws.snapshot().collect()}
    up = sq.upsert_question_snapshot(spark, sf001)
    got = {r["question_id"]: r for r in up.collect()}
    assert set(got) == set(snap)
    for k, r in got.items():
        assert all(r[c] == snap[k][c] for c in snap[k].asDict())
    store = QuestionStore(spark, str(tmp_path / "store"))
    questions = ws.questions()
    assert incremental.upsert(store, questions, "all", ws.params)
    first = sorted(incremental.snapshot_view(store).collect())
    assert not incremental.upsert(store, questions, "all", ws.params)
    assert incremental.upsert(store, questions, "again", ws.params)
    assert sorted(incremental.snapshot_view(store).collect()) == first


def test_stream_ingest_equals_upsert(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    split_table(os.path.join(sf001, "question_posts.parquet"), src, "question_posts", 3, "question_id")
    out, cp = str(tmp_path / "store"), str(tmp_path / "cp")
    store = jobs.ingest_stream(spark, jobs.question_stream(spark, src, batch_bytes=1), out, cp, workspace(spark, sf001).params)
    got = sorted(incremental.snapshot_view(store).collect())
    assert got == sorted(sq.upsert_question_snapshot(spark, sf001).collect())


def test_parse_requests_reasons(spark):
    # Made-up request payloads covering each validation outcome.
    rows = [
        (1, None),
        (2, '{"question": "How do I sort?"}'),
        (3, '{"q": 1}'),
        (4, '{"question": "cut'),
        (5, '{"question": null}'),
        (6, '{"question": ""}'),
        (7, '{"question": "caf\\u00e9 ok", "extra": [1, 2]}'),
        (8, "[1, 2]"),
    ]
    df = spark.createDataFrame(
        [(i, 1, None, None, p) for i, p in rows],
        "request_id long, client_id long, sent_at timestamp, received_at timestamp, payload string",
    )
    got = {r["request_id"]: (r["reason"], r["question"]) for r in pl.parse_requests(df).collect()}
    assert got == {
        1: ("null_payload", None),
        2: (None, "How do I sort?"),
        3: ("missing_question", None),
        4: ("malformed_json", None),
        5: ("null_question", None),
        6: ("empty_question", None),
        7: (None, "café ok"),
        8: ("malformed_json", None),
    }


def test_response_json_shape(spark, sf001):
    out = model_jobs.tag_response_json(spark, sf001)
    valid = {r["request_id"]: r["valid"] for r in queries.parse_tag_requests(spark, sf001).collect()}
    tags = as_map(model_jobs.predict_tags_cleaned(spark, sf001), "request_id", "tags")
    import json

    for r in out.collect():
        if not valid[r["request_id"]]:
            assert r["response"] is None
        else:
            assert json.loads(r["response"]) == {"tags": [tags[r["request_id"]]]}
            assert r["response"] == json.dumps({"tags": [tags[r["request_id"]]]}, separators=(",", ":"), ensure_ascii=False) or "\\u" in r["response"]


def test_store_compaction_keeps_newest_rows(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    ws = workspace(spark, sf001)
    q = ws.questions()
    store = QuestionStore(spark, str(tmp_path / "store"), compact_every=2)
    cuts = ["2022-01-01", "2023-01-01", "2023-07-01"]
    lad = F.col("last_activity_date")
    pieces = [q.where(lad < F.lit(cuts[0]))]
    pieces += [q.where((lad >= F.lit(a)) & (lad < F.lit(b))) for a, b in zip(cuts, cuts[1:])]
    pieces += [q.where(lad >= F.lit(cuts[-1]))]
    for i, piece in enumerate(reversed(pieces)):
        incremental.upsert(store, piece, f"p{i}", ws.params)
    incremental.upsert(store, pieces[0], "p3", ws.params)
    assert len([n for n in os.listdir(tmp_path / "store" / "_bases") if not n.startswith(".")]) == 2
    assert sorted(incremental.snapshot_view(store).collect()) == sorted(sq.upsert_question_snapshot(spark, sf001).collect())
