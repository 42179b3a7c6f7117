"""Streaming jobs give the batch result however the stream is split."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from festival_data import norm_rows
from marquee.operators import admission, ratings
from marquee.sources.tables import Tables
from marquee.streaming import admission as st_adm
from marquee.streaming import counts as st_counts
from marquee.streaming import ratings as st_rat
from marquee.streaming import tickets as st_tickets


def _split(data_dir, table, parts, folder):
    """Write a table as ``parts`` files in request order, each newer than the
    last, cutting inside a run of repeated request ids where there is one."""
    data = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    n = data.num_rows
    cuts = [0] + [n * i // parts for i in range(1, parts)] + [n]
    ids = data.column("request_id").to_pylist()
    repeated = [i for i in range(1, n) if ids[i] == ids[i - 1]]
    if repeated:
        cuts[1] = repeated[0]
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(data.slice(cuts[k], cuts[k + 1] - cuts[k]), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


@pytest.fixture(scope="module")
def split_requests(sf001):
    root = tempfile.mkdtemp(prefix="marquee-stream-src-")
    return (_split(sf001, "box_office_requests", 4, os.path.join(root, "box")),
            _split(sf001, "rating_requests", 3, os.path.join(root, "rating")))


def _rows(df, cols):
    return norm_rows([tuple(r) for r in df.select(*cols).collect()])


def test_stream_ticket_admission(spark, sf001, split_requests):
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_tickets.stream_ticket_admission(spark, sf001, split_requests[0], out, 1)
    cols = ["request_id", "status", "reason", "price_paid"]
    assert _rows(got, cols) == _rows(admission.admit_tickets(Tables(spark, sf001)), cols)


def test_stream_replay(spark, sf001, split_requests):
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_adm.stream_box_office_replay(spark, sf001, split_requests[0], out, 1, compact_every=2)
    cols = ["request_id", "kind", "status", "reason"]
    assert _rows(got, cols) == _rows(admission.replay_box_office(Tables(spark, sf001)), cols)


def test_stream_reviews(spark, sf001, split_requests):
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_rat.stream_review_upsert(spark, sf001, split_requests[1], out, 1, compact_every=2)
    cols = ["review_id", "attendee_id", "film_id", "stars", "comment", "reviewed_at"]
    assert _rows(got, cols) == _rows(ratings.upsert_reviews(Tables(spark, sf001)), cols)


def test_stream_jury(spark, sf001, split_requests):
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_rat.stream_jury_scores(spark, sf001, split_requests[1], out, 1)
    cols = ["request_id", "status", "reason", "category_id", "film_id", "juror_id", "score",
            "comment"]
    assert _rows(got, cols) == _rows(ratings.jury_score_decisions(Tables(spark, sf001)), cols)


def test_stream_request_counts(spark, sf001, split_requests):
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_counts.stream_request_counts(spark, split_requests[0], out, max_files_per_trigger=1)
    expected = (Tables(spark, sf001).box_office_requests.dropDuplicates(["request_id"])
                .groupBy("kind", F.to_date("request_ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("requests")))
    cols = ["kind", "day", "requests"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_rerun_after_finish_changes_nothing(spark, sf001, split_requests):
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    first = _rows(st_adm.stream_box_office_replay(spark, sf001, split_requests[0], out, 2),
                  ["request_id", "status", "reason"])
    again = _rows(st_adm.stream_box_office_replay(spark, sf001, split_requests[0], out, 2),
                  ["request_id", "status", "reason"])
    assert first == again


def test_ticket_stream_restart_admits_nothing_twice(spark, sf001, split_requests):
    import shutil
    # first run sees only the first two files; the restart sees all four
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    partial = tempfile.mkdtemp(prefix="marquee-stream-src-")
    files = sorted(os.listdir(split_requests[0]))
    for name in files[:2]:
        shutil.copy2(os.path.join(split_requests[0], name), os.path.join(partial, name))
    st_tickets.stream_ticket_admission(spark, sf001, partial, out, 1)
    for name in files[2:]:
        shutil.copy2(os.path.join(split_requests[0], name), os.path.join(partial, name))
    got = st_tickets.stream_ticket_admission(spark, sf001, partial, out, 1)
    cols = ["request_id", "status", "reason", "price_paid"]
    assert got.count() == got.select("request_id").distinct().count()
    assert _rows(got, cols) == _rows(admission.admit_tickets(Tables(spark, sf001)), cols)


def test_stream_replay_on_odd_rows(spark, odd_dir):
    from marquee.streaming.sources import table_glob
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_adm.stream_box_office_replay(
        spark, odd_dir, table_glob(odd_dir, "box_office_requests"), out)
    cols = ["request_id", "kind", "status", "reason"]
    assert _rows(got, cols) == _rows(admission.replay_box_office(Tables(spark, odd_dir)), cols)


def test_ticket_stream_on_odd_rows(spark, odd_dir):
    from marquee.streaming.sources import table_glob
    out = tempfile.mkdtemp(prefix="marquee-stream-out-")
    got = st_tickets.stream_ticket_admission(
        spark, odd_dir, table_glob(odd_dir, "box_office_requests"), out)
    cols = ["request_id", "status", "reason", "price_paid"]
    assert _rows(got, cols) == _rows(admission.admit_tickets(Tables(spark, odd_dir)), cols)
