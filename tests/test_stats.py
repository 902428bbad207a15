"""Statistics refreshes, snapshots, housekeeping and pool transfer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docket.operators import stats
from docket.plans import stats_job as job
from docket.plans.calendar import AS_OF
from tests.oracle import assert_same, render_sql


def test_monthly_and_snapshot_match_sql(spark, medium, scratch_dir):
    for months in (6, 11, 84):
        assert_same(job.monthly_stats_refresh(spark, medium, AS_OF, months, out=f"{scratch_dir}/{months}"), medium,
                    render_sql(stats.MONTHLY_COUNTS_SQL, as_of=AS_OF, months=months))
    assert_same(job.snapshot_stats(spark, medium, out=f"{scratch_dir}/snap"), medium,
                render_sql(stats.SNAPSHOT_COUNTS_SQL, as_of=AS_OF))


def test_refresh_replaces_window_and_keeps_older_months(spark, medium, tmp_path):
    old = spark.createDataFrame([(dt.date(2023, 1, 1), "RRES", 5), (dt.date(2024, 2, 1), "GONE", 9)],
                                "month date, history_code string, count long")
    old.write.parquet(str(tmp_path / "previous"))
    job.monthly_stats_refresh(spark, medium, dt.date(2024, 3, 26), 1, previous=str(tmp_path / "previous"),
                              out=str(tmp_path / "run1"))
    table = spark.read.parquet(str(tmp_path / "run1" / "monthly_stats"))
    assert table.where("history_code = 'GONE'").count() == 0
    assert table.where("month = DATE '2023-01-01'").count() == 1
    job.monthly_stats_refresh(spark, medium, dt.date(2024, 3, 26), 1, previous=str(tmp_path / "run1" / "monthly_stats"),
                              out=str(tmp_path / "run2"))
    again = spark.read.parquet(str(tmp_path / "run2" / "monthly_stats"))
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))


def test_snapshot_rerun_replaces_only_its_date(spark, medium, tmp_path):
    other = spark.createDataFrame([(dt.date(2024, 3, 1), "5221", 3), (AS_OF, "stale", 1)],
                                  "snapshot_date date, form_type string, count long")
    other.write.parquet(str(tmp_path / "prev"))
    job.snapshot_stats(spark, medium, previous=str(tmp_path / "prev"), out=str(tmp_path / "run"))
    table = spark.read.parquet(str(tmp_path / "run" / "snapshot_stats"))
    assert table.where("form_type = 'stale'").count() == 0
    assert table.where("snapshot_date = DATE '2024-03-01'").count() == 1


def test_housekeeping_purges_whole_jurors(spark, medium, scratch_dir):
    audit = job.housekeeping_standard(spark, medium, out=scratch_dir).collect()[0]
    history = spark.read.parquet(f"{medium}/juror_history.parquet")
    left = spark.read.parquet(f"{scratch_dir}/juror_history")
    last = history.groupBy("juror_no").agg(F.max("date_created").alias("last"))
    expired = last.where(F.col("last") < F.lit(job.HOUSEKEEPING_CUTOFF))
    assert audit.jurors_purged == expired.count()
    assert audit.rows_kept == left.count()
    assert left.join(expired, "juror_no", "left_semi").count() == 0


def test_transfer_hands_due_pools_and_their_members_over(spark, tmp_path):
    day = dt.date(2024, 3, 26)
    rows = [("1", "400", "415", day), ("2", "400", "416", day + dt.timedelta(days=1)), ("3", "417", "417", day), ("4", None, "418", day),
            ("5", "400", "419", None)]
    spark.createDataFrame(rows, "pool_no string, owner string, loc_code string, transfer_on date").write.parquet(str(tmp_path / "pools.parquet"))
    spark.createDataFrame([(1, "1", "400"), (2, "1", "999"), (3, "2", "400"), (4, "9", "400")], "member_id long, pool_no string, owner string").write.parquet(
        str(tmp_path / "pool_members.parquet"))
    found = job.ownership_transfer(spark, str(tmp_path), day, out=str(tmp_path / "out")).collect()
    assert {tuple(r) for r in found} == {("1", "400", "415", day, 2), ("4", None, "418", day, 0)}
    owners = {r.pool_no: r.owner for r in spark.read.parquet(str(tmp_path / "out" / "pools")).collect()}
    assert owners == {"1": "415", "2": "400", "3": "417", "4": "418", "5": "400"}
    assert {(r.member_id, r.owner) for r in spark.read.parquet(str(tmp_path / "out" / "pool_members")).collect()} == {
        (1, "415"), (2, "415"), (3, "400"), (4, "400")}


def test_performance_refresh_runs_all(spark, medium, scratch_dir):
    rows = job.performance_stats_refresh(spark, medium, out=scratch_dir).collect()
    assert [r.status for r in rows] == ["SUCCESS"] * 8


def test_housekeeping_reports_success_with_status(spark, medium, scratch_dir):
    audit = job.housekeeping_digital(spark, medium, out=scratch_dir).collect()[0]
    assert audit.status == "SUCCESS"
    total = spark.read.parquet(f"{medium}/juror_history.parquet").count()
    assert audit.rows_purged + audit.rows_kept == total


def test_housekeeping_out_of_time_keeps_the_whole_history(spark, medium, scratch_dir):
    audit = job.housekeeping_standard(spark, medium, max_seconds=0, out=scratch_dir).collect()[0]
    total = spark.read.parquet(f"{medium}/juror_history.parquet").count()
    assert (audit.status, audit.jurors_purged, audit.rows_purged, audit.rows_kept) == ("TIMED_OUT", 0, 0, total)
    assert spark.read.parquet(f"{scratch_dir}/juror_history").count() == total


def test_housekeeping_keeps_finished_slices(spark, medium, scratch_dir, monkeypatch):
    from docket.plans.budget import Budget
    steps = []
    monkeypatch.setattr(Budget, "spent", lambda self: len(steps) >= 5)
    run = Budget.run
    monkeypatch.setattr(Budget, "run", lambda self, step: run(self, lambda: (steps.append(1), step())))
    audit = job.housekeeping_standard(spark, medium, max_seconds=600, out=scratch_dir).first()
    whole = job.housekeeping_standard(spark, medium).first()
    assert audit.status == "TIMED_OUT" and whole.status == "SUCCESS"
    assert 0 < audit.jurors_purged < whole.jurors_purged and 0 < audit.rows_purged < whole.rows_purged
    assert audit.rows_purged + audit.rows_kept == whole.rows_purged + whole.rows_kept


def test_budget_cancels_a_running_step(spark):
    from docket.plans.budget import Budget
    endless = spark.range(0, 1 << 40, numPartitions=4).selectExpr("sum(id % 7) AS s")
    with Budget(spark, 2, "test") as budget:
        finished = budget.run(endless.collect)
    assert not finished and budget.status == "TIMED_OUT"
    # Jobs after the budget run normally.
    assert spark.range(10).count() == 10


def test_budget_restores_the_callers_job_group(spark):
    from docket.plans.budget import Budget
    sc = spark.sparkContext
    sc.setJobGroup("caller", "outer work")
    with Budget(spark, None, "test") as budget:
        assert sc.getLocalProperty("spark.jobGroup.id") == budget.group
        budget.run(spark.range(3).count)
    assert sc.getLocalProperty("spark.jobGroup.id") == "caller"
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc.setLocalProperty("spark.job.description", None)
    sc.setLocalProperty("spark.job.interruptOnCancel", None)
    assert budget.status == "SUCCESS"


HISTORY = ("history_id long, juror_no string, pool_no string, history_code string, user_id string, "
           "date_created timestamp_ntz, other_information string")


def history_folder(spark, path, events):
    """A table folder whose history holds the given (juror, pool, code, user, time) events."""
    rows = [(i, *event, None) for i, event in enumerate(events)]
    spark.createDataFrame(rows, HISTORY).write.parquet(str(path / "juror_history.parquet"))
    return str(path)


def at(month, day):
    return dt.datetime(2024, month, day, 12)


def summons_folder(spark, path, summonses, replies):
    """A table folder with (juror, pool, time) summonses and (juror, pool, time, channel, language) replies."""
    spark.createDataFrame(summonses, "juror_no string, pool_no string, summoned_at timestamp_ntz").write.parquet(str(path / "pool_members.parquet"))
    spark.createDataFrame(replies, "juror_no string, pool_no string, received_at timestamp_ntz, channel string, language string").write.parquet(
        str(path / "summons_replies.parquet"))
    return str(path)


def test_response_times_by_hand(spark, tmp_path):
    summonses = [("1", "415a", at(1, 10)), ("1", "416b", at(1, 20)), ("2", "415a", at(1, 1)), ("2", "415a", at(1, 9)), ("3", "415a", at(2, 1))]
    replies = [("1", "415a", at(1, 5)),   # before the summons
               ("1", "415a", at(1, 12)), ("1", "415a", at(2, 10)),  # the first after it counts
               ("2", "415a", at(1, 7)), ("3", "415a", at(1, 1)), ("4", "415a", at(2, 2))]
    folder = summons_folder(spark, tmp_path, summonses, [(*r, "PAPER", "EN") for r in replies])
    got = {r.month.month: tuple(r)[1:] for r in job.response_times_stats(spark, folder).collect()}
    assert got == {1: (3, 2, 1, 4.0, 6.0), 2: (1, 0, 1, None, None)}


def test_welsh_online_replies_by_hand(spark, medium, tmp_path):
    replies = [("1", "a", at(3, 1), "ONLINE", "CY"), ("1", "a", at(3, 2), "online", "cy"), ("1", "b", at(3, 3), "ONLINE", "CY"), ("1", "x", at(2, 3), "ONLINE", "CY"),
               ("1", "a", at(3, 1), "PAPER", "CY"), ("1", "a", at(3, 1), "ONLINE", "EN"), ("1", "a", at(3, 1), None, "CY"), ("1", "a", at(3, 1), "ONLINE", None)]
    folder = summons_folder(spark, tmp_path, [], replies)
    spark.createDataFrame([("a", "415"), ("b", "415")], "pool_no string, owner string").write.parquet(str(tmp_path / "pools.parquet"))
    assert {tuple(r) for r in job.welsh_online_stats(spark, folder).collect()} == {(dt.date(2024, 3, 1), "415", 3), (dt.date(2024, 2, 1), None, 1)}
    assert job.welsh_online_stats(spark, medium).count() > 0


def test_counting_refreshes_by_hand(spark, tmp_path):
    folder = history_folder(spark, tmp_path, [
        ("1", "415a", "RRES", "SYSTEM", at(3, 25)), ("2", "415a", "RRES", "clerk", at(3, 25)), ("3", "416b", "RRES", "SYSTEM", at(3, 24)),
        ("1", "415a", "ADEF", "x", at(2, 1)), ("2", "415b", "ADEF", "x", at(2, 9)), ("3", "416b", "AEDF", "x", at(1, 1))])

    def counts(refresh):
        return sorted(tuple(str(x) for x in r) for r in refresh(spark, folder).collect())

    assert counts(job.deferral_stats) == [("2024-02-01", "415", "2")]
    assert counts(job.excusal_stats) == [("2024-01-01", "416", "1")]
    assert counts(job.thirdparty_online_stats) == [("2024-03-01", "415", "1")]
    assert counts(job.auto_processed_stats) == [("2024-03-26", "415", "1")]
    assert counts(job.unprocessed_responses_stats) == [("2024-03-26", "415", "1"), ("2024-03-26", "416", "1")]
    assert sum(int(r[-1]) for r in counts(job.service_stats)) == 6


def test_shared_counts_give_the_same_statistics(spark, medium, scratch_dir):
    job.performance_stats_refresh(spark, medium, out=scratch_dir)
    for name, refresh in [("thirdparty_online", job.thirdparty_online_stats), ("deferrals", job.deferral_stats),
                          ("excusals", job.excusal_stats), ("service", job.service_stats)]:
        stored = spark.read.parquet(f"{scratch_dir}/{name}/{name}")
        assert sorted(map(str, stored.collect())) == sorted(map(str, refresh(spark, medium).collect())), name
