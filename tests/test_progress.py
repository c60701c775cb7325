"""Tests that checkpoints give a job each row exactly once, regardless of arrival or run time. All rows are synthetic."""

import pytest

from tests.made_up import at, to_multiset, day, create_df, records
from tests.metrics import count_scanned_files
from wardhouse.incremental.jobs import incremental
from wardhouse.incremental.progress import run_number
from wardhouse.marts import billing, indicators
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import BILLING_TRANSACTIONS, OBSERVATIONS, PRESCRIPTIONS

WINDOW = Table("window", "obs_id bigint", stamped=False)


@incremental(WINDOW)
def window_job(
    spark, source_dir, settings=DEFAULT_SETTINGS, days=None, inspect=lambda df: None
):
    """Overwrite the target table with the observation IDs in the current incremental window."""
    source, warehouse = settings.open(spark, source_dir)
    warehouse.replace(WINDOW, recent_df := source.recent_rows(OBSERVATIONS))
    inspect(recent_df)
    return warehouse.rows(WINDOW)


def observe(hospital, **timestamps):
    rows = [
        (int(name[1:]), observed_at and at(observed_at))
        for name, observed_at in timestamps.items()
    ]
    hospital.deliver(OBSERVATIONS, *records("obs_id observed_at", *rows))


def ids(df):
    return sorted(row.obs_id for row in df.collect())


def test_initial_load_is_full_and_missed_runs_are_backfilled(spark, hospital):
    observe(hospital, n1="01-01", n2="03-09")
    assert ids(
        window_job(spark, str(hospital.source_dir), Settings(since=day("03-09")))
    ) == [1, 2]
    assert ids(hospital.run(window_job, at("03-10"), since=day("03-09"))) == [1, 2]
    observe(hospital, n3="03-10")
    observe(hospital, n4="03-14")
    assert ids(hospital.run(window_job, at("03-15"), since=day("03-14"))) == [3, 4]
    assert ids(hospital.run(window_job, at("03-15"), since=day("03-14"))) == [4]
    assert ids(hospital.run(window_job, at("03-15"), only_new=True)) == []


def test_late_arriving_file_is_processed_once_and_reprocessed_if_replaced(hospital):
    observe(hospital, n1="03-01")
    hospital.backdate(OBSERVATIONS, at("01-01"))
    hospital.run(window_job)
    observe(hospital, n2="01-01")
    hospital.backdate(OBSERVATIONS, at("01-01"))
    scanned_file_counts = []
    assert ids(
        hospital.run(
            window_job,
            only_new=True,
            inspect=lambda df: scanned_file_counts.append(count_scanned_files(df)),
        )
    ) == [2]
    assert ids(
        hospital.run(window_job, only_new=True)
    ) == [] and scanned_file_counts == [1]
    hospital.take_back_last(OBSERVATIONS)
    observe(hospital, n3="01-01")
    assert ids(hospital.run(window_job, only_new=True)) == [3]


def test_checkpoint_does_not_advance_after_interrupted_or_partial_run(hospital):
    def interrupt(_):
        raise InterruptedError

    hospital.run(window_job)
    observe(hospital, n1="03-01")
    with pytest.raises(InterruptedError):
        hospital.run(window_job, only_new=True, inspect=interrupt)
    hospital.run(window_job, days="some")
    assert ids(hospital.run(window_job, only_new=True)) == [1]


def test_file_is_read_incrementally_and_skipped_once_fully_consumed(hospital):
    observe(hospital, n1="03-01")
    observe(hospital, n2="03-01", n3="03-02", n4="03-05", n5=None)
    assert ids(hospital.run(window_job, until=at("03-02"))) == [1, 2]
    input_dfs = []
    second_run_df = hospital.run(
        window_job,
        only_new=True,
        until=at("03-03"),
        inspect=lambda df: input_dfs.append(df),
    )
    assert ids(second_run_df) == [3] and count_scanned_files(*input_dfs) == 1
    assert ids(hospital.run(window_job, only_new=True, until=at("03-02"))) == []
    assert ids(hospital.run(window_job, only_new=True)) == [4, 5]


def test_partitioned_extract_can_move_to_path_with_special_characters(spark, tmp_path):
    def write_observation(source_dir, obs_id):
        df = create_df(
            spark,
            OBSERVATIONS.columns,
            [{"obs_id": obs_id, "observed_at": at(f"03-0{obs_id} 10:30")}],
        )
        df.write.mode("append").partitionBy("observed_at").parquet(
            f"{source_dir}/observations.parquet"
        )

    settings = Settings(str(tmp_path / "warehouse"), only_new=True)
    write_observation(tmp_path / "first", 1)
    window_job(spark, str(tmp_path / "first"), settings)
    write_observation(moved_dir := (tmp_path / "first").rename(tmp_path / "100% né"), 2)
    assert ids(window_job(spark, str(moved_dir), settings)) == [2]


def test_daily_reports_and_feeds_backfill_missed_runs(hospital):
    receivable = {
        "ledger": "his",
        "payplan_id": 17,
        "status": "normal",
        "bill_status": "final",
        "final_at": at("03-01"),
    }
    hospital.deliver(
        BILLING_TRANSACTIONS, receivable, transaction_id="t", polled_at=at("03-01")
    )
    for run_date, dispensed_at in (("03-02", "03-01"), ("03-31", "03-03")):
        dispenses = [{"status": "normal", "dispensed_at": at(dispensed_at)}]
        hospital.deliver(
            PRESCRIPTIONS,
            {"prescription_id": run_date, "status": "final", "dispenses": dispenses},
        )
        report_df = hospital.run(
            billing.receivables_ageing, at(run_date), since=day(run_date)
        )
        feed_df = hospital.run(
            indicators.kpi_pharmacy_services, at(run_date), only_new=True
        )
    assert report_df.count() == 31
    assert to_multiset(feed_df, "txn_date") == to_multiset(
        [(day("03-01"),), (day("03-03"),)]
    )


def test_rerun_reuses_run_number(warehouse):
    run_dates = ("03-02", "03-03", "03-02", "03-01", "03-03")
    assert [
        run_number(warehouse.at(at(run_date)), "job") for run_date in run_dates
    ] == [1, 2, 1, 3, 2]
