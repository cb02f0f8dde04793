"""End-to-end tests of the CLI commands, run in typical workflow order on small synthetic datasets."""

from __future__ import annotations

import json
import shlex
from pathlib import Path

import pytest

from starmill import commands
from starmill.cli import main
from starmill.sources.scratch import CHECKPOINT_SETTING
from tests.helpers import (
    assert_rows_equal,
    snapshot_files,
    write_reviews_tsv,
    write_lines,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with ``~`` expanded to ``tmp_path``, assert its exit status and return its output, if any."""

    def run_command(command: str, status: int = 0):
        output = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        assert (
            main(
                [
                    "--output",
                    str(output),
                    *shlex.split(command.replace("~", str(tmp_path))),
                ]
            )
            == status
        )
        return spark.read.parquet(str(output)) if output.exists() else None

    return run_command


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory) -> Path:
    """Build the bronze, silver and gold layers and return their storage root."""
    root = tmp_path_factory.mktemp("layers")
    source = write_reviews_tsv(
        root / "first.tsv",
        [{"star_rating": 1 + n % 5, "customer_id": n % 3} for n in range(20)],
    )
    assert main(["run", source, str(root), "--load-id", "1"]) == 0
    return root


def test_tsv_pipeline_end_to_end(run, tmp_path):
    write_reviews_tsv(tmp_path / "load.tsv", [{"star_rating": 1}, {"star_rating": 4}])
    run("land ~/load.tsv ~/bronze --load-id 1")
    run("land ~/load.tsv ~/bronze --load-id 1", status=1)
    run("silver ~/bronze ~/silver")
    run("check-silver ~/silver")
    run("compact ~/silver ~/compacted")
    run("quarantine ~/compacted ~/valid ~/quarantine")
    run("gold ~/valid ~/gold")
    run("check-gold ~/gold")
    assert_rows_equal(run("reconcile ~/silver ~/gold"), [])
    run("export ~/silver ~/export")
    assert_rows_equal(
        run("rebuild ~/export ~/restored"), run("volumes ~/silver ~/gold")
    )


def test_silver_reads_tsv_with_custom_columns_and_quoting(run, tmp_path):
    header = "note review_date review_id star_rating helpful_votes total_votes"
    write_lines(
        tmp_path / "other.tsv",
        [line.replace(" ", "\t") for line in (header, '"open 2020-01-05 r 4 0 1')],
    )
    silver_df = run("silver ~/other.tsv ~/silver --by-header --quote ''")
    assert_rows_equal(
        silver_df.select("note", "review_id", "star_rating"), [('"open', "r", 4)]
    )


def test_json_feed_pipeline_end_to_end(run, tmp_path, layers):
    record = {
        "review_id": "r",
        "asin": "a",
        "reviewerID": "c",
        "star_rating": 2.0,
        "review_date": "2021-03-04",
    }
    write_lines(tmp_path / "feed.json.gz", [json.dumps(record)] * 5 + ["noise"])
    assert run("profile-feed ~/feed.json.gz ~/profile").count() == len(record)
    assert run("quarantine-feed ~/feed.json.gz ~/skipped").count() == 1
    run("split-feed ~/feed.json.gz ~/batches --batch-rows 2")
    run("append-batches ~/batches ~/appended 1 2")
    run("append-batches ~/batches ~/appended 3", status=1)
    run("stream batches ~/batches ~/streamed ~/progress")
    run("silver-from-batches ~/batches ~/typed")
    for silver_dir in ("appended", "streamed", "typed"):
        run(f"gold ~/{silver_dir} ~/gold")
        assert_rows_equal(run("trend ~/gold a"), [("a", "2021-03", 1, 5, 2.0)])
    assert run(f"silver-from-both {layers}/bronze ~/feed.json.gz ~/both").count() == 25


def test_incremental_loads(run, tmp_path, layers):
    write_reviews_tsv(
        tmp_path / "new.tsv",
        [{"review_date": "2020-02-01"}, {"review_id": "first-0", "star_rating": "x"}],
    )
    run("land-fields ~/new.tsv ~/loads --load-id 2")
    run("check-loads ~/loads", status=1)
    run(f"check-drift ~/loads {layers}/silver", status=1)
    run(f"silver {layers}/bronze ~/merged")
    run("gold ~/merged ~/gold")
    run("land-fields ~/new.tsv ~/later --load-id 2")
    run("upsert ~/later ~/merged")
    run("refresh-months ~/loads/load_id=2 ~/merged ~/gold")
    assert_rows_equal(
        run("trend ~/gold 000000001X").select("periodo", "monthly_reviews"),
        [("2020-01", 19), ("2020-02", 1)],
    )
    run("refresh-products ~/loads ~/gold")
    run("stream reviewer_metrics ~/loads ~/live/reviewer_metrics ~/progress")
    assert run("report sample_reviewers ~/live").count() == 1
    kpis_df = (
        run("dashboard ~/gold")
        .filter("panel = 'kpi' AND place < 5")
        .select("label", "amount")
    )
    assert_rows_equal(
        kpis_df, [("products", 1), ("reviews", 21), ("monthly", 2), ("reviewers", 3)]
    )
    assert run("describe ~/merged").count() == 16
    run("propagate ~/later ~/merged ~/gold")
    kpis_df = (
        run("dashboard ~/gold")
        .filter("panel = 'kpi' AND place < 5")
        .select("label", "amount")
    )
    assert_rows_equal(
        kpis_df, [("products", 1), ("reviews", 20), ("monthly", 2), ("reviewers", 4)]
    )
    run(f"history ~/later ~/history --start-from {layers}/silver")
    assert run("as-of ~/history 2999-01-01").count() == 21


def test_archive_trace_and_release(run, tmp_path, layers):
    run(f"archive {layers}/first.tsv ~/archive --load-id 1")
    run("verify-archive ~/archive")
    run("restore ~/archive ~/restored --load-id 1")
    write_reviews_tsv(
        tmp_path / "restored" / "more.tsv",
        [{"review_id": None}, {"star_rating": "x"}, {"review_date": ""}],
    )
    run("land ~/restored ~/bronze --load-id 1")
    run(f"trace {layers}/bronze {layers}/silver {layers}/gold ~/trace")
    totals_df = run(f"trace ~/bronze {layers}/silver {layers}/gold ~/trace", status=1)
    assert_rows_equal(
        totals_df.select("traced", "stored"), [(22, 20), (21, 20), (21, 20), (20, 20)]
    )
    audit_df = totals_df.sparkSession.read.parquet(
        str(tmp_path / "trace" / "lines")
    ).select("line_no", "fate")
    assert_rows_equal(audit_df, [(2, "no_id"), (3, "unrated"), (4, "undated")])
    run(f"release {layers}/silver ~/serving")
    assert_rows_equal(
        run("trend ~/serving 000000001X").select("monthly_reviews"), [(20,)]
    )


def test_cut_batches_splits_arbitrary_table(run, layers):
    for status in (0, 1):
        run(f"cut-batches {layers}/silver ~/batches review_id --batch-rows 8", status)
    assert run("show-batches ~/batches 2 3").count() == 12


@pytest.mark.parametrize("name", commands.REPORTS)
def test_report_returns_rows_from_gold_mart(run, layers, name):
    assert run(f"report {name} {layers}/gold").count() > 0


def test_set_option_parses_numbers_dates_and_lists(run, layers):
    assert_rows_equal(
        run(
            f"report top_rejected_products {layers}/gold --set min_reviews=21 --set k=5"
        ),
        [],
    )
    assert (
        run(f"analyze predict_ratings {layers}/silver --set cutoff=2020-01-01").count()
        == 3
    )
    segments_df = run(
        f"""analyze rejection_rate_by_segment {layers}/silver --set 'dimensions=["vine"]'"""
    )
    assert_rows_equal(segments_df, [("vine", "N", 20, 3.0, 40.0)])


def test_command_cleans_up_intermediate_tables(spark, run, layers):
    files_before = snapshot_files(spark.conf.get(CHECKPOINT_SETTING))
    assert run(f"analyze reviewer_leniency {layers}/silver").count() == 3
    assert snapshot_files(spark.conf.get(CHECKPOINT_SETTING)) == files_before


def test_error_returns_nonzero_exit_status(run):
    run("gold ~/no-such-table ~/gold", status=1)
