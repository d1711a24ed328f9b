"""Tests for the command-line interface."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException

from ringlake.cli import build_parser, main
from ringlake.operators.privacy import MASK
from tests.compare import values
from tests.rows import customer, write_landing_files


def test_option_types_match_parameter_types():
    def parse_command(command: str):
        return build_parser().parse_args(command.split())

    assert parse_command("top_data_users --data-dir d --count 3").count == 3
    assert parse_command("customer_measures --data-dir d --by region segment").by == [
        "region",
        "segment",
    ]
    assert parse_command(
        "late_payment_risk --data-dir d --month 2025-06-01"
    ).month == date(2025, 6, 1)
    expected_cutoff = datetime(2025, 6, 1, tzinfo=UTC)
    assert (
        parse_command("churn_risk --data-dir d --cutoff 2025-06-01").cutoff
        == expected_cutoff
    )
    assert "80%" in build_parser().format_help()


def test_job_output_after_refresh_is_masked_unless_entitled(
    spark, landing, lake_dir, capsys
):
    write_landing_files(landing, customers_cdc=[customer("C1", 1)])
    main(
        f"refresh --lake-dir {lake_dir} --landing-dir {landing} --datasets customers_cdc".split()
    )
    assert "customer_changes_valid|silver|1" in capsys.readouterr().out
    main(["customer_current", "--lake-dir", lake_dir])
    assert MASK in capsys.readouterr().out
    main(["customer_current", "--lake-dir", lake_dir, "--entitled"])
    assert "c1@mail.example" in capsys.readouterr().out


def test_output_does_not_overwrite_existing_directory(spark, empty, tmp_path):
    args = ["customer_kpis", "--data-dir", empty, "--output", str(tmp_path / "kpis")]
    main(args)
    assert values(spark.read.parquet(args[-1])) == [(0, 0, None, None)]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
