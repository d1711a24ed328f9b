"""Black-box tests for data sharing, erasure and PII masking."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringlake.jobs.governance import customer_360_safe, deleted_customer_erasure
from ringlake.jobs.lakehouse import refresh
from ringlake.operators.privacy import MASK
from ringlake.plans import inspection
from ringlake.plans.products import SHARED_COLUMNS
from tests.compare import values
from tests.rows import (
    customer,
    deliver,
    invoice,
    write_landing_files,
    plan,
    subscription,
    usage,
    digital_event,
)


def test_shared_directory_contains_only_current_rows(spark, inbox, lake_dir):
    for changes in (
        [customer("C1", 1), customer("C2", 1)],
        [customer("C1", 2, op="D")],
    ):
        deliver(inbox, customers_cdc=changes)
        published_df = customer_360_safe(spark, inbox, lake_dir)

    shared_dir = Path(lake_dir, "sharing", "customer_360_safe")
    shared_table = pq.read_table(shared_dir)
    assert shared_table.column_names == list(SHARED_COLUMNS)
    assert (
        shared_table["customer_id"].to_pylist()
        == values(published_df, "customer_id")
        == ["C2"]
    )
    assert [path for path in shared_dir.parent.rglob("*") if path.is_dir()] == [
        shared_dir
    ]
    assert values(inspection.unused_folders(spark, lake_dir), "dataset") == [
        "customer_360_safe"
    ]


def test_rebuild_from_purged_tables_excludes_only_erased_customers(
    spark, lake_dir, landing, tmp_path
):
    write_landing_files(
        landing,
        customers_cdc=[customer("C1", 1), customer("C2", 1), customer("C1", 2, op="D")],
        subscriptions_cdc=[subscription("S2", 1, "C2", "P1")],
        usage_events=[usage("U1", "10:00"), usage("U2", "10:00", customer_id="C2")],
        digital_lines=[
            digital_event(customer_id, "10:00", customer_id=customer_id)["raw_line"]
            for customer_id in ("C1", "C2")
        ],
        ref_plans=[plan("P1", 10.0)],
    )
    refresh(spark, lake_dir, landing_dir=landing)
    deleted_customer_erasure(spark, lake_dir, lake_dir)
    write_landing_files(landing, customers_cdc=[customer("C3", 1)])

    lake = refresh(spark, str(tmp_path / "rebuilt"), f"{lake_dir}/purged", landing)
    assert values(lake.read("customer_history"), "customer_id") == ["C2", "C3"]
    assert values(lake.read("customer_360"), "monthly_fee") == [10.0, None]
    for dataset in ("usage_events", "usage_events_clean", "digital_events_clean"):
        assert values(lake.read(dataset), "customer_id") == ["C2"]


def test_new_lake_can_be_built_from_existing_bronze_layer(
    spark, inbox, lake_dir, tmp_path
):
    def rebuild():
        new_lake_dir = str(tmp_path / "new")
        return refresh(
            spark, new_lake_dir, f"{lake_dir}/bronze", datasets=["billing_summary"]
        )

    deliver(inbox, invoices=[invoice("I1", 7)])
    refresh(spark, lake_dir, inbox, datasets=["invoices"])
    for _ in range(2):
        assert values(rebuild().read("billing_summary"), "invoiced_amount") == [7]
    deliver(inbox, invoices=[invoice("I2", 1)])
    refresh(spark, lake_dir, inbox, datasets=["invoices"])
    with pytest.raises(ValueError, match="into a new one"):
        rebuild()


def test_refresh_fails_when_extracts_dir_has_no_known_tables(spark, lake_dir, landing):
    with pytest.raises(FileNotFoundError, match="no known table"):
        refresh(spark, lake_dir, extracts_dir=landing)


def test_emails_in_raw_text_and_payloads_are_masked(spark, lake_dir, landing):
    payload = {"note": 'Write to\n"ann@mail.example" soon', "channel": "app"}
    write_landing_files(
        landing,
        customers_cdc=[customer("C1", 1, backup="ann@mail.example")],
        digital_lines=[digital_event("D1", "10:00", payload=payload)["raw_line"]],
    )
    lake = refresh(spark, lake_dir, None, landing, ["customers_cdc", "digital_lines"])
    for name in lake.create_views():
        assert "@" not in str(
            spark.sql(f"SELECT to_json(struct(*)) FROM {name}").collect()
        )
    notes = spark.sql(
        "SELECT variant_get(payload, '$.note', 'string') FROM digital_events_clean"
    )
    assert values(notes) == [f"Write {MASK} soon"]
    query = "SELECT _rescued_data FROM customer_quarantine"
    assert "ann@" in inspection.sql(spark, lake_dir, query, entitled=True).first()[0]
