"""Catalog of all lake datasets, with their layers and descriptions."""

from ringlake.sources.schemas import LOOKUP_SCHEMAS, RECORD_SCHEMAS

_LAYERS = {
    "bronze": {
        "customers_cdc": "Customer changes as they were sent.",
        "subscriptions_cdc": "Subscription changes as they were sent.",
        "invoices": "Invoices as they were sent.",
        "payments": "Payment attempts as they were sent.",
        "usage_events": "File-fed usage events as they were sent.",
        "digital_lines": "App and web event lines, each also parsed into a variant.",
        "usage_messages": "Broker messages as text, with partition and offset.",
        "ref_regions": "The list of regions.",
        "ref_plans": "The list of plans, with fee and data allowance.",
        "ref_cell_towers": "The list of towers, with region, city and technology.",
    },
    "silver": {
        "customer_changes_valid": "Typed customer changes that passed their rule.",
        "subscription_changes_valid": "Typed subscription changes that passed their rule.",
        "customer_current": "The latest state of each customer who is not deleted.",
        "customer_history": "Each customer's successive regions and segments.",
        "subscription_current": "The latest owner, plan and status of each subscription.",
        "invoices_valid": "Invoices with a readable date and an exact amount.",
        "payments_valid": "Payment attempts with a readable time and an exact amount.",
        "usage_events_clean": "Valid file-fed usage, without copies and late events.",
        "digital_events_clean": "Valid app and web events with their whole payload, each once.",
        "usage_realtime_clean": "Valid broker-fed usage, without copies and late events.",
        "usage_daily_totals": "Each run's clean usage, summed per day, customer and event type.",
        "usage_all_sources": "Usage from files and from the broker, one row per event.",
        "usage_clustered": "Clean usage laid out for reads by date and customer.",
    },
    "gold": {
        "customer_360": "Each current customer with their subscriptions and plans.",
        "billing_summary": "Money invoiced, collected and outstanding per invoice date.",
        "usage_5m": "File-fed usage per closed five-minute window and event type.",
        "usage_by_region": "Daily usage per event type and the customer's current region.",
        "usage_realtime_5m": "Broker-fed usage per closed five-minute window and event type.",
        "realtime_usage_by_region": "Broker-fed usage per closed window, region and event type.",
        "tower_load": "Each tower's load over 15 minutes, every five minutes.",
        "digital_sessions": "Finished app and web visits.",
        "allowance_alerts": "The events at which customers reached 80% and 100% of their data.",
        "invoice_payment_matches": "Invoices paired with the payments made within 30 days.",
        "plan_revenue": "Current subscriptions and recurring revenue per plan.",
    },
    "ops": {
        "customer_quarantine": "Customer changes that failed their rule.",
        "subscription_quarantine": "Subscription changes that failed their rule.",
        "usage_quarantine": "File-fed usage events that failed their rule.",
        "digital_quarantine": "App and web event lines that are broken or incomplete.",
        "usage_realtime_quarantine": "Broker messages that failed their rule.",
        "billing_quarantine": "Invoices and payments that failed their rule.",
        "file_events_probe": "Lines of probe files, which show that new files are discovered.",
        "expectation_report": "Rows that passed and failed each rule, per day of arrival.",
        "erased_customers": "The ids of erased customers, with the sequence of their delete.",
    },
    "purged": {
        f"{name}_purged": f"The rows of {name} that are not filed under an erased customer."
        for name in (*RECORD_SCHEMAS, "digital_lines", *LOOKUP_SCHEMAS)
    },
    "sharing": {
        "customer_360_safe": "The customer view for outside recipients, without email addresses.",
    },
}

CATALOG = {
    name: {"layer": layer, "description": description}
    for layer, datasets in _LAYERS.items()
    for name, description in datasets.items()
}
