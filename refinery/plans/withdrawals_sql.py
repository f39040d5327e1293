"""DuckDB reference query for a delivery rollback, which rebuilds the history from the remaining deliveries."""

from refinery.plans.deliveries_sql import HISTORY_SCD2_DELIVERIES


def history_excluding_deliveries_sql(*excluded_dates: str) -> str:
    """Return SQL that builds the history from all deliveries except those on ``excluded_dates``."""
    datasets = ("business", "review", "user")
    date_literals = ", ".join(f"DATE '{day}'" for day in excluded_dates)
    filter_ctes = ", ".join(
        f"{name}_kept AS (FROM {name}_updates WHERE batch_date NOT IN ({date_literals}))"
        for name in datasets
    )
    alias_ctes = ", ".join(f"{name}_updates AS (FROM {name}_kept)" for name in datasets)
    return f"WITH {filter_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({HISTORY_SCD2_DELIVERIES}))"


HISTORY_WITHDRAW_DELIVERY = history_excluding_deliveries_sql("2024-01-15")
