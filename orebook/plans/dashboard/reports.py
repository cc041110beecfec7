"""Dashboard reports built directly from the tables published by a refresh."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orebook.plans.dashboard import portfolios, processes
from orebook.plans.refresh.locations import published_register
from orebook.register import STATES
from orebook.sinks.targets import Target

# Maps each report name to a function of `processos` and `fases`.
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "dashboard_table": processes.dashboard_table,
    "state_phase_totals": processes.state_phase_totals,
    "substance_use_totals": lambda processos, _: processes.substance_use_totals(
        processos
    ),
    "yearly_filings": lambda processos, _: processes.yearly_filings(processos),
    "state_overlaps": lambda _, fases: processes.state_overlaps(fases, STATES),
    "event_code_dictionary": lambda processos, _: processes.event_code_dictionary(
        processos
    ),
    "holder_portfolios": portfolios.holder_portfolios,
    "top_holders_by_state": lambda *tables: portfolios.top_holders_by_state(
        *tables, STATES
    ),
    "holder_concentration": lambda processos, _: portfolios.holder_concentration(
        processos
    ),
}


def dashboard_report(spark: SparkSession, target: Target | str, name: str) -> DataFrame:
    """Build one of `REPORTS` from the current published snapshot, unaffected by later refreshes."""
    return REPORTS[name](*published_register(spark, target))
