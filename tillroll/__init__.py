"""Windowed summaries of card payments per outlet, as Spark batch and streaming jobs."""

from tillroll.operators.shapes import COMBINATION, FACET
from tillroll.operators.windows import WindowGrid
from tillroll.plans.catchup import CatchupJob, run_catchup, run_jobs
from tillroll.plans.stores import checkpoint_store, summary_store, transaction_store
from tillroll.session import build_session
from tillroll.sources.store import DayStore

__all__ = [
    "COMBINATION",
    "FACET",
    "CatchupJob",
    "DayStore",
    "WindowGrid",
    "build_session",
    "checkpoint_store",
    "run_catchup",
    "run_jobs",
    "summary_store",
    "transaction_store",
]
