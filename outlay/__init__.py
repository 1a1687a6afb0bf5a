"""Outlay: Spark ETL that builds a star schema and spend reports from published payment extracts."""

from outlay.operators.cleaning import NameMask
from outlay.operators.star import StarSchema
from outlay.plans.blocklists import Blocklists
from outlay.plans.publishing import load_and_report, refresh_dashboard
from outlay.session import build_session
from outlay.sources.output import OutputFolder, new_load

__all__ = [
    "Blocklists",
    "NameMask",
    "OutputFolder",
    "StarSchema",
    "build_session",
    "load_and_report",
    "new_load",
    "refresh_dashboard",
]
