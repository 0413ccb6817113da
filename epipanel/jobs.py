"""Job registry. Each job takes a session, source directory and options, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from epipanel.analysis import queries as analysis
from epipanel.explore import pairings, rankings, rows, totals, values
from epipanel.maintenance import queries as maintenance
from epipanel.models import queries as models
from epipanel.plans import queries as plans
from epipanel.quality import queries as quality
from epipanel.sources import queries as sources
from epipanel.streaming import queries as streaming

_MAIN_MODULES = (sources, plans, maintenance, streaming, quality, analysis, models)
_EXPLORE_MODULES = (rows, values, pairings, totals, rankings)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MAIN_MODULES + _EXPLORE_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
