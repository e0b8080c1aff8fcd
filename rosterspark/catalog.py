"""Registry of the queries, jobs and streams that the CLI can run, keyed by name."""

import inspect
from collections.abc import Callable

from rosterspark.jobs import (
    closing,
    ingest,
    monthly,
    publishing,
    redesign,
    releases,
    review,
    rosters,
    site,
)
from rosterspark.plans import (
    archive,
    loads,
    predictions,
    revisions,
    staffing,
    substitutes,
    volunteers,
)
from rosterspark.streaming import alerts, answers, saves

_MODULES = (
    *(publishing, releases, site, redesign, review, monthly, closing, ingest, rosters),
    *(archive, revisions, staffing, substitutes, loads, volunteers, predictions),
    *(saves, answers, alerts),
)


def _find_functions_by_params(*parameters: str) -> dict[str, Callable]:
    """Return the functions defined in ``_MODULES`` whose leading parameters have these names."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and tuple(inspect.signature(function).parameters)[: len(parameters)]
        == parameters
    }


QUERIES = _find_functions_by_params("spark", "data_dir")
STREAMS = {
    name.removeprefix("follow_"): start_fn
    for name, start_fn in _find_functions_by_params("feed", "store").items()
}
