"""Monthly close job that applies all warehouse changes for the month."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from outlay.operators.cleaning import NameMask
from outlay.operators.dimensions import fingerprint
from outlay.operators.screening import BlockedNames
from outlay.operators.star import FACTS, StarSchema
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.plans.corrections import (
    deduplicate_dimensions,
    purge_blocked_suppliers,
    restate_lines,
)
from outlay.plans.publishing import refresh_published_outputs
from outlay.plans.warehouse import add_new_files, copy_warehouse
from outlay.sources.output import Load, OutputFolder, new_load
from outlay.sources.scratch import materialize_with_count

log = logging.getLogger(__name__)


def close_month(
    source_star: StarSchema,
    staged: DataFrame,
    corrected: DataFrame,
    blocklists: Blocklists,
    output_path: str,
    mask: NameMask = NameMask(),
) -> OutputFolder:
    """Purge blocked suppliers, deduplicate dimensions, load extracts and corrections, and report.

    The first close into ``output_path`` starts from a copy of ``source_star``; later closes are
    incremental. All steps run in one load, so a failed close publishes nothing. The number of facts
    each step added and removed is recorded in ``notes["close"]``.
    """
    with new_load(staged.sparkSession, output_path) as load:
        step_metrics = load.notes["close"] = {}

        def run_step(name: str, action: Callable[[], int | None]) -> None:
            """Run a step and record metrics. ``action`` returns its removed fact count, if any."""
            count_before = load.row_count(FACTS)
            removed = action() or 0
            step_metrics[name] = {
                "added": load.row_count(FACTS) - count_before + removed,
                "removed": removed,
            }

        with load.written_once(FACTS):
            copy_warehouse(load, source_star)
            blocked_names = load_blocklists(load, blocklists)
            run_step("purge", lambda: _purge_if_lists_changed(load, blocked_names))
            run_step("member_merge", lambda: deduplicate_dimensions(load))
        corrected_files = _distinct_source_files(corrected)
        run_step(
            "new_extracts",
            lambda: add_new_files(
                load, staged, blocked_names, mask, apart=corrected_files
            ),
        )
        run_step(
            "corrections", lambda: restate_lines(load, corrected, blocked_names, mask)
        )
        refresh_published_outputs(load, reports=True)
    log.info("Facts added and removed by the close: %s", step_metrics)
    return load


def _distinct_source_files(lines: DataFrame) -> DataFrame | None:
    """Return the distinct ``source_file`` values, or None if the input is empty."""
    file_names, count = materialize_with_count(
        lines.select("source_file").distinct(), "file-names"
    )
    return file_names if count else None


def _purge_if_lists_changed(load: Load, blocked_names: BlockedNames) -> int:
    """Purge blocked suppliers and return the number of facts removed.

    The purge is skipped if the previous load was a close with the same blocklists, since the data
    has already been screened against them.
    """
    if blocked_names.xml is None and blocked_names.typed is None:
        return 0
    blocklist_hash = fingerprint(blocked_names.entries())
    last_close = load.notes.get("closed_with")
    load.notes["closed_with"] = [blocklist_hash, load.version]
    return (
        0
        if last_close == [blocklist_hash, load.version - 1]
        else purge_blocked_suppliers(load, blocked_names)
    )
