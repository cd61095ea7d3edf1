"""Load external tables into native tables."""

import logging

from cabrank.operators.csv_lines import valid_lines
from cabrank.sources.external_csv import ExternalCsvTable
from cabrank.sources.tables import Table

log = logging.getLogger(__name__)


def copy_external_table(source: ExternalCsvTable, target: Table) -> dict[str, int]:
    """Overwrite `target` with an external table's valid rows and return the valid and invalid line counts."""
    trips, validation_metrics = valid_lines(source.lines(), source.layout)
    target.replace(trips)
    line_counts = validation_metrics.result()
    log.info("copied %s to %s: %s", source.name, target.name, line_counts)
    return line_counts
