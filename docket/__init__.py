"""docket: Spark jobs for a court administration back office.

The package turns the back office's batch work into DataFrame and Structured
Streaming jobs:

* daily report: letter counts, print backlog, check outcomes, payment totals,
  certificate expiry and section freshness, rendered as a sectioned text report;
* screening: gate incomplete candidate records, build check requests, cut them
  into fixed-size batches and reconcile the replies of the check service;
* outbox: pack letters and payments into documents, write them as files,
  deliver them with retry and mark them sent or failed;
* maintenance: monthly and daily statistics refreshes, retention purges and
  ownership transfers.

Every operator is a function from DataFrames to a DataFrame; the ``plans``
modules wire them to tables in a folder, and ``streaming`` runs the
incremental variants.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
