"""Structured Streaming versions of the loads and reports.

Every query here uses ``foreachBatch`` with a sink that makes a replayed
micro-batch harmless, so a stop and a restart from the query's checkpoint
neither repeats nor loses rows:

* outputs keyed by batch go to a table partitioned by ``batch_id`` and are
  written with dynamic partition overwrite: replaying batch ``k`` rewrites
  exactly partition ``k``;
* the event-log stager reuses the ledger of loaded files
  (:func:`tunestar.plans.etl.load_new_log_files`), which skips files already
  staged and filters out lines stored by a half-finished load.

No query drops late rows: there is no watermark, and running totals are
computed from per-batch partial results (counts per day, distinct user/hour
pairs) rather than from state that expires.
"""
