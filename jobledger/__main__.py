"""Command line: run the whole weekly pipeline over a folder of exports.

    python -m jobledger --source /data/exports --out /shared/warehouse [--strict]

Steps: load raw → stage and quarantine → star schema → metrics → quality gate
→ weekly alert tables → dashboard feeds. The warehouse appears to readers as a whole once all its tables are
written. Alerts and feeds are published only if no critical check fails but those named by --accept; with
--strict such a failure stops the run before they are computed.
"""

from __future__ import annotations

import argparse
import os

from jobledger.params import Params
from jobledger.plans import pipeline, quality
from jobledger.plans.warehouse import Warehouse
from jobledger.session import build_session
from jobledger.sources.layers import LayerStore


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="jobledger")
    ap.add_argument("--source", required=True, help="folder of raw exports (<table>.parquet or <table>.csv)")
    ap.add_argument("--out", required=True, help="shared folder for the warehouse layers")
    ap.add_argument("--master", default=None)
    ap.add_argument("--strict", action="store_true", help="stop before publishing when a critical check fails")
    ap.add_argument("--accept", nargs="*", default=[], metavar="CHECK",
                    help="critical checks whose failure has been looked into and does not stop publishing")
    args = ap.parse_args(argv)
    spark = build_session(args.master, checkpoint_dir=os.path.join(args.out, "_checkpoints"))
    w = Warehouse.from_path(spark, args.source, Params(accepted_checks=tuple(args.accept)))
    store = LayerStore(spark, args.out, name="current")
    build = store.build("warehouse")
    pipeline.load_raw_layer(w, build).show(truncate=False)
    pipeline.staging_run(w, build).show(truncate=False)
    pipeline.warehouse_build(w, build).show(50, truncate=False)
    pipeline.write_metrics(w, build).show(50, truncate=False)
    results = pipeline.quality_gate(w, store)
    results.groupBy("status").count().show()
    if args.strict:
        quality.enforce(results, args.accept)
    build.publish()
    pipeline.weekly_flagged_jobs(w, store).show(20, truncate=False)
    pipeline.dashboard_feed_export(w, store).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
