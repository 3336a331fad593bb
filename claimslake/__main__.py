"""Command line: run the scheduled refresh, or write one named view.

    python -m claimslake refresh --lake hdfs:///lakes/claims \\
        --jdbc-url jdbc:sqlserver://... --jdbc-table dbo.members [--every 60]
    python -m claimslake query provider_monthly_summary --tables /data/feeds --out /data/out/summary

On a cluster, ship the package (``--py-files claimslake.zip``) and submit
``claimslake/__main__.py`` with the same arguments.

``refresh`` runs one refresh of all five feeds plus gold (or one every
``--every`` seconds, queuing an overrun).  ``query`` writes the result of a
view of :mod:`claimslake.views` over a folder of raw feed tables as Parquet.
JDBC credentials come from the ``CLAIMSLAKE_JDBC_USER`` and
``CLAIMSLAKE_JDBC_PASSWORD`` environment variables when set.
"""

from __future__ import annotations

import argparse
import os
import sys

from claimslake import jobs, views
from claimslake.session import build_session
from claimslake.sources.tables import Lake


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="claimslake")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="refresh all feeds and serve gold")
    r.add_argument("--lake", required=True, help="lake folder on shared storage")
    r.add_argument("--jdbc-url", required=True)
    r.add_argument("--jdbc-table", required=True)
    r.add_argument("--jdbc-driver", default=None)
    r.add_argument("--every", type=float, default=None, help="seconds between runs; once if absent")
    q = sub.add_parser("query", help="write one named view as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder of raw feed Parquet tables")
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "refresh":
        props = {k: v for k, v in {"user": os.environ.get("CLAIMSLAKE_JDBC_USER"),
                                   "password": os.environ.get("CLAIMSLAKE_JDBC_PASSWORD"),
                                   "driver": args.jdbc_driver}.items() if v}
        db = jobs.Database(args.jdbc_url, args.jdbc_table, props)
        lake = Lake(args.lake.rstrip("/"))
        if args.every:
            jobs.run_on_schedule(lambda: jobs.refresh_all(spark, lake, db), args.every)
        else:
            jobs.refresh_all(spark, lake, db).count()
        return 0
    view = getattr(views, args.name, None)
    if view is None or args.name.startswith("_"):
        print(f"unknown view {args.name}", file=sys.stderr)
        return 2
    view(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
