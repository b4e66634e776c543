"""Command line: run an analysis and print its result.

    python -m ledgerline run <analysis> <tables_dir> [rows]
    python -m ledgerline explain <analysis> <tables_dir>
    python -m ledgerline best-days <export files or glob> [n]
    python -m ledgerline watch-feed <feed folder> <work folder> [n]
    python -m ledgerline list
"""

from __future__ import annotations

import sys

from ledgerline.plans import corpus, integers, points, reports, retail, weather
from ledgerline.session import build_session
from ledgerline.streaming import feed

MODULES = (retail, reports, corpus, integers, weather, points)
_NOT_ANALYSES = {"best_selling_days_from_export", "order_line_problems", "point_problems"}


def analyses() -> dict:
    """Every public (spark, tables_dir) function of the plans modules, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name.islower()
                    and getattr(fn, "__module__", None) == module.__name__ and name not in _NOT_ANALYSES):
                out[name] = fn
    return out


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in {"run", "explain", "best-days", "watch-feed", "list"}:
        print(__doc__)
        return 2
    if argv[0] == "list":
        for name, fn in sorted(analyses().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    if argv[0] == "watch-feed":
        n = int(argv[3]) if len(argv) > 3 else 10
        work = argv[2].rstrip("/")
        query = feed.start_day_totals(spark, argv[1], f"{work}/checkpoint", f"{work}/boards",
                                      transform=lambda b: feed.leaderboard(b, n),
                                      available_now=False, processing_time="5 seconds", echo=True,
                                      keep=2)
        query.awaitTermination()
    elif argv[0] == "best-days":
        retail.best_selling_days_from_export(spark, argv[1], int(argv[2]) if len(argv) > 2 else 10)
    elif argv[0] == "explain":
        analyses()[argv[1]](spark, argv[2]).explain("formatted")
    else:
        rows = int(argv[3]) if len(argv) > 3 else 20
        analyses()[argv[1]](spark, argv[2]).show(rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
