"""Run one pipeline over a folder of tables and write its result.

    python -m shopflow anchored_stock_ledger --tables /data/extract --out /data/out/ledger \\
        --start 2026-03-01 --end 2026-03-31

Every ``run_*`` job of the pipeline modules is available under its name;
``--list`` shows them. Extra ``--key value`` pairs become job arguments.
"""

from __future__ import annotations

import argparse
import inspect

from shopflow.plans import (balances, bom, catalog, fulfilment, health, intake, ledger, mart_refresh, partition_profiles, planning,
                            profile, references, sales, sellers, stock_gaps, subset, trend)
from shopflow.session import build_session
from shopflow.streaming import movements


def available_jobs() -> dict:
    jobs = {}
    for module in (catalog, ledger, bom, health, subset, profile, sales, sellers, fulfilment, intake, trend, movements,
                   balances, mart_refresh, partition_profiles, planning, references, stock_gaps):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name[4:]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    known, rest = parser.parse_known_args(argv)
    jobs = available_jobs()
    if known.list or not known.job:
        print("\n".join(sorted(jobs)))
        return
    extra = {rest[i].lstrip("-").replace("-", "_"): rest[i + 1] for i in range(0, len(rest), 2)}
    spark = build_session(f"shopflow-{known.job}", known.master)
    result = jobs[known.job](spark, known.tables, **extra)
    if known.out:
        result.write.mode("errorifexists").parquet(known.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
