"""Command line for scheduled runs: ``python -m equilake.cli <job> --tables DIR --out DIR``."""

from __future__ import annotations

import argparse

from equilake.session import build_session

JOBS = ("make-clean", "low-volatility", "weekly-refresh", "trading", "backtest-grid")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="equilake")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--out", required=True, help="output folder (shared by all executors)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for lineage cuts, if not configured")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    from equilake.plans import backtest, jobs

    if args.job == "make-clean":
        jobs.make_clean_run(spark, args.tables, args.out)
    elif args.job == "low-volatility":
        jobs.low_volatility_run(spark, args.tables, args.out)
    elif args.job == "weekly-refresh":
        jobs.weekly_refresh(spark, args.tables, args.out)
    elif args.job == "trading":
        jobs.trading_run(spark, args.tables, args.out)
    else:
        backtest.run_grid(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
