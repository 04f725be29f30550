"""Run one job from the command line.

    python -m rollfeat rollups:installments_rollup_job /data/credit --out /data/out/installments

The job is ``<module>:<function>`` inside ``rollfeat.plans`` (or ``rollfeat.streaming.incremental``
as ``incremental:<function>``). Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from rollfeat.session import build_session


def resolve(spec: str):
    module, _, function = spec.partition(":")
    package = "rollfeat.streaming" if module == "incremental" else "rollfeat.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), function)


JOB_MODULES = ("applications", "cleaning", "exchange", "features", "modeling", "profiling", "quality", "rollups",
               "steps", "incremental")


def available_jobs() -> list[str]:
    """Every ``<module>:<function>`` that takes ``(spark, data_dir)``, ending in ``_job``."""
    names = []
    for module in JOB_MODULES:
        package = "rollfeat.streaming" if module == "incremental" else "rollfeat.plans"
        loaded = importlib.import_module(f"{package}.{module}")
        names += [f"{module}:{n}" for n, obj in sorted(vars(loaded).items())
                  if n.endswith("_job") and callable(obj) and getattr(obj, "__module__", "") == loaded.__name__]
    return names


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollfeat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="<module>:<function>, for example rollups:installments_rollup_job")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here (Parquet) instead of showing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return
    if not args.data_dir:
        parser.error("data_dir is required")

    spark = build_session(args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
