"""Run one job over a folder of tables and write its result.

    python -m lexifield review_score_ranking --tables /data/reviews --out /data/out/ranking
    python -m lexifield --list
"""

from __future__ import annotations

import argparse
import inspect

from lexifield.plans import approximate, dumps, feeds, records, reviews, sentences, similarity, triples
from lexifield.session import get_session

MODULES = [reviews, similarity, triples, records, sentences, feeds, approximate, dumps]


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir) -> DataFrame`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if sig.return_annotation not in ("DataFrame", "DataFrame | None"):
                continue
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "tables_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lexifield", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder of input parquet tables")
    parser.add_argument("--out", help="output folder (parquet); omit to print the first rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:36s} {(available[name].__doc__ or '').strip().splitlines()[0] if available[name].__doc__ else ''}")
        return
    spark = get_session()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
