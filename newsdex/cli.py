"""Command line: run the index job or any named job.

    python -m newsdex.cli index --articles A --gazetteer G --countries C --out OUT
    python -m newsdex.cli job NAME --tables DIR --out OUT

``index`` writes posting text files (``term&&title_key&&stamp``) to OUT, which must not
exist. ``job`` runs a named job over a folder of Parquet tables and writes its result
as Parquet to OUT.
"""

from __future__ import annotations

import argparse

from newsdex.session import build_session


def job_registry() -> dict:
    """Every named job of the plans modules, by name."""
    from newsdex.plans import (analytics_jobs, archive_jobs, index_jobs, quality_jobs,
                               tagger_jobs)
    jobs = {}
    for module in (index_jobs, tagger_jobs, archive_jobs, analytics_jobs, quality_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_"):
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the index or a named job."""
    parser = argparse.ArgumentParser(prog="newsdex")
    sub = parser.add_subparsers(dest="command", required=True)
    idx = sub.add_parser("index", help="articles + gazetteer + countries -> posting files")
    idx.add_argument("--articles", required=True)
    idx.add_argument("--gazetteer", required=True)
    idx.add_argument("--countries", required=True)
    idx.add_argument("--out", required=True)
    job = sub.add_parser("job", help="run a named job over a folder of tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "index":
        from newsdex.plans.index_jobs import run_index
        run_index(spark, args.articles, args.gazetteer, args.countries, args.out)
    else:
        fn = job_registry()[args.name]
        fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
