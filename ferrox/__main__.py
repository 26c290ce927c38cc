"""Command line: list the jobs, run one and write its result as Parquet, or relay a topic.

    python -m ferrox list
    python -m ferrox run flowers.class_route_counts /data/tables /data/out/route_counts
    python -m ferrox run votes.happiness_daily_company /data/tables /data/out/daily --cluster
    python -m ferrox relay /data/measured /data/labelled /data/tables --interval "2 seconds"

A job is ``<module>.<function>`` in :mod:`ferrox.plans`; it receives the session and
the tables folder. The output folder must not exist yet. A relay with an interval runs
until it is stopped.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("flowers", "relay", "houses", "attrition", "foresight", "colleagues", "votes", "comments", "text", "topics",
                "streams")


def jobs() -> dict[str, object]:
    """Every public function of the plan modules that takes (spark, tables_dir) and
    returns a DataFrame."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ferrox.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_table = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_table:
                found[f"{name}.{fname}"] = fn
    return found


def run_relay(args: argparse.Namespace) -> int:
    from ferrox import tables
    from ferrox.operators.scoring import load_linear_model
    from ferrox.plans.streams import relay_topic
    from ferrox.session import build_session
    from ferrox.sources.topics import TopicTable

    spark = build_session(app_name=f"ferrox relay {args.in_topic}")
    model = load_linear_model(tables.load(spark, args.tables_dir, "model_coefficients"), args.model)
    queries = relay_topic(TopicTable(spark, args.source), TopicTable(spark, args.target), model, args.in_topic,
                          args.out_topic, args.interval)
    for query in queries:
        query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ferrox")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", help="<module>.<function>, see 'list'")
    run.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    run.add_argument("output", help="new folder for the result (Parquet)")
    run.add_argument("--cluster", action="store_true", help="use the at-scale session settings")
    relay = sub.add_parser("relay", help="score the lines of one topic table into another")
    relay.add_argument("source", help="topic table to read")
    relay.add_argument("target", help="topic table to publish to")
    relay.add_argument("tables_dir", help="folder holding model_coefficients.parquet")
    relay.add_argument("--model", default="flower_species")
    relay.add_argument("--in-topic", default="virginicasetosa")
    relay.add_argument("--out-topic", default="versicolor")
    relay.add_argument("--interval", help="keep running, with a micro-batch this often")
    args = parser.parse_args(argv)
    if args.command == "relay":
        return run_relay(args)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m ferrox list'", file=sys.stderr)
        return 2
    from ferrox.session import build_session

    spark = build_session(app_name=f"ferrox {args.job}", cluster=args.cluster)
    registry[args.job](spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
