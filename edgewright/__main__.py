"""Command line: run a job with its input and output locations.

    python -m edgewright build      --source DIR --out DIR [--resume] [--loadable]
    python -m edgewright extract    --source DIR --out DIR
    python -m edgewright import     --extracts DIR --out DIR
    python -m edgewright preprocess (--lines PATH | --files DIR) --out DIR
    python -m edgewright ingest     (--lines PATH | --files DIR) --out DIR
    python -m edgewright repair     --nodes PATH --out DIR

``--source`` is a folder of the source tables as Parquet (kg_control, kg_reference, kg_node);
``--extracts`` the folder that an extract run published; ``--lines`` a Parquet table of raw extract
lines (line_no, file, line); ``--files`` a folder with the four raw extract files as text, one record
a line; ``--nodes`` a node file to repair. Each job prints the folder of the run it published. On a cluster, submit this file
with ``spark-submit`` and the package on the Python path.
"""

from __future__ import annotations

import argparse

from edgewright.plans import jobs
from edgewright.schemas import EXTRACT_LINES_SCHEMA
from edgewright.session import build_session
from edgewright.sources.delimited import read_extract_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="edgewright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    build = sub.add_parser("build", help="source tables to an import bundle")
    build.add_argument("--source", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--resume", action="store_true", help="reuse complete stages")
    build.add_argument("--loadable", action="store_true",
                       help="keep only edges whose endpoints exist; write the others apart")
    extract = sub.add_parser("extract", help="source tables to the four raw extracts")
    extract.add_argument("--source", required=True)
    extract.add_argument("--out", required=True)
    load = sub.add_parser("import", help="the four raw extracts, as written by extract, to an import bundle")
    load.add_argument("--extracts", required=True)
    load.add_argument("--out", required=True)
    for name, help_text in (("preprocess", "raw extract lines to an import bundle"),
                            ("ingest", "validate raw extract lines into typed stages")):
        job = sub.add_parser(name, help=help_text)
        lines = job.add_mutually_exclusive_group(required=True)
        lines.add_argument("--lines")
        lines.add_argument("--files")
        job.add_argument("--out", required=True)
    repair = sub.add_parser("repair", help="recover records swallowed by an unclosed quote")
    repair.add_argument("--nodes", required=True)
    repair.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> str:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"edgewright-{args.job}")
    if args.job == "build":
        if args.loadable:
            jobs.build_loadable_graph(spark, args.source, args.out, resume=args.resume)
        else:
            jobs.build_graph(spark, args.source, args.out, resume=args.resume)
    elif args.job == "extract":
        jobs.extract_all(spark, args.source, args.out).collect()
    elif args.job == "import":
        jobs.import_extracts(spark, args.extracts, args.out)
    elif args.job in ("preprocess", "ingest"):
        lines = (read_extract_lines(spark, args.files) if args.files
                 else spark.read.schema(EXTRACT_LINES_SCHEMA).parquet(args.lines))
        run = jobs.preprocess if args.job == "preprocess" else jobs.ingest_raw_lines
        run(spark, lines, args.out)
    else:
        jobs.repair_node_file(spark, args.nodes, args.out)
    published = jobs.latest_output(spark, args.out)
    print(published)
    return published


if __name__ == "__main__":
    main()
