"""Run one job and write its result.

    python -m lakeshift order_lifecycle --tables /data/cdc --out /data/out
    spark-submit --py-files lakeshift.zip lakeshift/__main__.py order_lifecycle \\
        --tables s3a://bucket/cdc --out s3a://bucket/reports/lifecycle

``--tables`` is the folder holding the source tables as ``{name}.parquet``;
the result is written to ``--out`` as Parquet (``--mode`` overwrite by
default). The session's ``spark.checkpoint.dir`` must name a shared folder
for jobs that stream or stage data.
"""

from __future__ import annotations

import argparse

from lakeshift.plans import analysis, changes, databases, history, lake, profiles, replica, reports, topics
from lakeshift.streaming import jobs as streams

JOB_MODULES = (reports, analysis, history, changes, profiles, topics, lake, databases, replica, streams)


def jobs() -> dict:
    """Public ``(spark, table_dir)`` jobs of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if not (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__):
                continue
            code = fn.__code__
            required = code.co_argcount - len(fn.__defaults__ or ())
            if code.co_varnames[:2] == ("spark", "table_dir") and required == 2:
                found.setdefault(name, fn)
    return found


def main(argv=None) -> None:
    from pyspark.sql import SparkSession

    available = jobs()
    parser = argparse.ArgumentParser(prog="lakeshift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder with {name}.parquet tables")
    parser.add_argument("--out", required=True, help="output folder for the result")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeshift-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = available[args.job](spark, args.tables)
    result.write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
