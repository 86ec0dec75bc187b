"""Run one job: ``python -m rivulet JOB DATA_DIR [OUT_DIR]``.

Without OUT_DIR the first rows are printed; with it the result is written as
parquet.  Spark settings come from the usual places (spark-submit, defaults).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from rivulet.plans.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", " ".join(sorted(JOBS)))
        return 2
    spark = SparkSession.builder.appName(f"rivulet-{argv[0]}").getOrCreate()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=100)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
