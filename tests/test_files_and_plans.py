"""File readers on real files, and the shape of the physical plans."""

from __future__ import annotations

import json
import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_audit_counts_header_only_files(spark, scratch_dir):
    from pyspark.sql import functions as F

    from songstar.operators.quality import audit_folder

    # Made-up export files: one with data, one header-only, one empty.
    for name, text in {"a.csv": "h\nx,1\n,2\n", "b.csv": "h\n", "c.csv": ""}.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(text)
    row = audit_folder(spark, scratch_dir, "*.csv", header_lines=1, kept=~F.col("line").startswith(",")).first()
    # The header-only file counts; the zero-byte file is invisible to Spark's file scans.
    assert (row["files"], row["rows_read"], row["rows_kept"]) == (2, 2, 1)
