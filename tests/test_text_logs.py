"""Reading text log files back with their line numbers."""

import os

from clicklens.sources.text_logs import read_log_files


def test_line_numbers_survive_split_files(spark, scratch):
    # Made-up log files; one is large enough to be read in several blocks.
    files = {
        "a.csv": [f"{i},{i * 7},3,pv,{1704067200 + i}" for i in range(1, 4000)],
        "b.csv": ["1,2,3,pv,4\r", "", "x,y", "5,6,7,cart,8"],
        "sub/c.csv": ["only line"],
    }
    for name, lines in files.items():
        p = os.path.join(scratch, "logs", name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        root = f"file:{scratch}/logs"
        got = read_log_files(spark, f"{scratch}/logs/**", root=root)
        rows = sorted((r.file_name, r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines))
    assert rows == want
