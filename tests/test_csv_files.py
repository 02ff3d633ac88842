"""Numbered lines of text files, and the job from CSV files to a submission. The files are made up for the tests."""

from __future__ import annotations

import math
import random

from featurewright.plans.price_files import price_files
from featurewright.sources.text_files import read_lines

HEADER = "id,area,quality,roof,frontage,sale_price"


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "in" / "a b+c").mkdir(parents=True)
    files = {"one.csv": [f"line {i}" for i in range(5000)], "a b+c/two%41.csv": ["\ufeffhead", "é,\t", "", "last"], "empty.csv": []}
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes("\r\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = {(r["file_name"], r["line_no"]): r["line"] for r in read_lines(spark, str(tmp_path / "in")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i): line.lstrip("\ufeff") for name, lines in files.items() for i, line in enumerate(lines, 1)}


def test_price_files(spark, tmp_path):
    r = random.Random(1)

    def home(i):
        area, quality = r.randint(50, 300), r.randint(1, 9)
        return [i, area, quality, r.choice(["flat", "hip", "NA"]), r.choice(["80.5", "70", ""])], round(1000 * area * (1 + quality / 5))

    for part in range(4):
        labelled = [",".join(map(str, [*x, price])) for x, price in (home(part * 200 + k) for k in range(200))]
        unpriced = [",".join(map(str, home(5000 + part * 50 + k)[0])) for k in range(50)]
        for kind, head, lines in (("sold", HEADER, labelled + labelled[:3]), ("new", HEADER.removesuffix(",sale_price"), unpriced)):
            (tmp_path / kind).mkdir(exist_ok=True)
            (tmp_path / kind / f"{part}.csv").write_text("\n".join([head, *lines, "7,short", "x,1,2,flat,3,4"[:12 if kind == "new" else None]]))
    (tmp_path / "new" / "odd.csv").write_text("id,area,quality,roof,frontage\n9000,large,5,tent,approx 60\n")
    rows = price_files(spark, str(tmp_path / "sold"), str(tmp_path / "new")).collect()
    assert sorted(x["id"] for x in rows if x["role"] == "unpriced") == [*range(5000, 5200), 9000]
    assert sum(x["role"] == "holdout" for x in rows) == 80
    assert all(x["sale_price"] > 0 and math.isfinite(x["sale_price"]) for x in rows)
    root = spark.conf.get("spark.checkpoint.dir")
    out = sorted(__import__("pathlib").Path(root).glob("featurewright/runs/price_files/*"))[-1]
    bad = {(x["file_name"], x["line_no"], x["reason"]) for x in spark.read.parquet(f"{out}/labelled/quarantine").collect()}
    assert bad == {(f"{p}.csv", n, reason) for p in range(4) for n, reason in ((205, "field_count"), (206, "bad_id"))}
    assert {x["file_name"] for x in spark.read.parquet(f"{out}/unpriced/quarantine").collect()} == {f"{p}.csv" for p in range(4)}
    [file] = (out / "submission").glob("*.csv")
    assert file.read_text().startswith("Id,SalePrice\n") and len(file.read_text().splitlines()) == 202
    assert (out / "model").is_dir() and (out / "fit").is_dir()
