"""Reading a folder of card files gives back the tables it was written from."""

import hashlib
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir
from whorl.plans import intake
from whorl.sources.files import compact_card_folder
from whorl.sources.tables import append_table, read_table


def _write_tree(root: str, folder: str) -> None:
    lines = pq.read_table(os.path.join(root, "manifest_lines.parquet")).to_pylist()
    by_list: dict[str, list] = {}
    for r in sorted(lines, key=lambda r: (r["manifest"], r["line_no"])):
        by_list.setdefault(r["manifest"], []).append(r["line"])
    files = {m: ("\n".join(ls) + "\n").encode() for m, ls in by_list.items()}
    for r in pq.read_table(os.path.join(root, "image_files.parquet")).to_pylist():
        files[r["path"]] = r["content"]
    for r in pq.read_table(os.path.join(root, "sidecar_files.parquet")).to_pylist():
        files[r["path"]] = r["text"].encode()
    for path, data in files.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(data)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_card_folder_round_trip(spark):
    root = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_tree(root, os.path.join(folder, "cards-root"))
    out = os.path.join(folder, "tables")
    report = compact_card_folder(spark, os.path.join(folder, "cards-root"), out)

    columns = {"manifest_lines": ["manifest", "line_no", "line"], "sidecar_files": ["path", "text"],
               "image_files": [F.col("path"), F.col("length"), F.md5("content")]}
    for name, cols in columns.items():
        assert _rows(read_table(spark, out, name), cols) == _rows(read_table(spark, root, name), cols)
    assert report.count() == report.select("path").distinct().count() == sum(len(files) for _, _, files in os.walk(os.path.join(folder, "cards-root")))

    loaded = intake.load_images(spark, out, out=os.path.join(folder, "load-a"))
    expected = intake.load_images(spark, root, out=os.path.join(folder, "load-b"))
    cols = ["image_id", "gender", "pattern_class", "history", "png_checksum"]
    assert _rows(loaded, cols) == _rows(expected, cols)


def test_card_folder_with_odd_names_and_empty_files(spark):
    # Made-up files.
    files = {"a b/x 1%.png": b"\x89PNG", "a b/x 1%.txt": "Gender: M\r\n\u00e9".encode(), "a b/md5/l+%20.lst": b"one\r\n\n two\n\n", "empty.lst": b"",
             "\u00e9/empty.png": b"", "\u00e9/.hidden.txt": b"", "_b/no-end.lst": b"x\ny", "c/upper.TXT": b"\xff\x00"}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, "in", path)), exist_ok=True)
        with open(os.path.join(folder, "in", path), "wb") as file:
            file.write(content)
    report = compact_card_folder(spark, f"{folder}/in", f"{folder}/out").collect()
    rows = {"a b/md5/l+%20.lst": 4, "empty.lst": 0, "_b/no-end.lst": 2}
    kind = lambda p: {"lst": "list", "txt": "sidecar"}.get(p.split(".")[-1], "image")
    assert {r.path: tuple(r)[1:] for r in report} == {
        p: (kind(p), len(c), hashlib.md5(c).hexdigest(), rows.get(p, 1)) for p, c in files.items()}
    lines = read_table(spark, f"{folder}/out", "manifest_lines")
    assert _rows(lines.where("manifest like 'a%'"), ["line_no", "line"]) == [(1, "one\r"), (2, ""), (3, " two"), (4, "")]
    assert lines.select("line_id").distinct().count() == 6


def test_append_table_adds_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    append_table(first, path)
    both = append_table(spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string"), path)
    assert _rows(both, ["k", "v"]) == [(1, "a"), (1, "a"), (2, "b")]
