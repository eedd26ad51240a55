"""CSV exports with newlines in quoted fields, read by several tasks."""

import random

import pytest
from pyspark.sql import types as T

from cumulus.sources.text import read_csv_checked

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


@pytest.fixture()
def small_blocks(spark):
    """Files are divided into blocks of a few hundred bytes."""
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_quoted_newlines_survive_where_files_are_divided(spark, scratch, small_blocks):
    rng = random.Random(3)
    text = lambda: rng.choice([None, "", "x", 'say "so"', "a,b", "\n", 'two\nlines, "and"\n\nmore', "é\r\nü", '"\n"', "long\n" * rng.randint(1, 200)])
    rows = [(i, text(), text()) for i in range(400)]
    for part in range(2):
        lines = [f"{n},{field(a)},{field(b)}\n" for n, a, b in rows[part::2]]
        with open(f"{scratch}/{part}.csv", "w", newline="") as f:
            f.write("n,a,b\n" + "".join(lines))
    assert spark.read.option("lineSep", "\n").text(scratch).rdd.getNumPartitions() > 20
    got, bad = read_csv_checked(spark, scratch, SCHEMA, f"{scratch}-landed", multi_line=True)
    assert sorted(map(tuple, got.collect())) == rows
    assert bad.count() == 0


def test_lines_with_stray_quotes_leave_others_alone(spark, scratch, small_blocks):
    # Made up for the test: inches in an unquoted field, a missing field, a word for a number.
    odd = ['1,5" screen,x', "2,only", 'three,"a\nb",c']
    good = [f'{i},"p\nq",r' for i in range(10, 60)]
    with open(f"{scratch}/t.csv", "w", newline="") as f:
        f.write("\n".join(["n,a,b", *good[:25], *odd, "", *good[25:]]))
    got, bad = read_csv_checked(spark, scratch, SCHEMA, f"{scratch}-landed", multi_line=True)
    assert sorted(map(tuple, got.collect())) == [(1, '5" screen', "x"), *[(i, "p\nq", "r") for i in range(10, 60)]]
    assert sorted(r.raw_line for r in bad.collect()) == ["2,only", 'three,"a\nb",c']


def test_one_large_file_is_read_by_several_tasks(spark, scratch, small_blocks):
    with open(f"{scratch}/t.csv", "w") as f:
        f.write("n,a,b\n" + "".join(f"{i},a,b\n" for i in range(1000)))
    got, _ = read_csv_checked(spark, scratch, SCHEMA, f"{scratch}-landed", multi_line=True)
    assert got.count() == 1000 and len(got.inputFiles()) > 10
