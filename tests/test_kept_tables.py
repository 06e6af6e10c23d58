"""Tables written once for each state of their input, and small files that appear whole."""

import os

from tabulon.plans import census as C
from tabulon.session import kept_table, read_text, write_text

# Made-up census lines.
LINE = "{age}, Private, 1000, Basic, 9, Single, Clerk, Alone, Blue, Female, 0, 0, 40, Utopia, {income}"


def test_made_once_until_an_input_changes(spark, scratch):
    made = []

    def build():
        made.append(1)
        return spark.read.parquet(f"{scratch}/in").selectExpr("id * 2 as twice")

    spark.range(3).write.parquet(f"{scratch}/in")
    for _ in range(2):
        assert sorted(row.twice for row in kept_table(spark, "doubled", [f"{scratch}/in"], build).collect()) == [0, 2, 4]
    assert len(made) == 1
    spark.range(1).write.mode("append").parquet(f"{scratch}/in")
    assert kept_table(spark, "doubled", [f"{scratch}/in"], build).count() == 4 and len(made) == 2


def test_profiles_notice_new_lines(spark, scratch):
    def add(number, age, income):
        spark.createDataFrame([("f", number, LINE.format(age=age, income=income))], "file_name string, line_no bigint, line string").write.mode(
            "append").parquet(f"{scratch}/census_lines.parquet")

    spark.createDataFrame([], "filename string, expected_rows bigint, expected_columns bigint").write.parquet(f"{scratch}/census_manifest.parquet")
    add(1, 30, "<=50K")
    add(2, 31, ">50K")
    assert {row.income: row.rows for row in C.census_class_distribution(spark, scratch).collect()} == {"<=50K": 1, ">50K": 1}
    add(3, 32, ">50K")
    assert {row.income: row.rows for row in C.census_class_distribution(spark, scratch).collect()} == {"<=50K": 1, ">50K": 2}


def test_small_files_are_written_once(spark, scratch):
    path = os.path.join(scratch, "note.txt")
    assert read_text(spark, path) is None
    write_text(spark, path, "é one\n")
    write_text(spark, path, "two")
    assert read_text(spark, path) == "é one\n" and [name for name in os.listdir(scratch) if not name.startswith(".")] == ["note.txt"]
