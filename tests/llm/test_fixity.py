import pytest

from switchboard.llm import fixity
from switchboard.llm.fixity import audit

RECORDS = "archive string, offset long, record string"


def damage(df):
    return sorted((r["archive"], r["offset"], r["status"]) for r in df.collect())


@pytest.mark.parametrize("spread", [10, 100_000])
def test_only_damaged_records_are_reported(spark, spread, monkeypatch):
    monkeypatch.setattr(fixity, "CHILDREN", 3)
    whole = [(a, i * spread, f"made-up record {a} {i}") for a in "xyz" for i in range(120)]
    # Deliberately corrupted copy: one record changed, one lost, one added, one archive gone.
    copy = [(a, o, r + "!" if (a, o) == ("x", 5 * spread) else r) for a, o, r in whole if a != "z" and (a, o) != ("y", 0)]
    copy.append(("y", 121 * spread, "new"))
    got = damage(audit(spark.createDataFrame(whole, RECORDS), spark.createDataFrame(copy, RECORDS)))
    assert got == sorted([("x", 5 * spread, "changed"), ("y", 0, "missing"), ("y", 121 * spread, "added"),
                          *(("z", i * spread, "missing") for i in range(120))])


def test_equal_empty_and_odd_tables(spark):
    rows = spark.createDataFrame([("a", 0, None), ("a", 0, ""), (None, 3, "x"), ("b", None, "y"), ("c", 9, "z")], RECORDS)
    none = spark.createDataFrame([], RECORDS)
    extra = rows.selectExpr("*", "1 as digest", "2 as place", "3 as above")
    assert audit(rows, extra).count() == 0 and audit(none, none).count() == 0
    assert damage(audit(rows, none)) == [("a", 0, "missing"), ("c", 9, "missing")]
    assert damage(audit(rows, rows.union(rows.where("archive = 'c'")))) == [("c", 9, "changed")]
