"""Image files read one by one, CSV folders, and scores from separate tables, on small made-up deliveries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldcredit.plans import deliveries
from fieldcredit.sources import lake


def shard(path, ids, pixels=None, names=("image_id", "data")):
    columns = {names[0]: ids}
    if pixels is not None:
        columns[names[1]] = pa.array(pixels, pa.list_(pa.float64()))
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def store(tmp_path):
    """Readable, differently spelled and deliberately damaged files."""
    folder = tmp_path / "store"
    (folder / "late").mkdir(parents=True)
    shard(folder / "a.parquet", ["F1", "F2", "F3", "F1"], [[1.0, 2.0], [], None, [None, 1.0]])
    shard(folder / "late" / "b.parquet", ["F2"], [[4.0]], ("IMAGE_ID", "Data"))
    shard(folder / "c.parquet", ["F1", None])
    whole = (folder / "a.parquet").read_bytes()
    (folder / "cut.parquet").write_bytes(whole[:len(whole) // 2])
    (folder / "empty.parquet").write_bytes(b"")
    shard(folder / "other.parquet", ["F1"], names=("id", ""))
    (folder / "notes.txt").write_text("no image")
    return str(folder)


def fields(spark):
    yields = spark.createDataFrame([("F1", 1.5), ("F1", float("nan")), ("F2", 2.0), ("F9", 1.0)], "Field_ID string, Yield double")
    return yields, spark.createDataFrame([("F1", "north"), ("F2", None), ("F3", "south")], "field_id string, district string")


def test_silver_takes_every_readable_file(spark, store, tmp_path):
    silver = deliveries.silver_from_shards(*fields(spark), store, str(tmp_path / "out"))
    rows = [(r.field_id, r["yield"] or 0, r.shard.rsplit("/", 1)[1], r.pixel_mean) for r in silver.collect()]
    expected = [("F1", y, s, m) for y in (0, 1.5) for s, m in (("a.parquet", 1.5), ("a.parquet", None), ("c.parquet", None))]
    assert sorted(rows, key=str) == sorted([*expected, ("F2", 2.0, "a.parquet", 0.0), ("F2", 2.0, "b.parquet", 4.0)], key=str)
    skipped = {r.shard.rsplit("/", 1)[1]: r.problem for r in spark.read.parquet(str(tmp_path / "out" / "skipped")).collect()}
    assert skipped.keys() == {"cut.parquet", "empty.parquet", "other.parquet"} and all(skipped.values())


def test_silver_without_a_match_writes_nothing(spark, store, tmp_path):
    yields, attributes = fields(spark)
    with pytest.raises(ValueError, match="empty"):
        deliveries.silver_from_shards(yields.where("Field_ID = 'F9'"), attributes, store, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_cells_stay_as_delivered(spark, tmp_path):
    src = tmp_path / "delivery"
    (src / "old").mkdir(parents=True)
    (src / "Fields.csv").write_text('Name,Size (ha),note\n" a, ""b""\\",1.5,"two\nlines "\n" a, ""b""\\",1.5,"two\nlines "\nx,NaN,\n')
    (src / "old" / "Fields.csv").write_text("Name\nold\n")
    (src / "readme.txt").write_text("a note")
    found = deliveries.ingest_and_describe(spark, str(src), str(tmp_path / "bronze")).collect()
    assert [tuple(r) for r in sorted(found)] == [("Fields", 1, "Name", 3, 3, 2), ("Fields", 2, "Size (ha)", 3, 2, 1), ("Fields", 3, "note", 3, 2, 1)]
    table = spark.read.parquet(str(tmp_path / "bronze" / "Fields"))
    assert {(r[0], r[2]) for r in table.collect()} == {(' a, "b"\\', "two\nlines "), ("x", None)}
    (src / "More.csv").write_text("k\n1\n")
    assert lake.ingest_csv_folder(spark, str(src), str(tmp_path / "bronze")).keys() == {"Fields", "More"}


def test_separate_tables_give_every_combination(spark):
    climate = spark.createDataFrame([("F1", 10.0), ("F1", 20.0), ("f1", 9.0)], "field_id string, final_precipitation double")
    soil = spark.createDataFrame([("F1", 6.0, 1.0, 2.0), ("F1", 3.0, 1.0, 2.0)], "field_id string, ph_level double, nitrogen_content double, organic_matter double")
    yields = spark.createDataFrame([("F1", 2.0), ("F1", None), ("F1 ", 8.0)], "field_id string, avg_yield double")
    rows = deliveries.score_deliveries(climate, soil, yields).collect()
    assert len(rows) == 8 and sum(r.credit_score is None for r in rows) == 4
    best = max(rows, key=lambda r: r.credit_score or 0)
    assert (best.credit_score, best.loan_status) == (100.0, "PREMIUM_ELIGIBLE")
    assert {r.loan_status for r in rows if r.credit_score is None} == {"HIGH_RISK"}


def test_unscored_fields_say_what_they_lack(spark):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "field_id string")
    gold = spark.createDataFrame([("ok", 50.0, 1.0, 1.0), ("ok", None, None, 1.0), ("dry", None, 1.0, None), ("bare", None, None, None)],
                                 "field_id string, credit_score double, avg_yield double, final_precipitation double")
    found = deliveries.unscored_fields(ids("ok", "dry", "bare", "ok ", "lone", "lone"), ids("ok", "dry", "bare", None), ids("ok", "dry", "bare", "seen"), gold)
    assert {r.field_id: (r.in_gold, r.missing, r.spacing) for r in found.collect()} == {
        "dry": (True, ["rain value"], False), "bare": (True, ["yield value", "rain value"], False),
        "ok ": (False, ["attributes", "image"], True), "lone": (False, ["attributes", "image"], False),
        "seen": (False, ["yields", "attributes"], False)}
