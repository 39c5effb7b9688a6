"""Silver and gold layers against a pandas recomputation of the same rules."""

import io
import json
import math

import numpy as np
import pandas as pd
import pytest

from fieldcredit.plans import lake_jobs


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def image_means(files):
    rows = []
    for path, content in zip(files["path"], files["content"]):
        if not path.endswith(".npy"):
            continue
        try:
            arr = np.load(io.BytesIO(content), allow_pickle=False)
        except Exception:
            continue
        if arr.dtype.kind not in "iuf":
            continue
        flat = arr.astype(np.float64).ravel()
        mean = 0.0 if flat.size == 0 else (np.nan if np.isnan(flat).any() else flat.sum() / flat.size)
        rows.append((path.rsplit("/", 1)[-1].split(".", 1)[0], mean))
    return pd.DataFrame(rows, columns=["field_id", "pixel_mean"])


def recent_precip(payloads):
    best = None
    for pid, fetched, body in zip(payloads["payload_id"], payloads["fetched_at"], payloads["body"]):
        try:
            vals = list(json.loads(body)["properties"]["parameter"]["PRECTOTCORR"].values())
            vals = [float(v) for v in vals if v is not None]
            mean = sum(vals) / len(vals) if vals else 3.5
        except Exception:
            mean = 3.5
        key = (fetched, pid)
        if best is None or key > best[0]:
            best = (key, mean)
    return 3.5 if best is None else best[1]


def expected_gold(folder):
    y = load(folder, "field_yields")
    y.columns = [c.lower() for c in y.columns]
    a = load(folder, "field_attributes")
    a.columns = [c.lower() for c in a.columns]
    img = image_means(load(folder, "landing_files"))
    y = y[y.field_id.notna()]
    a = a[a.field_id.notna()]
    silver = y.merge(a, on="field_id").merge(img, on="field_id")
    pr = [c for c in silver.columns if "_pr" in c]
    final = silver[pr].mean(axis=1) * 0.7 + recent_precip(load(folder, "climate_payloads")) * 0.3
    soil = silver[["soil_phh2o_5_15cm_mean", "soil_nitrogen_5_15cm_mean", "soil_ocd_5_15cm_mean"]]
    soil = soil.fillna(soil.mean())
    g = pd.DataFrame({
        "field_id": silver.field_id,
        "final_precipitation": final,
        "ph_level": soil.soil_phh2o_5_15cm_mean / 10,
        "nitrogen_content": soil.soil_nitrogen_5_15cm_mean,
        "organic_matter": soil.soil_ocd_5_15cm_mean / 10,
        "avg_yield": silver["yield"],
    })

    def ratio(c):
        m = g[c].max()
        return g[c] / m if m and not math.isnan(m) else g[c] * np.nan

    g["credit_score"] = np.round(ratio("avg_yield") * 40 + ratio("final_precipitation") * 30 + ratio("ph_level") * 30, 2)
    g["loan_status"] = np.where(g.credit_score > 80, "PREMIUM_ELIGIBLE",
                                np.where(g.credit_score > 50, "STANDARD_ELIGIBLE", "HIGH_RISK"))
    return g


def canon(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gold_matches_pandas(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = lake_jobs.gold_rows(spark, folder).toPandas()
    exp = expected_gold(folder)
    assert len(got) == len(exp)
    pd.testing.assert_frame_equal(canon(got), canon(exp[got.columns]), check_dtype=False, atol=1e-6)


def test_status_summary_sums_to_gold(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    summary = lake_jobs.status_summary_job(spark, folder).toPandas()
    gold = expected_gold(folder)
    assert summary.fields.sum() == len(gold)
    assert math.isclose(summary.share.sum(), 1.0)
    exp = gold.loan_status.value_counts()
    for status, fields in zip(summary.loan_status, summary.fields):
        assert exp[status] == fields


def test_silver_fails_when_nothing_joins(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    from fieldcredit.plans import layers
    from fieldcredit.sources.landed import Landed
    t = Landed(spark, folder)
    empty = t.field_yields.where("false")
    silver = layers.build_silver(empty, t.field_attributes, spark.createDataFrame([], "image_id string, data array<double>"))
    with pytest.raises(ValueError):
        layers.write_silver(silver, str(tmp_path / "silver"))
    assert not (tmp_path / "silver").exists()


def test_bronze_round_trip(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    from fieldcredit.plans import layers
    from fieldcredit.sources.landed import Landed
    t = Landed(spark, folder)
    paths = layers.build_bronze(t.landing_files, t.field_yields, t.field_attributes, str(tmp_path / "bronze"))
    images = spark.read.parquet(paths["images"]).toPandas()
    files = load(folder, "landing_files")
    assert len(images) == len(image_means(files))
    assert spark.read.parquet(paths["yields"]).count() == len(load(folder, "field_yields"))
    skipped = spark.read.parquet(paths["skipped"]).toPandas()
    npy = files[files.path.str.endswith(".npy")]
    assert len(skipped) + len(images) == len(npy)
    notes = spark.read.parquet(paths["notes"]).toPandas()
    assert len(notes) == files.path.str.endswith(".txt").sum()
    import glob
    for part in glob.glob(str(tmp_path / "bronze" / "images" / "*.parquet")):
        assert pd.read_parquet(part).shape[0] <= 250


def test_landing_folder_reader_and_decoder(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "images").mkdir(parents=True)
    np.save(root / "images" / "F1.npy", np.arange(6, dtype=np.uint16).reshape(2, 3))
    np.save(root / "images" / "F1.v2.npy", np.array([1.0, np.nan], dtype=np.float32))
    (root / "images" / "F2.npy").write_bytes(b"\x93NUMPY truncated")
    (root / "images" / "F3.npy").write_bytes(b"")
    (root / "notes.txt").write_text("made-up note for the test")
    from fieldcredit.sources import arrays, lake
    files = lake.read_landing_files(spark, str(root))
    report = {r["path"]: r for r in arrays.quality_report(files).collect()}
    assert report["landing/images/F1.npy"]["status"] == "ok"
    assert report["landing/images/F1.npy"]["dtype"] == "uint16"
    assert report["landing/images/F1.v2.npy"]["nan_values"] == 1
    assert report["landing/images/F2.npy"]["status"] == "corrupt"
    # Spark's file sources never list zero-length files, so an empty upload
    # has no row here (the listing table marks it 'empty' by its length).
    assert "landing/images/F3.npy" not in report
    assert report["landing/notes.txt"]["kind"] == "note" and report["landing/notes.txt"]["status"] == "skipped"
    images = {r["path"]: r for r in arrays.image_table(files).collect()}
    assert images["landing/images/F1.npy"]["data"] == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    assert images["landing/images/F1.npy"]["shape"] == [2, 3]
    assert images["landing/images/F1.v2.npy"]["data"] == [1.0, None]
    assert images["landing/images/F1.v2.npy"]["image_id"] == "F1"


def test_csv_and_text_ingest_round_trip(spark, tmp_path):
    from fieldcredit.sources import lake
    src = tmp_path / "landing"
    src.mkdir()
    # Made-up landed files for the test.
    (src / "Train.csv").write_text('Field_ID,Yield\nF1,1.5\n"F2",\nF1,2.0\n')
    (src / "readme.txt").write_text("notes, with a comma")
    out = str(tmp_path / "bronze")
    assert lake.ingest_csv_folder(spark, str(src), out) == {"Train": out + "/Train"}
    rows = sorted(map(tuple, spark.read.parquet(out + "/Train").collect()), key=str)
    assert rows == sorted([("F1", 1.5), ("F2", None), ("F1", 2.0)], key=str)
    notes = lake.ingest_text_files(spark, str(src)).collect()
    assert [(r["name"], bytes(r["content"])) for r in notes] == [("readme.txt", b"notes, with a comma")]
