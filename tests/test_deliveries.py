"""Deliveries merged into the study table; all records are made up for the tests."""

import datetime
import os

import pytest

from pulmo.plans import cleaning, deliveries
from pulmo.plans.common import studies, study_entries
from pulmo.plans.metadata import scan_metadata_csv
from pulmo.plans.sampling import stratified_split
from pulmo.sources.tables import FILES, load

HEADER = ("Image Index,Finding Labels,Follow-up #,Patient ID,Patient Age,Patient Gender,View Position,"
          "OriginalImage[Width,Height],OriginalImagePixelSpacing[x,y],")
START = datetime.datetime(2026, 7, 1)


def _file(name, day, *records):
    """A delivery of records (image_index, labels, age) on a day of July."""
    lines = [f"{i},{labels},0,7,{age},F,PA,10,10,0.1,0.1," for i, labels, age in records]
    content = "\n".join([HEADER, *lines]).encode()
    return (f"/exports/{name}.csv", START + datetime.timedelta(days=day), len(content), content)


def _merge(spark, out, *files, current=None):
    merged = deliveries.run_merge_exports(spark.createDataFrame(files, FILES), out, current)
    return {r["image_index"]: (r["change"], r["patient_age"], r["labels"]) for r in merged.collect()}


@pytest.fixture()
def current(spark):
    rows = [(i, 7, 0, 50, "F", "PA", ["Edema"], 0, "Negative") for i in ("kept", "same", "new", "clash")]
    return spark.createDataFrame(rows, cleaning.cleaned_studies(spark.createDataFrame([], (
        "image_index string, finding_labels string, follow_up int, patient_id long, patient_age int, patient_gender string, "
        "view_position string"))).schema)


def test_merge_adds_changes_and_quarantines(spark, current, tmp_path):
    out = str(tmp_path)
    files = [_file("b", 2, ("new", "Pneumonia | Edema|", 61), ("new", "Pneumonia | Edema|", 61), ("same", "Edema", 50)),
             _file("a", 1, ("new", "Mass", 1), ("clash", "Mass", 2), ("more", "", 415)),
             _file("c", 3, ("clash", "Mass", 3), ("clash", "Mass", "03"), ("none", "Mass", 3), ("none", "Edema", 3)),
             # Of two files of one time the greater path decides.
             _file("d", 1, ("more", "Mass", 415))]
    expected = {"kept": ("unchanged", 50, ["Edema"]), "same": ("unchanged", 50, ["Edema"]),
                "new": ("changed", 61, ["Edema", "Pneumonia"]), "clash": ("unchanged", 50, ["Edema"]),
                "more": ("added", None, ["Mass"])}
    assert _merge(spark, out, *files, current=current) == expected
    raw = {(r["image_index"], r["finding_labels"], r["patient_age"]) for r in cleaning.published(spark, out, "quarantine").collect()}
    assert raw == {("clash", "Mass", "3"), ("clash", "Mass", "03"), ("none", "Mass", "3"), ("none", "Edema", "3")}
    report = {r["change"]: r["studies"] for r in cleaning.published(spark, out, "report").collect()}
    assert report == {"unchanged": 3, "changed": 1, "added": 1, "quarantined": 2}

    # Once more, and in another order: nothing changes.
    again = _merge(spark, out, *reversed(files))
    assert again == {key: ("unchanged", *row[1:]) for key, row in expected.items()}
    assert cleaning.published(spark, out, "quarantine").count() == 4


def test_late_files_do_not_undo_newer_ones(spark, current, tmp_path):
    out = str(tmp_path)
    _merge(spark, out, _file("b", 5, ("new", "Mass", 60), ("clash", "Mass", 1), ("clash", "Mass", 2)), current=current)
    later = _merge(spark, out, _file("a", 4, ("new", "Edema", 10), ("clash", "Edema", 10)))
    assert later["new"] == ("unchanged", 60, ["Mass"]) and later["clash"] == ("unchanged", 50, ["Edema"])
    assert cleaning.published(spark, out, "quarantine").count() == 2
    settled = _merge(spark, out, _file("c", 6, ("clash", "Mass", 3)))
    assert settled["clash"] == ("changed", 3, ["Mass"]) and cleaning.published(spark, out, "quarantine").count() == 0


def test_empty_delivery_changes_nothing(spark, current, tmp_path):
    merged = deliveries.run_merge_exports(spark.createDataFrame([], FILES), str(tmp_path), current)
    assert {r["change"] for r in merged.collect()} == {"unchanged"} and merged.count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_deliveries_equal_a_plain_merge(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    times = {r["path"]: r["modification_time"] for r in load(spark, data_dir, "metadata_files").select("path", "modification_time").collect()}
    last, held = {}, {}
    for row in scan_metadata_csv(spark, data_dir).where("dialect = 'full' and image_index is not null").collect():
        key, file = row["image_index"], (times[row["path"]], row["path"])
        last[key] = max(last.get(key, file), file)
        held.setdefault((key, file), set()).add(tuple(row[2:]))
    old = {r["image_index"]: tuple(r) for r in cleaning.cleaned_studies(studies(spark, data_dir)).collect()}
    updates = {key: next(iter(held[key, file])) for key, file in last.items() if len(held[key, file]) == 1}
    new = {}
    for key, (_, labels, follow_up, patient, age, gender, view, *_) in updates.items():
        tokens = None if labels is None else sorted({t.strip() for t in labels.split("|")} - {""})
        target = None if labels is None else int("Pneumonia" in tokens)
        age = None if age is None or int(age) > 100 else int(age)
        new[key] = (key, patient, follow_up, age, gender, view, tokens, target, {1: "Positive", 0: "Negative", None: None}[target])
    expected = {key: (*new.get(key, old.get(key)), "added" if key not in old else "changed" if key in new and new[key] != old[key]
                      else "unchanged") for key in old.keys() | new.keys()}
    found = [tuple(r) for r in deliveries.merge_study_exports(spark, data_dir).collect()]
    assert {r[0]: r for r in found} == expected and len(found) == len(expected)
    assert {"added", "changed", "unchanged"} == {r[-1] for r in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extended_split_keeps_sides_and_restores_shares(spark, data_root, folder, tmp_path):
    data_dir, out = os.path.join(data_root, folder), str(tmp_path)
    before = {r["image_index"]: r["split"] for r in stratified_split(spark, data_dir).collect()}
    rows = deliveries.extend_stratified_split(spark, data_dir, out_dir=out).collect()
    merged = {r["image_index"]: r["target"] for r in deliveries.merge_study_exports(spark, data_dir).collect() if r["target"] is not None}
    assert {r["image_index"]: r["target"] for r in rows} == merged and len(rows) == len(merged)
    sizes = {c: sum(r["target"] == c for r in rows) for c in (0, 1)}
    total = -(-len(rows) // 5)
    quota = {c: n // 5 for c, n in sizes.items()}
    for c in sorted(sizes, key=lambda c: (-(sizes[c] % 5), -sizes[c], c))[:total - sum(quota.values())]:
        quota[c] += 1
    for c in (0, 1):
        new = [r for r in rows if r["target"] == c and r["previous_split"] is None]
        held = sum(r["target"] == c and r["previous_split"] == "val" for r in rows)
        assert sum(r["split"] == "val" for r in new) == max(0, min(len(new), quota[c] - held))
    assert all(r["previous_split"] == before.get(r["image_index"]) for r in rows)
    assert all(r["split"] == r["previous_split"] for r in rows if r["previous_split"])

    # The next delivery starts from the published sides and moves none.
    more = spark.createDataFrame([(f"new{i}", i % 2) for i in range(50)], "image_index string, target int")
    after = deliveries.run_extend_split(more.union(spark.createDataFrame(list(merged.items()), more.schema)), out).collect()
    sides = {r["image_index"]: r["split"] for r in rows}
    assert len(after) == len(rows) + 50 and all(r["split"] == sides.get(r["image_index"], r["split"]) for r in after)


def test_split_without_deliveries_is_the_stratified_one(spark, sf_small, tmp_path):
    first = stratified_split(spark, sf_small)
    none = spark.createDataFrame([], "image_index string, split string")
    again = deliveries.run_extend_split(first.drop("split"), str(tmp_path), previous=none)
    assert sorted(map(tuple, again.drop("previous_split").collect())) == sorted(map(tuple, first.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_patients_equal_a_recount(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    days = {r["path"]: r["modification_time"].date() for r in load(spark, data_dir, "metadata_files").select("path", "modification_time").collect()}
    records = [(None, r[0], r[1]) for r in study_entries(spark, data_dir).select("finding_labels", "patient_id").collect()]
    records += [(days[r[0]], r[1], r[2]) for r in scan_metadata_csv(spark, data_dir).select("path", "finding_labels", "patient_id").collect()]
    first = datetime.date.min
    held, seen, expected = {}, {}, {}
    for day in sorted({r[0] or first for r in records}):
        for _, text, patient in [r for r in records if (r[0] or first) == day]:
            for label in {t.strip() for t in (text or "").split("|")} - {""}:
                held[label] = held.get(label, 0) + 1
                seen.setdefault(label, set()).add(patient)
        expected |= {(None if day == first else day, label): (n, len(seen[label] - {None})) for label, n in held.items()}
    found = {(r["delivered"], r["label"]): (r["records"], r["patients"]) for r in deliveries.label_patients_by_delivery(spark, data_dir).collect()}
    assert found == expected


def test_later_deliveries_add_to_stored_counts(spark, tmp_path):
    """Days may come in any order; patients of one day in several runs count once, and many stay within 5 percent."""
    schema, out = "delivered date, finding_labels string, patient_id long", str(tmp_path)
    day = lambda n: datetime.date(2026, 7, n)
    deliveries.run_label_patients(spark.createDataFrame([(day(3), "Mass| Edema\r\n", 1), (day(3), None, 9)], schema), out)
    deliveries.run_label_patients(spark.createDataFrame([(day(1), "Mass|Mass", 2), (day(3), "Mass", 1), (day(5), "", None)], schema), out)
    many = spark.range(100_000).selectExpr("date'2026-07-06'", "'Mass'", "id")
    rows = deliveries.run_label_patients(many.toDF("delivered", "finding_labels", "patient_id"), out).collect()
    found = {(r["delivered"].day, r["label"]): (r["records"], r["patients"]) for r in rows}
    records, patients = found.pop((6, "Mass"))
    assert records == 100_003 and abs(patients - 100_000) < 5_000
    assert found == {(1, "Mass"): (1, 1), (3, "Mass"): (3, 2), (3, "Edema"): (1, 1), (5, "Mass"): (3, 2), (5, "Edema"): (1, 1), (6, "Edema"): (1, 1)}
