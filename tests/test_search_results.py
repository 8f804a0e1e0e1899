"""Result files of earlier searches, made up for the test, become ledger rows once."""

from __future__ import annotations

from lacuna.sources.search_results import import_search_results
from lacuna.sources.sinks import Ledger


def test_files_are_loaded_once(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "normalised_MNAR_central_0.2.csv").write_text(
        "imputation_type,hyperparameter,heart rate,PO2 (Arterial),average_normalised_mae\n"
        "knn,5,0.1234567890123456,,0.5\nknn,5,0.1234567890123456,,0.5\nknn,5,,0.1234567890123456,0.5\nmean,0,1.0,2.0,1.5\n")
    # Other columns in another order.
    (folder / "normalised_MCAR_0.5.csv").write_text(
        "average_normalised_mae,sodium,hyperparameter,imputation_type\n0.25,0.25,0,median\n")
    (folder / "notes.csv").write_text("a,b\n1,2\n")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert import_search_results(spark, str(folder), ledger) == 9
    assert import_search_results(spark, str(folder), ledger) == 0
    rows = ledger.read().collect()
    assert sorted((r["mechanism"], r["level"], r["imputer"], r["param_value"] or "", r["feature"] or "", r["value"]) for r in rows) == [
        ("MCAR", 0.5, "median", "", "", 0.25), ("MCAR", 0.5, "median", "", "sodium", 0.25),
        ("MNAR_central", 0.2, "knn", "5", "", 0.5), ("MNAR_central", 0.2, "knn", "5", "", 0.5),
        ("MNAR_central", 0.2, "knn", "5", "PO2 (Arterial)", 0.1234567890123456),
        ("MNAR_central", 0.2, "knn", "5", "heart rate", 0.1234567890123456),
        ("MNAR_central", 0.2, "mean", "", "", 1.5), ("MNAR_central", 0.2, "mean", "", "PO2 (Arterial)", 2.0),
        ("MNAR_central", 0.2, "mean", "", "heart rate", 1.0)]
    assert len({r["trial_id"] for r in rows}) == 4 and {(r["study"], r["metric"]) for r in rows} == {("reconstruction", "nmae")}
