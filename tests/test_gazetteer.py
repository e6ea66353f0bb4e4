"""Reading the tab-separated gazetteer dump."""

from skyledger.sources import populated_places, read_places_dump


def test_dump_layout_keeps_codes_and_empty_fields(spark, tmp_path):
    # Made-up gazetteer lines in the 19-column dump layout.
    lines = [
        ["1", "Windhoek", "Windhoek", "", "-22.55941", "17.08323", "P", "PPLC", "NA", "", "", "", "", "",
         "268132", "", "1725", "Africa/Windhoek", "2020-01-01"],
        ["2", "Nowhere", "Nowhere", "A,B", "10.0", "20.0", "P", "PPL", "", "", "", "", "", "", "0", "", "-9999",
         "Etc/UTC", "2021-02-03"],
        ["3", "Ridge", "Ridge", "", "1.0", "2.0", "T", "MT", "SE", "", "", "", "", "", "0", "120", "100",
         "Europe/Stockholm", "2019-05-06"],
    ]
    path = tmp_path / "places.txt"
    path.write_text("\n".join("\t".join(x) for x in lines) + "\n", encoding="utf-8")
    places = read_places_dump(spark, str(path))
    assert places.count() == 3
    got = sorted((r["place_id"], r["lat"], r["lon"], r["country"])
                 for r in populated_places(places).collect())
    assert got == [(1, -22.55941, 17.08323, "NA"), (2, 10.0, 20.0, "")]
    row = places.where("geonameid = 3").first()
    assert row["elevation"] == 120 and row["population"] == 0 and str(row["modification_date"]) == "2019-05-06"
