"""Extract CSV files: positional binding, odd values, and the header check."""

import os

from pyspark.sql import functions as F

from starload.sources.dictionary import read_dictionary
from starload.sources.extract import read_extract_csv, read_extract_csv_checked

FIELDS = [("Incident Number", "Text"), ("Station Area", "Text"), ("Battalion", "Text"), ("Address", "Text")]


def _dictionary(spark):
    return read_dictionary(spark.createDataFrame(FIELDS, "field_name string, data_type string"))


def _write(path, header, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for line in lines:
            f.write(line + "\n")


def test_odd_values_survive(spark, tmp_path):
    path = os.path.join(tmp_path, "Fire_Incidents_20241101.csv")
    # Made-up lines: quoted commas, doubled quotes, leading zeros, NA, spaces, short and long rows.
    _write(path, "Incident Number,Station Area,Battalion,Address", [
        '1,03,B04 ,"545 LEAVENWORTH ST, APT ""B"""',
        "2,,NA,  two  spaces",
        "3,07",
        "4,01,b03,Ünïcode,extra",
    ])
    rows = read_extract_csv(spark, path, _dictionary(spark)).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "03", "B04 ", '545 LEAVENWORTH ST, APT "B"'),
        ("2", None, "NA", "  two  spaces"),
        ("3", "07", None, None),
        ("4", "01", "b03", "Ünïcode"),
    ]


def test_header_check_rejects_whole_files(spark, tmp_path):
    good = os.path.join(tmp_path, "in", "Fire_Incidents_20241101.csv")
    swapped = os.path.join(tmp_path, "in", "Fire_Incidents_20241108.csv")
    _write(good, "Incident Number,Station Area,Battalion,Address", ["1,03,B04,A", "2,04,B05,B"])
    _write(swapped, "Incident Number,Battalion,Station Area,Address", ["3,05,B06,C"])
    rows, report = read_extract_csv_checked(spark, os.path.join(tmp_path, "in"), _dictionary(spark))
    got = {r.extract_date: (r.header_ok, r.rows_loaded) for r in report.collect()}
    assert got == {"20241101": (True, 2), "20241108": (False, 0)}
    assert sorted(r["Incident Number"] for r in rows.collect()) == ["1", "2"]
    # Without the check, every file binds by position.
    loose = read_extract_csv(spark, os.path.join(tmp_path, "in"), _dictionary(spark))
    assert loose.where(F.col("`Incident Number`") == "3").first()["Station Area"] == "05"


def test_daily_file_through_the_command_line(spark, tmp_path):
    from starload.__main__ import main

    dict_path = os.path.join(tmp_path, "dictionary.csv")
    with open(dict_path, "w") as f:
        f.write("Field Name,Data Type,Definition,Notes\n")
        for name, label in [("ID", "Text"), ("Incident Date", "Date"), ("Battalion", "Text"),
                            ("Supervisor District", "Text"), ("neighborhood_district", "Text"), ("point", "Coordinates")]:
            f.write(f"{name},{label},,\n")
    # Made-up daily file: two exposures, one without a battalion.
    _write(os.path.join(tmp_path, "files", "Fire_Incidents_20241029.csv"), "ID,Incident Date,Battalion,Supervisor District,neighborhood_district,point",
           ["171188700,2017/10/09,B04,5,Tenderloin,POINT (-122.414792 37.785999)", "171188701,2017/10/09,,5,Tenderloin,"])
    dbs = ["--landing-db", "cli_landing", "--business-db", "cli_business", "--location", os.path.join(tmp_path, "warehouse")]
    main(["setup", "--dictionary", dict_path, *dbs])
    main(["load", "--dictionary", dict_path, "--files", os.path.join(tmp_path, "files"), "--date", "20241029", *dbs])
    main(["load", "--dictionary", dict_path, "--files", os.path.join(tmp_path, "files"), "--date", "20241029", *dbs])
    fact = spark.table("cli_business.fact_fire_incidents").orderBy("id").collect()
    assert [r.battalion_id is None for r in fact] == [False, True]
    assert spark.table("cli_business.dim_battalions").collect()[0].battalion == "B04"
    point = spark.table("cli_landing.fire_incidents").orderBy("ID").first().point
    assert (point.x, point.y) == (-122.414792, 37.785999)


def test_each_day_in_its_own_process(spark, tmp_path):
    import subprocess
    import sys

    from starload.plans.warehouse import Warehouse
    from starload.sources.dictionary import dictionary_from_csv

    dict_path = os.path.join(tmp_path, "dictionary.csv")
    with open(dict_path, "w") as f:
        f.write("Field Name,Data Type,Definition,Notes\n")
        for name, label in [("ID", "Text"), ("Incident Date", "Date"), ("Battalion", "Text"),
                            ("Supervisor District", "Text"), ("neighborhood_district", "Text")]:
            f.write(f"{name},{label},,\n")
    files = os.path.join(tmp_path, "files")
    # Made-up daily files.
    _write(os.path.join(files, "Fire_Incidents_20241101.csv"), "ID,Incident Date,Battalion,Supervisor District,neighborhood_district",
           ["1,2024/10/01,B01,1,North", "2,2024/10/01,B02,1,North"])
    _write(os.path.join(files, "Fire_Incidents_20241102.csv"), "ID,Incident Date,Battalion,Supervisor District,neighborhood_district",
           ["3,2024/10/02,B01,2,South"])
    location = os.path.join(tmp_path, "warehouse")
    common = ["--dictionary", dict_path, "--location", location, "--landing-db", "proc_landing", "--business-db", "proc_business"]
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for args in (["setup"], ["load", "--files", files, "--date", "20241101"], ["load", "--files", files, "--date", "20241102"]):
        subprocess.run([sys.executable, "-m", "starload", *args, *common], check=True, cwd=repo, env=env,
                       stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL, timeout=600)
    d = read_dictionary(dictionary_from_csv(spark, dict_path))
    wh = Warehouse(spark, d, location=location, databases={"landing": "proc_landing", "business": "proc_business"})
    wh.attach()
    counts = {str(r.batch_date): (r.landing_rows, r.fact_rows) for r in wh.batch_counts().collect()}
    assert counts == {"2024-11-01": (2, 2), "2024-11-02": (1, 1)}
    assert sorted((r.battalion, r._table_id) for r in spark.table(wh.dim(wh.dimensions[1])).collect())[0][0] == "B01"
    assert spark.table(wh.dim(wh.dimensions[1])).count() == 2
    wh.setup()
    assert wh.table_sizes().where("rows > 0").count() == 0


def test_daily_file_helpers(spark, tmp_path):
    from starload.sources.extract import daily_file_path, read_csv_untyped, read_daily_csv, read_typed_csv

    folder = os.path.join(tmp_path, "daily")
    path = daily_file_path(folder, "20241029")
    assert path.endswith("/Fire_Incidents_20241029.csv")
    fields = [("ID", "Text"), ("Incident Date", "Date"), ("Suppression Units", "Integer")]
    d = read_dictionary(spark.createDataFrame(fields, "field_name string, data_type string"))
    # Made-up lines, the second with values that do not parse.
    _write(path, "ID,Incident Date,Suppression Units", ["1,2017/10/09,3", "2,2017-10-09, 3"])
    typed = read_typed_csv(spark, path, d).orderBy("ID").collect()
    assert [(r["Incident Date"] is None, r["Suppression Units"]) for r in typed] == [(False, 3), (True, None)]
    day = read_daily_csv(spark, folder, "20241029", d)
    assert day.columns[0] == "extract_date" and day.where("extract_date = '20241029'").count() == 2
    assert read_csv_untyped(spark, path).columns == ["ID", "Incident Date", "Suppression Units"]
