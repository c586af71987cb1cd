"""Regional files in their publishers' layouts; all figures are made up."""

import datetime as dt

from valuora.sources.regional_files import read_permit_files, regional_values


def test_all_kinds_of_file(spark, tmp_path):
    put = lambda name, text: (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    head = "Survey,FIPS,FIPS,Region,Division,County\r\nDate,State,County,Code,Code,Name\r\n\r\n"
    put("co2401c.txt", head + "202401,16,1,4,8,Ada ,12,12,900\r\n202401,49,1,4,8,Other,5,5,1\r\n202413,16,1,4,8,Bad,1,1,1\r\n")
    put("co2402y.txt", head + "202402,16,1,4,8,Ada,99,99,900\r\n")
    put("annual.csv", "STUSAB,COUNTY,SINGLE_FAMILY_PERMITS_2000,SINGLE_FAMILY_PERMITS_2001\nID,1,7,\nUT,3,1,2\nID,27,0,5\n")
    put("values-2023.csv", "RegionID,RegionName,StateName,State,2020-01-31\n1,Old,Idaho,ID,1\n")
    put("values-2024.csv", "RegionID,RegionName,StateName,State,2020-01-31,2020-02-29\n"
                           "1, Ashby ,Idaho,ID,100.5,\n2,Ashby,Idaho,,101,102\n3,Far,Utah,UT,1,1\n")
    put("income.csv", '\ufeffLabel (Grouping),ZCTA5 83201!!Estimate,ZCTA5 83201!!Margin of Error,ZCTA5 83202!!Estimate\n'
                      'Median income,"250,000+",±1,-\n')
    put("notes.csv", "a,b\n1,2\n")
    got = sorted(map(tuple, regional_values(spark, str(tmp_path)).collect()), key=repr)
    day = dt.date
    assert got == sorted([
        ("permits_monthly", "001", day(2024, 1, 1), 12.0),
        ("permits_annual", "001", day(2000, 1, 1), 7.0), ("permits_annual", "027", day(2000, 1, 1), 0.0),
        ("permits_annual", "027", day(2001, 1, 1), 5.0),
        ("price_index", "Ashby", day(2020, 1, 31), 100.5), ("price_index", "Ashby", day(2020, 1, 31), 101.0),
        ("price_index", "Ashby", day(2020, 2, 29), 102.0), ("income", "83201", None, 250000.0)], key=repr)
    assert [r.line_no for r in read_permit_files(spark, str(tmp_path)).orderBy("line_no").collect()] == list(range(1, 8))


def test_missing_kinds_give_no_rows(spark, tmp_path):
    assert regional_values(spark, str(tmp_path)).collect() == []
