"""Choice of a GDP release's archive and the revisions between two releases."""

from __future__ import annotations

import pytest

from statlake import lake as K
from statlake.plans import releases


@pytest.mark.parametrize("paths, chosen", [
    (["pib/2020/base_2010_2020_xlsx.zip", "pib/2021/base_2010_2021_ods.zip", "pib/2021/base_2002_2009_xlsx.zip"], 1),
    (["2021/base_2010_2021_ods.zip", "2021/base_2010_2021_xlsx.zip", "2019/base_2010_2019_xlsx.zip"], 1),
    (["2020/base_2010_2020_txt.zip", "2021/notes.txt"], 0),
    (["2021/base_2002_2009_xlsx.zip"], None),
    ([], None)])
def test_newest_release_falls_back_to_another_format(spark, paths, chosen):
    files = spark.createDataFrame([(i, p, bytearray(b"")) for i, p in enumerate(paths)],
                                  "file_id long, path string, content binary")
    assert [r.file_id for r in releases.newest_release(files).collect()] == ([] if chosen is None else [chosen])


def test_unreadable_release_leaves_the_earlier_one(spark, scratch):
    old = spark.createDataFrame([("SP", 2019, 5.0)], "uf string, ano int, pib double")
    K.publish_replace(old, f"{scratch}/pib")
    broken = spark.createDataFrame([(1, "2021/base_2010_2021_xlsx.zip", bytearray(b"no archive"))],
                                   "file_id long, path string, content binary")
    with pytest.raises(K.ValidationError):
        releases.load_newest_release(broken, f"{scratch}/pib")
    assert K.read_current(spark, f"{scratch}/pib").collect() == old.collect()


def test_revisions_per_state_and_year(spark):
    schema = "uf string, ano int, pib double"
    before = [("SP", 2019, 50.0), ("SP", 2019, 50.0), ("RJ", 2019, 0.0), (None, 2019, 4.0), ("AC", 2018, 1.0)]
    after = [("SP", 2019, 110.0), ("SP", 2020, 7.0), ("RJ", 2019, 3.0), (None, 2019, None), ("SP", 2019, None)]
    found = releases.gdp_revisions(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert {tuple(r) for r in found.collect()} == {
        ("SP", 2019, 100.0, 110.0, 10.0), ("SP", 2020, None, 7.0, None), ("RJ", 2019, 0.0, 3.0, None),
        (None, 2019, 4.0, None, None)}
