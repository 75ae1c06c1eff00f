"""Columns kept by the pruning and extract jobs, recomputed independently with DuckDB."""

import duckdb
import pytest

from sample_catalog.plans import records as jobs
from tests.support import table_dir

JUNK = ("0", "", "NA")


def _counts(con, path, expr, values):
    sel = ", ".join([f"count({expr})"] + [f"count_if({expr} = '{v}')" for v in values])
    return con.execute(f"SELECT {sel} FROM '{path}'").fetchone()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_junk_rules(spark, scale):
    folder = table_dir(scale)
    path = f"{folder}/records.parquet"
    con = duckdb.connect()
    cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    same, anyrule = [], []
    for c in cols:
        nn, *m = _counts(con, path, f'"{c}"', JUNK)
        if not (nn == 0 or nn in m):
            same.append(c)
            if sum(m) != n:
                anyrule.append(c)
    exempt = ["scratch_flag", "legacy_code"]
    assert jobs.drop_trash_columns_same(spark, folder).columns == same
    assert jobs.drop_trash_columns_any(spark, folder).columns == anyrule
    assert jobs.drop_trash_columns_keep(spark, folder).columns == [c for c in anyrule if c not in exempt] + exempt


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_rules(spark, scale):
    folder = table_dir(scale)
    path = f"{folder}/records.parquet"
    con = duckdb.connect()
    cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()
            if not r[0].endswith("_complete")]

    def kept(where="true"):
        out = []
        for c in cols:
            nn, zeros = con.execute(f"SELECT count(nullif(\"{c}\", '')), count_if(nullif(\"{c}\", '') = '0') "
                                    f"FROM '{path}' WHERE {where}").fetchone()
            if c == "molecular_id" or not (nn == 0 or zeros == nn):
                out.append(c)
        return out

    assert jobs.annotate_extract(spark, folder).columns == kept()
    assert jobs.annotate_extract_group(spark, folder).columns == kept("redcap_data_access_group = 'lab_cedar'")
    assert jobs.annotate_extract_full(spark, folder).columns == cols
