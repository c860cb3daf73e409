import math

import duckdb


def normalise(rows, digits=9):
    out = []
    for r in rows:
        vals = []
        for v in (r.values() if isinstance(r, dict) else r):
            if isinstance(v, float):
                if math.isnan(v):
                    v = "nan"
                else:
                    v = float(f"{v:.{digits}g}")
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duckdb_rows(sql, source, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return normalise(con.execute(sql).fetchall())
