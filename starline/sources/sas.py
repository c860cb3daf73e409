"""Monthly SAS data files of arrival records.

The files are listed (path and size only) and spread so that each task
decodes one file; inside the task an existing SAS reader decodes the file
in chunks and yields Arrow batches, so a month never has to fit in memory
at once. The result is typed to the declared arrivals schema: numeric
columns as doubles, character columns as text (byte strings decoded as
UTF-8, blanks and missing values as null).

The decoder is pluggable: ``decoder(path_or_buffer, chunksize)`` must yield
pandas frames. The default opens the file through the binary-file source's
bytes and uses ``pandas.read_sas``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_sas(
    spark: SparkSession,
    path: str,
    schema: StructType,
    glob: str = "*.sas7bdat",
    chunksize: int = 200_000,
    decoder: Callable | None = None,
) -> DataFrame:
    """Decode every SAS file below ``path`` into ``schema``, one task per file."""
    decode = decoder
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    n_files = max(1, listing.count())
    # One file per task: range-partition the listing on the path.
    files = listing.repartitionByRange(n_files, "path").select("path")
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    ddl = ", ".join(f"`{n}` {t}" for n, t in fields)

    def decode_files(batches):
        import io

        import pandas as pd

        for pdf in batches:
            for p in pdf["path"]:
                local = p[len("file:"):] if p.startswith("file:") else p
                try:
                    source = open(local, "rb")
                except OSError:
                    raise RuntimeError(f"cannot open {p}; pass a decoder that reads this file system") from None
                with source:
                    if decode is None:
                        chunks = pd.read_sas(io.BufferedReader(source), format="sas7bdat", chunksize=chunksize)
                    else:
                        chunks = decode(io.BufferedReader(source), chunksize)
                    for chunk in chunks:
                        out = pd.DataFrame(index=chunk.index)
                        for name, typ in fields:
                            col = chunk[name] if name in chunk.columns else pd.Series([None] * len(chunk), index=chunk.index)
                            if typ == "double":
                                out[name] = pd.to_numeric(col, errors="coerce").astype("float64")
                            else:
                                text = col.map(lambda v: v.decode("utf-8", "replace") if isinstance(v, bytes) else v)
                                text = text.map(lambda v: None if v is None or (isinstance(v, float) and v != v) or str(v).strip() == "" else str(v))
                                out[name] = text
                        yield out

    return files.mapInPandas(decode_files, ddl).select(*[F.col(n) for n, _ in fields])
