"""Writers for stage tables.

Each job writes into a fresh run folder (see :func:`kitchenload.session.new_run_dir`),
so writes never replace earlier results.  Returning the re-read table cuts the
lineage: downstream work starts from files on shared storage, which also makes
the job robust to lost executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kitchenload.session import checkpoint_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    reread: bool = True,
) -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist yet) and return the written table."""
    if partition_by:
        # Tasks take neighbouring dates, so each writes a file for few of them.
        # Store is added to the hash key when present, so one busy date is still
        # spread over many tasks, each holding whole store-days.
        spread = [c for c in partition_by] + (["store_key"] if "store_key" in df.columns else [])
        df_out = df.repartitionByRange(*spread)
    else:
        df_out = df
    writer = df_out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = (
            writer.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        )
    writer.save(path)
    if not reread:
        return df
    if fmt == "csv":
        from kitchenload.sources.tables import read_typed_csv

        return read_typed_csv(df.sparkSession, path, df.schema).select(*df.columns)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path).select(*df.columns)


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and continue from the written columns.

    For tables that a job reads several times: they are computed once, a lost executor
    never replays their lineage, and each reader takes only the columns it needs.
    """
    return write_table(df, f"{checkpoint_dir(df.sparkSession).rstrip('/')}/kitchenload-kept/{uuid.uuid4().hex}")
