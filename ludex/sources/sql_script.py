"""Upserts as a MySQL script, for a database that the job itself cannot reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.upsert import PLAYER_COLUMNS, SCORE_COLUMNS
from ludex.sources.feeds import POSITION
from ludex.sources.stores import written

ROW_BITS = 33  # low bits of monotonically_increasing_id, which count the rows of a partition


def _literal(column: str, kind: str) -> Column:
    """A value as MySQL writes it; quotes and backslashes in text are doubled."""
    value = F.col(column)
    if kind in ("int", "bigint"):
        text = value.cast("string")
    else:
        plain = F.date_format(value, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else value.cast("string")
        text = F.concat(F.lit("'"), F.replace(F.replace(plain, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def value_list(rows: DataFrame, columns: tuple[str, ...]) -> Column:
    """The values of a row as its statement lists them."""
    kinds = dict(rows.dtypes)
    return F.concat_ws(", ", *[_literal(c, kinds[c]) for c in columns])


def upsert_statement(values: Column, table: str, columns: tuple[str, ...], fixed: tuple[str, ...]) -> Column:
    """One ``INSERT ... ON DUPLICATE KEY UPDATE`` per list of values, which leaves ``fixed`` columns of a stored row alone."""
    updates = ", ".join(f"{c} = VALUES({c})" for c in columns if c not in fixed)
    return F.concat(F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("), values, F.lit(f") ON DUPLICATE KEY UPDATE {updates};"))


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with the place of each row, from 1, in the given order.

    The sorted rows are written once with their place inside their partition. Only the row
    counts of the partitions meet in one task, so no task sees all rows.
    """
    rows = written(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_at", ROW_BITS))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.selectExpr("_part", "coalesce(sum(_rows) over (order by _part rows between unbounded preceding and 1 preceding), 0) as _before")
    inside = F.col("_at") - F.shiftleft("_part", ROW_BITS)
    return rows.join(F.broadcast(before), "_part").select((F.col("_before") + inside + 1).alias(name), *df.columns)


def upsert_script(players: DataFrame, scores: DataFrame, folder: str) -> DataFrame:
    """Write the upserts of conformed batches, players before scores, as a script that applies in one transaction.

    Both batches carry their file position. The text files in ``folder``, unzipped in the order of
    their names, are the script. Returns its upserts as ``statement_no, statement``. Rows are moved
    and kept with their values only, since the rest of a statement is the same for a whole table.
    """
    parts = [players.select(F.lit(0).alias("_table"), *POSITION, value_list(players, PLAYER_COLUMNS).alias("values")),
             scores.select(F.lit(1).alias("_table"), *POSITION, value_list(scores, SCORE_COLUMNS).alias("values"))]
    rows = numbered(parts[0].unionByName(parts[1]), ["_table", *POSITION], "statement_no").select("statement_no", "_table", "values")
    statement = F.when(F.col("_table") == 0, upsert_statement(F.col("values"), "players", PLAYER_COLUMNS, ("player_id",))).when(
        F.col("_table") == 1, upsert_statement(F.col("values"), "scores", SCORE_COLUMNS, ("scores_id", "player_id"))).otherwise(F.col("values"))
    frame = rows.sparkSession.createDataFrame([(0, 2, "START TRANSACTION;"), (2**62, 2, "COMMIT;")], "statement_no bigint, _table int, values string")
    rows.unionByName(frame).orderBy("statement_no").select(statement.alias("statement")).write.option("compression", "gzip").text(folder)
    return rows.select("statement_no", statement.alias("statement"))
