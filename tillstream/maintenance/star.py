"""An incrementally loaded star schema: a fact table with product, customer and country dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.plans.joins import join_large, join_lookup
from tillstream.plans.ordered import with_index
from tillstream.plans.scratch import checkpoint_with_metrics, new_run_folder
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import load
from tillstream.storage import PathLike

MEASURES = {
    "invoice_no": "string",
    "quantity": "int",
    "invoice_date": "bigint",
    "unit_price": "double",
}
DIMENSIONS = {"product": "stock_code", "customer": "customer_id", "country": "country"}

# Surrogate key of the dimension row that represents null.
NULL_KEY = 0


class Dimension:
    """A dimension table with one row per distinct column value. Append-only, so surrogate keys are stable."""

    def __init__(self, spark: SparkSession, folder: PathLike, name: str, column: str):
        self.key, self.column = f"{name}_key", column
        self.table = AppendTable(
            spark, f"{folder}/{name}", f"{self.key} bigint, {column} string"
        )

    def extend(self, lines: DataFrame) -> None:
        """Insert values not yet in the dimension, assigning sequential surrogate keys."""
        values = lines.select(self.column).dropna().distinct()
        new_values, metrics = checkpoint_with_metrics(
            join_large(values, self.table.read(), [self.column], "anti"),
            count="count(*)",
        )
        block_sql = f"shiftright(xxhash64({self.column}), 52)"
        indexed = with_index(
            new_values.withColumn("dimension", lit(0)),
            ["dimension"],
            block_sql,
            [self.column],
            "place",
        )
        with self.table.commit() as txn:
            last_key = txn.receipt.get("last_key", NULL_KEY)
            new_rows = indexed.selectExpr(
                f"{last_key + 1} + place AS {self.key}", self.column
            )
            if not txn.receipt:
                new_rows = new_rows.union(
                    lines.sparkSession.sql(f"SELECT {NULL_KEY}L, string(NULL)")
                )
            new_rows.write.parquet(str(txn.folder))
            txn.receipt["last_key"] = last_key + metrics["count"]


class StarSchema:
    """The `facts`, `product`, `customer` and `country` tables, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.dimensions = [
            Dimension(spark, folder, name, column)
            for name, column in DIMENSIONS.items()
        ]
        self._columns = MEASURES | {
            dimension.key: "bigint" for dimension in self.dimensions
        }
        self.facts = AppendTable(
            spark, f"{folder}/facts", ", ".join(map(" ".join, self._columns.items()))
        )

    def load(self, lines: DataFrame, batch_id: str) -> bool:
        """Append one fact row per line and return True, or return False if `batch_id` is already loaded.

        Dimensions are committed first, so readers never see a fact without its dimension rows and a
        partially failed load can be retried.
        """
        if batch_id in self.facts.receipt().get("increments", ()):
            return False
        facts = lines.select(*MEASURES, *DIMENSIONS.values())
        for join_index, dimension in enumerate(self.dimensions):
            dimension.extend(lines)
            facts = join_lookup(
                facts,
                dimension.table.read(),
                [dimension.column],
                "left",
                costly=join_index > 0,
            )
            facts = facts.fillna(NULL_KEY, dimension.key).drop(dimension.column)
        with self.facts.commit() as txn:
            facts.select(*self._columns).write.parquet(str(txn.folder))
            txn.receipt.setdefault("increments", []).append(batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        facts = self.facts.read()
        for join_index, dimension in enumerate(self.dimensions):
            facts = join_lookup(
                facts, dimension.table.read(), [dimension.key], costly=join_index > 0
            )
        return facts.select(*self._columns, *DIMENSIONS.values())


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed table in two half-year batches and return the facts with their dimension values."""
    lines = load(spark, data_dir, "landed_lines")
    star = StarSchema(spark, new_run_folder(spark, "star"))
    star.load(lines.where("hour_folder < '2022-07'"), "until 2022-06")
    star.load(lines.where("(hour_folder < '2022-07') IS NOT TRUE"), "from 2022-07")
    return star.read()
