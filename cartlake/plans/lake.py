"""End-to-end pipeline from uploaded CSV files to revenue per state."""

import logging
from collections.abc import Collection, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.joins import union_all
from cartlake.plans.bronze import BronzeLayer
from cartlake.plans.gold import revenue_by_state
from cartlake.plans.raw import land_uploads, land_folder
from cartlake.plans.silver import fact_orders
from cartlake.plans.steps import RunJournal, run_steps
from cartlake.sinks.database import DatabaseTable
from cartlake.sinks.dataset import Dataset
from cartlake.sinks.table import Table
from cartlake.sources.catalog import TABLE_BY_FILE

log = logging.getLogger(__name__)

STEPS = ("ingest_datalake", "ingest_bronze", "transform_silver", "aggregate_gold")


class DataLake:
    """The raw, bronze, silver and gold layers under one storage root.

    Each step reads only the stored output of the previous step, so it can run independently, for example as a task
    in a workflow scheduler. Pass ``gold`` to publish to a different sink, such as a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gold: Table | DatabaseTable | None = None,
        table_by_file: Mapping[str, str] = TABLE_BY_FILE,
    ):
        self.raw = Table(spark, f"{root}/raw")
        self.bronze = BronzeLayer(spark, f"{root}/bronze")
        self.silver = Dataset(spark, f"{root}/silver/fact_orders")
        self.gold = gold or Table(spark, f"{root}/gold/revenue_by_state")
        self._spark = spark
        self._root = root
        self._table_by_file = table_by_file

    def ingest_datalake(self, uploads: DataFrame | str) -> None:
        """Land a DataFrame of uploads incrementally, or an export folder as a full snapshot."""
        if isinstance(uploads, str):
            land_folder(self._spark, self.raw, uploads, self._table_by_file)
        else:
            land_uploads(self.raw, uploads, self._table_by_file)

    def ingest_bronze(self) -> None:
        self.bronze.refresh(self.raw.read())

    def transform_silver(self) -> None:
        self.silver.overwrite(fact_orders(self.bronze.tables()))

    def aggregate_gold(self) -> None:
        self.gold.overwrite(revenue_by_state(self.silver.read()))

    def journal(self, run_id: str) -> RunJournal:
        return RunJournal(self._spark, f"{self._root}/runs/{run_id}")

    def run(
        self,
        uploads: DataFrame | str | None,
        run_id: str | None = None,
        only: Collection[str] = STEPS,
    ) -> None:
        """Run the steps in order, retrying a failed step once and stopping if it fails again.

        Pass the ``run_id`` of a stopped run to resume at its first incomplete step; a new id starts from the beginning.
        """
        steps = {
            "ingest_datalake": partial(self.ingest_datalake, uploads),
            "ingest_bronze": self.ingest_bronze,
            "transform_silver": self.transform_silver,
            "aggregate_gold": self.aggregate_gold,
        }
        run_id = run_id or uuid4().hex
        log.info("run %s in %s", run_id, self._root)
        run_steps(
            {name: steps[name] for name in sorted(only, key=STEPS.index)},
            self.journal(run_id),
        )

    def sizes(self) -> DataFrame:
        """Return one row with the bronze, silver and gold row counts (0 if missing) and the total gold revenue."""
        layer_dfs = [
            self._spark.sql("SELECT '' AS layer, double(NULL) AS total_revenue")
        ]
        if self.bronze.stored.exists():
            layer_dfs.append(
                self.bronze.tables().stacked().selectExpr("'bronze' AS layer")
            )
        if self.silver.exists():
            layer_dfs.append(
                self._spark.read.parquet(self.silver.path).selectExpr(
                    "'silver' AS layer"
                )
            )
        if self.gold.exists():
            layer_dfs.append(
                self.gold.read().selectExpr("'gold' AS layer", "total_revenue")
            )
        count_exprs = (
            f"count_if(layer = '{layer}') AS {layer}_rows"
            for layer in ("bronze", "silver", "gold")
        )
        return union_all(layer_dfs).selectExpr(
            *count_exprs, "sum(total_revenue) AS total_revenue"
        )

    def run_report(self, run_id: str) -> DataFrame:
        """Return the attempts, output row count and revenue (silver and gold only) for each step of a completed run."""
        journal = self.journal(run_id)
        outputs = {
            "ingest_datalake": (self.raw.read(), "NULL"),
            "ingest_bronze": (self.bronze.tables().stacked(), "NULL"),
            "transform_silver": (self.silver.read(), "payment_value"),
            "aggregate_gold": (self.gold.read(), "total_revenue"),
        }
        return union_all(
            df.selectExpr(
                f"'{step}' AS step",
                f"{step_number} AS step_number",
                f"{journal.attempts(step)} AS attempts",
                "count(*) AS output_rows",
                f"sum(double({revenue_expr})) AS total_revenue",
            )
            for step_number, (step, (df, revenue_expr)) in enumerate(
                outputs.items(), start=1
            )
        )
