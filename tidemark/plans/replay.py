"""Request-at-a-time replay of write requests as successive upserts.

Requests are taken in order of their first ``seq``; each is one upsert step
over the table left by the previous step. Because a step's outcome depends
only on the running maximum version per identity, all steps are resolved in
one distributed pass (a window per identity ordered by request, then seq)
instead of one job per request. Each step is recorded: its accepted rows in
a change log and its rejections in a rejection log, both keyed by ``step``
(the request's first seq). The table after any step is the base table merged
with the changes up to that step; the final table is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import upsert as U
from tidemark.plans import tables
from tidemark.sources.readings import READINGS_COLUMNS


@dataclass(frozen=True)
class ReplayResult:
    spark: SparkSession
    base_path: str
    changes_path: str
    rejections_path: str
    final_path: str

    def table_after(self, step: int) -> DataFrame:
        """The table after the request whose first seq is ``step``."""
        base = tables.read_stored(self.spark, self.base_path)
        changes = self.spark.read.parquet(self.changes_path).filter(F.col("step") <= step)
        return U.merge(base, changes, tables.REQUEST_ORDER)

    def rejections(self) -> DataFrame:
        return self.spark.read.parquet(self.rejections_path)

    def final_table(self) -> DataFrame:
        return tables.read_table(self.spark, self.final_path, READINGS_COLUMNS)


def replay_requests(spark: SparkSession, base_path: str, requests: DataFrame, work: str) -> ReplayResult:
    """Apply write requests one request at a time (in effect) to the table at ``base_path``."""
    order = tables.REQUEST_ORDER
    stored = tables.read_stored(spark, base_path)
    rows = tables.valid_rows(requests, order)
    result = ReplayResult(spark, base_path, f"{work}/changes", f"{work}/step_rejections", f"{work}/final")

    # Every record is judged once; both logs are read from what became of it.
    U.outcomes(stored, rows, order).select("seq", "request_id", "outcome", "existing_version").write.parquet(f"{work}/outcomes")
    outcome = spark.read.parquet(f"{work}/outcomes")
    rejected = tables.refused(tables.validated_records(requests), outcome)
    first = requests.groupBy("request_id").agg(F.min("seq").alias("step"))
    rejected.join(first, "request_id").sortWithinPartitions("step").write.mode("errorifexists").parquet(
        result.rejections_path
    )

    accepted = rows.join(outcome.filter(F.col("outcome").isin("inserted", "replaced")).select("seq"), "seq")
    accepted.withColumn("step", F.col("request_first_seq")).sortWithinPartitions("step").write.mode(
        "errorifexists"
    ).parquet(result.changes_path)

    changes = spark.read.parquet(result.changes_path)
    final = U.merge(stored, changes, order, by_date=True)
    tables.write_by_date(final, result.final_path, together=True)
    return result
