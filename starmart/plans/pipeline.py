"""The full load: raw export and plan in, a validated star written out.

Order of work:

1. read both inputs with declared schemas (a missing input fails the job);
2. de-duplicate the export once and keep that result for all later steps;
3. clean sales and plan, build the seven tables, and keep them;
4. run the six integrity checks - on any failure no table is written and
   nothing is committed;
5. write the seven tables as CSV folders into a new run folder, then commit
   the run (see ``starmart.sources.commits``), so readers switch to the new
   tables only once all seven are complete.  A rerun writes a new run with
   identical contents; earlier runs are kept, never deleted.

The stage audit, the control totals and the de-duplicated raw lines are written
beside the tables; later incremental loads recognise re-sent lines by the last.
A run that fails validation writes nothing.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.dedup import gather_first_of_equal_rows
from starmart.plans import cleaning
from starmart.plans.model import Star, build_star, conform
from starmart.plans.quality import control_totals, validate
from starmart.sources import commits
from starmart.sources.compaction import Storage, compact, parquet_storage
from starmart.sources.raw import read_forecast_plan, read_sales_export
from starmart.sources.schemas import BUSINESS_COLUMNS, SALES_EXPORT, STAR_TABLES
from starmart.sources.star_files import read_csv_table, read_star_tables, write_csv_table
from starmart.sources.workspace import ensure_checkpoint_dir, new_run_id

log = logging.getLogger("starmart")

INGESTED = "_ingested"
# Columns of the ingested-lines memory kept with each run.
INGESTED_SCHEMA = StructType([SALES_EXPORT["line_no"], *[SALES_EXPORT[c] for c in BUSINESS_COLUMNS]])
# Table writes submitted at the same time (each is its own Spark job).
PARALLEL_WRITES = 4
LOAD_RESULT_SCHEMA = "table_name string, row_count bigint"


@dataclass
class BuiltStar:
    """A star built in memory with the intermediate results it came from."""
    star: Star
    deduped: DataFrame
    assessed: DataFrame
    plan_clean: DataFrame
    sales_clean: DataFrame

    def release(self) -> None:
        """Release every kept table and intermediate."""
        self.star.unpersist()
        for df in (self.plan_clean, self.sales_clean):
            df.unpersist()


def build_from_raw(sales_raw: DataFrame, plan_raw: DataFrame) -> BuiltStar:
    """Clean both inputs and build the star, keeping the shared intermediates.

    The de-duplicated export feeds six builders and the audit.  Its lineage
    is cut right after the one big shuffle by a checkpoint in the shared
    folder, so a lost executor costs no second scan and shuffle of the export.
    The clean lines and the built tables are kept (memory, spilling to disk); the
    de-duplicated lines are read from the checkpoint, which leaves memory to the work.
    """
    ensure_checkpoint_dir(sales_raw.sparkSession)
    deduped = gather_first_of_equal_rows(sales_raw, BUSINESS_COLUMNS, "line_no", "copies").checkpoint(eager=True)
    assessed = cleaning.assess_lines(deduped)
    sales_clean = cleaning.finish_clean(assessed).persist(StorageLevel.MEMORY_AND_DISK)
    plan_clean = cleaning.clean_forecast(plan_raw).persist(StorageLevel.MEMORY_AND_DISK)
    star = conform(build_star(sales_clean, plan_clean, keep=True)).persist(StorageLevel.MEMORY_AND_DISK)
    return BuiltStar(star, deduped, assessed, plan_clean, sales_clean)


def write_run(spark: SparkSession, base: str, tables: dict[str, DataFrame],
              extra: dict[str, DataFrame] | None = None,
              reused: list[commits.Segment] | None = None,
              counts: dict[str, int] | None = None) -> str:
    """Write tables into a new run folder and commit it; returns the run id.

    ``reused`` segments from an earlier run are listed in the commit beside the new ones, which is how appends
    avoid rewriting unchanged data.
    """
    run_id = new_run_id()
    folder = f"{base}/runs/{run_id}"
    segments = list(reused or [])
    writes = []
    for name, df in tables.items():
        writes.append((lambda d=df, p=f"{folder}/{name}": write_csv_table(d, p)))
        segments.append(commits.Segment(name, f"{folder}/{name}", (counts or {}).get(name)))
    for name, df in (extra or {}).items():
        writes.append((lambda d=df, p=f"{folder}/{name}": d.write.mode("errorifexists").parquet(p)))
        segments.append(commits.Segment(name, f"{folder}/{name}", None))
    # The writes are independent Spark jobs: submitted together, small tables
    # are written while the fact is.  Any failure propagates before the commit.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    commits.commit(spark, base, run_id, segments)
    return run_id


def load_star(spark: SparkSession, sales_path: str, plan_path: str, base: str,
              built: BuiltStar | None = None) -> DataFrame:
    """Build, validate and write the star; returns (table_name, row_count).

    Raises ``StarValidationError`` (listing every failing check) before any
    star table is written when the star is not sound; the run is then never
    committed, so readers keep seeing the previous star.  A star already built from the same
    inputs may be passed in ``built``; it is then left persisted for its owner.
    """
    owned = built is None
    if owned:
        built = build_from_raw(read_sales_export(spark, sales_path), read_forecast_plan(spark, plan_path))
    try:
        checks = validate(built.star)
        totals = control_totals(built.star)
        audit = cleaning.audit_counts(built.assessed)
        total_rows, audit_rows = totals.collect(), audit.collect()
        counts = {r["table_name"]: int(r["row_count"]) for r in total_rows}
        for r in audit_rows:
            log.info("audit %s %s=%d", r["seq"], r["stage"], r["row_count"])
        for name, violations in checks.items():
            log.info("check %s violations=%d", name, violations)
        for r in total_rows:
            log.info("table %s rows=%d columns=%d amount=%s", r["table_name"], r["row_count"],
                     r["column_count"], r["amount_total"])
        extra = {
            "_stage_audit": spark.createDataFrame(audit_rows, audit.schema),
            "_control_totals": spark.createDataFrame(total_rows, totals.schema),
            INGESTED: built.deduped.select("line_no", *BUSINESS_COLUMNS, "copies"),
        }
        write_run(spark, base, built.star.tables(), extra=extra, counts=counts)
    finally:
        if owned:
            built.release()
    return spark.createDataFrame([(n, counts[n]) for n in STAR_TABLES], LOAD_RESULT_SCHEMA)


def committed_segments(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """Table name to its CSV/Parquet folders in the newest committed run."""
    _, segments = commits.latest_segments(spark, base)
    out: dict[str, list[str]] = {}
    for s in segments:
        out.setdefault(s.table_name, []).append(s.path)
    return out


def reload_star(spark: SparkSession, base: str, register: bool = True) -> Star:
    """Read the newest committed star back with declared schemas and register
    each table as a temporary view under its own name."""
    tables = read_star_tables(spark, committed_segments(spark, base))
    star = Star(**tables)
    if register:
        star.register()
    return star


def compact_star(spark: SparkSession, base: str) -> bool:
    """Merge the small segments that many loads have left in the star under ``base``;
    returns False if there are none.  Readers keep the old ones until they read anew."""
    csv = {name: Storage(lambda paths, schema=schema: read_csv_table(spark, paths, schema), write_csv_table)
           for name, schema in STAR_TABLES.items()}
    return bool(compact(spark, base, csv | {INGESTED: parquet_storage(spark, INGESTED_SCHEMA)}))
