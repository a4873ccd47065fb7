"""Running audited loads against a warehouse folder.

A :class:`Warehouse` is a folder of versioned Parquet tables plus the batch
audit ledger. :meth:`Warehouse.run` executes one table load as one ledger
batch: it opens the batch, builds the load's plan, writes the new table
version with its counts observed during the write, checks the table's
contract, and only then closes the batch ``S`` and publishes the version.
Any error closes the batch ``F`` with a message naming the failing step and
leaves the previous version current. Data staged for a load, and what a
failed load wrote, is removed when its batch closes.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimforge.files import exists
from dimforge.functions.text import is_no_school_number
from dimforge.operators.contracts import TableSpec, conform, duplicate_key_rows, month_number, row_check_metrics
from dimforge.operators.dimensions import current_rows, literal_rows, stamp_lineage
from dimforge.operators.intervals import deal_by_month
from dimforge.operators.keys import checkpointed, staging
from dimforge.operators.scd2 import KIND as SCD2_KIND
from dimforge.operators.scd2 import Scd2Options, scd2_counts, scd2_merge
from dimforge.plans import dimensions as dims
from dimforge.plans import facts
from dimforge.plans import schemas
from dimforge.settings import LoadClock
from dimforge.sources.extracts import Extracts
from dimforge.sources.ledger import Ledger
from dimforge.sources.store import Part, TableStore, Version, decode_versions, read_if_written

# A load fails if it must refuse a larger share of the rows it reads.
REFUSED_LIMIT = 0.05
REFUSED_ROWS = "source_table string, source_id string, raw_number string, over_limit boolean, batch_sk long"
# Type-2 dimensions with a view of their current rows.
CURRENT_VIEWS = ("dim_person", "dim_school", "dim_child", "dim_franchise_employee")


class LoadFailed(RuntimeError):
    """A load closed its batch with status F."""

    def __init__(self, load: str, batch: int, message: str):
        super().__init__(f"{load} (batch {batch}) failed: {message}")
        self.load, self.batch, self.message = load, batch, message


class ContractViolation(RuntimeError):
    pass


class TooManyRefused(RuntimeError):
    """More source rows than allowed have a school number that cannot be read."""


@dataclass(frozen=True)
class Screened:
    """Rows of one source as a load reads them, counted while they pass."""

    source: str
    rows: DataFrame
    number: str
    counts: Observation


@dataclass
class LoadResult:
    load: str
    batch: int
    status: str
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    message: str | None = None


@dataclass
class LoadContext:
    """What a load's builder sees: sources, published tables, clock, batch and the writer."""

    wh: "Warehouse"
    batch: int
    options: dict
    clock: LoadClock
    extracts: Extracts
    prefix: str = ""
    counts: dict = field(default_factory=lambda: {"inserted": 0, "updated": 0, "deleted": 0})
    written: dict[str, Version] = field(default_factory=dict)
    screened: list[Screened] = field(default_factory=list)

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def source(self, name: str) -> DataFrame:
        return self.extracts.table(name)

    def table(self, name: str) -> DataFrame:
        return self.wh.table(name)

    @contextlib.contextmanager
    def step(self, prefix: str) -> Iterator[None]:
        """Name the step that runs inside the block; a failure message starts with it."""
        self.prefix = prefix
        yield

    def numbered(self, source: str, rows: DataFrame, number: str) -> DataFrame:
        """``rows`` of ``source`` whose school number can be read; the others are reported when the load ends."""
        counts = Observation(f"{source}_{self.batch}_screened")
        junk = is_no_school_number(number)
        self.screened.append(Screened(source, rows, number, counts))
        return rows.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(junk).alias("refused")).filter(~junk)

    def report_refused(self) -> None:
        """Store the refused rows; more than ``refused_limit`` of all that were read fail the load."""
        limit, over = self.options.get("refused_limit", REFUSED_LIMIT), []
        for i, screened in enumerate(self.screened):
            n = screened.counts.get
            if not n.get("refused"):
                continue
            too_many = n["refused"] > limit * n["read"]
            refused = screened.rows.filter(is_no_school_number(screened.number)).select(
                F.lit(screened.source).alias("source_table"),
                F.col(screened.rows.columns[0]).cast("string").alias("source_id"),
                F.col(screened.number).alias("raw_number"),
                F.lit(too_many).alias("over_limit"),
            )
            refused.write.parquet(f"{self.wh.root}/refused_rows/batch_sk={self.batch}/source={i}")
            if too_many:
                over.append(f"{screened.source}: {n['refused']} of {n['read']} rows have no readable school number")
        if over:
            raise TooManyRefused("; ".join(over))

    def _month_digests(self, spec: TableSpec, rows: DataFrame) -> dict[str, str]:
        """Count and sum of hashes of each month's rows, lineage aside; equal if and only if the rows are."""
        values = F.xxhash64(*[c for c in spec.columns if c not in schemas.LINEAGE_NAMES]).cast("decimal(38,0)")
        sums = rows.groupBy(*spec.partition_by).agg(F.count(F.lit(1)).alias("n"), F.sum(values).alias("h")).collect()
        return {str(r[0]): f"{r['n']}:{r['h']}" for r in sums}

    def write(self, spec: TableSpec, frame: DataFrame, metrics: list[Column] | None = None,
              counted: bool = True, fresh: Column | None = None, clustered: bool = False,
              count_replaced: bool = False) -> Version:
        """Write ``frame`` as the batch's new version of ``spec``, which is not yet published.

        ``metrics`` are observed during the write and name the counts they
        give (inserted, updated, deleted); by default every row written
        counts as inserted. The per-row contract checks ride along. For a
        dimension, ``fresh`` flags the rows this batch adds: their keys must
        run densely above every older key and occur once each; older keys
        passed the same check when they were new. Other tables without a key made unique by their plan get an
        aggregate over the written version.

        Tables stored by month are dealt by month first, unless they come
        ``clustered`` so. With the load's option ``changed_only`` only the
        months whose rows differ from the stored ones are written; the new
        version takes over the files of the others. ``count_replaced`` counts
        the rows that are replaced as deleted.
        """
        store = self.wh.store
        old = store.current().get(spec.name, {})
        kept: Version = {}
        if spec.partition_by:
            (month,) = spec.partition_by
            frame = frame.withColumn(month, month_number(spec))
            if self.options.get("changed_only"):
                before = {m: p.digest for m, p in old.items() if p.digest}
                if unknown := {m: p for m, p in old.items() if m not in before}:
                    before |= self._month_digests(spec, store.read_version(spec.name, unknown))
                after = self._month_digests(spec, conform(frame, spec, extra=[month]))
                same = [m for m in old if after.get(m) == before.get(m)]
                kept = {m: Part(old[m].path, old[m].rows, before[m]) for m in same}
                frame = frame.filter(F.col(month).isin([int(m) for m in after if m not in kept]))
            if not clustered:
                # A month's rows meet in few tasks, so it gets few files.
                frame = deal_by_month(frame, month, spec.key, spec.n_months)
        obs = Observation(f"{spec.name}_{self.batch}_{len(self.written)}")
        metrics = [*(metrics or [F.count(F.lit(1)).alias("inserted")]), F.count(F.lit(1)).alias("_rows")]
        key_metrics = []
        if fresh is not None and spec.sk is not None:
            sk = F.col(spec.sk)
            key_metrics = [
                F.min(F.when(fresh, sk)).alias("_key_min"),
                F.max(F.when(fresh, sk)).alias("_key_max"),
                F.count_if(fresh).alias("_key_n"),
                F.max(F.when(~fresh, sk)).alias("_key_old_max"),
            ]
        observed = frame.observe(obs, *metrics, *row_check_metrics(spec), *key_metrics)
        out = conform(observed, spec, extra=spec.partition_by)
        if spec.partition_by:
            # Sorted files let scans skip row groups.
            out = out.sortWithinPartitions(month, *(spec.order or spec.key))
        path = store.write(out, spec.name, self.batch)
        m = obs.get
        if spec.partition_by:
            added, suspect = store.monthly_parts(spec.name, path, () if spec.unique_by_construction else spec.key)
        else:
            added, suspect = {"": Part(path, m["_rows"])}, not spec.unique_by_construction
        if counted:
            for k in ("inserted", "updated", "deleted"):
                if k in m:
                    self.counts[k] = int(m[k])
        if count_replaced:
            self.counts["deleted"] = sum(part.rows for name, part in old.items() if name not in kept)
        if m["required_null"]:
            raise ContractViolation(f"{spec.name}: {m['required_null']} rows with NULL in a required column")
        if m["too_long"]:
            raise ContractViolation(f"{spec.name}: {m['too_long']} rows with over-long text")
        unproven = store.read_version(spec.name, added) if suspect else None
        if key_metrics and m["_key_n"]:
            old_max = -1 if m["_key_old_max"] is None else m["_key_old_max"]
            if m["_key_min"] <= old_max or m["_key_max"] - m["_key_min"] + 1 != m["_key_n"]:
                raise ContractViolation(f"{spec.name}: new keys {m['_key_min']}..{m['_key_max']} are not "
                                        f"{m['_key_n']} dense keys above {old_max}")
            unproven = store.read_version(spec.name, added).filter(F.col(spec.sk) > old_max)
        if unproven is not None:
            dup = duplicate_key_rows(unproven, spec).limit(1).collect()
            if dup:
                raise ContractViolation(
                    f"{spec.name}: duplicate key {dict((k, dup[0][k]) for k in spec.key)}"
                )
        self.written[spec.name] = kept | added
        return self.written[spec.name]


@dataclass(frozen=True)
class Load:
    name: str
    description: str
    target: str
    build: Callable[[LoadContext], None]


class Warehouse:
    """A warehouse folder: versioned target tables and the batch audit ledger."""

    def __init__(self, spark: SparkSession, root: str, extracts: Extracts, clock: LoadClock = LoadClock(),
                 run_id: str | None = None):
        """Open the warehouse at ``root``: its ledger and tables if it has any, so that later loads build on them."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.extracts = extracts
        self.clock = clock
        self.ledger = Ledger(spark, f"{self.root}/dim_batch_audit", run_id)
        unknown = schemas.unknown_members(clock.user)

        def initial(name: str) -> Callable[[], DataFrame]:
            spec = schemas.SPECS[name]
            rows = [unknown[name]] if name in unknown else []
            return lambda: literal_rows(spark, rows, spec.schema)

        self.store = TableStore(spark, self.root, schemas.SPECS, {n: initial(n) for n in schemas.SPECS})
        self.store.restore(self.ledger.published_tables())
        self._has_views = False

    def fork(self, root: str, without: tuple[str, ...] = (), clock: LoadClock | None = None,
             extracts: Extracts | None = None) -> "Warehouse":
        """A new warehouse folder with its own ledger that starts from this one's tables.

        Tables listed in ``without`` start empty (unknown member only), so a
        load can be run as a first load against the other published tables.
        """
        other = Warehouse(self.spark, root, extracts or self.extracts, clock or self.clock)
        other.store.restore({t: p for t, p in self.store.current().items() if t not in without})
        if (erased := self.erased_persons()) is not None:
            erased.write.mode("append").parquet(f"{other.root}/erased_persons")
        return other

    @classmethod
    def resume(cls, spark: SparkSession, root: str, extracts: Extracts, clock: LoadClock = LoadClock()) -> "Warehouse":
        """Reopen a warehouse whose run stopped, to finish that run.

        Batches the stopped run left open (status R) are closed F, since
        their versions were never published; the run id is kept so that
        :func:`run_all` with ``skip_done`` runs only the loads not yet done.
        """
        probe = Ledger(spark, f"{root.rstrip('/')}/dim_batch_audit")
        run_ids = [e["run_id"] for e in probe._events if e["run_id"]]
        wh = cls(spark, root, extracts, clock, run_id=run_ids[-1] if run_ids else None)
        for batch in wh.ledger.open_batches():
            wh.ledger.close(batch, "F", None, None, None, message="INTERRUPTED: the run stopped before this batch closed")
        return wh

    def completed_in_run(self) -> set[str]:
        """Loads closed S by this warehouse's current run id."""
        done = set()
        for e in self.ledger._events:
            if e["status_code"] == "S" and e["run_id"] == self.ledger.run_id and e["published"]:
                done.update(LOAD_BY_DESC.get(e["batch_desc"], ()))
        return done

    def table(self, name: str) -> DataFrame:
        """The current version of a target table (its unknown member only, before any load)."""
        return self.store.read(name).select(*schemas.SPECS[name].columns)

    def table_with_partitions(self, name: str) -> DataFrame:
        """``table(name)`` plus the columns it is partitioned by, so filters on them skip whole folders."""
        spec = schemas.SPECS[name]
        df = self.store.read(name)
        return df.select(*spec.columns, *[c for c in spec.partition_by if c in df.columns])

    def create_views(self) -> None:
        """Make ``dim_person_cur`` and the other current-row views known to SQL; they follow every later load of this warehouse."""
        self._has_views = True
        for name in CURRENT_VIEWS:
            current_rows(self.table(name)).createOrReplaceTempView(f"{name}_cur")

    def erased_persons(self) -> DataFrame | None:
        """``fms_person_id`` of everyone who was ever erased; None if nobody was."""
        return read_if_written(self.spark, f"{self.root}/erased_persons")

    def erase_persons(self, people: DataFrame) -> list[str]:
        """Blank name and birth date of ``people`` (fms_person_id) in all their rows, past versions included.

        The requests are stored first, and every later person load heeds them. Call this while no batch is open; it takes
        no batch number, and can be repeated if it was interrupted. Older versions of the table that this run wrote are
        removed. Returns the folders of those that earlier runs wrote: they still hold the old values, and whoever runs
        the warehouse must delete them.
        """
        people.select(F.col("fms_person_id").cast("long")).distinct().write.mode("append").parquet(f"{self.root}/erased_persons")
        name, versions = "dim_person", self.ledger.published_versions("dim_person")
        if not versions:
            return []
        rows = sum(part.rows for part in versions[-1].values())
        clean = conform(dims.without_erased(self.table(name), self.erased_persons()), schemas.SPECS[name])
        version = {"": Part(self.store.write(clean, name, f"erasure-{uuid.uuid4().hex}"), rows)}
        self.ledger.republish(name, version)
        self.store.restore({name: version})
        self.store.drop_superseded(name)
        if self._has_views:
            self.create_views()
        old = dict.fromkeys(part.path for v in versions for part in v.values())
        return [path for path in old if exists(self.spark, path)]

    def refused_rows(self) -> DataFrame:
        """Source rows that loads set aside because their school number cannot be read."""
        stored = read_if_written(self.spark, f"{self.root}/refused_rows")
        return self.spark.createDataFrame([], REFUSED_ROWS) if stored is None else stored.drop("source")

    def ledger_frame(self) -> DataFrame:
        return self.ledger.frame()

    def load_report(self) -> DataFrame:
        """The ledger, with ``table_rows``: how many rows each load left in its table."""
        rows = {}
        for event in self.ledger._events:
            if event["published"]:
                (load,) = LOAD_BY_DESC[event["batch_desc"]]
                version = decode_versions(event["published"])[LOADS[load].target]
                rows[event["batch_sk"]] = sum(part.rows for part in version.values())
        counted = self.spark.createDataFrame(list(rows.items()), "batch_sk long, table_rows long")
        return self.ledger_frame().join(counted, "batch_sk", "left")

    def run(self, load: str | Load, batch_sk: int | None = None, clock: LoadClock | None = None,
            extracts: Extracts | None = None, **options) -> LoadResult:
        """Run one load as one audited batch; raises :class:`LoadFailed` after recording F.

        ``clock`` and ``extracts`` replace the warehouse's own for this run
        (a later snapshot, a later load date); ``options`` reach the load
        (type-2 options, ``overlap`` for daily facts, ``versions`` for lookups).
        """
        spec = LOADS[load] if isinstance(load, str) else load
        if unknown := options.keys() - OPTIONS.get(spec.name, set()):
            raise TypeError(f"{spec.name} takes no option {', '.join(sorted(unknown))}")
        batch = self.ledger.open(spec.description, batch_sk)
        return self.execute(spec, batch, clock, extracts, **options)

    def execute(self, spec: Load, batch: int, clock: LoadClock | None = None, extracts: Extracts | None = None,
                **options) -> LoadResult:
        """Run ``spec`` in the already opened ``batch`` and close it S or F; what was staged for it is then gone."""
        ctx = LoadContext(self, batch, options, clock or self.clock, extracts or self.extracts)
        try:
            with staging(self.spark):
                spec.build(ctx)
                ctx.report_refused()
        except Exception as exc:
            text = ctx.prefix + (str(exc).strip() or type(exc).__name__)
            message = text.splitlines()[0]
            self.ledger.close(batch, "F", message=message, error_text=text, **ctx.counts)
            self.store.discard(batch)
            raise LoadFailed(spec.name, batch, message) from exc
        self.ledger.close(batch, "S", published=ctx.written, **ctx.counts)
        self.store.restore(ctx.written)
        if self._has_views:
            self.create_views()
        return LoadResult(spec.name, batch, "S", **ctx.counts)


# --------------------------------------------------------------------------- load builders


def _append_members(ctx: LoadContext, spec: TableSpec, new: DataFrame, system: str, **lineage) -> None:
    old = ctx.table(spec.name).withColumn("_added", F.lit(False))
    stamped = stamp_lineage(new, user=ctx.clock.user, system=system, batch=ctx.batch, **lineage)
    frame = old.unionByName(stamped.withColumn("_added", F.lit(True)), allowMissingColumns=True)
    ctx.write(spec, frame, [F.count_if(F.col("_added")).alias("inserted")], fresh=F.col("_added"))


def build_dim_date(ctx: LoadContext) -> None:
    spec = schemas.DIM_DATE
    days = stamp_lineage(dims.calendar(ctx.spark), user=ctx.clock.user, system="DERIVED", batch=ctx.batch)
    kept = ctx.table(spec.name).filter(F.col("date_sk") == -1)
    frame = kept.unionByName(days)
    ctx.write(spec, frame, [F.count_if(F.col("date_sk") != -1).alias("inserted")])


def build_dim_program(ctx: LoadContext) -> None:
    spec = schemas.DIM_PROGRAM
    rows = dims.program_rows(ctx.spark, ctx.clock, ctx.batch)
    new = rows.join(ctx.table(spec.name).select("program_sk"), "program_sk", "left_anti")
    old = ctx.table(spec.name).withColumn("_added", F.lit(False))
    ctx.write(spec, old.unionByName(new.withColumn("_added", F.lit(True))),
              [F.count_if(F.col("_added")).alias("inserted")])


def build_dim_school_market(ctx: LoadContext) -> None:
    new = dims.market_members(ctx.table("dim_school_market"), ctx.source("school"))
    _append_members(ctx, schemas.DIM_SCHOOL_MARKET, new, "FMS", effective=ctx.clock.as_of,
                    expiration=ctx.clock.as_of, validity_type="timestamp_ntz")


def build_dim_employment_status(ctx: LoadContext) -> None:
    new = dims.employment_status_members(ctx.table("dim_employment_status"), ctx.source("employee_event"))
    _append_members(ctx, schemas.DIM_EMPLOYMENT_STATUS, new, "FMS")


def build_dim_enrollment_status(ctx: LoadContext) -> None:
    new = dims.enrollment_status_members(ctx.table("dim_enrollment_status"), ctx.source("child_event"))
    _append_members(ctx, schemas.DIM_ENROLLMENT_STATUS, new, "FMS")


def build_dim_incident_type(ctx: LoadContext) -> None:
    new = dims.incident_type_members(ctx.table("dim_incident_type"), ctx.source("subjectbase"))
    _append_members(ctx, schemas.DIM_INCIDENT_TYPE, new, "CRM")


def build_dim_site_visit_type(ctx: LoadContext) -> None:
    new = dims.site_visit_type_members(ctx.table("dim_site_visit_type"), ctx.source("visit_form"))
    _append_members(ctx, schemas.DIM_SITE_VISIT_TYPE, new, "FORMAPP")


def _scd2_load(ctx: LoadContext, spec: TableSpec, scd, stage_fn: Callable[[], DataFrame]) -> None:
    with ctx.step("STAGE: "):
        stage = checkpointed(stage_fn())
    with ctx.step("UPDATE: "):
        opts = Scd2Options(**{k: ctx.options[k] for k in ("null_safe", "preserve_history", "reactivate")
                              if k in ctx.options})
        merged = scd2_merge(ctx.table(spec.name), stage, scd, ctx.clock, ctx.batch, opts)
    with ctx.step("INSERT: "):
        ctx.write(spec, merged, scd2_counts(), fresh=F.col(SCD2_KIND).isNotNull())


def build_dim_person(ctx: LoadContext) -> None:
    def stage() -> DataFrame:
        people, erased = dims.stage_person(ctx.source("person")), ctx.wh.erased_persons()
        return people if erased is None else dims.without_erased(people, erased)

    _scd2_load(ctx, schemas.DIM_PERSON, dims.PERSON, stage)


def build_dim_school(ctx: LoadContext) -> None:
    _scd2_load(
        ctx, schemas.DIM_SCHOOL, dims.SCHOOL,
        lambda: dims.stage_school(ctx.numbered("school", dims.real_schools(ctx.source("school")), "number"),
                                  ctx.source("school_statistic"), ctx.table("dim_school_market")),
    )


def build_dim_child(ctx: LoadContext) -> None:
    _scd2_load(
        ctx, schemas.DIM_CHILD, dims.CHILD,
        lambda: dims.stage_child(ctx.source("child"), ctx.source("school"), _lookup_versions(ctx, "dim_person"),
                                 _lookup_versions(ctx, "dim_school")),
    )


def build_dim_franchise_employee(ctx: LoadContext) -> None:
    _scd2_load(
        ctx, schemas.DIM_FRANCHISE_EMPLOYEE, dims.FRANCHISE_EMPLOYEE,
        lambda: dims.stage_franchise_employee(ctx.source("employee"), ctx.source("school"),
                                              _lookup_versions(ctx, "dim_person"), _lookup_versions(ctx, "dim_school")),
    )


def _lookup_versions(ctx: LoadContext, name: str) -> DataFrame:
    """A dimension for key lookups: every version, or only current rows with ``versions="current"``."""
    dim = ctx.table(name)
    if ctx.options.get("versions", "all") == "current":
        dim = current_rows(dim)
    return dim


def build_work_enroll(ctx: LoadContext, counted: bool = True) -> None:
    with ctx.step("WORK: "):
        work = facts.work_enroll_rows(ctx.source("child_event"), ctx.source("program_transition"))
        ctx.write(schemas.WORK_ENROLL_FACT, work, counted=counted)


def build_enrollment_fact(ctx: LoadContext) -> None:
    overlap = ctx.options.get("overlap", True)
    build_work_enroll(ctx, counted=False)
    work = ctx.wh.store.read_version("work_enroll_fact", ctx.written["work_enroll_fact"])
    with ctx.step("LOAD: "):
        rows = facts.enrollment_fact_rows(
            work, ctx.source("child"), ctx.source("school"),
            _lookup_versions(ctx, "dim_child"), _lookup_versions(ctx, "dim_school"),
            ctx.table("dim_enrollment_status"), ctx.clock, overlap=overlap, by_month=True,
        )
        stamped = stamp_lineage(rows, user=ctx.clock.user, system="FMS", batch=ctx.batch)
        ctx.write(schemas.ENROLLMENT_FACT, stamped, clustered=True)


def build_employment_fact(ctx: LoadContext) -> None:
    with ctx.step("LOAD: "):
        rows = facts.employment_fact_rows(
            ctx.source("employee_event"), _lookup_versions(ctx, "dim_franchise_employee"),
            ctx.table("dim_employment_status"), ctx.clock, overlap=ctx.options.get("overlap", True), by_month=True,
        )
        ctx.write(schemas.FRANCHISE_EMPLOYMENT_FACT, rows, clustered=True, count_replaced=True)


def build_site_visit_fact(ctx: LoadContext) -> None:
    with ctx.step("LOAD: "):
        reviews = ctx.numbered("site_review", facts.qualifying_reviews(ctx.source("site_review"), ctx.clock), "school_number")
        rows = facts.site_visit_rows(
            reviews, ctx.source("visit_form"), _lookup_versions(ctx, "dim_school"),
            ctx.table("dim_site_visit_type"), ctx.clock,
        )
        ctx.write(schemas.SITE_VISIT_FACT, rows, count_replaced=True)


def build_incident_fact(ctx: LoadContext) -> None:
    with ctx.step("LOAD: "):
        incidents = ctx.numbered("incidentbase", facts.qualifying_incidents(ctx.source("incidentbase"), ctx.clock), "accountnumber")
        rows = facts.incident_rows(
            incidents, ctx.source("subjectbase"), _lookup_versions(ctx, "dim_school"), ctx.table("dim_incident_type"), ctx.clock
        )
        ctx.write(schemas.INCIDENT_FACT, rows, count_replaced=True)


# The loads in dependency order: lookups and the calendar first, then the
# dimensions that look up others, then the facts.
LOAD_ORDER = (
    Load("dim_date", "LOAD: DIM_DATE", "dim_date", build_dim_date),
    Load("dim_program", "LOAD: DIM_PROGRAM", "dim_program", build_dim_program),
    Load("dim_school_market", "LOAD: DIM_SCHOOL_MARKET", "dim_school_market", build_dim_school_market),
    Load("dim_employment_status", "LOAD: DIM_EMPLOYMENT_STATUS", "dim_employment_status",
         build_dim_employment_status),
    Load("dim_enrollment_status", "LOAD: DIM_ENROLLMENT_STATUS", "dim_enrollment_status",
         build_dim_enrollment_status),
    Load("dim_incident_type", "LOAD: DIM_INCIDENT_TYPE", "dim_incident_type", build_dim_incident_type),
    Load("dim_site_visit_type", "LOAD: DIM_SITE_VISIT", "dim_site_visit_type", build_dim_site_visit_type),
    Load("dim_person", "LOAD: DIM_PERSON", "dim_person", build_dim_person),
    Load("dim_school", "LOAD: DIM_SCHOOL", "dim_school", build_dim_school),
    Load("dim_child", "LOAD: DIM_CHILD", "dim_child", build_dim_child),
    Load("dim_franchise_employee", "LOAD: DIM_FRANCHISE_EMPLOYEE", "dim_franchise_employee",
         build_dim_franchise_employee),
    Load("enrollment_fact", "LOAD: ENROLLMENT_FACT", "enrollment_fact", build_enrollment_fact),
    Load("franchise_employment_fact", "LOAD: FRANCHISE_EMPLOYMENT_FACT", "franchise_employment_fact",
         build_employment_fact),
    Load("site_visit_fact", "LOAD: SITE_VISIT_FACT", "site_visit_fact", build_site_visit_fact),
    Load("incident_fact", "LOAD: INCIDENT_FACT", "incident_fact", build_incident_fact),
)
# The enrollment fact writes its work table itself; this load makes the work table alone.
WORK_ENROLL = Load("work_enroll_fact", "LOAD: WORK_ENROLL_FACT", "work_enroll_fact", build_work_enroll)
LOADS = {load.name: load for load in (*LOAD_ORDER, WORK_ENROLL)}
LOAD_BY_DESC = {load.description: (load.name,) for load in LOADS.values()}

_TYPE2_OPTIONS = {"null_safe", "preserve_history", "reactivate"}
# What each load can be asked for; the others take no options.
OPTIONS = {
    "dim_person": _TYPE2_OPTIONS,
    "dim_school": _TYPE2_OPTIONS | {"refused_limit"},
    "dim_child": _TYPE2_OPTIONS | {"versions"},
    "dim_franchise_employee": _TYPE2_OPTIONS | {"versions"},
    "enrollment_fact": {"overlap", "versions", "changed_only"},
    "franchise_employment_fact": {"overlap", "versions", "changed_only"},
    "site_visit_fact": {"versions", "changed_only", "refused_limit"},
    "incident_fact": {"versions", "changed_only", "refused_limit"},
}

# Which published tables each load reads.
DEPENDS_ON = {
    "dim_school": ("dim_school_market",),
    "dim_child": ("dim_person", "dim_school"),
    "dim_franchise_employee": ("dim_person", "dim_school"),
    "enrollment_fact": ("dim_child", "dim_school", "dim_enrollment_status"),
    "franchise_employment_fact": ("dim_franchise_employee", "dim_employment_status"),
    "site_visit_fact": ("dim_school", "dim_site_visit_type"),
    "incident_fact": ("dim_school", "dim_incident_type"),
}


def loads_needed(targets: list[str]) -> list[str]:
    """The loads that ``targets`` need, dependencies included, in load order."""
    need: set[str] = set()

    def visit(name: str) -> None:
        if name in need:
            return
        need.add(name)
        for dep in DEPENDS_ON.get(name, ()):
            visit(dep)

    for t in targets:
        visit(t)
    return [name for name in LOADS if name in need]


def load_levels(names: list[str]) -> list[list[str]]:
    """Split loads, in order, into consecutive groups whose members depend only on earlier groups.

    Keeping the groups consecutive keeps batch keys in load order even
    though the members of a group run at the same time.
    """
    out: list[list[str]] = []
    for name in names:
        if out and not set(DEPENDS_ON.get(name, ())) & set(out[-1]):
            out[-1].append(name)
        else:
            out.append([name])
    return out


def run_all(wh: Warehouse, loads: list[str] | None = None, skip_done: bool = False,
            concurrency: int = 4, **options) -> list[LoadResult]:
    """Run ``loads`` (default: every load) in dependency order, one batch each.

    Loads that do not depend on each other run concurrently as separate
    Spark jobs (``concurrency`` at a time); their batch numbers are reserved in load
    order, so they follow the dependency order, and each batch opens when its load starts. Each load takes those of the ``options`` that it knows. With ``skip_done`` a
    load already completed by this warehouse's current run is not run
    again, which lets an interrupted run be resumed. The first failure is
    raised once its level has finished.
    """
    done = wh.completed_in_run() if skip_done else set()
    todo = [n for n in (loads or [load.name for load in LOAD_ORDER]) if n not in done]
    results: list[LoadResult] = []
    for level in load_levels(todo):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            futures = [
                pool.submit(wh.run, name, batch, **{k: v for k, v in options.items() if k in OPTIONS.get(name, ())})
                for name, batch in zip(level, wh.ledger.reserve(len(level)))
            ]
        outcomes = [f.exception() or f.result() for f in futures]
        for outcome in outcomes:
            if isinstance(outcome, BaseException):
                raise outcome
            results.append(outcome)
    return results
