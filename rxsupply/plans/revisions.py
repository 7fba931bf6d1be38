"""The shortage revision feed: notice versions, late arrivals, status periods, landing counts.

A notice is identified by its cleaned package code and its posting-date text (NULL is a
value). Versions of a notice are ordered by their parsed update date (an unparsed date
ranks lowest), then by landing time, then by feed offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsupply.functions.classify import fold_status
from rxsupply.functions.dates import parse_date
from rxsupply.functions.text import clean_key, fold, is_blank, strip_edges
from rxsupply.operators.dedupe import keep_first
from rxsupply.operators.grouping import folded_key
from rxsupply.operators.numbering import number_rows

NOTICE_KEY = ["package_ndc", "initial_posting_date"]
NOTICE_FIELDS = [
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "presentation",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "contact_info",
    "availability",
    "shortage_reason",
    "update_type",
    "discontinued_date",
    "change_date",
    "resolved_note",
    "dosage_form",
]
FEED_COLUMNS = ["revision_id", "batch_id", "landed_at"] + NOTICE_FIELDS
PERIOD_COLUMNS = ["package_ndc", "initial_posting_date", "period_no", "status", "valid_from", "valid_to", "versions"]


def keyed_revisions(revisions: DataFrame) -> DataFrame:
    """Feed rows with a usable package key, the key cleaned in place."""
    return revisions.withColumn("package_ndc", clean_key("package_ndc")).where(F.col("package_ndc").isNotNull())


def newest_first() -> list[Column]:
    """Ordering that puts a notice's winning version first."""
    d = parse_date("update_date")
    return [d.desc_nulls_last(), F.col("landed_at").desc(), F.col("revision_id").desc()]


def current_notices(revisions: DataFrame) -> DataFrame:
    """One row per notice: its newest version. Late rows never displace a newer version.

    Because the winner is a pure maximum over a total order, merging a batch twice, in any
    order or all at once, gives the same table.
    """
    return keep_first(keyed_revisions(revisions), NOTICE_KEY, newest_first()).select(*FEED_COLUMNS)


def merge_versions(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new feed rows into a current-state table (same columns), newest version winning."""
    return current_notices(state.select(*FEED_COLUMNS).unionByName(updates.select(*FEED_COLUMNS)))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        test = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = test if cond is None else cond & test
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def late_revisions(revisions: DataFrame) -> DataFrame:
    """Rows that landed after a newer version of the same notice had already landed.

    The earliest landing of each (notice, update date) is an aggregate, so even a notice with
    a huge number of rows collapses inside each task before the shuffle; a suffix minimum over
    the notice's (much smaller) list of dates then gives, for every date, the earliest landing
    of any strictly newer version, which is joined back to the rows.
    """
    rows = keyed_revisions(revisions).select(
        "revision_id",
        "package_ndc",
        "initial_posting_date",
        "landed_at",
        parse_date("update_date").alias("update_date_dt"),
    ).where(F.col("update_date_dt").isNotNull())
    per_date = rows.groupBy(*NOTICE_KEY, "update_date_dt").agg(F.min("landed_at").alias("first_landed"))
    newer = Window.partitionBy(*NOTICE_KEY).orderBy(F.col("update_date_dt").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    thresholds = per_date.select(*NOTICE_KEY, "update_date_dt", F.min("first_landed").over(newer).alias("newer_landed_at"))
    joined = null_safe_join(rows, thresholds.where(F.col("newer_landed_at").isNotNull()), NOTICE_KEY + ["update_date_dt"])
    return joined.where(F.col("newer_landed_at") < F.col("landed_at")).select(
        "revision_id", "package_ndc", "initial_posting_date", "landed_at", "update_date_dt", "newer_landed_at"
    )


def status_periods(revisions: DataFrame) -> DataFrame:
    """Per notice, maximal runs of consecutive versions with the same status.

    Versions are ordered by (update date, landing time, offset); a new period starts where
    the status changes. ``valid_to`` is the next period's start (NULL for the last).
    """
    return linked_periods(revisions).select(*PERIOD_COLUMNS)


def linked_periods(revisions: DataFrame) -> DataFrame:
    """The status periods with ``next_status``, the status of the notice's following period.

    No window is partitioned by notice, so a notice with a huge number of versions is still
    spread over many tasks: all dated versions get dense global numbers in (notice, order)
    order (range-partitioned, see :func:`number_rows`), a version starts a period when the
    version numbered one lower belongs to another notice or has another status (an
    equi-join on the unique number), the starts are numbered the same way, and each period
    reads its end and its successor from the next start.
    """
    rows = keyed_revisions(revisions).select(
        *NOTICE_KEY,
        fold_status("status").alias("status"),
        parse_date("update_date").alias("d"),
        "landed_at",
        "revision_id",
    ).where(F.col("d").isNotNull() & F.col("status").isNotNull())
    order = [F.col("package_ndc"), F.col("initial_posting_date").asc_nulls_first(), "d", "landed_at", "revision_id"]
    versions = number_rows(rows, order, "__g")

    def same_notice(prefix: str):
        return (F.col("package_ndc") == F.col(f"{prefix}package_ndc")) & F.col("initial_posting_date").eqNullSafe(
            F.col(f"{prefix}initial_posting_date")
        )

    previous = versions.select(
        (F.col("__g") + 1).alias("__g"),
        F.col("package_ndc").alias("__p_package_ndc"),
        F.col("initial_posting_date").alias("__p_initial_posting_date"),
        F.col("status").alias("__p_status"),
    )
    flagged = versions.join(previous, "__g", "left")
    starts_here = F.col("__p_package_ndc").isNull() | ~same_notice("__p_") | (F.col("status") != F.col("__p_status"))
    starts = number_rows(
        flagged.where(starts_here).select(*NOTICE_KEY, "status", F.col("d").alias("valid_from"), "__g"),
        [F.col("__g")],
        "__s",
    )
    following = starts.select(
        (F.col("__s") - 1).alias("__s"),
        F.col("package_ndc").alias("__n_package_ndc"),
        F.col("initial_posting_date").alias("__n_initial_posting_date"),
        F.col("valid_from").alias("__n_valid_from"),
        F.col("status").alias("__n_status"),
        F.col("__g").alias("__n_g"),
    )
    per_notice = null_safe_join(
        starts.groupBy(*NOTICE_KEY).agg(F.min("__s").alias("__s0")),
        versions.groupBy(*NOTICE_KEY).agg(F.max("__g").alias("__g_last")),
        NOTICE_KEY,
    )
    linked = null_safe_join(starts.join(following, "__s", "left"), per_notice, NOTICE_KEY)
    has_next = F.col("__n_package_ndc").isNotNull() & same_notice("__n_")
    end = F.when(has_next, F.col("__n_g")).otherwise(F.col("__g_last") + 1)
    return linked.select(
        *NOTICE_KEY,
        (F.col("__s") - F.col("__s0") + 1).cast("bigint").alias("period_no"),
        "status",
        "valid_from",
        F.when(has_next, F.col("__n_valid_from")).alias("valid_to"),
        (end - F.col("__g")).cast("bigint").alias("versions"),
        F.when(has_next, F.col("__n_status")).alias("next_status"),
    )


def landing_day(ts: str | Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def daily_landing_counts(revisions: DataFrame) -> DataFrame:
    """Per UTC landing day: batches, rows, distinct notices, and redelivered rows.

    A redelivered row repeats, in every notice column, a row that landed strictly earlier.
    Each group of identical copies is reduced to its first landing by an aggregate (combined
    inside each task, so a group holding many copies costs one row per task), then joined
    back; a hot group on the join is split by adaptive execution.
    """
    first = revisions.groupBy(*NOTICE_FIELDS).agg(F.min("landed_at").alias("first_landed"))
    rows = null_safe_join(revisions.select(*NOTICE_FIELDS, "batch_id", "landed_at"), first, NOTICE_FIELDS)
    stacked = rows.select(
        landing_day("landed_at").alias("landing_date"),
        "batch_id",
        F.struct(strip_edges("package_ndc").alias("k"), F.col("initial_posting_date").alias("p")).alias("notice"),
        (F.col("landed_at") > F.col("first_landed")).alias("redelivered"),
    )
    return (
        stacked.groupBy("landing_date")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("notice").alias("notices"),
            F.count_if("redelivered").alias("redelivered_rows"),
        )
        .orderBy("landing_date")
    )


def batch_summary(history: DataFrame) -> DataFrame:
    """Per landing batch: rows appended and first/last landing time."""
    return (
        history.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows_appended"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .orderBy("batch_id")
    )


def newest_by_day(revisions: DataFrame, kept: Column) -> DataFrame:
    """Per notice and day on which it landed, ``state``: ``kept`` of the newest version landed by then."""
    d = parse_date("update_date")
    version = F.struct(d.isNotNull().alias("dated"), d.alias("d"), F.col("landed_at"), F.col("revision_id"))
    rows = keyed_revisions(revisions).select(*NOTICE_KEY, landing_day("landed_at").alias("landing_date"), kept.alias("kept"), version.alias("v"))
    # Newest version landed on each day (an aggregate, combined inside each task), then the
    # newest version up to each day, running over the notice's days only.
    per_day = rows.groupBy(*NOTICE_KEY, "landing_date").agg(F.max_by("kept", "v").alias("day_kept"), F.max("v").alias("day_v"))
    upto = Window.partitionBy(*NOTICE_KEY).orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(*NOTICE_KEY, "landing_date", F.max_by("day_kept", "day_v").over(upto).alias("state"))


def daily_notice_changes(revisions: DataFrame) -> DataFrame:
    """Per landing day, notices that are new or whose newest version differs from the day before.

    ``change`` tells new notices, changed statuses and other changed details apart. What comes and
    goes within a day doesn't show, nor does a version that lands again.
    """
    details = [F.col(c) for c in NOTICE_FIELDS if c not in (*NOTICE_KEY, "status")]
    states = newest_by_day(revisions, F.struct(fold_status("status").alias("status"), *details))
    before = F.lag("state").over(Window.partitionBy(*NOTICE_KEY).orderBy("landing_date"))
    changed = states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    same_status = F.col("before.status").eqNullSafe(F.col("state.status"))
    return changed.select(
        "landing_date",
        *NOTICE_KEY,
        F.when(F.col("before").isNull(), "new").when(~same_status, "status").otherwise("details").alias("change"),
        F.col("before.status").alias("previous_status"),
        "state.status",
        "state.company_name",
    )


def company_risk_history(revisions: DataFrame) -> DataFrame:
    """Per company and landing day, distinct packages whose notice is in current shortage by then.

    A notice counts for the company that its newest version names. Only changes are tracked:
    notices entering or leaving a company's current ones, from these packages doing so, summed
    per company and day. The counts are then carried over landing days without a change.
    Companies compare without case and accents and show their smallest spelling in the feed.
    """
    holder = F.when((fold_status("status") == "Current") & ~is_blank("company_name"), fold("company_name"))
    by_day = Window.partitionBy(*NOTICE_KEY).orderBy("landing_date")
    moved = newest_by_day(revisions, holder).withColumn("before", F.lag("state").over(by_day)).where(~F.col("state").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.col("state").alias("company"), F.lit(1).alias("change")), F.struct(F.col("before").alias("company"), F.lit(-1).alias("change")))
    notices = moved.select("package_ndc", "landing_date", F.inline(sides)).where("company is not null")

    package_days = Window.partitionBy("company", "package_ndc").orderBy("landing_date")
    held = notices.groupBy("company", "package_ndc", "landing_date").agg(F.sum("change").alias("change")).select(
        "company", "package_ndc", "landing_date", (F.sum("change").over(package_days) > 0).cast("int").alias("held")
    )
    packages = held.withColumn("change", F.col("held") - F.lag("held", 1, 0).over(package_days)).where("change <> 0")

    company_days = Window.partitionBy("company").orderBy("landing_date")
    counts = packages.groupBy("company", "landing_date").agg(F.sum("change").alias("change")).select(
        "company", F.col("landing_date").alias("since"), F.sum("change").over(company_days).alias("current_packages"), F.lead("landing_date").over(company_days).alias("until")
    )
    days = revisions.select(landing_day("landed_at").alias("landing_date")).distinct()
    last = days.agg(F.max("landing_date")).first()[0]
    span = F.sequence("since", F.coalesce(F.date_sub("until", 1), F.lit(last).cast("date")))
    shown = revisions.where("company_name is not null").groupBy(fold("company_name").alias("company")).agg(F.min("company_name").alias("company_name"))
    carried = counts.where("current_packages > 0").select("company", "current_packages", F.explode(span).alias("landing_date"))
    return carried.join(days, "landing_date").join(shown, "company").select("landing_date", "company_name", F.col("current_packages").cast("bigint"))


def labeler_risk_trend(revisions: DataFrame, labelers: DataFrame) -> DataFrame:
    """Per labeler, notices whose newest landed version is current, after each day it changes.

    ``labelers`` maps ``package_ndc`` to ``labeler_name`` (directory labeler of the package).
    For each notice, the newest version landed by the end of each landing day gives its
    state; a +1/-1 delta is emitted when that state enters or leaves Current, deltas are
    summed per labeler and day, and a running sum over the labeler's days gives its count.
    Only days on which a labeler's count changes are reported.
    """
    daily = newest_by_day(revisions, fold_status("status"))
    by_day = Window.partitionBy(*NOTICE_KEY).orderBy("landing_date")
    current = F.coalesce(F.col("state") == F.lit("Current"), F.lit(False)).cast("int")
    deltas = daily.select(
        *NOTICE_KEY,
        "landing_date",
        (current - F.coalesce(F.lag(current).over(by_day), F.lit(0))).alias("delta"),
    ).where(F.col("delta") != 0)
    named = labelers.where(F.col("labeler_name").isNotNull()).select(
        "package_ndc", "labeler_name", fold("labeler_name").alias(folded_key("labeler_name"))
    )
    with_labeler = deltas.join(named, "package_ndc", "inner")
    shown = named.groupBy(folded_key("labeler_name")).agg(F.min("labeler_name").alias("labeler_name"))
    labeler_days = with_labeler.groupBy(folded_key("labeler_name"), "landing_date").agg(F.sum("delta").alias("change"))
    over_days = Window.partitionBy(folded_key("labeler_name")).orderBy("landing_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    trend = labeler_days.where(F.col("change") != 0).withColumn("current_notices", F.sum("change").over(over_days))
    return trend.join(shown, folded_key("labeler_name"), "inner").select(
        "labeler_name", "landing_date", F.col("current_notices").cast("bigint"), F.col("change").cast("bigint")
    )


def current_to_resolved(revisions: DataFrame) -> DataFrame:
    """Notices whose status history goes from Current to Resolved, with the days between.

    The first Current period is paired with the first Resolved period after it; days run
    from the start of the one to the start of the other.
    """
    periods = status_periods(revisions)
    current = periods.where(F.col("status") == F.lit("Current")).groupBy(*NOTICE_KEY).agg(
        F.min(F.struct("period_no", "valid_from")).alias("c")
    )
    resolved = periods.where(F.col("status") == F.lit("Resolved")).select(
        *NOTICE_KEY, F.col("period_no").alias("resolved_period"), F.col("valid_from").alias("resolved_on")
    )
    pairs = null_safe_join(current, resolved, NOTICE_KEY).where(F.col("resolved_period") > F.col("c.period_no"))
    first = pairs.groupBy(*NOTICE_KEY).agg(
        F.min(F.struct("resolved_period", "resolved_on")).alias("r"), F.first("c").alias("c")
    )
    return first.select(
        *NOTICE_KEY,
        F.col("c.valid_from").alias("current_since"),
        F.col("r.resolved_on").alias("resolved_on"),
        F.datediff(F.col("r.resolved_on"), F.col("c.valid_from")).cast("bigint").alias("days_to_resolve"),
    )


def resolution_time_by_area(revisions: DataFrame) -> DataFrame:
    """Per therapeutic area: notices resolved after being current, median and mean days.

    The area is the first listed area of the notice's newest version (case and accents
    ignored, smallest spelling shown; no area is its own group). The median is exact and
    read from a per-area histogram of day counts, so no area's values gather in one task.
    """
    from rxsupply.operators.stats import describe_histogram, histogram

    examples = current_to_resolved(revisions)
    newest = current_notices(revisions).select(
        *NOTICE_KEY, F.try_element_at("therapeutic_category", F.lit(1)).alias("therapeutic_area")
    )
    rows = null_safe_join(examples, newest, NOTICE_KEY).select(
        "therapeutic_area", fold("therapeutic_area").alias("__area"), "days_to_resolve"
    )
    names = rows.groupBy("__area").agg(F.min("therapeutic_area").alias("therapeutic_area"))
    stats = describe_histogram(histogram(rows, "days_to_resolve", ["__area"]), by=["__area"], quantiles=(0.5,))
    return null_safe_join(stats, names, ["__area"]).select(
        "therapeutic_area",
        F.col("count").alias("resolved_notices"),
        F.col("p50").alias("median_days"),
        F.col("mean").alias("mean_days"),
    )
