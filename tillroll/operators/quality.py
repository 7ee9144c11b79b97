"""Data-quality findings over POS lines, and the gate that stops a bad run.

The rules are, in reporting order:

1. missing_required_columns (ERROR) - a schema check; when it fires no other
   rule runs.
2. datetime_parse_failed - lines without a readable time; ERROR when no line
   has one, WARN otherwise.
3. missing_<column> (WARN) for each required column.
4. negative_<column> (WARN) for qty, sales_yen, cost_yen and discount_yen.
5. cost_gt_sales (WARN) - cost strictly above sales.
6. possible_duplicates (INFO) - every line whose (transaction_id, datetime,
   product_code) key is shared with another line, nulls matching.

A rule reports only a count above zero; with no finding at all the report is
the single row INFO / ok / 0.  Rules see every line; they remove nothing.

Rules 2 to 5 are one global aggregate (map-side only, no shuffle).  Rule 6 is
a group-by on the three key columns, so only the key is shuffled and map-side
partial counts absorb any hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import REQUIRED_COLUMNS

# Places in the bitmap that finds possible repeats: 32 MB.
BITMAP_BITS = 1 << 28

NEGATIVE_CHECKED = ["qty", "sales_yen", "cost_yen", "discount_yen"]

FINDINGS_SCHEMA = "severity string, check string, count bigint, note string, action string, position int"

_NOTES = {
    "missing_required_columns": ("The input has no column {cols}, so no other rule was run.", "Add the column to the export or name its header in the column map."),
    "datetime_parse_failed": ("These lines belong to no week and are missing from every weekly total.", "Look at the sold_at text of these rows in their source file and have the store send them again."),
    "missing": ("{col} is empty on these lines; totals by or of {col} come out too low.", "Complete them from the masters or the receipt before the report goes out."),
    "negative": ("{col} is below zero on these lines, which lowers the totals.", "Compare the count with the returns desk; more than usual points to a faulty register."),
    "cost_gt_sales": ("These lines sold at a loss and pull the margin down.", "Look for clearance sales first, then for a cost entered per case instead of per piece."),
    "possible_duplicates": (
        "The same product stands more than once on a receipt; some of it may be counted twice.",
        "See whether a source file was loaded a second time.",
    ),
    "ok": ("No finding.", ""),
}


class QualityGateError(RuntimeError):
    """Raised when a finding has severity ERROR; nothing may be written."""


def missing_required(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def _finding(severity: Column | str, check: str, count: Column, note: str, action: str) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.struct(
        sev.alias("severity"),
        F.lit(check).alias("check"),
        count.cast("bigint").alias("count"),
        F.lit(note).alias("note"),
        F.lit(action).alias("action"),
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def duplicate_line_count(lines: DataFrame) -> DataFrame | None:
    """One row `_dups`: lines whose duplicate key occurs twice or more.

    Grouping treats nulls as equal, which is the rule's intent.  Returns None
    when the input has no transaction id, which switches the rule off.
    """
    if "transaction_id" not in lines.columns:
        return None
    per_key = lines.groupBy(*duplicate_key(lines.columns)).agg(F.count(F.lit(1)).alias("n"))
    return duplicates_from_key_counts(per_key)


def check_duplicates(lines: DataFrame) -> DataFrame:
    """The possible_duplicates finding alone, or no row: for histories whose keys are too many to shuffle.

    Lines without a transaction id switch the rule off.
    """
    if "transaction_id" not in lines.columns:
        return lines.sparkSession.createDataFrame([], FINDINGS_SCHEMA).drop("position")
    count = duplicate_line_count(possible_repeats(lines, duplicate_key(lines.columns)))
    finding = _finding("INFO", "possible_duplicates", F.col("_dups"), *_NOTES["possible_duplicates"])
    return count.where("_dups > 0").select(finding.alias("f")).select("f.*")


def possible_repeats(lines: DataFrame, key: list[str], bits: int = BITMAP_BITS) -> DataFrame:
    """The `key` columns of lines whose key another line may have: all that do, and few others.

    A hash gives each key a place in a bitmap.  Only the places are shuffled to find those
    that several lines have.  They come back as bitmaps of 4 KB, `bits` / 8 bytes in all,
    which every task can hold.  With many more lines than bits, more lines pass; none is lost.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(bits)) + 1
    shared = lines.select(place.alias("place")).groupBy("place").count().where("count > 1")
    bitmaps = shared.groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bitmap"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", (at / 8 + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = lines.select(*key).join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*key)


def rule_count_columns(cols: list[str], datetime_rule: bool, missing_cols: list[str]) -> list[Column]:
    """Aggregates behind rules 2 to 5, all summable: a total, row by row, adds up."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    if datetime_rule:
        exprs.append(_count_if(F.col("datetime").isNull()).alias("_dt_null"))
    for c in missing_cols:
        exprs.append(_count_if(F.col(c).isNull()).alias(f"_missing_{c}"))
    for c in NEGATIVE_CHECKED:
        if c in cols:
            exprs.append(_count_if(F.col(c) < 0).alias(f"_negative_{c}"))
    exprs.append(_count_if(F.col("cost_yen") > F.col("sales_yen")).alias("_cost_gt_sales"))
    return exprs


def duplicate_key(cols: list[str]) -> list[str]:
    return [c for c in ("transaction_id", "datetime", "product_code") if c in cols]


def duplicates_from_key_counts(per_key: DataFrame, count_col: str = "n") -> DataFrame:
    """One row `_dups` from per-key line counts: the lines of every repeated key."""
    n = F.col(count_col)
    return per_key.agg(F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("bigint").alias("_dups"))


def _rule_counts(lines: DataFrame, datetime_rule: bool, missing_cols: list[str]) -> DataFrame:
    """One row holding every count the rules need; two scans at most."""
    exprs = rule_count_columns(lines.columns, datetime_rule, missing_cols)
    base = lines.agg(*exprs, F.lit(0).cast("bigint").alias("_dups"))
    dups = duplicate_line_count(lines)
    if dups is None:
        return base
    # Two one-row aggregates are combined by union and sum, not by a join.
    filler = [F.lit(0).cast("bigint").alias(c) for c in base.columns if c != "_dups"]
    merged = base.unionByName(dups.select(*filler, F.col("_dups").cast("bigint")))
    return merged.agg(*[F.sum(c).alias(c) for c in base.columns])


def rule_counts_by_week(lines: DataFrame) -> DataFrame:
    """The counts behind the findings for each `week_label`; those of several weeks add up.

    The lines have all columns of a stored POS line.  Lines that repeat each other have one
    time and so one week, which makes the duplicate count of a week final.
    """
    base = lines.groupBy("week_label").agg(*rule_count_columns(lines.columns, True, list(REQUIRED_COLUMNS)))
    per_key = lines.groupBy("week_label", *duplicate_key(lines.columns)).agg(F.count(F.lit(1)).alias("n"))
    dups = per_key.where("n > 1").groupBy("week_label").agg(F.sum("n").alias("_dups"))
    both = base.unionByName(dups, allowMissingColumns=True)
    return both.groupBy("week_label").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns if c != "week_label"])


def findings_of_weeks(counts: DataFrame) -> DataFrame:
    """The findings over all weeks in `counts`, as `rule_counts_by_week` gives them."""
    names = [c for c in counts.columns if c.startswith("_")]
    columns = [*REQUIRED_COLUMNS, *NEGATIVE_CHECKED]
    return findings_from_counts(counts.agg(*[F.sum(c).alias(c) for c in names]), columns, True,
                                list(REQUIRED_COLUMNS), True)


def findings_from_counts(counts: DataFrame, lines_columns: list[str], datetime_rule: bool,
                          missing_cols: list[str], has_dups_rule: bool) -> DataFrame:
    items = []
    if datetime_rule:
        n = F.col("_dt_null")
        sev = F.when(n == F.col("_rows"), F.lit("ERROR")).otherwise(F.lit("WARN"))
        items.append(_finding(sev, "datetime_parse_failed", n, *_NOTES["datetime_parse_failed"]))
    for c in missing_cols:
        note, action = _NOTES["missing"]
        items.append(_finding("WARN", f"missing_{c}", F.col(f"_missing_{c}"), note.format(col=c), action))
    for c in NEGATIVE_CHECKED:
        if c in lines_columns:
            note, action = _NOTES["negative"]
            items.append(_finding("WARN", f"negative_{c}", F.col(f"_negative_{c}"), note.format(col=c), action))
    items.append(_finding("WARN", "cost_gt_sales", F.col("_cost_gt_sales"), *_NOTES["cost_gt_sales"]))
    if has_dups_rule:
        items.append(_finding("INFO", "possible_duplicates", F.col("_dups"), *_NOTES["possible_duplicates"]))
    fired = F.filter(F.array(*items), lambda f: f["count"] > 0)
    ok = F.array(_finding("INFO", "ok", F.lit(0), *_NOTES["ok"]))
    findings = counts.select(F.when(F.size(fired) > 0, fired).otherwise(ok).alias("f"))
    exploded = findings.select(F.posexplode("f").alias("pos", "f"))
    return exploded.select(
        "f.severity", "f.check", "f.count", "f.note", "f.action", (F.col("pos") + 1).cast("int").alias("position")
    )


def schema_error(spark: SparkSession, missing: list[str]) -> DataFrame:
    note, action = _NOTES["missing_required_columns"]
    return spark.createDataFrame(
        [("ERROR", "missing_required_columns", len(missing), note.format(cols=", ".join(missing)), action, 1)],
        FINDINGS_SCHEMA,
    )


def quality_report(lines: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """All findings over the whole input, in rule order, with a 1-based position."""
    missing = missing_required(lines.columns, required)
    if missing:
        return schema_error(lines.sparkSession, missing)
    counts = _rule_counts(lines, True, list(required))
    return findings_from_counts(counts, lines.columns, True, list(required), "transaction_id" in lines.columns)


def quality_report_week(week_lines: DataFrame, week_label: str) -> DataFrame:
    """Findings over one week's lines only; every kept line has a time."""
    required = [c for c in REQUIRED_COLUMNS if c != "datetime"]
    missing = missing_required(week_lines.columns, REQUIRED_COLUMNS)
    if missing:
        out = schema_error(week_lines.sparkSession, missing)
    else:
        counts = _rule_counts(week_lines, False, required)
        out = findings_from_counts(counts, week_lines.columns, False, required, "transaction_id" in week_lines.columns)
    return out.select(F.lit(week_label).alias("week_label"), *out.columns)


def single_rule(findings: DataFrame, checks: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Rows of one rule family out of a full report, without the position."""
    cond = F.lit(False)
    if checks:
        cond = cond | F.col("check").isin(checks)
    if prefix:
        cond = cond | F.col("check").startswith(prefix)
    return findings.where(cond).select("severity", "check", "count", "note", "action")


def check_required_columns(lines: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    missing = missing_required(lines.columns, required)
    if missing:
        return schema_error(lines.sparkSession, missing).drop("position")
    return lines.sparkSession.createDataFrame([], FINDINGS_SCHEMA).drop("position")


def error_count(findings: DataFrame) -> int:
    """Number of ERROR findings; the report has at most about 14 rows."""
    return findings.where(F.col("severity") == "ERROR").count()


def quality_gate(findings: DataFrame) -> DataFrame:
    """Raises `QualityGateError` on any ERROR finding; otherwise one summary row."""
    errors = error_count(findings)
    if errors > 0:
        raise QualityGateError(f"{errors} quality finding(s) of severity ERROR; the run writes nothing")
    return findings.sparkSession.createDataFrame([(True, 0)], "passed boolean, errors bigint")


def gate_summary(findings: DataFrame) -> DataFrame:
    """The gate's verdict as a row, without raising."""
    return findings.agg(
        F.coalesce(F.sum(F.when(F.col("severity") == "ERROR", 1).otherwise(0)), F.lit(0)).cast("bigint").alias("errors")
    ).select((F.col("errors") == 0).alias("passed"), "errors")


def release_verdict(findings: DataFrame) -> DataFrame:
    """blocked on any ERROR, release when the only finding is `ok`, else review."""
    agg = findings.agg(
        F.count(F.lit(1)).alias("findings"),
        F.sum(F.when(F.col("severity") == "ERROR", 1).otherwise(0)).alias("_errors"),
        F.sum(F.when(F.col("severity") == "WARN", 1).otherwise(0)).alias("warnings"),
        F.sum(F.when(F.col("check") == "ok", 1).otherwise(0)).alias("_ok"),
    )
    verdict = (
        F.when(F.col("_errors") > 0, "blocked")
        .when((F.col("findings") == 1) & (F.col("_ok") == 1), "release")
        .otherwise("review")
    )
    return agg.select(
        verdict.alias("verdict"),
        F.col("findings").cast("bigint"),
        F.coalesce(F.col("warnings"), F.lit(0)).cast("bigint").alias("warnings"),
    )
