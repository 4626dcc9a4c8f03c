"""The formatted descriptive table and its CSV export.

The table stacks three small results, each already aggregated by Spark:
the provider mix (one row per role), the headcount statistics joined to
the 'All' row, and the 33 measure rows of the summary statistics. Every
cell is formatted as text in Spark: rounded half to even (counts and sums
to whole numbers, percents to one place, the rest to two), printed
without trailing zeros, with missing values shown as dashes. The result
has one row per role plus 34, so collecting or writing it as one file is
bounded by the role count, never by the panel.

The report's main table and its headline numbers describe the same panel
across providers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.arith import div, round_half_even, total
from panelstats.operators.joins import attach_row
from panelstats.operators.summary import describe
from panelstats.sources import storage

HEADER: tuple[str, ...] = ("Metric", "n (%)", "range (CV)", "mean (SD)", "median (IQR)")
DASH = "—"


def number_text(c: Column | str, digits: int) -> Column:
    """Rounded, without trailing zeros; 'NA' for a missing value."""
    x = round_half_even(c, digits)
    text = F.format_string(f"%.{digits}f", x)
    if digits > 0:
        text = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    text = F.regexp_replace(text, r"^-0$", "0")
    return F.coalesce(F.when(x.isNotNull(), text), F.lit("NA"))


def mask_missing(c: Column) -> Column:
    """'NA - NA (NA)' and 'NA (NA)' become a dash, '(NA)' becomes '(dash)'."""
    out = F.regexp_replace(c, r"^NA - NA \(NA\)$", DASH)
    out = F.regexp_replace(out, r"^NA \(NA\)$", DASH)
    return F.regexp_replace(out, r"\(NA\)", f"({DASH})")


def _cells(ord_: Column, metric: Column, count: Column, pct: Column, stats: dict[str, Column | None]) -> list[Column]:
    def pair(a: str, b: str, da: int, db: int) -> Column:
        return F.concat(number_text(stats[a], da), F.lit(" ("), number_text(stats[b], db), F.lit(")"))

    rng = F.concat(
        number_text(stats["min"], 2), F.lit(" - "), number_text(stats["max"], 2),
        F.lit(" ("), number_text(stats["cv"], 2), F.lit(")"),
    )
    first = F.concat(number_text(count, 2), F.lit(" ("), number_text(pct, 1), F.lit(")"))
    return [
        ord_.alias("_ord"),
        metric.alias("Metric"),
        mask_missing(first).alias("n (%)"),
        mask_missing(rng).alias("range (CV)"),
        mask_missing(pair("mean", "sd", 2, 2)).alias("mean (SD)"),
        mask_missing(pair("median", "iqr", 2, 2)).alias("median (IQR)"),
    ]


def summary_table(mix: DataFrame, headcount: DataFrame, stats: DataFrame) -> DataFrame:
    """Role rows, the 'All' row with headcount statistics, then one row per
    summary measure, in that order, as formatted text."""
    none = F.lit(None).cast("double")
    roles = mix.where(F.col("metric").isNull() | (F.col("metric") != "All"))
    role_rows = roles.select(
        *_cells(
            F.lit(0), F.coalesce(F.col("metric"), F.lit("NA")), F.col("n"), F.col("pct"),
            {k: none for k in ("min", "max", "cv", "mean", "sd", "median", "iqr")},
        ),
        F.col("metric").alias("_role"),
    )
    whole = attach_row(mix.where(F.col("metric") == "All").select("n", "pct"), headcount.drop("n"))
    total_row = whole.select(
        *_cells(
            F.lit(1), F.lit("All"), F.col("n"), F.col("pct"),
            {k: F.col(k) for k in ("min", "max", "cv", "mean", "sd", "median", "iqr")},
        ),
        F.lit(None).cast("string").alias("_role"),
    )
    measure_rows = stats.select(
        *_cells(
            F.col("ord") + 1, F.col("metric"), F.col("sum"), F.col("pct"),
            {k: F.col(k) for k in ("min", "max", "cv", "mean", "sd", "median", "iqr")},
        ),
        F.lit(None).cast("string").alias("_role"),
    )
    stacked = role_rows.unionByName(total_row).unionByName(measure_rows)
    return stacked.orderBy("_ord", F.col("_role").asc_nulls_last()).select(*HEADER)


def write_csv(table: DataFrame, path: str) -> None:
    """The table as one UTF-8 CSV file with a header, below folder `path`
    (created when missing). The table is small and bounded, so it is
    written from one partition."""
    table.coalesce(1).write.option("header", True).option("encoding", "UTF-8").csv(path)


# The report's main table and headline numbers.

#: The sections of the main table with their measures. The last measure of a
#: section is the whole of which percents are taken.
CHARACTERISTICS: dict[str, tuple[str, ...]] = {
    "workload": ("apt_n", "sch_hrs", "sys_ib_hrs", "sys_aft_hrs", "other_hrs", "sys_hrs"),
    "per_appointment": ("mpa_ib", "mpa_cr", "mpa_nl", "mpa_od", "mpa_all"),
    "messages": ("msg_mar", "msg_pcm", "msg_res", "msg_rxa", "msg_all"),
    "turnaround": ("msg_mar_dtc", "msg_pcm_dtc", "msg_res_dtc", "msg_rxa_dtc", "msg_all_dtc"),
    "minutes_per_message": ("mar", "pcm", "res", "rxa", "all"),
}

#: Measures that aren't part of their section's whole.
NOT_PARTS = ("apt_n", "sch_hrs")


def characteristics(panel: DataFrame, basis: float = 40.0) -> DataFrame:
    """The report's main table: each measure described across providers, in 26 rows.

    A provider's value is its total per `basis` scheduled hours (workload and
    messages), its mean (per appointment and turnaround), or its in-basket minutes
    per message.
    """
    summed = ("apt_n", "sch_hrs", "sys_ib_hrs", "sys_aft_hrs", "sys_hrs", *CHARACTERISTICS["messages"])
    averaged = CHARACTERISTICS["per_appointment"] + CHARACTERISTICS["turnaround"]
    by_id = panel.groupBy("id").agg(*[total(m).alias(m) for m in summed], *[F.avg(m).alias(m) for m in averaged])
    by_id = by_id.withColumn("other_hrs", F.col("sys_hrs") - F.col("sys_ib_hrs") - F.col("sys_aft_hrs"))
    by_id = storage.materialize(by_id, "characteristics")

    standard = CHARACTERISTICS["workload"] + CHARACTERISTICS["messages"]
    values = by_id.select(
        *[(F.lit(basis) * div(m, "sch_hrs")).alias(m) for m in standard if m != "sch_hrs"],
        F.when(F.col("sch_hrs") != 0, F.lit(basis)).alias("sch_hrs"),
        *averaged,
        *[div(F.lit(60.0) * F.col("sys_ib_hrs"), f"msg_{c}").alias(c) for c in CHARACTERISTICS["minutes_per_message"]],
    )
    described = describe(values, values.columns)
    with_total = standard + CHARACTERISTICS["per_appointment"]
    totals = by_id.agg(*[total(m).alias(m) for m in with_total]).unpivot([], list(with_total), "metric", "total")

    places = [(section, m, ms[-1]) for section, ms in CHARACTERISTICS.items() for m in ms]
    rows = panel.sparkSession.createDataFrame(
        [(i, *place) for i, place in enumerate(places, 1)], "ord int, section string, metric string, whole string"
    )
    table = F.broadcast(rows).join(described, "metric", "left").join(totals, "metric", "left")
    whole = F.max(F.when(F.col("metric") == F.col("whole"), F.col("total"))).over(Window.partitionBy("section"))
    pct = F.when(~F.col("metric").isin(*NOT_PARTS), F.lit(100.0) * div("total", whole))
    return table.select(
        "ord", "section", "metric", "total", pct.alias("pct"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "min", "max", "mean", "sd", "median", "iqr",
    )


def headlines(costs: DataFrame, inequality: DataFrame, composition: DataFrame) -> DataFrame:
    """The headline numbers with their display texts, such as 'g = 0.37', '12.4%' and '$265,944'.

    Takes the one row of costs, that with the column gini, and the parts of system
    time. A missing value displays as a dash. Digits are grouped alike on any machine.
    """
    share = {part: F.max(F.when(F.col("part") == part, F.col("pct"))) for part in ("in_basket", "after_hours")}
    shares = composition.agg(*[value.alias(f"{part}_share") for part, value in share.items()])
    one = attach_row(attach_row(costs, inequality.agg(F.max("gini").alias("gini"))), shares)
    # How each headline is written: text before the number, decimals, text after it.
    styles = {
        "hours": ("", 0, ""), "fte": ("", 1, ""), "revenue": ("$", 0, ""), "appointments": ("", 0, ""),
        "gini": ("g = ", 2, ""), "in_basket_share": ("", 1, "%"), "after_hours_share": ("", 1, "%"),
    }
    shown = [
        F.struct(
            F.lit(name).alias("headline"), F.col(name).cast("double").alias("value"),
            F.coalesce(F.concat(F.lit(before), F.format_number(name, digits), F.lit(after)), F.lit(DASH)).alias("display"),
        )
        for name, (before, digits, after) in styles.items()
    ]
    return one.select(F.inline(F.array(*shown)))
