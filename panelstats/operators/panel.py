"""From the wide extract to the provider-by-period panel.

The build groups twice. First it keeps, per provider, role, department and
measure, the twelve period values of the winning sheet row (`min_by` over a
delivery-order key); then it gathers the measures of each provider, role
and department, at most one entry per measure. An aggregate per measure in
one grouping would copy all measures' values again for every row. The
twelve periods are then generated in place, inactive months dropped and
the derived measures computed in one projection.

The extract is hash-partitioned on provider and department straight after
the scan. That exchange already satisfies both groupings, so they need no
further shuffle and no map-side sort. Labels are cleaned before it: a row
then carries a small number instead of its label. The pivot compacts rows
but not values, so shuffling before aggregating moves about the same bytes
as shuffling after it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.arith import div, null_nan
from panelstats.functions.labels import cohort, metric_key, provider_id, recode_role

FIRST_DELIVERED = "first"
LATEST_DELIVERED = "latest"

GROUP_KEYS: tuple[str, ...] = ("id", "type", "group", "login_dept")


def with_keys(extract: DataFrame) -> DataFrame:
    """Adds the panel keys: `id`, `type`, `group` and `metric_key`.

    An existing `id` column (set by `spread_by_provider`) is kept, so the
    partitioning on it still serves the grouping that follows."""
    role = recode_role("grouper")
    keys = {"type": role, "group": cohort(role), "metric_key": metric_key("metric")}
    if "id" not in extract.columns:
        keys = {"id": provider_id("de_id"), **keys}
    return extract.withColumns(keys)


def spread_by_provider(extract: DataFrame) -> DataFrame:
    """Adds `id` and hash-partitions the rows on (id, login_dept): every
    grouping that starts with those keys runs without another shuffle."""
    return extract.withColumn("id", provider_id("de_id")).repartition("id", "login_dept")


def packed_order() -> Column:
    """Source order as one long, sheet_ord * 2^62 + row_no: cheaper to
    compare than a struct, and equal to the first-delivered order."""
    return F.col("sheet_ord").cast("long") * F.lit(1 << 62) + F.col("row_no")


def delivery_order(rule: str = FIRST_DELIVERED) -> Column:
    """Sort key whose minimum is the row that wins a duplicate key.

    first: source order, Messages before Time, then row_no.
    latest: Messages before Time, then the latest delivered_at, then the
    higher row_no (a re-sent row replaces the earlier version).
    """
    if rule == FIRST_DELIVERED:
        return packed_order()
    if rule == LATEST_DELIVERED:
        return F.struct(
            F.col("sheet_ord").alias("s"),
            (-F.unix_micros(F.col("delivered_at"))).alias("d"),
            (-F.col("row_no")).alias("r"),
        )
    raise ValueError(f"unknown winner rule {rule!r}")


def dedup_extract(extract: DataFrame, rule: str = FIRST_DELIVERED) -> DataFrame:
    """One row per (id, type, login_dept, metric_key): the winning sheet row
    with its sheet, row_no and period values unchanged, blanks included."""
    keyed = with_keys(spread_by_provider(extract))
    winner = F.min_by(
        F.struct("sheet", "row_no", *catalog.PERIODS), delivery_order(rule)
    ).alias("w")
    return (
        keyed.groupBy(*GROUP_KEYS, "metric_key")
        .agg(winner)
        .select(
            "id", "type", "group", "login_dept", "metric_key",
            F.col("w.sheet").alias("sheet"),
            F.col("w.row_no").alias("row_no"),
            *[F.col(f"w.{p}").alias(p) for p in catalog.PERIODS],
        )
    )


def long_metrics(dedup: DataFrame) -> DataFrame:
    """One row per deduplicated row and period; null cells are kept."""
    periods = F.array(
        *[
            F.struct(F.lit(catalog.period_start(p)).alias("month"), F.col(p).alias("value"))
            for p in catalog.PERIODS
        ]
    )
    return dedup.select("id", "type", "group", "login_dept", "metric_key", F.inline(periods))


def _measure_keys(metric_measures: dict[str, str]) -> dict[str, list[str]]:
    keys: dict[str, list[str]] = {}
    for key, measure in metric_measures.items():
        keys.setdefault(measure, []).append(key)
    return keys


def _places(metric_measures: dict[str, str]) -> dict[str, int]:
    return {measure: i for i, measure in enumerate(dict.fromkeys(metric_measures.values()))}


def measure_rows(
    extract: DataFrame, rule: str = FIRST_DELIVERED, metric_measures: dict[str, str] | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """The sheet rows that feed a measure: id, login_dept, type, the measure's
    number (`place`), the `order` whose minimum wins, the packed source
    position (`seen`), the period values and the columns in `keep`."""
    metric_measures = catalog.METRIC_MEASURES if metric_measures is None else metric_measures
    places = _places(metric_measures)
    place_of_key = F.create_map(*[F.lit(x) for key, measure in metric_measures.items() for x in (key, places[measure])])
    key = metric_key("metric")
    return extract.where(key.isin(list(metric_measures))).select(
        # A number until the rows are grouped: cheaper to sort by than text.
        F.col("de_id").cast("long").alias("id"), "login_dept", recode_role("grouper").alias("type"),
        place_of_key[key].alias("place"),
        delivery_order(rule).alias("order"), packed_order().alias("seen"),
        F.array(*[null_nan(p) for p in catalog.PERIODS]).alias("values"), *keep,
    )


def months_in_rows(wide: DataFrame, measures: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """A row per month from rows with an array of period values per measure."""
    # A step of its own, so that measures are looked up once and not for every month.
    months = F.posexplode(F.array(*[F.lit(catalog.period_start(p)) for p in catalog.PERIODS])).alias("period", "month")
    return wide.select("*", months).select(*GROUP_KEYS, *keep, "month", *[F.col(m)[F.col("period")].alias(m) for m in measures])


def pivot_periods(
    extract: DataFrame,
    rule: str = FIRST_DELIVERED,
    metric_measures: dict[str, str] | None = None,
) -> DataFrame:
    """Rows per (id, type, group, login_dept, month) with one raw column per
    input measure, before any filtering or derivation.

    `first_seen` is the packed source position of the earliest
    contributing sheet row, used to pick a provider's first role.
    """
    places = _places(catalog.METRIC_MEASURES if metric_measures is None else metric_measures)
    rows = measure_rows(extract, rule, metric_measures).repartition("id", "login_dept")
    keys = ["id", "type", "login_dept"]
    won = rows.groupBy(*keys, "place").agg(F.min_by("values", "order").alias("values"), F.min("seen").alias("first_seen"))
    grouped = won.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "values"))).alias("values"), F.min("first_seen").alias("first_seen")
    )
    wide = grouped.select(
        provider_id("id").alias("id"), "type", cohort("type").alias("group"), "login_dept", "first_seen",
        *[F.col("values")[i].alias(measure) for measure, i in places.items()],
    )
    return months_in_rows(wide, places, keep=["first_seen"])


def pivot_months(extract: DataFrame) -> DataFrame:
    """As `pivot_periods`, for rows that carry their own `periods` (month and value).

    Duplicates are settled month by month: the first row that covers a month
    counts, blank or not. A later delivery of other months changes nothing.
    """
    rows = with_keys(extract).where(F.col("metric_key").isin(list(catalog.METRIC_MEASURES)))
    cells = rows.select(*GROUP_KEYS, "metric_key", "sheet_ord", "file_name", "row_no", F.posexplode("periods").alias("place", "period"))
    order = F.struct("sheet_ord", "file_name", "row_no", "place")
    measures = [
        F.min_by(null_nan("period.value"), F.when(F.col("metric_key").isin(keys), order)).alias(measure)
        for measure, keys in _measure_keys(catalog.METRIC_MEASURES).items()
    ]
    return cells.groupBy(*GROUP_KEYS, F.col("period.month").alias("month")).agg(*measures)


def _sum(cols: Iterable[str]) -> Column:
    cols = list(cols)
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out + F.col(c)
    return out


def derive_measures(rows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The 52 panel measures from the raw inputs; a missing operand or a zero
    divisor makes the result null."""
    keep = list(keep)
    base = rows.select(
        *GROUP_KEYS, "month", *keep,
        *[
            (F.col(m) / 60.0).alias(m) if m in catalog.MINUTE_MEASURES else F.col(m)
            for m in catalog.INPUT_MEASURES
        ],
    )
    received = ["msg_mar", "msg_pcm", "msg_res"]
    derived = {
        "obs_weeks": F.col("obs_days") / 7.0,
        "sch_hrs": F.col("sch_days") * F.col("sch_hpd"),
        "sys_days_wbh": F.col("sys_days") - F.col("sys_days_wah"),
        "sys_aft_hrs": _sum(catalog.AFTER_HOURS_PARTS),
        "msg_all": _sum(received + ["msg_rxa"]),
        "msg_all_inc": _sum([f"{m}_inc" for m in received]),
        "msg_all_dtc": _sum(["msg_mar_dtc", "msg_pcm_dtc", "msg_res_dtc", "msg_rxa_dtc"]) / 4.0,
        "mpa_all": _sum(["mpa_cr", "mpa_nl", "mpa_od", "mpa_ib"]),
        "mpd_all": _sum(["mpd_cr", "mpd_ib", "mpd_ot"]),
    }
    for m in received:
        derived[f"{m}_crt"] = 1.0 - div(f"{m}_inc", m)
    derived["msg_all_crt"] = 1.0 - div(derived["msg_all_inc"], _sum(received))
    with_derived = base.withColumns(derived)
    per_hour = {f"psh_{m}": div(m, "sch_hrs") for m in catalog.PER_SCHEDULED_HOUR}
    return with_derived.withColumns(per_hour).select(
        *GROUP_KEYS, "month", *catalog.PANEL_MEASURES, *keep
    )


def build_panel(
    extract: DataFrame,
    rule: str = FIRST_DELIVERED,
    keep_source: bool = True,
) -> DataFrame:
    """The panel: one row per (id, type, login_dept, month) whose scheduled
    days are reported (zero is kept), with the 52 measures.

    With `keep_source`, the `first_seen` source position is kept as a last
    column for operators that need a provider's first role.
    """
    rows = pivot_periods(extract, rule).where(F.col("sch_days").isNotNull())
    keep = ["first_seen"] if keep_source else []
    return derive_measures(rows, keep)


def public_panel(panel: DataFrame) -> DataFrame:
    """The panel's published columns, in order."""
    return panel.select(*catalog.PANEL_COLUMNS)
