"""Column expressions that clean identifiers, roles and metric labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelstats import catalog


CATALOG_KEYS: tuple[str, ...] = tuple(dict.fromkeys(key for keys in catalog.SHEET_METRICS.values() for key in keys))


def provider_id(de_id: Column | str) -> Column:
    """Provider id as decimal text; an integral id never prints as '7.0'."""
    c = F.col(de_id) if isinstance(de_id, str) else de_id
    return c.cast("long").cast("string")


def repair_label(label: Column | str) -> Column:
    """Replace the first case-sensitive 'Recieved' with 'Received'."""
    c = F.col(label) if isinstance(label, str) else label
    at = F.locate("Recieved", c)
    return F.when(at > 0, F.overlay(c, F.lit("Received"), at, F.lit(8))).otherwise(c)


def metric_key(label: Column | str) -> Column:
    """Cleaned metric key: repair the typo, lower-case, turn each run of
    non-alphanumerics into '_' and trim '_' from both ends.

    Most labels are a catalog key with spaces for '_', which is found without
    the slower pattern."""
    lower = F.lower(repair_label(label))
    spelled = F.replace(lower, F.lit(" "), F.lit("_"))
    snake = F.btrim(F.regexp_replace(lower, r"[^a-z0-9]+", "_"), F.lit("_"))
    return F.when(spelled.isin(list(CATALOG_KEYS)), spelled).otherwise(snake)


def recode_role(grouper: Column | str, recode: dict[str, str] | None = None) -> Column:
    """Reporting role: exact matches of the exported role are recoded, any
    other value (including null) passes through."""
    c = F.col(grouper) if isinstance(grouper, str) else grouper
    recode = catalog.ROLE_RECODE if recode is None else recode
    out = None
    for raw, role in recode.items():
        out = F.when(c == raw, F.lit(role)) if out is None else out.when(c == raw, F.lit(role))
    return c if out is None else out.otherwise(c)


def cohort(role: Column | str, trainee_role: str = catalog.TRAINEE_ROLE) -> Column:
    """'Trainee' for the trainee role, 'Staff' for any other role, null for null."""
    c = F.col(role) if isinstance(role, str) else role
    return F.when(c == trainee_role, F.lit("Trainee")).when(c.isNotNull(), F.lit("Staff"))


def month_label(month: Column | str) -> Column:
    """Display label of a month, such as 'Jul 2024'."""
    c = F.col(month) if isinstance(month, str) else month
    return F.date_format(c, "MMM yyyy")
