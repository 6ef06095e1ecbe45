"""Long scores folded into one row per customer, one column per value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_name_for(value: str) -> str:
    """``'Dev Okafor-Lind'`` → ``'dev_okafor_lind'``."""
    out = []
    for ch in value.strip().lower():
        out.append(ch if ch.isalnum() else "_")
    name = "".join(out)
    while "__" in name:
        name = name.replace("__", "_")
    return name.strip("_") or "value"


def unique_column_names(values: list[str]) -> dict[str, str]:
    """Column name per value; spellings that name alike get ``_2``, ``_3`` ..."""
    names: dict[str, str] = {}
    taken: set[str] = {"cust_id"}
    for v in values:
        name = column_name_for(v)
        candidate, n = name, 1
        while candidate in taken:
            n += 1
            candidate = f"{name}_{n}"
        taken.add(candidate)
        names[v] = candidate
    return names


def fold_affinity(
    scores: DataFrame,
    columns: Mapping[str, str],
    defaults: Mapping[str, float],
    value_col: str = "host",
    score_col: str = "host_affinity_score",
) -> DataFrame:
    """Pivot long scores to one row per customer over the listed values.

    ``columns`` maps each value to its output column, ``defaults`` each value
    to the fill used when the customer has no score (or a null one) for it;
    a value missing from ``defaults`` fills with 0. Values not listed get no
    column, but their customers still get a row. The value list is static,
    so the pivot needs no discovery job.
    """
    values = list(columns)
    pivoted = scores.groupBy("cust_id").pivot(value_col, values).agg(F.max(score_col))
    return pivoted.select(
        "cust_id",
        *[
            F.coalesce(F.col(f"`{v}`"), F.lit(float(defaults.get(v, 0.0)))).alias(columns[v])
            for v in values
        ],
    )
