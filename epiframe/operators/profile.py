"""Column profiles in long form: (metrica, columna, valor, valor_num).

Counts, extremes and means of all columns come from one aggregate over the
table. Distinct values are counted column by column, in two phases and from
that column alone, so a wide table is never copied once per column. ``valor`` holds text (a dtype label or a number); the
number itself is also kept in ``valor_num`` so it can be compared
without parsing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import nan_to_null, pandas_dtype, round_half_even

NUMERIC_LABELS = ("int64", "float64", "bool")


def _row(metrica: str, columna: str, valor: Column, num: Column | None = None, day: Column | None = None,
         with_date: bool = False) -> Column:
    fields = [
        F.lit(metrica).alias("metrica"),
        F.lit(columna).alias("columna"),
        valor.cast("string").alias("valor"),
        (num if num is not None else F.lit(None)).cast("double").alias("valor_num"),
    ]
    if with_date:
        fields.append((day if day is not None else F.lit(None)).cast("date").alias("valor_date"))
    return F.struct(*fields)


def _clean(df: DataFrame, name: str, dtype: str) -> Column:
    c = F.col(f"`{name}`")
    return nan_to_null(c) if dtype in ("double", "float") else c


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    """``(column, pandas label)`` for every column, in table order."""
    return [(name, pandas_dtype(t)) for name, t in df.dtypes]


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: dtype, nulos (NULL or NaN count), valores_unicos
    (distinct non-missing values); for numeric columns also min, max and
    the mean rounded half-to-even to 2 decimals. Dates are not numeric.

    The table is read once, and each column once more: give a stored table
    rather than a long computation.
    """
    aggs, plan, distinct = [], [], []
    for i, (name, t) in enumerate(df.dtypes):
        label = pandas_dtype(t)
        c = _clean(df, name, t)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        distinct.append(df.select(c.alias("v")).distinct().agg(F.count("v").alias("u")).select(
            F.inline(F.array(_row("valores_unicos", name, F.col("u"), F.col("u"))))
        ))
        numeric = label in NUMERIC_LABELS
        if numeric:
            v = c.cast("double") if t == "boolean" else c
            aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                     round_half_even(F.avg(v.cast("double"))).alias(f"m{i}")]
        plan.append((i, name, label, numeric))
    stats = df.agg(*aggs)
    rows = []
    for i, name, label, numeric in plan:
        rows.append(_row("dtype", name, F.lit(label)))
        rows.append(_row("nulos", name, F.col(f"n{i}"), F.col(f"n{i}")))
        if numeric:
            for metric, alias in (("min", "lo"), ("max", "hi"), ("mean", "m")):
                v = F.col(f"{alias}{i}").cast("double")
                rows.append(_row(metric, name, v, v))
    return reduce(DataFrame.unionByName, distinct, stats.select(F.inline(F.array(*rows))))


def profile_eda(df: DataFrame, with_values: bool = True) -> DataFrame:
    """The exploratory profile: a dtype row per column; then, where the
    columns exist, min and max of ``new_cases``, percent missing of
    ``new_cases`` and ``people_vaccinated`` (rounded half-to-even to 2
    decimals) and the first and last ``date``.

    ``date`` must already be coerced. With ``with_values=False`` only
    ``metrica, columna, valor`` are returned.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rows = [_row("dtype", name, F.lit(pandas_dtype(t)), with_date=True) for name, t in df.dtypes]
    if "new_cases" in types:
        c = _clean(df, "new_cases", types["new_cases"])
        numeric = pandas_dtype(types["new_cases"]) in NUMERIC_LABELS
        lo = F.min(c.cast("double")) if numeric else F.lit(None).cast("double")
        hi = F.max(c.cast("double")) if numeric else F.lit(None).cast("double")
        aggs += [lo.alias("_lo"), hi.alias("_hi")]
        rows.append(_row("min(new_cases)", "new_cases", F.col("_lo"), F.col("_lo"), with_date=True))
        rows.append(_row("max(new_cases)", "new_cases", F.col("_hi"), F.col("_hi"), with_date=True))
    for target in ("new_cases", "people_vaccinated"):
        if target in types:
            c = _clean(df, target, types[target])
            pct = round_half_even(F.avg(c.isNull().cast("double")) * F.lit(100.0))
            aggs.append(pct.alias(f"_pct_{target}"))
            rows.append(_row("%nulos", target, F.col(f"_pct_{target}"), F.col(f"_pct_{target}"), with_date=True))
    if "date" in types:
        aggs += [F.min("date").alias("_d0"), F.max("date").alias("_d1")]
        rows.append(_row("min(date)", "date", F.col("_d0"), day=F.col("_d0"), with_date=True))
        rows.append(_row("max(date)", "date", F.col("_d1"), day=F.col("_d1"), with_date=True))
    out = df.agg(*aggs).select(F.inline(F.array(*rows)))
    return out if with_values else out.select("metrica", "columna", "valor")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-missing values of every
    column, in one aggregate; ``rsd`` is the relative standard deviation."""
    aggs = [F.approx_count_distinct(_clean(df, name, t), rsd).alias(f"a{i}") for i, (name, t) in enumerate(df.dtypes)]
    rows = [F.struct(F.lit(name).alias("columna"), F.col(f"a{i}").cast("double").alias("approx_distinct"))
            for i, (name, _) in enumerate(df.dtypes)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
