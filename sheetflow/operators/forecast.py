"""Next month's demand per branch and standard code, by the averages that served each branch best so far.

Every series is forecast for each of its past months from the months before, by the last month alone and by means over
longer spans. A branch then takes the rule with the smallest total error over all its articles; pooling them keeps a few
odd months of one article from deciding. The month to come is forecast by that rule.

Only months that a workbook covers count. In those, an article that wasn't dispensed had no demand; a month without a
workbook is unknown and is passed over. A series starts with its first demand. With a single month, the forecast is that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.sinks.storage import materialize

#: Rules by name, from the simplest: how many of the last months they average. Ties go to the first.
RULES = {"ultimo_mes": 1, "media_3": 3, "media_6": 6, "media_12": 12}
SERIES = ["sucursal", "codigo_iglobal"]


def covered_months(files: DataFrame) -> DataFrame:
    """sucursal, mes: the months of each branch's workbooks, from rows of sucursal, period_start and period_end."""
    months = F.sequence(F.trunc("period_start", "month"), F.trunc("period_end", "month"), F.expr("interval 1 month"))
    return files.where("period_start <= period_end").select("sucursal", F.explode(months).alias("mes")).distinct()


def monthly_series(demand: DataFrame, months: DataFrame) -> DataFrame:
    """sucursal, codigo_iglobal, mes, cantidad: every covered month since a series began, and the month to come with a null.

    Both inputs are used many times over, so their few rows are kept: one for each branch and month, and for each series and month.
    """
    months = materialize(months)
    following = months.groupBy("sucursal").agg(F.add_months(F.max("mes"), 1).alias("mes"))
    calendar = months.withColumn("past", F.lit(True)).unionByName(following.withColumn("past", F.lit(False)))
    monthly = materialize(demand.groupBy(*SERIES, "mes").agg(F.sum("cantidad").alias("cantidad")))
    sums = monthly.join(months, ["sucursal", "mes"], "left_semi")
    begun = sums.groupBy(*SERIES).agg(F.min("mes").alias("begin"))
    grid = begun.join(calendar, "sucursal").where("mes >= begin").join(sums, [*SERIES, "mes"], "left")
    return grid.select(*SERIES, "mes", F.when(F.col("past"), F.coalesce("cantidad", F.lit(0.0))).alias("cantidad"))


def forecast_demand(series: DataFrame) -> DataFrame:
    """The month to come of every series, with the rule used and its mean error over the past beside the last month's.

    ``series`` is as ``monthly_series`` gives it. Errors are null for series of a single month.
    """
    before = Window.partitionBy(*SERIES).orderBy("mes")
    tried = series.withColumns({name: F.avg("cantidad").over(before.rowsBetween(-n, -1)) for name, n in RULES.items()})
    errors = {f"error_{name}": F.abs(F.col("cantidad") - F.col(name)) for name in RULES}
    tried = tried.withColumns(errors)
    totals = tried.groupBy("sucursal").agg(*[F.coalesce(F.sum(e), F.lit(0.0)).alias(e) for e in errors])
    least = F.array_min(F.array(*[F.struct(F.col(f"error_{name}").alias("error"), F.lit(i).alias("rule")) for i, name in enumerate(RULES)]))
    chosen = totals.select("sucursal", least["rule"].alias("rule"))
    ahead = tried.groupBy(*SERIES).agg(
        F.max("mes").alias("mes"), F.count("cantidad").alias("n_meses"),
        F.array(*[F.max(F.when(F.col("cantidad").isNull(), F.col(name))) for name in RULES]).alias("values"),
        F.array(*[F.avg(e) for e in errors]).alias("errors"))
    rule = F.col("rule")
    return ahead.join(chosen, "sucursal").select(
        *SERIES, "mes", F.get("values", rule).alias("cantidad_prevista"), F.get(F.array(*map(F.lit, RULES)), rule).alias("metodo"),
        F.get("errors", rule).alias("error_medio"), F.get("errors", F.lit(0)).alias("error_ultimo_mes"), "n_meses")
