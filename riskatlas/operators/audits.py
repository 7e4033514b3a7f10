"""Data upkeep: what to ask the reporting offices about, and which alias rules may be missing.

All of these run on tables with one row per unit, or per unit and year, which
partial aggregation makes from the raw rows before anything is shuffled by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.functions.names import canonical_region, canonical_unit
from riskatlas.functions.values import split_key
from riskatlas.operators.prepare import drop_subtotal_rows
from riskatlas.sources.tables import WIDE_MEASURES


def _one_left_out(name: Column) -> Column:
    """The name itself, and the name without each of its characters with the place and character left out."""

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
        return F.struct(rest.alias("rest"), i.alias("place"), F.substring(name, i, F.lit(1)).alias("letter"))

    whole = F.struct(name.alias("rest"), F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("letter"))
    places = F.when(F.char_length(name) > 0, F.sequence(F.lit(1), F.char_length(name))).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(whole), F.transform(places, without))


def one_slip_apart(units: DataFrame, within: str = "region", name: str = "unit", value: str = "total") -> DataFrame:
    """Pairs of names in the same group that one typing slip turns into each other.

    A slip adds, leaves out or replaces one character or swaps two neighbours.
    Names that are one slip apart are equal once the right character, or none,
    is left out of each, so the pairs come from an equality join on such
    shortened names instead of a comparison of all names of a group. Names
    must be distinct within their group; each pair is returned once, the
    lesser name first.
    """
    index = units.select(F.col(within).alias("g"), F.col(name).alias("n"), F.col(value).alias("v"), F.inline(_one_left_out(F.col(name))))
    a, b = (index.select("g", "rest", *[F.col(c).alias(f"{c}_{side}") for c in ("n", "v", "place", "letter")]) for side in "ab")
    apart = F.abs(F.col("place_a") - F.col("place_b"))
    # At one place the letters differ; at neighbouring places the same letter has moved by one.
    slip = F.col("place_a").isNull() | F.col("place_b").isNull() | (apart == 0) | ((apart == 1) & (F.col("letter_a") == F.col("letter_b")))
    pairs = a.join(b, ["g", "rest"]).filter((F.col("n_a") < F.col("n_b")) & slip)
    return pairs.select(
        F.col("g").alias(within), *[F.col(f"{c}_{side}").alias(f"{n}_{side}") for c, n in (("n", name), ("v", value)) for side in "ab"]
    ).distinct()


def missing_returns(reports: DataFrame, marker: str = profile.SUBTOTAL_MARKER) -> DataFrame:
    """Runs of years without a submission between two years with one, per cleaned region and unit.

    Submissions of every category count, whatever their number. Those without
    a unit or year and subtotals are left out.
    """
    rows = drop_subtotal_rows(reports, "district", marker, keep_null=False).filter(F.col("year").isNotNull())
    raw = rows.select("state_ut", "district", "year").distinct()
    years = raw.select(canonical_region("state_ut").alias("region"), canonical_unit("district").alias("unit"), "year").distinct()
    before = F.lag("year").over(Window.partitionBy("region", "unit").orderBy("year"))
    return (
        years.withColumn("before", before)
        .filter(F.col("year") > F.col("before") + 1)
        .select("region", "unit", (F.col("before") + 1).alias("first_missing"), (F.col("year") - 1).alias("last_missing"))
    )


def tier_history(entries: DataFrame) -> DataFrame:
    """Per unit the times of the profile exports that hold it, its level in each, and when it changed.

    entries: entry_id, exported_at, profile_key and risk_level; rows with the
    same exported_at form one export. Keys without '|' are ignored. Of entries
    of one export that clean to the same unit, the greatest key holds, then
    the latest entry. Levels are compared as stored; NULL equals only NULL.
    """
    region, unit = split_key("profile_key")
    keyed = entries.filter(F.col("profile_key").contains("|")).select(
        "exported_at",
        canonical_region(region).alias("region"),
        canonical_unit(unit).alias("unit"),
        "risk_level",
        F.struct("profile_key", "entry_id").alias("order"),
    )
    held = keyed.groupBy("region", "unit", "exported_at").agg(F.max_by(F.struct("risk_level"), "order").alias("held"))
    steps = F.array_sort(F.collect_list(F.struct("exported_at", F.col("held.risk_level").alias("level"))))
    listed = held.groupBy("region", "unit").agg(steps.alias("steps"))
    changed = F.filter("steps", lambda s, i: (i > 0) & ~s["level"].eqNullSafe(F.get(F.col("steps"), i - 1)["level"]))
    return listed.select(
        "region",
        "unit",
        F.col("steps.exported_at").alias("exports"),
        F.col("steps.level").alias("levels"),
        F.transform(changed, lambda s: s["exported_at"]).alias("changed_at"),
    )


def reconcile_subtotals(
    typed: DataFrame, measures: Sequence[str] = WIDE_MEASURES, marker: str = profile.SUBTOTAL_MARKER
) -> DataFrame:
    """Each subtotal that a region states for a year beside the sum of its units' lines.

    Both kinds of lines are told apart in one pass. A measure has a row for
    every different value stated; blank_cells counts the unit lines without a
    value, which may explain a difference.
    """
    lines = typed.filter("district is not null and year is not null").select(
        "state_ut", "year", F.upper("district").contains(marker.upper()).alias("subtotal"), *measures
    )

    def of(m: str) -> Column:
        unit = F.when(~F.col("subtotal"), F.coalesce(m, F.lit(0)))
        blank = F.count_if(~F.col("subtotal") & F.col(m).isNull())
        stated = F.collect_set(F.when(F.col("subtotal"), F.col(m)))
        return F.struct(F.lit(m).alias("measure"), stated.alias("stated"), F.sum(unit).alias("total"), blank.alias("blank"))

    raw = lines.groupBy("state_ut", "year").agg(F.array(*map(of, measures)).alias("m")).select("state_ut", "year", F.inline("m"))
    sums = raw.groupBy(canonical_region("state_ut").alias("region"), "year", "measure").agg(
        F.array_distinct(F.flatten(F.collect_list("stated"))).alias("stated"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("units_total"),
        F.sum("blank").cast("bigint").alias("blank_cells"),
    )
    each = sums.select("region", "year", "measure", F.explode("stated").alias("stated"), "units_total", "blank_cells")
    return each.withColumn("difference", F.col("stated") - F.col("units_total"))


def unusual_counts(
    matrix: DataFrame,
    times: float = 10,
    categories: Sequence[str] = profile.CATEGORIES,
) -> DataFrame:
    """Yearly counts that lie far from the median of the same unit's years.

    matrix: region, unit, year and a column per category. A count is unusual
    when it differs from the median by more than times the greater of 1 and
    the median of such differences. Rows without a year play no part.
    """
    counts = F.array(*[F.struct(F.lit(c).alias("category"), F.col(profile.feature_column(c)).alias("yearly_count")) for c in categories])
    years = (
        matrix.filter("year is not null")
        .groupBy(canonical_region("region").alias("region"), canonical_unit("unit").alias("unit"), "year")
        .agg(*[F.sum(profile.feature_column(c)).cast("bigint").alias(profile.feature_column(c)) for c in categories])
        .select("region", "unit", "year", F.inline(counts))
    )
    # At most one row per year in each group.
    own = Window.partitionBy("region", "unit", "category")
    typical = years.withColumn("typical", F.median("yearly_count").over(own))
    away = F.abs(F.col("yearly_count") - F.col("typical"))
    spread = typical.withColumn("spread", F.median(away).over(own))
    return spread.filter(away > times * F.greatest("spread", F.lit(1.0))).select(
        "region", "unit", "category", "year", "yearly_count", "typical", "spread"
    )
