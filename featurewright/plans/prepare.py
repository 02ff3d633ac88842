"""The whole feature-preparation flow: log the target, split, screen, impute, encode, filter.

Order of work, on the training rows of each split repetition:

1. Rows whose logged target is missing are dropped (the log comes first, so a zero price gives
   ``-Infinity`` and stays, a negative one gives NaN and goes).
2. Screening: a feature more than ``max_missing`` missing goes (``sparse``); then booleans and
   other non-numeric, non-text types go (``unsupported_type``); then text with ``below`` or more
   distinct present values goes (``high_cardinality``).
3. Numeric features are filled with their training mean; text features with their training
   mode (ties to the smallest value).
4. Each kept text column becomes indicators ``<column>_<level>`` for its sorted filled levels
   except the first.
5. A numeric feature or indicator stays if its population variance over filled values is
   above ``variance_threshold``.

Cost: the split needs two small jobs; the fit needs **two** aggregation jobs however many
columns and repetitions there are, and neither multiplies the rows by the repetitions. Job A
groups rows by which repetitions' training sides they fall in and computes the row count, every
feature's missing count and each numeric feature's count, sum and variance; the groups of each
repetition are then merged exactly as Spark merges partial aggregates. Job B counts rows per
(text column, value), with one conditional count per repetition, and returns the levels of the
short columns plus the number of levels of the long ones. Columns such as free text, where some rows already hold too many
values, are left out of it unless a report asks for their exact number. Everything else follows without touching the data again:

* the variance of a mean-filled column is ``var_pop(present) * present / rows``;
* the variance of an indicator with ``k`` ones among ``n`` rows is ``k (n - k) / n**2``, and the
  threshold test is made exactly in integers.

Transforming is one projection with literal fills and levels: no shuffle, no Python.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_missing, is_numeric, is_text, present, type_name
from featurewright.operators.columns import drop_columns, drop_missing_target, log_transform
from featurewright.operators.encode import Indicator, build_indicators
from featurewright.operators.selection import exceeds, values_at_least
from featurewright.operators.split import SplitCuts, fit_split

TARGET_FEATURE = "__target"


def validate_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is never null and never repeated (one shuffle of the key column)."""
    bad = (df.groupBy(col_of(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_k").isNull() | (F.col("_n") > 1)).limit(3).collect())
    if bad:
        nulls = any(r["_k"] is None for r in bad)
        repeats = [r["_k"] for r in bad if r["_k"] is not None]
        parts = (["null keys"] if nulls else []) + ([f"repeated keys such as {repeats}"] if repeats else [])
        raise ValueError(f"{key} must be unique and not null: found {' and '.join(parts)}")


@dataclass
class GroupProfile:
    """What Job A and Job B found on the rows of one group (repetition and side)."""

    rows: int = 0
    missing: dict[str, int] = field(default_factory=dict)
    present: dict[str, int] = field(default_factory=dict)
    mean: dict[str, float | None] = field(default_factory=dict)
    var_present: dict[str, float | None] = field(default_factory=dict)
    levels: dict[str, dict[str, int]] = field(default_factory=dict)


def _merge_moments(parts: list[tuple[int, float, float]]) -> tuple[int, float | None, float | None]:
    """Combine (count, sum, population variance) of disjoint row groups, as Spark merges the
    partial buffers of ``var_pop``; returns (count, mean, population variance)."""
    parts = [p for p in parts if p[0]]
    if not parts:
        return 0, None, None
    if len(parts) == 1:
        c, total, var = parts[0]
        return c, total / c, var
    n, mean, m2 = 0, 0.0, 0.0
    total = 0.0
    for c, part_sum, var in parts:
        part_mean = part_sum / c
        merged = n + c
        delta = part_mean - mean
        delta_n = delta / merged
        mean += delta_n * c
        m2 += var * c + delta * delta_n * n * c
        n = merged
        total += part_sum
    return n, total / n, m2 / n


def profile_numbers(frame: DataFrame, groups: dict[object, Column],
                    fields: Sequence[T.StructField]) -> dict[object, GroupProfile]:
    """Job A: per group, the row count, missing counts and numeric moments, in one pass.

    ``groups`` maps a tag to the condition of its rows; groups may overlap. Rows are aggregated
    once per combination of the conditions (at most ``2 ** len(groups)`` combinations, usually
    far fewer), and each group merges the combinations it covers, so overlapping groups such as
    the training sides of several split repetitions cost one pass over the rows, not one each.
    """
    tags = list(groups)
    flags = [F.coalesce(cond, F.lit(False)).alias(f"_t{i}") for i, cond in enumerate(groups.values())]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.sum(is_missing(f.name, f.dataType).cast("long")).alias(f"_m{i}"))
        if is_numeric(f.dataType):
            x = present(f.name, f.dataType).cast("double")
            aggs += [F.count(x).alias(f"_c{i}"), F.sum(x).alias(f"_s{i}"),
                     F.when(F.max(x) == F.min(x), F.lit(0.0)).otherwise(F.var_pop(x)).alias(f"_v{i}")]
    any_group = None
    for cond in groups.values():
        any_group = cond if any_group is None else any_group | cond
    rows = frame.where(any_group).groupBy(*flags).agg(*aggs).collect()
    out: dict[object, GroupProfile] = {}
    for t, tag in enumerate(tags):
        mine = sorted((r for r in rows if r[f"_t{t}"]), key=lambda r: tuple(r[f"_t{i}"] for i in range(len(tags))))
        p = GroupProfile(rows=sum(r["_rows"] for r in mine))
        if not mine:
            continue
        for i, f in enumerate(fields):
            p.missing[f.name] = sum(r[f"_m{i}"] or 0 for r in mine)
            if is_numeric(f.dataType):
                c, mean, var = _merge_moments([(r[f"_c{i}"], r[f"_s{i}"], r[f"_v{i}"]) for r in mine])
                p.present[f.name], p.mean[f.name], p.var_present[f.name] = c, mean, var
        out[tag] = p
    return out


def profile_levels(frame: DataFrame, groups: dict[object, Column], by_group: dict[object, Sequence[str]],
                   detail_below: int | None) -> dict[object, tuple[dict, dict]]:
    """Job B: per group and text column, the number of present levels, and the level counts
    of columns with fewer than ``detail_below`` levels (all columns if it is None).

    ``groups`` maps a tag to the condition of its rows and ``by_group`` a tag to the columns
    wanted for it. The census is one partial aggregation per (column, value) with one
    conditional count per group, so overlapping groups share a single pass. The per-column
    summary is bounded by the number of columns, which is what the level detail is joined
    against; only that summary and the detail of short columns reach the driver.
    """
    all_cols = sorted({c for cols in by_group.values() for c in cols})
    out: dict[object, tuple[dict, dict]] = {g: ({}, {}) for g in by_group}
    if not all_cols:
        return out
    tags = [g for g in by_group if by_group[g]]
    pairs = [F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("level")) for c in all_cols]
    flags = [F.coalesce(groups[g], F.lit(False)).alias(f"_t{i}") for i, g in enumerate(tags)]
    counts = [F.count_if(F.col(f"_t{i}") & F.col("column_name").isin(list(by_group[g]))).alias(f"_n{i}")
              for i, g in enumerate(tags)]
    census = (frame.select(*flags, F.inline(F.array(*pairs)))
              .where(F.col("level").isNotNull())
              .groupBy("column_name", "level").agg(*counts))
    per_col = census.groupBy("column_name").agg(
        *[F.count_if(F.col(f"_n{i}") > 0).alias(f"_l{i}") for i in range(len(tags))])
    small = [F.lit(True) if detail_below is None else F.col(f"_l{i}") < detail_below for i in range(len(tags))]
    wanted = None
    for i in range(len(tags)):
        c = (F.col(f"_n{i}") > 0) & small[i]
        wanted = c if wanted is None else wanted | c
    # ``per_col`` holds one row per text column: a proven bound for broadcast.
    detail = census.join(F.broadcast(per_col), "column_name").where(wanted)
    n_cols = [f"_n{i}" for i in range(len(tags))]
    l_cols = [f"_l{i}" for i in range(len(tags))]
    # One job: the summary and the detail share the census shuffle.
    result = (per_col.select("column_name", F.lit(None).cast("string").alias("level"),
                             *[F.lit(0).cast("long").alias(c) for c in n_cols], *l_cols, F.lit(True).alias("_summary"))
              .unionByName(detail.select("column_name", "level", *n_cols, *l_cols, F.lit(False).alias("_summary"))))
    rows = result.collect()
    summary = [r for r in rows if r["_summary"]]
    for i, g in enumerate(tags):
        wanted_cols = set(by_group[g])
        out[g][0].update({r["column_name"]: r[f"_l{i}"] for r in summary if r["column_name"] in wanted_cols})
    for row in rows:
        if row["_summary"]:
            continue
        for i, g in enumerate(tags):
            n_levels = row[f"_l{i}"]
            if row[f"_n{i}"] > 0 and (detail_below is None or n_levels < detail_below):
                out[g][1].setdefault(row["column_name"], {})[row["level"]] = row[f"_n{i}"]
    return out


@dataclass
class Screening:
    """Which features survive the missing-share, type and cardinality tests (on train rows)."""

    features: list[str]
    types: dict[str, T.DataType]
    rows: int
    missing_share: dict[str, float]
    sparse: list[str]
    unsupported: list[str]
    #: Columns with too many values, and how many; None where that was not counted.
    high_cardinality: dict[str, int | None]
    text: list[str]
    numeric: list[str]

    @property
    def dropped(self) -> int:
        return len(self.sparse) + len(self.unsupported) + len(self.high_cardinality)


@dataclass
class FeatureFit:
    """Fitted fills, levels and kept features of the flow; applies them with :meth:`transform`."""

    key: str
    target: str | None
    screening: Screening
    rows: int
    numeric_fill: dict[str, float]
    text_fill: dict[str, str]
    levels: dict[str, list[str]]
    indicators: list[Indicator]
    variances: dict[str, float]
    kept: list[str]
    threshold: float

    @property
    def before_variance(self) -> list[str]:
        return self.screening.numeric + [i.name for i in self.indicators]

    @property
    def inputs(self) -> list[str]:
        """The columns that :meth:`transform` needs besides the key."""
        return self.screening.numeric + self.screening.text

    @property
    def sources(self) -> list[str]:
        """The columns that the kept features are made from, each once."""
        columns = {i.name: i.column for i in self.indicators}
        return list(dict.fromkeys(columns.get(name, name) for name in self.kept))

    def feature_expressions(self) -> list[Column]:
        by_name = {i.name: i for i in self.indicators}
        exprs = []
        for name in self.kept:
            if name in by_name:
                ind = by_name[name]
                filled = F.coalesce(col_of(ind.column), F.lit(self.text_fill[ind.column]))
                exprs.append(F.when(filled == F.lit(ind.level), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
            else:
                dtype = self.screening.types[name]
                exprs.append(F.coalesce(present(name, dtype).cast("double"),
                                        F.lit(float(self.numeric_fill[name]))).alias(name))
        return exprs

    def check_columns(self, df: DataFrame) -> None:
        """Fail unless ``df`` has every source column of the kept features with its fitted type."""
        types = {f.name: f.dataType for f in df.schema.fields}
        problems = []
        for c in self.inputs:
            if c not in types:
                problems.append(f"{c} is missing")
            elif types[c] != self.screening.types[c]:
                problems.append(f"{c} is {type_name(types[c])}, fitted as {type_name(self.screening.types[c])}")
        if problems:
            raise ValueError("the table does not match the fitted features: " + "; ".join(problems))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fit as a table of one row, for :meth:`load`."""
        values = asdict(self)
        values["screening"]["types"] = {c: t.simpleString() for c, t in self.screening.types.items()}
        spark.createDataFrame([(json.dumps(values),)], "fit string").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureFit:
        values = json.loads(spark.read.parquet(path).first()["fit"])
        screening = values["screening"]
        screening["types"] = {c: T.DataType.fromDDL(t) for c, t in screening["types"].items()}
        return cls(**values | {"screening": Screening(**screening),
                               "indicators": [Indicator(**i) for i in values["indicators"]]})

    def transform(self, df: DataFrame, with_target: bool = True, key: str | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
        """Wide output: key, the target (if present and wanted), then the kept features in order.

        ``key`` names the row key of ``df`` when it differs from the fitted table's; ``keep`` names
        columns to carry along behind it.
        """
        self.check_columns(df)
        head = [col_of(c) for c in (key or self.key, *keep)]
        if with_target and self.target and self.target in df.columns:
            head.append(col_of(self.target).cast("double").alias(self.target))
        return df.select(*head, *self.feature_expressions())

    def statistics(self, spark: SparkSession) -> DataFrame:
        """One row per kept feature: position, name, source column, level, fill and variance."""
        by_name = {i.name: i for i in self.indicators}
        rows = []
        for pos, name in enumerate(self.kept, start=1):
            if name in by_name:
                ind = by_name[name]
                rows.append((pos, name, ind.column, ind.level, None, self.text_fill[ind.column], self.variances[name]))
            else:
                rows.append((pos, name, name, None, float(self.numeric_fill[name]), None, self.variances[name]))
        return spark.createDataFrame(rows, STATISTICS_SCHEMA)

    def report(self, spark: SparkSession) -> DataFrame:
        """Why each feature and indicator was kept or dropped, with the deciding statistic."""
        s = self.screening
        rows = []
        for c in s.sparse:
            rows.append((c, False, "sparse", float(s.missing_share[c])))
        for c in s.unsupported:
            rows.append((c, False, "unsupported_type", None))
        for c, n in s.high_cardinality.items():
            rows.append((c, False, "high_cardinality", None if n is None else float(n)))
        for c in s.text:
            rows.append((c, True, "encoded", float(len(self.levels[c]))))
        kept = set(self.kept)
        for name in self.before_variance:
            v = self.variances[name]
            rows.append((name, name in kept, None if name in kept else "low_variance", v))
        return spark.createDataFrame(rows, REPORT_SCHEMA)


STATISTICS_SCHEMA = ("position int, feature string, source_column string, level string, "
                     "fill_number double, fill_text string, variance double")
REPORT_SCHEMA = "column_name string, kept boolean, reason string, statistic double"


def screen(profile: GroupProfile, text_levels: dict[str, int | None], fields: Sequence[T.StructField],
           max_missing: float, below: int) -> Screening:
    """Screen the features of one group. ``text_levels`` has the number of values of each text column, None for too many."""
    n = profile.rows
    if n == 0:
        raise ValueError("the training split has no rows")
    types = {f.name: f.dataType for f in fields}
    share = {f.name: profile.missing[f.name] / n for f in fields}
    sparse = [f.name for f in fields if exceeds(profile.missing[f.name], n, max_missing)]
    rest = [f for f in fields if f.name not in set(sparse)]
    unsupported = [f.name for f in rest if not (is_numeric(f.dataType) or is_text(f.dataType))]
    high = {f.name: n for f in rest if is_text(f.dataType) and ((n := text_levels.get(f.name, 0)) is None or n >= below)}
    text = [f.name for f in rest if is_text(f.dataType) and f.name not in high]
    numeric = [f.name for f in rest if is_numeric(f.dataType)]
    return Screening([f.name for f in fields], types, n, share, sparse, unsupported, high, text, numeric)


def fit_values(screening: Screening, profile: GroupProfile, levels: dict[str, dict[str, int]],
               key: str, target: str | None, threshold: float, taken: Sequence[str]) -> FeatureFit:
    """Fills, levels and variances for the screened columns, from one group's profile. No indicator
    takes the name of a screened numeric column."""
    taken = [*taken, *screening.numeric]
    n = profile.rows
    if n == 0:
        raise ValueError("cannot fit on a split with no rows")
    empty = [c for c in screening.numeric if not profile.present.get(c)]
    empty += [c for c in screening.text if not levels.get(c)]
    if empty:
        raise ValueError(f"no present value to fill from in: {', '.join(empty)}")
    numeric_fill = {c: profile.mean[c] for c in screening.numeric}
    variances: dict[str, float] = {}
    thr = Fraction(str(threshold))
    above: dict[str, bool] = {}
    for c in screening.numeric:
        v = profile.var_present[c] * profile.present[c] / n
        variances[c] = v
        above[c] = v > threshold
    text_fill, sorted_levels = {}, {}
    for c in screening.text:
        counts = levels[c]
        fill = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        text_fill[c] = fill
        sorted_levels[c] = sorted(counts)
    indicators = build_indicators(sorted_levels, screening.text, taken)
    missing = profile.missing
    for ind in indicators:
        k = levels[ind.column][ind.level] + (missing[ind.column] if ind.level == text_fill[ind.column] else 0)
        variances[ind.name] = k * (n - k) / (n * n)
        above[ind.name] = k * (n - k) * thr.denominator > thr.numerator * n * n
    ordered = screening.numeric + [i.name for i in indicators]
    kept = [c for c in ordered if above[c]]
    if not kept:
        raise ValueError(f"no feature has a variance above {threshold}")
    return FeatureFit(key, target, screening, n, numeric_fill, text_fill, sorted_levels, indicators,
                      variances, kept, threshold)


@dataclass
class FeatureFlow:
    """The configured flow. Defaults are those of the original house-price preparation."""

    key: str = "id"
    target: str = "sale_price"
    log: Sequence[str] = ("sale_price",)
    drop: Sequence[str] = ()
    max_missing: float = 0.20
    below: int = 10
    variance_threshold: float = 0.05
    seed: int = 2019
    train_size: float | None = 0.9
    test_size: float | None = 0.1

    def labelled(self, df: DataFrame) -> DataFrame:
        """Drop the named columns, take the log, then drop rows with a missing target."""
        df = drop_columns(df, [c for c in self.drop if c != self.key])
        df = log_transform(df, self.log, skip_absent=True)
        return drop_missing_target(df, self.target)

    def scoring(self, df: DataFrame) -> DataFrame:
        """The same preparation for a table that may lack the target."""
        df = drop_columns(df, [c for c in self.drop if c != self.key and c in df.columns])
        return log_transform(df, self.log, skip_absent=True)

    def feature_fields(self, df: DataFrame) -> list[T.StructField]:
        return [f for f in df.schema.fields if f.name not in (self.key, self.target)]

    def split(self, labelled: DataFrame, reps: Sequence[int] = (0,)) -> SplitCuts:
        return fit_split(labelled, self.key, self.train_size, self.test_size, self.seed, reps)

    def _side_groups(self, cuts: SplitCuts, sides: Sequence[str]) -> dict[str, Column]:
        """``'<rep>:<side>'`` mapped to the condition of its rows, for every repetition."""
        return {f"{r}:{side}": cuts.label_for(r) == F.lit(side) for r in cuts.reps for side in sides}

    def _screened(self, labelled: DataFrame, groups: dict[object, Column], screened: Sequence[object], count_levels: bool
                  ) -> tuple[dict[object, GroupProfile], dict[object, dict], dict[object, Screening]]:
        """Profiles of all groups, and the level counts and screening of those in ``screened``."""
        fields = self.feature_fields(labelled)
        profiles = profile_numbers(labelled, groups, fields)
        seen = {} if count_levels else values_at_least(labelled, {g: groups[g] for g in screened}, [f.name for f in fields if is_text(f.dataType)])
        wanted: dict[object, list[str]] = {}
        many: dict[object, list[str]] = {}
        for g in screened:
            if g not in profiles:
                raise ValueError(f"no training rows in {g}")
            p = profiles[g]
            text = [f.name for f in fields if is_text(f.dataType) and not exceeds(p.missing[f.name], p.rows, self.max_missing)]
            many[g] = [] if count_levels else [c for c in text if seen[g][c] >= self.below]
            wanted[g] = [c for c in text if c not in many[g]]
        found = profile_levels(labelled, groups, wanted, self.below)
        screenings = {g: screen(profiles[g], found[g][0] | dict.fromkeys(many[g]), fields, self.max_missing, self.below) for g in screened}
        return profiles, {g: found[g][1] for g in screened}, screenings

    def fit_groups(self, labelled: DataFrame, groups: dict[object, Column], count_levels: bool = False) -> dict[object, FeatureFit]:
        """Fit on each of several sets of rows, given by their conditions, in two jobs for all of them. Sets may overlap."""
        profiles, levels, screenings = self._screened(labelled, groups, list(groups), count_levels)
        return {g: fit_values(screenings[g], profiles[g], levels[g], self.key, self.target, self.variance_threshold,
                              [self.key, self.target]) for g in groups}

    def fit(self, labelled: DataFrame, cuts: SplitCuts, refit_side: str | None = None, count_levels: bool = True
            ) -> dict[int, FeatureFit]:
        """Fit every repetition of ``cuts`` on its training rows, in two jobs for all of them.

        With ``refit_side='test'`` the screening is still decided on training rows, but fills,
        levels and the variance filter are refitted on the holdout rows themselves, which is
        what the original flow did to its holdout. ``count_levels`` counts the values of text columns that have
        too many of them, which only reports need and which shuffles every distinct text.
        """
        if refit_side is None:
            fits = self.fit_groups(labelled, self._side_groups(cuts, ["train"]), count_levels)
            return {r: fits[f"{r}:train"] for r in cuts.reps}
        groups = self._side_groups(cuts, ["train", refit_side])
        profiles, _, screenings = self._screened(labelled, groups, [f"{r}:train" for r in cuts.reps], count_levels)
        return {r: self._refit(labelled, groups, screenings[f"{r}:train"], profiles.get(f"{r}:{refit_side}", GroupProfile()),
                               f"{r}:{refit_side}", [self.key, self.target]) for r in cuts.reps}

    def _refit(self, frame: DataFrame, groups: dict[str, Column], sc: Screening, profile: GroupProfile,
               tag: str, taken: Sequence[str]) -> FeatureFit:
        if profile.rows == 0:
            raise ValueError(f"the {tag.split(':')[1]} split has no rows")
        _, levels = profile_levels(frame, {tag: groups[tag]}, {tag: sc.text}, None).get(tag, ({}, {}))
        return fit_values(sc, profile, levels, self.key, self.target, self.variance_threshold, taken)

    def side(self, labelled: DataFrame, cuts: SplitCuts, side: str, rep: int | None = None) -> DataFrame:
        """The rows of one side of one repetition, all columns kept."""
        rep = cuts.reps[0] if rep is None else rep
        return labelled.where(cuts.label_for(rep) == F.lit(side))


def long_features(wide: DataFrame, key: str, target: str | None, features: Sequence[str],
                  key_alias: str | None = None) -> DataFrame:
    """Unpivot a wide feature table into ``(key, feature, value)``; the target is ``__target``."""
    cols = []
    if target:
        cols.append(F.struct(F.lit(TARGET_FEATURE).alias("feature"), col_of(target).cast("double").alias("value")))
    cols += [F.struct(F.lit(c).alias("feature"), col_of(c).cast("double").alias("value")) for c in features]
    return wide.select(col_of(key).alias(key_alias or key), F.inline(F.array(*cols)))
