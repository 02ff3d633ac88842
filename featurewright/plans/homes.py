"""Batch jobs over the house-sale tables, one function per job.

Every job takes a session and the folder holding the tables (``homes``, ``homes_to_price``, ...)
and returns a DataFrame. Jobs that must leave tables behind write them to a new folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_numeric, is_text
from featurewright.operators import columns as cols_ops
from featurewright.operators import stats
from featurewright.operators.encode import build_indicators, collect_levels
from featurewright.operators.impute import ConstantImputer, MeanImputer, MedianImputer, ModeImputer, ApproxMedianImputer
from featurewright.operators.quality import (
    duplicate_rows, key_integrity, log_target_summary, schema_check, target_quarantine as quarantine_rows,
    unseen_levels,
)
from featurewright.operators.selection import (
    constant_columns, correlated_pairs, exceeds, missing_counts, numeric_variances,
)
from featurewright.operators.target_means import TargetMeans
from featurewright.plans.prepare import FeatureFit, FeatureFlow, long_features, profile_numbers, validate_key
from featurewright.sources.tables import KEY, TARGET, homes, homes_to_price
from featurewright.workspace import run_folder, write_table

FREE_TEXT = "remarks"
ENCODED_COLUMNS = ["zoning", "lot_shape", "building_type", "house_style", "roof_style", "foundation",
                   "heating_quality", "central_air", "kitchen_quality", "sale_type", "sale_condition"]


def _features(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in (KEY, TARGET)]


def _numeric_features(df: DataFrame) -> list[str]:
    return [f.name for f in _features(df) if is_numeric(f.dataType)]


def _text_features(df: DataFrame) -> list[str]:
    return [f.name for f in _features(df) if is_text(f.dataType)]


# --- projections and the target ---------------------------------------------------------------

def drop_named_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the key from homes, as the flow does before preparing features."""
    return cols_ops.drop_columns(homes(spark, tables_dir), [KEY])


def select_named_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key, text features, then numeric features: the order built before imputation."""
    return cols_ops.text_then_numeric(homes(spark, tables_dir), key=KEY, exclude=[TARGET])


def select_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cols_ops.select_numeric(homes(spark, tables_dir))


def drop_missing_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cols_ops.drop_missing_target(homes(spark, tables_dir), TARGET)


def split_features_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target half, ``(id, sale_price)``; the feature half is keyed by the same ids."""
    _, target = cols_ops.split_features_target(homes(spark, tables_dir), TARGET, KEY)
    return target


def log_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cols_ops.log_transform(homes(spark, tables_dir), [TARGET])


def log_price_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same log call on the scoring table, which has no target and passes through."""
    return cols_ops.log_transform(homes_to_price(spark, tables_dir), [TARGET], skip_absent=True)


# --- profiles -----------------------------------------------------------------------------------

def column_null_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.null_fraction(homes(spark, tables_dir))


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.cardinality(homes(spark, tables_dir))


def column_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return stats.column_variance(h, [c for c in cols_ops.numeric_columns(h) if c != KEY])


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.column_profile(homes(spark, tables_dir))


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_cardinality(homes(spark, tables_dir))


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return stats.approx_quantiles(h, _numeric_features(h))


def text_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return stats.level_counts(h, [c for c in cols_ops.text_columns(h) if c != FREE_TEXT], include_null=True)


# --- checks -------------------------------------------------------------------------------------

def id_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_integrity({"homes": homes(spark, tables_dir), "homes_to_price": homes_to_price(spark, tables_dir)}, KEY)


def relisted_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows(homes(spark, tables_dir), KEY)


def target_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_rows(homes(spark, tables_dir), KEY, TARGET)


def log_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_target_summary(homes(spark, tables_dir), TARGET)


def train_scoring_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_check(homes(spark, tables_dir), homes_to_price(spark, tables_dir), TARGET)


def scoring_unseen_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_levels(homes(spark, tables_dir), homes_to_price(spark, tables_dir), exclude=[FREE_TEXT])


# --- screening and imputation over all rows -----------------------------------------------------

def drop_sparse_columns(spark: SparkSession, tables_dir: str, max_missing: float = 0.20) -> DataFrame:
    """Surviving columns and their positions; the key and target always survive."""
    h = homes(spark, tables_dir)
    feats = [f.name for f in _features(h)]
    n, missing = missing_counts(h, feats)
    survivors = [c for c in h.columns if c in (KEY, TARGET) or not exceeds(missing[c], n, max_missing)]
    return spark.createDataFrame([(c, i) for i, c in enumerate(survivors, start=1)], "column_name string, position int")


def select_low_cardinality_text(spark: SparkSession, tables_dir: str, below: int = 10) -> DataFrame:
    from featurewright.operators.selection import low_cardinality_text
    chosen = low_cardinality_text(homes(spark, tables_dir), below)
    return spark.createDataFrame(list(chosen.items()), "column_name string, distinct_count bigint")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return MeanImputer(inputCols=_numeric_features(h)).fit(h).transform(h)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return MedianImputer(inputCols=_numeric_features(h)).fit(h).transform(h)


def approx_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return ApproxMedianImputer(inputCols=_numeric_features(h)).fit(h).transform(h)


def impute_most_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    return ModeImputer(inputCols=_text_features(h)).fit(h).transform(h)


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    feats = [f.name for f in _features(h) if is_numeric(f.dataType) or is_text(f.dataType)]
    return ConstantImputer(inputCols=feats).fit(h).transform(h)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of the short text columns in long form ``(id, feature, value)``."""
    h = homes(spark, tables_dir)
    levels = collect_levels(stats.level_counts(h, ENCODED_COLUMNS, include_null=False))
    indicators = build_indicators(levels, ENCODED_COLUMNS, taken=h.columns)
    pairs = [F.struct(F.lit(i.name).alias("feature"),
                      F.when(col_of(i.column) == F.lit(i.level), 1).otherwise(0).cast("int").alias("value"))
             for i in indicators]
    return h.select(col_of(KEY), F.inline(F.array(*pairs)))


def variance_filter(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    h = homes(spark, tables_dir)
    variances = numeric_variances(h, _numeric_features(h))
    rows = [(c, v, v is not None and v > threshold) for c, v in variances.items()]
    if not any(r[2] for r in rows):
        raise ValueError(f"no feature has a variance above {threshold}")
    return spark.createDataFrame(rows, "column_name string, variance double, kept boolean")


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = homes(spark, tables_dir)
    kept = constant_columns(h, passthrough=[KEY, TARGET])
    return spark.createDataFrame(list(kept.items()), "column_name string, kept boolean")


# --- the split ----------------------------------------------------------------------------------

def _labelled(spark: SparkSession, tables_dir: str, flow: FeatureFlow) -> DataFrame:
    return flow.labelled(homes(spark, tables_dir))


def shuffle_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = FeatureFlow()
    lab = _labelled(spark, tables_dir, flow)
    return flow.split(lab).assign(lab)


def shuffle_split_repeated(spark: SparkSession, tables_dir: str, reps: int = 5) -> DataFrame:
    flow = FeatureFlow()
    lab = _labelled(spark, tables_dir, flow)
    return flow.split(lab, list(range(reps))).assign(lab)


def apply_split_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = FeatureFlow()
    lab = _labelled(spark, tables_dir, flow)
    return flow.side(lab, flow.split(lab), "train")


def apply_split_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = FeatureFlow()
    lab = _labelled(spark, tables_dir, flow)
    return flow.side(lab, flow.split(lab), "test")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = FeatureFlow()
    h = homes(spark, tables_dir)
    total = h.count()
    cuts = flow.split(flow.labelled(h))
    n_train = cuts.n_train if cuts.train_cut[0] is not None else cuts.n - cuts.n_test
    rows = [("input", total), ("target_missing", total - cuts.n), ("labelled", cuts.n),
            ("train", n_train), ("test", cuts.n_test)]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def split_drift_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature: mean and missing share on each side of the split, in one job."""
    flow = FeatureFlow()
    lab = _labelled(spark, tables_dir, flow)
    cuts = flow.split(lab)
    fields = [f for f in _features(lab) if is_numeric(f.dataType)]
    label = cuts.label()
    prof = profile_numbers(lab, {"train": label == F.lit("train"), "test": label == F.lit("test")}, fields)
    tr, te = prof.get("train"), prof.get("test")
    rows = []
    for f in fields:
        rows.append((f.name,
                     tr.mean[f.name] if tr else None, te.mean[f.name] if te else None,
                     tr.missing[f.name] / tr.rows if tr else None, te.missing[f.name] / te.rows if te else None))
    return spark.createDataFrame(rows, "column_name string, train_mean double, test_mean double, "
                                       "train_missing double, test_missing double")


def split_target_balance(spark: SparkSession, tables_dir: str, reps: int = 5, bins: int = 10,
                         accuracy: int = 10000) -> DataFrame:
    """Per repetition and side, the rows and share of rows in each quantile bin of the logged
    target, so a split that over-samples cheap or dear homes shows up at once.

    Bin edges are approximate quantiles (relative error ``1 / accuracy``) of the finite logged
    target over all labelled rows; equal edges merge. Bin ``i`` holds ``edge[i-1] < y <= edge[i]``,
    the first bin everything up to the first edge (zero prices included), the last everything
    above the last edge. Rows are counted per (repetition, side, bin) with partial aggregation,
    so the output has at most ``reps * 2 * bins`` rows whatever the table size.
    """
    flow = FeatureFlow()
    lab = _labelled(spark, tables_dir, flow)
    cuts = flow.split(lab, list(range(reps)))
    y = col_of(flow.target)
    finite = lab.where(y != F.lit(float("-inf")))
    edges = sorted(set(finite.stat.approxQuantile(flow.target, [i / bins for i in range(1, bins)], 1.0 / accuracy)))
    bin_no = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        bin_no = F.when(y <= F.lit(edges[i]), F.lit(i)).otherwise(bin_no)
    sides = F.inline(F.array(*[F.struct(F.lit(r).alias("rep"), cuts.label_for(r).alias("side")) for r in cuts.reps]))
    counted = (lab.select(bin_no.alias("bin"), sides).where(F.col("side").isNotNull())
               .groupBy("rep", "side", "bin").agg(F.count(F.lit(1)).alias("rows")))
    lower = [None] + edges
    upper = edges + [None]
    bounds = spark.createDataFrame([(i, lower[i], upper[i]) for i in range(len(edges) + 1)],
                                   "bin int, lower_edge double, upper_edge double")
    side_rows = Window.partitionBy("rep", "side")
    # ``bounds`` has one row per bin: at most ``bins`` rows.
    return (counted.join(F.broadcast(bounds), "bin")
            .select(F.col("rep").cast("int"), "side", F.col("bin").cast("int"), "lower_edge", "upper_edge",
                    F.col("rows").cast("long"), (F.col("rows") / F.sum("rows").over(side_rows)).alias("share")))


# --- the whole flow -----------------------------------------------------------------------------

def fit_table(sold: DataFrame, flow: FeatureFlow | None = None, refit_side: str | None = None, count_levels: bool = False
              ) -> tuple[FeatureFlow, DataFrame, object, FeatureFit]:
    """Validate keys, log and filter, split, and fit repetition 0 on its training rows."""
    flow = flow or FeatureFlow()
    validate_key(sold, flow.key)
    lab = flow.labelled(sold)
    cuts = flow.split(lab)
    fit = flow.fit(lab, cuts, refit_side, count_levels)[cuts.reps[0]]
    return flow, lab, cuts, fit


def fit_homes(spark: SparkSession, tables_dir: str, flow: FeatureFlow | None = None, refit_side: str | None = None,
              count_levels: bool = True) -> tuple[FeatureFlow, DataFrame, object, FeatureFit]:
    """:func:`fit_table` for the table of sold homes."""
    return fit_table(homes(spark, tables_dir), flow, refit_side, count_levels)


SIDE = "_side"


def write_sides(flow: FeatureFlow, lab: DataFrame, cuts, fit: FeatureFit, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the prepared training and holdout rows of the first repetition in one pass.

    Both sides come from one scan of the labelled table, written partitioned by side, so a large
    table is read and labelled once rather than once per side. The side depends on the key
    alone, which the prepared rows keep. Returns the two sides read back, each pruned to its own
    partition folder.
    """
    label = cuts.label_for(cuts.reps[0])
    wide = fit.transform(lab.where(label.isNotNull())).withColumn(SIDE, label)
    wide.write.mode("errorifexists").partitionBy(SIDE).parquet(path)
    back = lab.sparkSession.read.parquet(path)
    return tuple(back.where(F.col(SIDE) == F.lit(side)).drop(SIDE) for side in ("train", "test"))


def fitted_feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept feature with its position, source, level, fill and variance (written)."""
    _, _, _, fit = fit_homes(spark, tables_dir, count_levels=False)
    return write_table(fit.statistics(spark), f"{run_folder(spark, 'fitted_feature_statistics')}/statistics")


def feature_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each feature and indicator was kept or dropped, replacing console prints."""
    _, _, _, fit = fit_homes(spark, tables_dir)
    return fit.report(spark)


def prepare_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide training and holdout tables (one table partitioned by side, so each side's
    folder is a table of its own), the statistics and the report; return the training rows in
    long form ``(id, feature, value)`` with the log price as ``__target``."""
    flow, lab, cuts, fit = fit_homes(spark, tables_dir)
    out = run_folder(spark, "prepare_training_features")
    train, _ = write_sides(flow, lab, cuts, fit, f"{out}/prepared")
    write_table(fit.statistics(spark), f"{out}/statistics")
    write_table(fit.report(spark), f"{out}/feature_drop_report")
    return long_features(train, flow.key, flow.target, fit.kept)


def prepare_holdout_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdout transformed with the training fit; the same feature set as training."""
    flow, lab, cuts, fit = fit_homes(spark, tables_dir, count_levels=False)
    out = run_folder(spark, "prepare_holdout_features")
    holdout = write_table(fit.transform(flow.side(lab, cuts, "test")), f"{out}/holdout")
    return long_features(holdout, flow.key, flow.target, fit.kept)


def prepare_holdout_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdout with fills, levels and the variance filter refitted on the holdout itself."""
    flow, lab, cuts, fit = fit_homes(spark, tables_dir, refit_side="test", count_levels=False)
    wide = fit.transform(flow.side(lab, cuts, "test"))
    return long_features(wide, flow.key, flow.target, fit.kept)


def prepare_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """homes_to_price transformed with the training fit, written wide and keyed by id."""
    flow, _, _, fit = fit_homes(spark, tables_dir, count_levels=False)
    scoring = flow.scoring(homes_to_price(spark, tables_dir))
    fit.check_columns(scoring)
    out = run_folder(spark, "prepare_scoring_features")
    wide = write_table(fit.transform(scoring, with_target=False), f"{out}/scoring")
    return long_features(wide, flow.key, None, fit.kept)


def feature_correlation_screen(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairwise correlation of the prepared training features (imputed, encoded, filtered),
    flagging near-duplicate pairs that a model would split its weight between."""
    flow, lab, cuts, fit = fit_homes(spark, tables_dir, count_levels=False)
    out = run_folder(spark, "feature_correlation_screen")
    train = write_table(fit.transform(flow.side(lab, cuts, "train")), f"{out}/train")
    return write_table(correlated_pairs(train, fit.kept, threshold), f"{out}/pairs")


def rep_feature_counts(spark: SparkSession, tables_dir: str, reps: int = 5) -> DataFrame:
    """Per repetition: split sizes and the feature counts around the variance filter.

    All repetitions share the same two fitting jobs: rows are exploded per repetition and each
    aggregate groups by repetition.
    """
    flow = FeatureFlow()
    h = homes(spark, tables_dir)
    validate_key(h, flow.key)
    lab = flow.labelled(h)
    cuts = flow.split(lab, list(range(reps)))
    fits = flow.fit(lab, cuts, count_levels=False)
    rows = []
    for r in cuts.reps:
        fit = fits[r]
        before = len(fit.before_variance)
        rows.append((r, fit.rows, cuts.n_test, fit.screening.dropped, before, before - len(fit.kept), len(fit.kept)))
    return spark.createDataFrame(rows, "rep int, train_rows bigint, holdout_rows bigint, dropped_screening bigint, "
                                       "before_variance bigint, removed_by_variance bigint, remaining bigint")


def encode_text_by_price(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Turn the text columns with too many values to encode, all but the free text, into mean log prices: ``(role, id, column_name, value)``.

    Relisted copies share a fold, so no sale reveals the price of its copy. The training, holdout and scoring tables are written wide, with the
    new features beside the kept ones.
    """
    out = run_folder(spark, "encode_text_by_price")
    flow, lab, cuts, fit = fit_homes(spark, tables_dir, count_levels=False)
    columns = [c for c in fit.screening.high_cardinality if c != FREE_TEXT]
    copies = write_table(duplicate_rows(homes(spark, tables_dir), KEY).select(KEY, "group_id"), f"{out}/copies")
    train = flow.side(lab, cuts, "train").join(copies, KEY, "left")
    fold = F.pmod(F.coalesce("group_id", KEY), F.lit(folds)).cast("int")
    y = col_of(flow.target)
    means = TargetMeans(train.where(F.abs(y) < float("inf")), columns, y, fold, folds)
    names = means.names([*lab.columns, *fit.before_variance])
    found = None
    for role, rows, own in (("train", train, fold), ("holdout", flow.side(lab, cuts, "test"), None),
                            ("unpriced", flow.scoring(homes_to_price(spark, tables_dir)), None)):
        wide = write_table(fit.transform(means.transform(rows, names, own), keep=names), f"{out}/{role}")
        pairs = [F.struct(F.lit(c).alias("column_name"), col_of(n).alias("value")) for c, n in zip(columns, names)]
        pairs = F.array(*pairs) if pairs else F.array().cast("array<struct<column_name:string,value:double>>")
        long = wide.select(F.lit(role).alias("role"), KEY, F.inline(pairs))
        found = long if found is None else found.unionByName(long)
    return found
