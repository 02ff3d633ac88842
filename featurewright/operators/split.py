"""Exact, seeded, reproducible train/holdout splits without a global sort.

The permutation is the order of ``(md5('<seed>:<rep>:<key>'), key)``. The holdout is the first
``ceil(test_size * n)`` rows of that order and the training side the next
``floor(train_size * n)`` rows, so sizes are exact and membership does not depend on how the
rows are partitioned. ``randomSplit`` is neither exact nor stable across partitionings, and a
global ``row_number()`` would move every row into one task.

Instead the cut is located by counting. A repetition with at most ``exact_rows`` rows is ordered
directly. A larger one is narrowed: rows are counted per hash prefix, with just enough hex digits
(at most 4, so at most 65,536 small counts per repetition reach the driver) to bring the expected
bucket under ``exact_rows``; the bucket holding the cut is found from the running totals, and the
search goes on inside that bucket with the next digits. Only the final bucket is ordered, in one
window task per cut. Labelling is then a comparison with the cut value: a narrow projection with
no shuffle. For ``n`` rows the search costs about ``log_65536(n / exact_rows)`` scans of the key
column alone, rounded up; none when ``n <= exact_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of

HASH = "_order_hash"
REP = "rep"
DIGITS = 4


def order_hash(key: str, seed: int, rep: Column | int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<rep>:<key>'`` with the key written in decimal."""
    rep_col = rep if isinstance(rep, Column) else F.lit(int(rep))
    return F.md5(F.concat(F.lit(f"{seed}:"), rep_col.cast("string"), F.lit(":"), col_of(key).cast("string")))


def _at_or_before(h: Column, k: Column, cut: tuple[str, object]) -> Column:
    hc, kc = cut
    return (h < F.lit(hc)) | ((h == F.lit(hc)) & (k <= F.lit(kc)))


@dataclass
class SplitCuts:
    """The fitted split: row count and the last row of each side, per repetition."""

    key: str
    seed: int
    n: int
    n_test: int
    n_train: int
    test_cut: dict[int, tuple[str, object] | None] = field(default_factory=dict)
    train_cut: dict[int, tuple[str, object] | None] = field(default_factory=dict)

    @property
    def reps(self) -> list[int]:
        return sorted(self.test_cut)

    def label_for(self, rep: int, rep_col: Column | None = None) -> Column:
        """``'test'``, ``'train'`` or NULL (beyond both sides) for repetition ``rep``."""
        h = order_hash(self.key, self.seed, rep if rep_col is None else rep_col)
        k = col_of(self.key)
        test_cut, train_cut = self.test_cut[rep], self.train_cut[rep]
        out = F.when(F.lit(False), F.lit(None).cast("string"))
        if test_cut is not None:
            out = out.when(_at_or_before(h, k, test_cut), F.lit("test"))
        if train_cut is None:
            return out.otherwise(F.lit("train"))
        return out.when(_at_or_before(h, k, train_cut), F.lit("train"))

    def label(self, rep_col: Column | None = None) -> Column:
        """The split label for each row; with several repetitions ``rep_col`` picks the cut."""
        if len(self.reps) == 1 and rep_col is None:
            return self.label_for(self.reps[0])
        if rep_col is None:
            raise ValueError("several repetitions: pass the column holding the repetition")
        out = None
        for r in self.reps:
            branch = self.label_for(r, rep_col)
            out = F.when(rep_col == r, branch) if out is None else out.when(rep_col == r, branch)
        return out

    def assign(self, df: DataFrame) -> DataFrame:
        """``(key, rep, split)`` for every row on either side of every repetition."""
        rep = F.explode(F.array(*[F.lit(r) for r in self.reps])).alias(REP)
        rows = df.select(col_of(self.key), rep)
        rows = rows.select(col_of(self.key), F.col(REP).cast("int").alias(REP),
                           self.label(F.col(REP)).alias("split"))
        return rows.where(F.col("split").isNotNull())


def _sizes(n: int, train_size: float | None, test_size: float | None) -> tuple[int, int]:
    if test_size is None and train_size is None:
        test_size = 0.1
    test = Fraction(str(test_size)) if test_size is not None else None
    train = Fraction(str(train_size)) if train_size is not None else None
    n_test = math.ceil(test * n) if test is not None else n - math.floor(train * n)
    n_train = math.floor(train * n) if train is not None else n - n_test
    if n_test + n_train > n:
        raise ValueError(f"train and test sizes exceed the {n} rows available")
    return n_test, n_train


def _find_cuts(keyed: DataFrame, key: str, n: int, wanted: dict[tuple[int, int], int],
               exact_rows: int) -> dict[tuple[int, int], tuple[str, object]]:
    """Locate the row of each given 1-based rank, per repetition of ``n`` rows.

    ``keyed`` holds ``key``, ``rep`` and the order hash. ``wanted`` maps (rep, tag) to a rank.
    """
    # Each search: [rep, prefix, rank within prefix, rows under prefix]
    searches = {t: [t[0], "", rank, n] for t, rank in wanted.items()}
    plen = 0
    while True:
        active = {t: s for t, s in searches.items() if s[3] > exact_rows}
        if not active or plen >= 32:
            break
        # Enough digits to bring the largest bucket's expected size under exact_rows.
        biggest = max(s[3] for s in active.values())
        step = min(DIGITS, 32 - plen, max(1, math.ceil(math.log(biggest / exact_rows, 16))))
        cond = None
        for rep, prefix in {(s[0], s[1]) for s in active.values()}:
            c = (F.col(REP) == rep) & (F.substring(F.col(HASH), 1, plen) == prefix) if plen else (F.col(REP) == rep)
            cond = c if cond is None else cond | c
        counts = (keyed.where(cond)
                  .groupBy(F.col(REP), F.substring(F.col(HASH), 1, plen + step).alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .collect())
        per_prefix: dict[tuple[int, str], list[tuple[str, int]]] = {}
        for row in counts:
            per_prefix.setdefault((row[REP], row["bucket"][:plen]), []).append((row["bucket"], row["rows"]))
        for t, s in active.items():
            buckets = sorted(per_prefix.get((s[0], s[1]), []))
            before = 0
            for bucket, rows in buckets:
                if before + rows >= s[2]:
                    s[1], s[2], s[3] = bucket, s[2] - before, rows
                    break
                before += rows
            else:
                raise ValueError(f"rank {s[2]} is beyond the rows of repetition {s[0]}")
        plen += step
    # Order only the rows of each chosen bucket and read the wanted ranks.
    # Chosen buckets of one repetition are equal or disjoint (equal buckets hold equal counts, so
    # narrowing stops for both or neither), so each row belongs to at most one group.
    groups: dict[tuple[int, str], set[int]] = {}
    for s in searches.values():
        groups.setdefault((s[0], s[1]), set()).add(s[2])
    group = None
    for i, (rep, prefix) in enumerate(groups):
        c = (F.col(REP) == rep) & F.col(HASH).startswith(prefix)
        group = F.when(c, F.lit(i)) if group is None else group.when(c, F.lit(i))
    w = Window.partitionBy(F.col("_group")).orderBy(F.col(HASH), col_of(key))
    ranked = (keyed.withColumn("_group", group).where(F.col("_group").isNotNull())
              .withColumn("_rank", F.row_number().over(w)))
    rank_cond = None
    for i, ranks in enumerate(groups.values()):
        c = (F.col("_group") == i) & F.col("_rank").isin(sorted(ranks))
        rank_cond = c if rank_cond is None else rank_cond | c
    found = {}
    for row in ranked.where(rank_cond).select("_group", HASH, col_of(key).alias("_key"), "_rank").collect():
        found[(row["_group"], row["_rank"])] = (row[HASH], row["_key"])
    index = {g: i for i, g in enumerate(groups)}
    return {t: found[(index[(s[0], s[1])], s[2])] for t, s in searches.items()}


def fit_split(df: DataFrame, key: str, train_size: float | None = 0.9, test_size: float | None = 0.1,
              seed: int = 2019, reps: Sequence[int] = (0,), exact_rows: int = 500_000) -> SplitCuts:
    """Find the cuts of a seeded split of ``df`` (already filtered to labelled rows).

    ``key`` must be unique and not null. Runs one count, one small counting job per level of
    narrowing (none for at most ``exact_rows`` rows), and one job that orders the rows of the
    chosen buckets.
    """
    reps = [int(r) for r in reps]
    rep_col = F.explode(F.array(*[F.lit(r) for r in reps])).alias(REP)
    keyed = df.select(col_of(key), rep_col)
    keyed = keyed.select(col_of(key), F.col(REP), order_hash(key, seed, F.col(REP)).alias(HASH))
    n = df.count()
    n_test, n_train = _sizes(n, train_size, test_size)
    wanted = {}
    for r in reps:
        if n_test > 0:
            wanted[(r, 0)] = n_test
        if n_test + n_train < n and n_train > 0:
            wanted[(r, 1)] = n_test + n_train
    cuts = _find_cuts(keyed, key, n, wanted, exact_rows) if wanted else {}
    return SplitCuts(
        key=key, seed=seed, n=n, n_test=n_test, n_train=n_train,
        test_cut={r: cuts.get((r, 0)) for r in reps},
        train_cut={r: cuts.get((r, 1)) if n_test + n_train < n else None for r in reps},
    )


def shuffle_split(df: DataFrame, key: str, train_size: float | None = 0.9, test_size: float | None = 0.1,
                  seed: int = 2019, reps: Sequence[int] = (0,)) -> DataFrame:
    """``(key, rep, split)`` with ``split`` in ``'train'``/``'test'`` for each repetition.

    Repetitions are independent, so their holdouts may overlap.
    """
    return fit_split(df, key, train_size, test_size, seed, reps).assign(df)


def apply_split(df: DataFrame, assignment: DataFrame, key: str, split: str, rep: int = 0) -> DataFrame:
    """Keep the rows of ``df`` on one side of a split, features and target together.

    A left-semi join on the key: each row of ``df`` appears at most once and keeps its columns.
    """
    side = assignment.where((F.col(REP) == rep) & (F.col("split") == split)).select(col_of(key))
    return df.join(side, on=key, how="left_semi")
