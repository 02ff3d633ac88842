"""A plain pandas restatement of the feature flow, row by row and column by column.

It is deliberately naive (sorts the whole table, loops over columns) and serves only as the
expected answer for the distributed implementation on small tables.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd


def labelled(homes: pd.DataFrame) -> pd.DataFrame:
    df = homes.copy()
    p = df["sale_price"]
    with np.errstate(divide="ignore", invalid="ignore"):
        df["sale_price"] = np.log(p.astype("float64"))
    return df[df["sale_price"].notna()]


def split(df: pd.DataFrame, seed: int = 2019, rep: int = 0) -> tuple[pd.DataFrame, pd.DataFrame]:
    order = df.assign(_h=[hashlib.md5(f"{seed}:{rep}:{i}".encode()).hexdigest() for i in df["id"]])
    order = order.sort_values(["_h", "id"]).drop(columns="_h")
    n_test = -(-len(order) // 10)
    return order.iloc[n_test:], order.iloc[:n_test]


def fit(train: pd.DataFrame, max_missing=0.2, below=10, threshold=0.05) -> dict:
    feats = [c for c in train.columns if c not in ("id", "sale_price")]
    n = len(train)
    sparse = [c for c in feats if train[c].isna().sum() / n > max_missing]
    rest = [c for c in feats if c not in sparse]
    kinds = {c: ("num" if pd.api.types.is_numeric_dtype(train[c]) and not pd.api.types.is_bool_dtype(train[c])
                 else "text" if train[c].dtype == object else "other") for c in rest}
    unsupported = [c for c in rest if kinds[c] == "other"]
    high = {c: train[c].nunique() for c in rest if kinds[c] == "text" and train[c].nunique() >= below}
    text = [c for c in rest if kinds[c] == "text" and c not in high]
    num = [c for c in rest if kinds[c] == "num"]
    means = {c: train[c].astype("float64").mean() for c in num}
    modes = {}
    for c in text:
        counts = train[c].value_counts()
        top = counts.max()
        modes[c] = sorted(v for v, k in counts.items() if k == top)[0]
    columns = {}
    for c in num:
        columns[c] = train[c].astype("float64").fillna(means[c])
    indicators = []
    for c in text:
        filled = train[c].fillna(modes[c])
        for level in sorted(filled.unique())[1:]:
            name = f"{c}_{level}"
            indicators.append((name, c, level))
            columns[name] = (filled == level).astype("float64")
    variances = {k: float(np.var(v.to_numpy())) for k, v in columns.items()}
    kept = [k for k in list(num) + [i[0] for i in indicators] if variances[k] > threshold]
    return {"sparse": sparse, "unsupported": unsupported, "high": high, "text": text, "num": num,
            "means": means, "modes": modes, "indicators": indicators, "variances": variances, "kept": kept}


def transform(df: pd.DataFrame, f: dict) -> pd.DataFrame:
    out = {"id": df["id"].to_numpy()}
    ind = {i[0]: i for i in f["indicators"]}
    for k in f["kept"]:
        if k in ind:
            _, c, level = ind[k]
            out[k] = (df[c].fillna(f["modes"][c]) == level).astype("float64").to_numpy()
        else:
            out[k] = df[k].astype("float64").fillna(f["means"][k]).to_numpy()
    return pd.DataFrame(out)
